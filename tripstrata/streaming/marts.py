"""Streaming updates to the marts. Running counts are kept in Spark's state store, with one entry per mart row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripstrata.functions.clock import MICROS_PER_HOUR, floor_micros
from tripstrata.operators.counting import count_by
from tripstrata.operators.lookup import broadcast_if_small, with_pickup_borough
from tripstrata.plans.marts import MODE_SHIFT_YOY, TRIPS_BY_PERIOD, MartStore
from tripstrata.session import temporary_setting
from tripstrata.sources import storage
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import read_table, replace_table, create_small_dataframe
from tripstrata.streaming.landing import Landing
from tripstrata.streaming.merge_sink import MergedTable, PartitionRewrite

# State is bounded by the study window and pre-aggregated before the shuffle, so it needs only a fraction of the session's
# shuffle partitions. The full count, sized for trip data, would commit thousands of near-empty state files per batch.
STATE_PARTITION_SHARE = 0.02
MIN_STATE_PARTITIONS = 4


def get_period_table(marts: MartStore) -> MergedTable:
    return MergedTable(
        marts.spark,
        marts.path(TRIPS_BY_PERIOD),
        TRIPS_BY_PERIOD.schema,
        period_of="string(year)",
    )


def get_borough_hourly_table(marts: MartStore) -> MergedTable:
    schema = "hour_start timestamp, Borough string, mode string, trips bigint"
    return MergedTable(
        marts.spark,
        f"{marts.folder}/borough_hourly",
        schema,
        period_of="string(year(hour_start))",
    )


def read_mode_shift(marts: MartStore) -> DataFrame:
    """Read the last published mode-shift mart. Like the other streaming tables, it is empty before the first batch."""
    if not storage.exists(marts.spark, marts.path(MODE_SHIFT_YOY)):
        return create_small_dataframe(marts.spark, [], MODE_SHIFT_YOY.schema)
    return marts.read(MODE_SHIFT_YOY)


def start_trips_by_period(
    landing: Landing, marts: MartStore, checkpoint: str
) -> StreamingQuery:
    """Upsert each batch's changed counts into the monthly mart. Late-arriving rows update past months."""
    counts_df = count_by(landing.trips(), *TRIPS_BY_PERIOD.key).withColumnRenamed(
        "trips", TRIPS_BY_PERIOD.count_column
    )
    return _start_upserts(landing, counts_df, get_period_table(marts), checkpoint)


def start_borough_hourly(
    landing: Landing, zones: DataFrame, marts: MartStore, checkpoint: str
) -> StreamingQuery:
    """Upsert pickup counts by event-time hour, borough and mode, using a snapshot of the zone lookup at startup."""
    enriched_df = with_pickup_borough(landing.trips(), broadcast_if_small(zones))
    hour_start = timestamp_micros(
        floor_micros(unix_micros("pickup_datetime"), MICROS_PER_HOUR)
    )
    counts_df = count_by(
        enriched_df.withColumn("hour_start", hour_start),
        "hour_start",
        "Borough",
        "mode",
    )
    return _start_upserts(
        landing, counts_df, get_borough_hourly_table(marts), checkpoint
    )


def start_mode_shift(
    landing: Landing, marts: MartStore, checkpoint: str
) -> StreamingQuery:
    """Overwrite the entire mode-shift mart after each batch, since new trips in one feed also change the other's share."""
    counts_df = count_by(landing.trips(), *MODE_SHIFT_YOY.key)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first: sorting it directly would evaluate it, and the state update, twice.
        with ScratchFolder(marts.spark, "batch", parent=checkpoint) as scratch:
            replace_table(batch_df, scratch.path)
            marts.write(
                MODE_SHIFT_YOY, read_table(marts.spark, scratch.path, batch_df.schema)
            )

    return _start_stateful_query(
        landing,
        counts_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        checkpoint,
    )


def _start_upserts(
    landing: Landing, counts_df: DataFrame, table: MergedTable, checkpoint: str
) -> StreamingQuery:
    """Upsert running counts into a table. The last column is the count and the other columns form the merge key."""
    landing.check_target(table.path, checkpoint)
    *key_cols, count_col = counts_df.columns

    def upsert(updates_df: DataFrame, periods: list[str]) -> PartitionRewrite:
        versions_df = (
            table.read(periods)
            .withColumn("is_new", lit(False))
            .union(updates_df.select("*", lit(True)))
        )
        return PartitionRewrite(
            periods,
            versions_df.groupBy(*key_cols).agg(
                max_by(count_col, "is_new").alias(count_col)
            ),
        )

    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        table.sink(checkpoint, upsert)
    )
    return _start_stateful_query(landing, writer, checkpoint)


def _start_stateful_query(
    landing: Landing, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query with scaled-down shuffle partitions. Spark fixes the state partition count on the first run."""
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        MIN_STATE_PARTITIONS,
        round(STATE_PARTITION_SHARE * int(landing.spark.conf.get(conf_key))),
    )
    with temporary_setting(landing.spark, conf_key, num_partitions):
        return landing.start(writer, checkpoint)
