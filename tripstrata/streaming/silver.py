"""Streaming ingestion of trips, either as is into the silver tables or into a single deduplicated table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, trunc, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.clock import PICKUP_PARTS
from tripstrata.operators.lookup import with_join_strategy
from tripstrata.plans.silver import Staging
from tripstrata.sources import storage
from tripstrata.sources.feeds import FEEDS, RIDESHARE, TRIP_COLUMNS
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import (
    read_table,
    overwrite_with_metrics,
    replace_table,
    create_small_dataframe,
)
from tripstrata.streaming.landing import Landing

DEDUP_KEYS = ["mode", *TRIP_COLUMNS]
DISTINCT_SCHEMA = f"mode string, {RIDESHARE.silver_schema}, pickup_day date, batch bigint, pickup_month date"
BYTES_PER_FINGERPRINT = 16


def start_silver_ingest(
    landing: Landing, staging: Staging, checkpoint: str
) -> list[StreamingQuery]:
    """Append incoming trips to each mode's silver table. Spark's file sink ensures exactly-once writes across restarts."""
    for feed in FEEDS:
        landing.check_target(staging.path(feed), f"{checkpoint}/{feed.service}")
        landing.check_sink_log(staging.path(feed), f"{checkpoint}/{feed.service}")
    return [
        landing.start(
            landing.trips_of(feed)
            .writeStream.format("parquet")
            .option("path", staging.path(feed)),
            f"{checkpoint}/{feed.service}",
        )
        for feed in FEEDS
    ]


def start_distinct_trips(
    landing: Landing, path: str, checkpoint: str
) -> StreamingQuery:
    """Append deduplicated trips to a table, regardless of how far apart the duplicates arrive.

    ``dropDuplicates`` would grow the state store without bound and send all duplicates of a trip to one task.
    Instead, duplicates are combined before the shuffle, and each batch is checked against the output table. Each batch
    writes its own partition, which is overwritten on replay. Its files are partitioned by month and sorted by pickup
    time, so later batches scan only the days they need.
    """
    landing.check_target(path, checkpoint)

    def append_new_trips(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        df = batch_df.selectExpr(
            *DEDUP_KEYS, f"{PICKUP_PARTS['day']} AS pickup_day"
        ).distinct()
        with ScratchFolder(spark, "batch", parent=f"{checkpoint}/batches") as scratch:
            metrics = overwrite_with_metrics(
                df, scratch.path, rows=count("*"), days=collect_set("pickup_day")
            )
            new_df = read_table(spark, scratch.path, df.schema)
            if batch_id > 0:
                existing_df = _filter_by_days(
                    _stored(spark, path).filter(col("batch") < batch_id),
                    metrics["days"],
                )
                new_df = new_df.subtract(
                    _find_duplicate_candidates(
                        existing_df.select(new_df.columns), new_df, metrics["rows"]
                    )
                )
            month = trunc("pickup_day", "month")
            partitioned_df = new_df.repartitionByRange("pickup_datetime").withColumn(
                "pickup_month", month
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                "pickup_month", "pickup_datetime"
            )
            replace_table(sorted_df, f"{path}/batch={batch_id}", ["pickup_month"])

    return landing.start(
        landing.trips().writeStream.foreachBatch(append_new_trips), checkpoint
    )


def _filter_by_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Filter to the given days. The month predicate prunes partitions and the day predicate is pushed down to the scan."""
    for column, dates in {
        "pickup_month": {day.replace(day=1) for day in days},
        "pickup_day": days,
    }.items():
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
        df = df.filter(f"{column} IN ({date_literals})" if date_literals else "false")
    return df


def _find_duplicate_candidates(
    existing_df: DataFrame, incoming_df: DataFrame, incoming_count: int
) -> DataFrame:
    """Return existing trips whose hash matches an incoming trip, which limits the result to roughly the batch size."""
    fingerprint = xxhash64(*DEDUP_KEYS).alias("fingerprint")
    fingerprints_df = with_join_strategy(
        incoming_df.select(fingerprint), BYTES_PER_FINGERPRINT * incoming_count
    )
    return (
        existing_df.select("*", fingerprint)
        .join(fingerprints_df, "fingerprint", "semi")
        .drop("fingerprint")
    )


def read_distinct_trips(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).select(*DEDUP_KEYS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        return create_small_dataframe(spark, [], DISTINCT_SCHEMA)
    return spark.read.schema(DISTINCT_SCHEMA).parquet(storage.escape_pattern(path))
