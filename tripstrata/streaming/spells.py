"""Sessionize each zone's pickups into busy spells: runs of pickups without a long inactivity gap."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from tripstrata.operators.intervals import merge_spells, aggregate_pickup_bursts
from tripstrata.plans.marts import MartStore
from tripstrata.streaming.landing import Landing
from tripstrata.streaming.merge_sink import MergedTable, PartitionRewrite

SERIES_KEYS = ("mode", "pu_location_id")


def get_spell_table(marts: MartStore) -> MergedTable:
    """Return the spell table, partitioned by end month because a long spell can start arbitrarily early."""
    schema = "mode string, pu_location_id int, first_pickup timestamp, last_pickup timestamp, trips bigint"
    month_expr = "date_format(last_pickup, 'yyyy-MM')"
    return MergedTable(
        marts.spark, f"{marts.folder}/zone_busy_spells", schema, period_of=month_expr
    )


def start_busy_spells(
    landing: Landing,
    marts: MartStore,
    checkpoint: str,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain one row per spell. A late-arriving trip may extend an existing spell or merge two.

    A session window would keep every spell in state indefinitely and shuffle a hot zone's trips to one task.
    Instead, each batch is aggregated into bursts, which are merged with existing spells within ``gap``. Only the
    month partitions containing those bursts and spells are rewritten.
    """
    table = get_spell_table(marts)
    landing.check_target(table.path, checkpoint)

    def merge_bursts(bursts_df: DataFrame, months: list[str]) -> PartitionRewrite:
        # A burst is shorter than the gap, so a lookback of two gaps from the start of its end month is sufficient.
        min_month = f"{datetime.strptime(months[0], '%Y-%m') - 2 * gap:%Y-%m}"
        spells_df = table.read(
            [
                month
                for month in table.stored_periods()
                if month >= min_month and month not in months
            ]
        )
        candidate_months = (
            _find_merge_candidates(spells_df, bursts_df, gap)
            .selectExpr(table.period_of)
            .distinct()
            .collect()
        )
        affected_months = sorted({*months, *(month for (month,) in candidate_months)})
        return PartitionRewrite(
            affected_months,
            merge_spells(
                table.read(affected_months).unionByName(bursts_df), SERIES_KEYS, gap
            ),
        )

    write_bursts = table.sink(checkpoint, merge_bursts)
    writer = (
        landing.trips()
        .filter(col("pu_location_id").isNotNull())
        .select(*SERIES_KEYS, "pickup_datetime")
        .writeStream
    )
    return landing.start(
        writer.foreachBatch(
            lambda df, batch_id: write_bursts(
                aggregate_pickup_bursts(df, SERIES_KEYS, gap), batch_id
            )
        ),
        checkpoint,
    )


def _find_merge_candidates(
    spells_df: DataFrame, bursts_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return spells within ``gap`` of the time range covered by any month's bursts with the same series key."""
    bounds_df = bursts_df.groupBy(*SERIES_KEYS, trunc("last_pickup", "MM")).agg(
        (F.min("first_pickup") - lit(gap)).alias("reach_from"),
        (F.max("last_pickup") + lit(gap)).alias("reach_to"),
    )
    return spells_df.join(bounds_df, list(SERIES_KEYS)).filter(
        "last_pickup >= reach_from AND first_pickup <= reach_to"
    )
