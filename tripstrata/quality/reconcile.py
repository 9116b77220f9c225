"""Reconcile row counts across warehouse layers, accounting for every trip dropped between them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from tripstrata.errors import CountMismatchError
from tripstrata.functions.shares import sum_where
from tripstrata.operators.counting import count_trips
from tripstrata.operators.stacking import union_modes
from tripstrata.plans.incremental import IncrementalSilverTable
from tripstrata.plans.marts import (
    MODE_SHIFT_YOY,
    TRIPS_BY_HOUR,
    TRIPS_BY_PERIOD,
    TRIPS_BY_ZONE,
)
from tripstrata.plans.refresh import Warehouse
from tripstrata.sources.feeds import FEEDS, Feed
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder, materialize
from tripstrata.sources.zones import read_zone_csv

MART_TOTALS = {
    "period_trips": TRIPS_BY_PERIOD,
    "hour_trips": TRIPS_BY_HOUR,
    "shift_trips": MODE_SHIFT_YOY,
    "zone_trips": TRIPS_BY_ZONE,
}
COUNT_COLUMNS = (
    "raw_rows",
    "dropped_rows",
    "silver_rows",
    *MART_TOTALS,
    "unmatched_trips",
)
RECONCILIATION_CONDITION = """
    raw_rows = dropped_rows + silver_rows
    AND silver_rows = period_trips AND silver_rows = hour_trips AND silver_rows = shift_trips
    AND silver_rows = zone_trips + unmatched_trips
"""


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-mode totals for every layer with a ``balanced`` flag. Each total is computed independently."""
    count_dfs = [_compute_raw_counts(warehouse), _compute_silver_counts(warehouse)]
    count_dfs += [
        warehouse.marts.read(mart).select("mode", col(mart.count_column).alias(column))
        for column, mart in MART_TOTALS.items()
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    totals_df = unioned_df.groupBy("mode").agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in COUNT_COLUMNS)
    )
    return totals_df.withColumn("balanced", expr(RECONCILIATION_CONDITION))


def _compute_raw_counts(warehouse: Warehouse) -> DataFrame:
    aggregates = [
        count("*").alias("raw_rows"),
        count(warehouse.staging.window.exclusion()).alias("dropped_rows"),
    ]
    return union_modes(
        {feed.mode: _read_raw_rows(warehouse, feed).agg(*aggregates) for feed in FEEDS}
    )


def _read_raw_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw rows, using the revision of each file that was loaded into silver."""
    if warehouse.staging.is_kept_by_file(feed):
        return IncrementalSilverTable(warehouse.staging, feed).among_loaded(
            warehouse.raw.editions(feed)
        )
    return warehouse.raw.reported(feed)


def _compute_silver_counts(warehouse: Warehouse) -> DataFrame:
    zone_ids_df = (
        read_zone_csv(warehouse.spark, warehouse.zone_csv)
        .select("location_id")
        .distinct()
    )
    pickup_counts_df = count_trips(warehouse.staging.trips_by_mode(), "pu_location_id")
    return (
        pickup_counts_df.join(
            zone_ids_df, col("pu_location_id") == col("location_id"), "left"
        )
        .groupBy("mode")
        .agg(
            F.sum("trips").alias("silver_rows"),
            sum_where(col("location_id").isNull()).alias("unmatched_trips"),
        )
    )


def verify_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the result of ``compute_layer_totals``, raising ``CountMismatchError`` if any mode fails to reconcile."""
    totals_df = materialize(compute_layer_totals(warehouse))
    if unbalanced_rows := totals_df.filter(~col("balanced")).collect():
        raise CountMismatchError(
            f"the layers disagree: {[row.asDict() for row in unbalanced_rows]}"
        )
    return totals_df


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a temporary warehouse and verify that its raw, silver and mart totals reconcile."""
    with ScratchFolder(spark, "warehouse") as scratch:
        warehouse = Warehouse.in_scratch(open_raw(spark, data_dir), scratch)
        warehouse.refresh(side_by_side=True)
        return verify_layer_totals(warehouse)
