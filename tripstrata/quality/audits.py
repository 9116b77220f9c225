"""Audits of dates, values, duplicates and zone IDs. Each check runs on one mode's rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    posexplode,
    when,
    year,
)

from tripstrata.functions.clock import resolve_dimensions, with_pickup_parts
from tripstrata.functions.measures import is_finite
from tripstrata.functions.shares import share_within
from tripstrata.operators.lookup import broadcast_if_small, join_null_safe
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import ROUTE_KEYS, TRIP_COLUMNS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

MEASURES = {"distance": "trip_distance", "fare": "fare_amount", "tip": "tip_amount"}

# Summary statistics for one measure. Non-finite values must already have been replaced with null.
SUMMARY_SQL = """struct(
    '{measure}' AS measure, count(*) AS row_count, count(*) - count({value}) AS missing,
    count_if({value} < 0) AS negatives, count_if({value} = 0) AS zeros,
    min({value}) AS min_value, max({value}) AS max_value, avg({value}) AS mean_value
)"""


def count_by_window_status(
    raw_trips: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Count rows by pickup year and ``status``, which is ``kept`` or the reason for exclusion from the study window."""
    status = coalesce(window.exclusion("day"), lit("kept")).alias("status")
    daily_counts = raw_trips.groupBy(resolve_dimensions("day")).count()
    return daily_counts.groupBy(status, year("day").alias("year")).agg(
        F.sum("count").alias("count")
    )


def count_by_lateness(raw_trips: DataFrame) -> DataFrame:
    """Count each file's rows by the lag in calendar months between the pickup and the file month."""
    months_late = expr(
        "12 * (year(file_month) - year) + month(file_month) - month AS months_late"
    )
    return (
        with_pickup_parts(raw_trips, "year", "month")
        .groupBy("file_month", months_late)
        .agg(count("*").alias("row_count"))
        .withColumn("pct", share_within("file_month", of="row_count"))
    )


def describe_measures(raw_trips: DataFrame) -> DataFrame:
    """Compute distance, fare and tip statistics per file in one aggregation, then unpivot to one row per measure."""
    cleaned = raw_trips.withColumns(
        {column: when(is_finite(column), col(column)) for column in MEASURES.values()}
    )
    summaries = [
        expr(SUMMARY_SQL.format(measure=measure, value=column))
        for measure, column in MEASURES.items()
    ]
    file_stats = cleaned.groupBy("file_month").agg(array(*summaries).alias("summaries"))
    return file_stats.select("file_month", inline("summaries"))


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Find groups of trips that match on all shared columns, with the number of ``copies`` and ``files``.

    Duplicates are partially aggregated before the shuffle, keeping only each group's count and first and last file.
    These determine the file count, except for the few groups with more than two copies across multiple files, which
    are joined back to the trips for a distinct count.
    """
    bounds = F.min("file_month").alias("first_file"), F.max("file_month").alias(
        "last_file"
    )
    groups = materialize(
        trips.groupBy(*TRIP_COLUMNS)
        .agg(count("*").alias("copies"), *bounds)
        .filter("copies > 1")
    )
    needs_recount = expr("copies > 2 AND first_file < last_file")
    recounted = (
        join_null_safe(
            trips, broadcast_if_small(groups.filter(needs_recount)), TRIP_COLUMNS
        )
        .groupBy(groups.columns)
        .agg(count_distinct("file_month").cast("int").alias("files"))
    )
    inferred = groups.filter(~needs_recount).withColumn(
        "files", expr("if(first_file = last_file, 1, 2)")
    )
    return inferred.unionByName(recounted).select(
        *TRIP_COLUMNS, "copies", "files", "first_file"
    )


def find_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and drop-off zone IDs that are null or missing from the lookup, aggregating before the anti join."""
    zone_usage = (
        trips.select(
            "pickup_datetime",
            posexplode(array(*ROUTE_KEYS)).alias("trip_end", "location_id"),
        )
        .groupBy("trip_end", "location_id")
        .agg(
            count("*").alias("trips"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        .withColumn(
            "trip_end", when(col("trip_end") == 0, "pickup").otherwise("dropoff")
        )
    )
    return zone_usage.join(zones, "location_id", "anti").select(*zone_usage.columns)


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows by study window status, including the reason for any exclusion."""
    raw = open_raw(spark, data_dir)
    return apply_per_mode(
        lambda raw_trips: count_by_window_status(raw_trips, raw.window),
        raw.reported_by_mode(),
    )


def late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many rows in each monthly file belong to other months, and how late they arrive."""
    return apply_per_mode(
        count_by_lateness, open_raw(spark, data_dir).reported_by_mode()
    )


def column_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, negative, zero and extreme distances, fares and tips in each monthly file."""
    return apply_per_mode(
        describe_measures, open_raw(spark, data_dir).reported_by_mode()
    )


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trips within and across files. These inflate the counts in every mart."""
    return apply_per_mode(find_duplicates, open_raw(spark, data_dir).trips_by_mode())


def unmatched_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zone IDs missing from the lookup, with the number of trips a borough report drops as a result."""
    raw = open_raw(spark, data_dir)
    return apply_per_mode(
        partial(find_unmatched_zones, zones=raw.zones()), raw.trips_by_mode()
    )
