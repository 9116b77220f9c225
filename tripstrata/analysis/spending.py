"""Analyses of fares, payment types, tips and passenger counts."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    last,
    lit,
    max_by,
    try_divide,
    unix_micros,
    when,
)

from tripstrata.functions.clock import (
    resolve_dimensions,
    floor_micros,
    timedelta_to_micros,
)
from tripstrata.functions.measures import (
    has_plausible_distance,
    has_route,
    is_non_negative,
    is_positive,
)
from tripstrata.functions.shares import percent, share_within, sum_where
from tripstrata.operators.asof import with_latest_value
from tripstrata.operators.copies import preaggregate_hot_keys
from tripstrata.operators.counting import count_by
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import RIDESHARE, ROUTE_KEYS, YELLOW
from tripstrata.sources.raw_data import open_raw


def monthly_fares(trips: DataFrame) -> DataFrame:
    """Compute monthly revenue, average distance and fare per mile for trips with a valid fare and distance."""
    return (
        trips.filter(is_positive("fare_amount") & has_plausible_distance())
        .groupBy(resolve_dimensions("year", "month"))
        .agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_distance").alias("avg_distance"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )


def tipping_by_payment_type(trips: DataFrame) -> DataFrame:
    """Compute each payment type's yearly trip share, percentage of trips tipped, and tips as a share of fares."""
    tip_stats = (
        trips.filter(is_positive("fare_amount") & is_non_negative("tip_amount"))
        .groupBy(resolve_dimensions("year", "payment_type"))
        .agg(
            count("*").alias("trips"),
            percent(count_if(col("tip_amount") > 0), count("*")).alias("tipped_pct"),
            percent(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate_pct"),
        )
    )
    share = share_within("year").alias("share_pct")
    return tip_stats.select(
        "year", "payment_type", "trips", share, "tipped_pct", "tip_rate_pct"
    )


def compute_passenger_count_shares(trips: DataFrame) -> DataFrame:
    """Compute the yearly distribution of passenger counts, including implausible and null values."""
    return count_by(trips, "year", "passenger_count").withColumn(
        "pct", share_within("year")
    )


def compare_fares_on_route(
    trips: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each yellow trip to the latest rideshare trip on the same route, and compare mean fares by month.

    Rideshare trips with the same route and pickup time count as one trip at their mean fare. Trips are shuffled once,
    by route and hourly bucket, and most match within their bucket. Only the bucket aggregates, and yellow trips that
    precede a bucket's first rideshare trip, are matched across buckets. Hot keys are pre-aggregated to limit skew.
    """
    is_yellow = col("is_yellow")
    route_time_keys = [*ROUTE_KEYS, "pickup_datetime"]
    valid_trips = trips.filter(has_route() & is_positive("fare_amount")).selectExpr(
        *route_time_keys,
        f"mode = '{YELLOW.mode}' AS is_yellow",
        "1L AS trips",
        "fare_amount",
    )
    bucket_micros = math.gcd(
        timedelta_to_micros(timedelta(hours=1)), timedelta_to_micros(tolerance)
    )
    bucket_window = Window.partitionBy(*ROUTE_KEYS, "hour_slot").orderBy(
        "pickup_datetime"
    )
    same_time_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    mean_rideshare_fare = try_divide(
        *(
            F.sum(when(~is_yellow, col(col_name))).over(same_time_window)
            for col_name in ("fare_amount", "trips")
        )
    )
    unmatched_at = when(col("rival_fare").isNull(), col("pickup_datetime"))
    bucket_aggregates = (
        preaggregate_hot_keys(valid_trips, [*route_time_keys, "is_yellow"])
        .withColumn(
            "hour_slot", floor_micros(unix_micros("pickup_datetime"), bucket_micros)
        )
        .withColumn("rival_fare", mean_rideshare_fare)
        .withColumn(
            "rival_fare", last("rival_fare", ignorenulls=True).over(bucket_window)
        )
        .groupBy(*ROUTE_KEYS, "hour_slot", unmatched_at.alias("unmatched_at"))
        .agg(
            sum_where(is_yellow).alias("trips"),
            sum_where(is_yellow, of="fare_amount").alias("fares"),
            F.sum(when(is_yellow, col("rival_fare"))).alias("rival_fares"),
            F.max(when(~is_yellow, col("pickup_datetime"))).alias("last_rival_at"),
            max_by("rival_fare", "pickup_datetime").alias("rival_fare"),
        )
        .withColumn("pickup_datetime", coalesce("unmatched_at", "last_rival_at"))
    )
    rideshare_fare_total = coalesce("rival_fares", col("trips") * col("rival_fare"))
    is_matched = col("rival_fare").isNotNull()
    matched_trip_count = sum_where(is_matched)
    return (
        with_latest_value(
            bucket_aggregates, ROUTE_KEYS, "pickup_datetime", "rival_fare", tolerance
        )
        .filter(col("trips") > 0)
        .groupBy(resolve_dimensions("year", "month"))
        .agg(
            F.sum("trips").alias("yellow_trips"),
            matched_trip_count.alias("matched_trips"),
            try_divide(sum_where(is_matched, of="fares"), matched_trip_count).alias(
                "avg_yellow_fare"
            ),
            try_divide(F.sum(rideshare_fare_total), matched_trip_count).alias(
                "avg_rideshare_fare"
            ),
        )
    )


def fares_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, trip distance and fare per mile, to show whether revenue recovered with volume."""
    return apply_per_mode(
        monthly_fares, open_raw(spark, data_dir).trips_by_mode(), after="month"
    )


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yellow taxi payment mix, and tipping in both modes, across the study years."""
    trips_by_mode = open_raw(spark, data_dir).trips_by_mode()
    trips_by_mode[RIDESHARE.mode] = trips_by_mode[RIDESHARE.mode].withColumn(
        "payment_type", lit(None).cast("int")
    )
    return apply_per_mode(tipping_by_payment_type, trips_by_mode, after="year")


def passenger_count_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow taxi passenger counts across years, regardless of the column's data type in each file."""
    return compute_passenger_count_shares(open_raw(spark, data_dir).trips_of(YELLOW))


def route_fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares by matching each yellow trip with the latest rideshare trip on the same route."""
    return compare_fares_on_route(open_raw(spark, data_dir).trips())
