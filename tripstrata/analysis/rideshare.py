"""Rideshare-only analyses: operator market share, pickup wait times, and the split of fares and driver pay."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    nullif,
    translate,
    trim,
    try_divide,
    when,
)

from tripstrata.functions.clock import (
    resolve_dimensions,
    duration_minutes,
    minutes_between,
)
from tripstrata.functions.measures import (
    MAX_MINUTES,
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
    is_non_negative,
)
from tripstrata.functions.shares import percent, share_within, sum_where
from tripstrata.operators.counting import count_by, roll_up
from tripstrata.operators.lookup import broadcast_if_small, with_pickup_borough
from tripstrata.operators.quantiles import exact_percentiles
from tripstrata.sources.feeds import RIDESHARE
from tripstrata.sources.raw_data import open_raw

# Raw columns that are not included in the silver table.
LICENCE_COL = "hvfhs_license_num"
BASE_COL = "dispatching_base_num"
REQUEST_TIME_COL = "request_datetime"
DRIVER_PAY_COL = "driver_pay"
SHARED_REQUEST_COL = "shared_request_flag"


def _normalize_code(col_name: str) -> Column:
    """Trim a licence or base code, uppercase its ASCII letters, and convert empty strings to null.

    Applied after aggregating by raw code, so the string functions run once per group rather than once per trip.
    """
    return nullif(
        translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase),
        lit(""),
    )


def compute_operator_share(trips: DataFrame) -> DataFrame:
    """Compute each operator's share of trips per month."""
    counts = roll_up(
        count_by(trips, "year", "month", LICENCE_COL),
        "year",
        "month",
        _normalize_code(LICENCE_COL).alias("operator"),
    )
    return counts.withColumn("pct", share_within("year", "month"))


def compute_operator_take_rate(trips: DataFrame) -> DataFrame:
    """Compute the take rate (share of fares not paid to drivers) and pay per trip hour, by year and operator."""
    totals_by_raw_code = (
        trips.filter(
            has_plausible_fare()
            & has_plausible_duration()
            & is_non_negative(DRIVER_PAY_COL)
        )
        .groupBy(resolve_dimensions("year", LICENCE_COL))
        .agg(
            count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.sum(DRIVER_PAY_COL).alias("pay"),
            F.sum(duration_minutes()).alias("minutes"),
        )
    )
    return totals_by_raw_code.groupBy(
        "year", _normalize_code(LICENCE_COL).alias("operator")
    ).agg(
        F.sum("trips").alias("trips"),
        (100 - percent(F.sum("pay"), F.sum("fares"))).alias("take_rate_pct"),
        (60 * F.sum("pay") / F.sum("minutes")).alias("pay_per_hour"),
    )


def summarize_bases_by_month(trips: DataFrame) -> DataFrame:
    """Count the active, first-seen and last-seen dispatching bases per month, and measure their concentration.

    ``effective_bases`` is the inverse Herfindahl index: the number of equal-sized bases that would give the same
    concentration. Trips without a base are excluded. ``first_seen`` is null if the previous calendar month has no
    trips, and ``last_seen`` is null if the next has none, so data boundaries are not counted as entries or exits.
    """
    base_counts = roll_up(
        count_by(trips, "year", "month", BASE_COL),
        "year",
        "month",
        _normalize_code(BASE_COL).alias("base"),
    ).dropna()
    month_index = expr("12 * year + month")
    base_window = Window.partitionBy("base")
    trip_count = col("trips")
    first_last_flags = {
        "is_first": month_index == F.min(month_index).over(base_window),
        "is_last": month_index == F.max(month_index).over(base_window),
    }
    month_window = Window.orderBy("year", "month")
    return (
        base_counts.withColumns(first_last_flags)
        .groupBy("year", "month")
        .agg(
            count("*").alias("bases"),
            count_if("is_first").alias("first_seen"),
            count_if("is_last").alias("last_seen"),
            (F.sum(trip_count) ** 2 / F.sum(trip_count**2)).alias("effective_bases"),
        )
        .withColumn(
            "first_seen",
            when(
                lag(month_index).over(month_window) == month_index - 1,
                col("first_seen"),
            ),
        )
        .withColumn(
            "last_seen",
            when(
                lead(month_index).over(month_window) == month_index + 1,
                col("last_seen"),
            ),
        )
    )


def summarize_wait_times_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of request-to-pickup minutes, by year and pickup borough.

    Waits that are non-positive or exceed ``MAX_MINUTES`` are treated as advance bookings and excluded, since they do
    not reflect vehicle availability.
    """
    group_cols = ["year", "Borough"]
    trips_with_wait = trips.withColumn(
        "wait", minutes_between(REQUEST_TIME_COL, "pickup_datetime")
    )
    on_demand_trips = trips_with_wait.filter(
        (col("wait") > 0) & (col("wait") <= MAX_MINUTES)
    )
    wait_times = with_pickup_borough(on_demand_trips, broadcast_if_small(zones)).select(
        resolve_dimensions(*group_cols, "wait")
    )
    percentiles = exact_percentiles(
        wait_times, group_cols, "wait", {"p50_minutes": 50, "p90_minutes": 90}
    )
    return percentiles.withColumnRenamed("n", "trips")


def summarize_shared_rides_by_month(trips: DataFrame) -> DataFrame:
    """Compute the monthly shared-ride request rate and the fare per mile for shared and solo requests."""
    is_shared_request = col(SHARED_REQUEST_COL).eqNullSafe("Y")
    is_plausible = has_plausible_fare() & has_plausible_distance()

    def fare_per_mile(condition: Column) -> Column:
        return try_divide(
            *(
                sum_where(is_plausible & condition, of=col_name)
                for col_name in ("fare_amount", "trip_distance")
            )
        )

    return trips.groupBy(resolve_dimensions("year", "month")).agg(
        count("*").alias("trips"),
        percent(count_if(is_shared_request), count("*")).alias("shared_pct"),
        fare_per_mile(is_shared_request).alias("shared_fare_per_mile"),
        fare_per_mile(~is_shared_request).alias("solo_fare_per_mile"),
    )


def operator_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's monthly share of rideshare trips, to track the effect of market exits."""
    return compute_operator_share(
        open_raw(spark, data_dir).trips_of(RIDESHARE, LICENCE_COL)
    )


def operator_take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's yearly take rate and driver pay per trip hour as the market consolidates."""
    return compute_operator_take_rate(
        open_raw(spark, data_dir).trips_of(RIDESHARE, LICENCE_COL, DRIVER_PAY_COL)
    )


def base_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly entries and exits of dispatching bases, and the concentration of trips among them."""
    return summarize_bases_by_month(
        open_raw(spark, data_dir).trips_of(RIDESHARE, BASE_COL)
    )


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickup wait times by borough and year, to show whether supply kept up with demand."""
    raw = open_raw(spark, data_dir)
    return summarize_wait_times_by_borough(
        raw.trips_of(RIDESHARE, REQUEST_TIME_COL), raw.zones()
    )


def shared_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly shared-ride request rate and shared versus solo fares, to show whether pooling recovered."""
    return summarize_shared_rides_by_month(
        open_raw(spark, data_dir).trips_of(RIDESHARE, SHARED_REQUEST_COL)
    )
