"""Traffic metrics derived from trips: average speed and peak concurrent trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.clock import (
    MICROS_PER_DAY,
    resolve_dimensions,
    duration_micros,
    duration_minutes,
)
from tripstrata.functions.measures import has_plausible_distance, has_plausible_duration
from tripstrata.operators.intervals import daily_peak_overlap
from tripstrata.operators.lookup import broadcast_if_small, with_pickup_borough
from tripstrata.operators.quantiles import exact_percentiles
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.raw_data import open_raw


def compute_hourly_speed(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute mean speed and the exact median and 90th percentile of duration, by year, pickup borough and hour."""
    group_cols = ["year", "Borough", "hour"]
    valid_trips = trips.filter(has_plausible_distance() & has_plausible_duration())
    trip_metrics = with_pickup_borough(valid_trips, broadcast_if_small(zones)).select(
        *resolve_dimensions(*group_cols, "trip_distance"),
        duration_minutes().alias("minutes")
    )
    percentiles = {"p50_minutes": 50, "p90_minutes": 90}
    hourly_stats = exact_percentiles(
        trip_metrics,
        group_cols,
        "minutes",
        percentiles,
        sums=["trip_distance", "minutes"],
    )
    return hourly_stats.selectExpr(
        *group_cols, "n AS trips", "60 * trip_distance / minutes AS mph", *percentiles
    )


def daily_fleet_peak(trips: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent trips, among trips with a positive duration of at most 24 hours."""
    valid_trips = trips.filter(duration_micros().between(1, MICROS_PER_DAY))
    return daily_peak_overlap(
        valid_trips, [], "pickup_datetime", "dropoff_datetime"
    ).withColumnRenamed("peak", "peak_trips")


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic speed and trip duration by year, borough and hour of day, using trips from both modes."""
    raw = open_raw(spark, data_dir)
    return compute_hourly_speed(raw.trips(), raw.zones())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mode's active fleet size from its daily peak of concurrent trips."""
    return apply_per_mode(daily_fleet_peak, open_raw(spark, data_dir).trips_by_mode())
