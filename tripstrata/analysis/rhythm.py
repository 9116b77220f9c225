"""Demand patterns by hour of day and day of week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, try_divide, weekday

from tripstrata.functions.shares import (
    argmin_label,
    argmax_label,
    share_within,
    sum_where,
)
from tripstrata.sources.feeds import RIDESHARE, YELLOW
from tripstrata.sources.raw_data import open_raw
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow


def find_peak_and_trough_hours(hourly_counts: DataFrame) -> DataFrame:
    """Find each mode's peak and trough hours from counts per hour and mode, considering only hours with trips."""
    return hourly_counts.groupBy("mode").agg(
        argmax_label("hour").alias("peak_hour"),
        argmin_label("hour").alias("trough_hour"),
    )


def compute_hourly_mode_ratio(
    hourly_counts: DataFrame, numerator_mode: str, denominator_mode: str
) -> DataFrame:
    """Compute the trip ratio of two modes from counts per hour and mode, or null where the denominator is zero."""
    ratio = try_divide(
        sum_where(col("mode") == numerator_mode),
        sum_where(col("mode") == denominator_mode),
    )
    return hourly_counts.groupBy("hour").agg(ratio.alias("ratio"))


def compute_hour_of_week_average(
    counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Average counts per year, weekday, hour and mode over the number of study days with that year and weekday."""
    calendar = window.calendar(counts.sparkSession)
    weekday_counts = calendar.groupBy(
        F.year("day").alias("year"), (weekday("day") + 1).alias("weekday")
    ).count()
    return counts.join(weekday_counts, ["year", "weekday"]).select(
        "year",
        "mode",
        "weekday",
        "hour",
        "trips",
        (col("trips") / col("count")).alias("avg_trips"),
        share_within("year", "mode").alias("pct"),
    )


def compare_hourly_distributions(
    counts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compare the hourly trip distributions of two years for each pickup zone and mode.

    Expects counts per year, pickup zone, hour and mode. ``shape_distance`` is the total variation distance:
    0 for identical distributions and 1 for distributions with no hour in common.
    """
    series_keys = ["mode", "pu_location_id"]
    year_columns = {year: f"trips_{year}" for year in (first_year, last_year)}

    def compute_hourly_fraction(year: int) -> Column:
        return try_divide(
            year_columns[year],
            F.sum(year_columns[year]).over(Window.partitionBy(*series_keys)),
        )

    hourly_diffs = (
        counts.filter(col("pu_location_id").isNotNull())
        .groupBy(*series_keys, "hour")
        .agg(
            *(
                sum_where(col("year") == year).alias(name)
                for year, name in year_columns.items()
            )
        )
        .withColumn(
            "gap",
            F.abs(
                compute_hourly_fraction(last_year) - compute_hourly_fraction(first_year)
            ),
        )
    )
    zone_stats = hourly_diffs.groupBy(*series_keys).agg(
        *(F.sum(name).alias(name) for name in year_columns.values()),
        (F.sum("gap") / 2).alias("shape_distance"),
        *(
            argmax_label("hour", name).alias(f"peak_hour_{year}")
            for year, name in year_columns.items()
        ),
    )
    return zone_stats.filter(least(*year_columns.values()) > 0)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each mode's busiest and quietest hour of the day."""
    return find_peak_and_trough_hours(open_raw(spark, data_dir).trip_counts("hour"))


def hourly_mode_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of rideshare trips to yellow taxi trips for each hour of the day."""
    return compute_hourly_mode_ratio(
        open_raw(spark, data_dir).trip_counts("hour"), RIDESHARE.mode, YELLOW.mode
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per hour of the week, to compare commuting and nightlife demand across study years."""
    raw = open_raw(spark, data_dir)
    return compute_hour_of_week_average(
        raw.trip_counts("year", "weekday", "hour"), raw.window
    )


def hourly_shape_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each zone's hourly trip distribution since the baseline year, normalized for volume."""
    raw = open_raw(spark, data_dir).endpoints()
    counts = raw.trip_counts("year", "pu_location_id", "hour")
    return compare_hourly_distributions(
        counts, raw.window.baseline_year, raw.window.latest_year
    )
