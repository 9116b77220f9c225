"""Daily trip volume time series. Each has one row per study day, which bounds the size of every window partition."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    explode,
    get,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
    year,
)

from tripstrata.functions.shares import sum_where
from tripstrata.operators.counting import fill_with_zeros
from tripstrata.sources.feeds import explode_modes
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

COMPARISON_WEEKS = 4
ANOMALY_FACTOR = 2


def _fill_missing_days(daily_counts: DataFrame, window: StudyWindow) -> DataFrame:
    return fill_with_zeros(
        daily_counts,
        window.calendar(daily_counts.sparkSession).select(explode_modes(), "day"),
    )


def _trailing_week_window(*partition_keys: str) -> WindowSpec:
    """Return a trailing seven-day window, using a range frame so it never spans a gap between study years."""
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(unix_date("day"))
        .rangeBetween(-6, 0)
    )


def compute_rolling_volume(
    daily_counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Zero-fill counts per day and mode, then add a seven-day rolling average and a year-to-date total."""
    ytd_window = Window.partitionBy("mode", year("day")).orderBy("day")
    return _fill_missing_days(daily_counts, window).withColumns(
        {
            "avg_7d": avg("trips").over(_trailing_week_window("mode")),
            "year_to_date": F.sum("trips").over(ytd_window),
        }
    )


def score_daily_anomalies(
    daily_counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Classify counts per day and mode against the median for the same weekday in the surrounding weeks."""
    weekday_window = Window.partitionBy("mode", weekday("day")).orderBy(
        unix_date("day")
    )
    preceding_counts = collect_list("trips").over(
        weekday_window.rangeBetween(-7 * COMPARISON_WEEKS, -1)
    )
    following_counts = collect_list("trips").over(
        weekday_window.rangeBetween(1, 7 * COMPARISON_WEEKS)
    )
    peers = col("peers")
    trips = col("trips")
    expected = col("expected")
    median_low, median_high = (
        get(peers, shiftright(size(peers) - offset, 1)) for offset in (1, 0)
    )
    status = (
        when(trips == 0, "empty")
        .when(trips < expected / ANOMALY_FACTOR, "low")
        .when(trips > expected * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        _fill_missing_days(daily_counts, window)
        .withColumn("peers", sort_array(concat(preceding_counts, following_counts)))
        .withColumn("expected", (median_low + median_high) / 2)
        .select("mode", "day", "trips", "expected", status.alias("status"))
    )


def find_trough_and_rebound(
    daily_counts: DataFrame,
    collapse_year: int,
    window: StudyWindow = DEFAULT_STUDY_WINDOW,
) -> DataFrame:
    """Find the trough and rebound dates from counts per borough, day and mode.

    The trough is the day in ``collapse_year`` with the lowest trailing seven-day total. The rebound is the first
    later day on which that total is at least half the baseline year's weekly average.
    """
    series_keys = ["Borough", "mode"]
    series_window = Window.partitionBy(*series_keys)
    daily_counts = materialize(daily_counts)
    date_spine = (
        daily_counts.select(*series_keys)
        .distinct()
        .withColumn("day", explode(window.days()))
    )
    baseline_trips = sum_where(year("day") == window.baseline_year).over(series_window)
    trough = F.min(when(year("day") == collapse_year, struct("week", "day"))).over(
        series_window
    )
    rolling_totals = (
        fill_with_zeros(daily_counts, date_spine)
        .withColumn("week", F.sum("trips").over(_trailing_week_window(*series_keys)))
        .withColumns(
            {
                "baseline_week": 7
                * baseline_trips
                / window.days_in(window.baseline_year),
                "trough": trough,
            }
        )
        .filter(col("baseline_week") > 0)
        .withColumns(
            {"trough_day": col("trough.day"), "trough_week": col("trough.week")}
        )
    )
    has_rebounded = (col("day") > col("trough_day")) & (
        col("week") >= col("baseline_week") / 2
    )
    rebound_day = F.min(when(has_rebounded, col("day"))).alias("rebound_day")
    return rolling_totals.groupBy(
        *series_keys, "baseline_week", "trough_day", "trough_week"
    ).agg(rebound_day)


def daily_trips_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily trip counts per mode, with a seven-day rolling average and a year-to-date total."""
    raw = open_raw(spark, data_dir)
    return compute_rolling_volume(raw.trip_counts("day"), raw.window)


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with zero, very low or very high volume to separate feed outages and one-off events from the trend."""
    raw = open_raw(spark, data_dir)
    return score_daily_anomalies(raw.trip_counts("day"), raw.window)


def collapse_and_rebound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 2020 trough per borough and mode, and the first day on which volume recovered to half its baseline."""
    raw = open_raw(spark, data_dir)
    return find_trough_and_rebound(
        raw.borough_counts("day"), raw.window.collapse_year, raw.window
    )
