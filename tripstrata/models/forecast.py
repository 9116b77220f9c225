"""Daily pickup forecasts per zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    median,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tripstrata.functions.shares import sum_where
from tripstrata.operators.counting import roll_up
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize

SERIES_KEYS = ["mode", "pu_location_id"]

# Both windows are whole weeks, so every weekday is equally represented.
RECENT_WEEKS = 8
HISTORY_WEEKS = 44

# Prior weights: above this many trips, a zone's recent level and weekly pattern outweigh the mode-level prior.
LEVEL_PRIOR_TRIPS = 200
PATTERN_PRIOR_TRIPS = 700

# Prior weight that shrinks a date's volume ratio in a previous year towards 1 (no effect).
DATE_PRIOR_TRIPS = 50

# Cap daily counts at this multiple of the series median, since one-off spikes are not predictive.
SPIKE_FACTOR = 4

# Number of previous years used to estimate seasonal and holiday effects.
LOOKBACK_YEARS = 10


def forecast_daily_trips(history: DataFrame, start_date: date, days: int) -> DataFrame:
    """Forecast daily ``predicted_trips`` from ``start_date``, given earlier counts by pickup zone, day and mode.

    Each series' weekly volume is distributed across weekdays. Estimates for low-volume zones are noisy, so both
    components are shrunk towards mode-level priors: the level towards the zone's long-run share of the mode's recent
    volume, and the weekly pattern towards that of all zones. Each day is then scaled by its historical date effect.
    """
    zone_stats = materialize(_summarise_series(history, start_date))
    mode_stats = zone_stats.groupBy("mode").agg(
        F.sum("recent").alias("mode_recent"),
        F.sum("total").alias("mode_total"),
        array(*(F.sum(col("by_weekday")[weekday]) for weekday in range(7))).alias(
            "mode_by_weekday"
        ),
    )
    baseline = zeroifnull(try_divide("total", "mode_total")) * col("mode_recent")
    weekly_trips = (
        baseline
        / RECENT_WEEKS
        * _smoothed_ratio(
            col("recent"), baseline, prior=lit(1), weight=LEVEL_PRIOR_TRIPS
        )
    )
    weekday = F.weekday("day")
    mode_pattern = _smoothed_ratio(
        col("mode_by_weekday")[weekday],
        col("mode_total"),
        lit(1 / 7),
        PATTERN_PRIOR_TRIPS,
    )
    zone_pattern = _smoothed_ratio(
        col("by_weekday")[weekday], col("total"), mode_pattern, PATTERN_PRIOR_TRIPS
    )
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days=days - 1)))
    zone_days = zone_stats.join(mode_stats, "mode").withColumn("day", explode(horizon))
    with_effects = zone_days.join(
        _estimate_date_effects(history, start_date, days), "day", "left"
    ).fillna(1, "effect")
    return with_effects.select(
        *SERIES_KEYS,
        "day",
        (weekly_trips * zone_pattern * col("effect")).alias("predicted_trips")
    )


def _estimate_date_effects(
    history: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Estimate each day's ``effect``: citywide volume on that date in past years relative to the preceding weeks.

    To separate recurring holidays from one-off events, an effect requires at least two years of data that all agree
    on its direction. The ratio closest to 1 is used.
    """
    anniversary = add_months(lit(start_date), -12 * col("years_back"))
    weekday_window = Window.partitionBy("years_back", F.weekday("day"))
    baseline = sum_where(col("offset") < 0).over(weekday_window) / RECENT_WEEKS
    return (
        roll_up(history, "day")
        .withColumn("years_back", explode(sequence(lit(1), lit(LOOKBACK_YEARS))))
        .withColumn("offset", datediff("day", anniversary))
        .filter(col("offset").between(-7 * RECENT_WEEKS, days - 1))
        .withColumn(
            "ratio",
            _smoothed_ratio(
                col("trips"), baseline, prior=lit(1), weight=DATE_PRIOR_TRIPS
            ),
        )
        .filter(col("offset") >= 0)
        .groupBy(date_add(lit(start_date), "offset").alias("day"))
        .agg(
            expr(
                "if(count(*) >= 2, greatest(min(ratio), least(max(ratio), 1)), 1) AS effect"
            )
        )
    )


def _summarise_series(history: DataFrame, start_date: date) -> DataFrame:
    """Sum each series' capped trips over the ``recent`` window and the history window (``total``, ``by_weekday``)."""
    age_days = datediff(lit(start_date), "day")
    trips_in_window = when(age_days <= 7 * HISTORY_WEEKS, col("trips"))
    daily_cap = SPIKE_FACTOR * median(trips_in_window).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        history.withColumn("trips", least(zeroifnull(trips_in_window), daily_cap))
        .groupBy(*SERIES_KEYS)
        .agg(
            sum_where(age_days <= 7 * RECENT_WEEKS).alias("recent"),
            F.sum("trips").alias("total"),
            array(
                *(sum_where(F.weekday("day") == weekday) for weekday in range(7))
            ).alias("by_weekday"),
        )
    )


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column, weight: float
) -> Column:
    """Return ``numerator / denominator`` shrunk towards ``prior`` with a pseudocount of ``weight`` trips."""
    return (numerator + weight * prior) / (denominator + weight)


def backtest(daily_counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Forecast using only the counts before ``start_date`` and join ``actual_trips`` for comparison."""
    daily_counts = materialize(daily_counts.filter(col("pu_location_id").isNotNull()))
    forecast = forecast_daily_trips(
        daily_counts.filter(col("day") < start_date), start_date, days
    )
    with_actuals = forecast.join(
        daily_counts.filter(col("day") >= start_date), [*SERIES_KEYS, "day"], "left"
    )
    return with_actuals.select(
        *SERIES_KEYS,
        "day",
        zeroifnull("trips").alias("actual_trips"),
        "predicted_trips"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily forecast for every zone and mode on the study's last December."""
    raw = open_raw(spark, data_dir)
    daily_counts = raw.trip_counts("pu_location_id", "day")
    return backtest(daily_counts, date(raw.window.latest_year, 12, 1), days=31)
