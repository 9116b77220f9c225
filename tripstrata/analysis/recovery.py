"""Trip volume decline and recovery relative to the baseline year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from tripstrata.functions.shares import percent, share_within, sum_where, value_in_year
from tripstrata.sources.feeds import explode_modes
from tripstrata.sources.raw_data import open_raw
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow


def compute_monthly_average(monthly_counts: DataFrame) -> DataFrame:
    """Aggregate monthly counts by year and mode into the number of ``months`` with trips and their mean trip count."""
    return monthly_counts.groupBy("year", "mode").agg(
        count("*").cast("int").alias("months"), avg("trips").alias("avg_trips")
    )


def compute_yearly_recovery(
    monthly_counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Compute each year's monthly average as a percentage of the baseline, from counts per year, month and mode."""
    recovery_pct = percent(
        col("avg_trips"), value_in_year("avg_trips", window.baseline_year, "mode")
    )
    return compute_monthly_average(monthly_counts).select(
        "year", "mode", recovery_pct.alias("recovery_pct")
    )


def compute_monthly_recovery(
    monthly_counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Compare counts per year, month and mode with the same month of the baseline year."""
    baseline_trips = value_in_year("trips", window.baseline_year, "month", "mode")
    return monthly_counts.select(
        "year",
        "month",
        "mode",
        "trips",
        share_within("year", "month").alias("share_pct"),
        baseline_trips.alias("baseline_trips"),
        percent(col("trips"), baseline_trips).alias("recovery_pct"),
    )


def compute_zone_recovery(
    yearly_counts: DataFrame,
    zones: DataFrame,
    window: StudyWindow = DEFAULT_STUDY_WINDOW,
) -> DataFrame:
    """Compute yearly pickups, recovery percentage and latest-year rank per mode for every zone in the lookup table.

    Expects counts per year, pickup zone and mode.
    """
    first_year = window.baseline_year
    last_year = window.latest_year
    year_columns = {year: f"trips_{year}" for year in window.years}
    pickup_counts = yearly_counts.groupBy(
        col("pu_location_id").alias("location_id"), "mode"
    ).agg(
        *(
            sum_where(col("year") == year).alias(name)
            for year, name in year_columns.items()
        )
    )
    zone_modes = zones.select(
        "location_id", explode_modes(), col("Borough").alias("borough"), "zone_name"
    )
    recovery_pct = percent(
        col(year_columns[last_year]) / window.months_in(last_year),
        col(year_columns[first_year]) / window.months_in(first_year),
    )
    rank = F.rank().over(
        Window.partitionBy("mode").orderBy(desc(year_columns[last_year]))
    )
    return (
        zone_modes.join(pickup_counts, ["location_id", "mode"], "left")
        .fillna(0, list(year_columns.values()))
        .withColumns({"recovery_pct": recovery_pct, f"rank_{last_year}": rank})
    )


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly trips per year and mode, so an eleven-month year is comparable with a full year."""
    return compute_monthly_average(
        open_raw(spark, data_dir).trip_counts("year", "month")
    )


def recovery_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly volume per year and mode as a percentage of the baseline year's."""
    raw = open_raw(spark, data_dir)
    return compute_yearly_recovery(raw.trip_counts("year", "month"), raw.window)


def monthly_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's monthly share and its recovery relative to the same month of the baseline year."""
    raw = open_raw(spark, data_dir)
    return compute_monthly_recovery(raw.trip_counts("year", "month"), raw.window)


def zone_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly volume and recovery per zone and mode, with zones ranked by their latest-year volume."""
    raw = open_raw(spark, data_dir)
    return compute_zone_recovery(
        raw.trip_counts("year", "pu_location_id"), raw.zones(), raw.window
    )
