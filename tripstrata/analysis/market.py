"""Market share by mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tripstrata.functions.measures import is_positive
from tripstrata.functions.shares import share_within, sum_where, value_in_year
from tripstrata.operators.counting import count_by, roll_up, with_mode_shift
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import RIDESHARE
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize_with_metrics
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

# Inclusive upper bound of each band, in miles.
DISTANCE_BANDS = {
    "up_to_1": 1,
    "1_to_2": 2,
    "2_to_5": 5,
    "5_to_10": 10,
    "over_10": float("inf"),
}


def compute_yearly_share(yearly_counts: DataFrame) -> DataFrame:
    """Compute each mode's percentage of yearly trips, rounded to one decimal, from counts per year and mode."""
    return yearly_counts.select(
        "year", "mode", "trips", F.round(share_within("year"), 1).alias("pct")
    )


def compute_share_change_from_baseline(
    yearly_counts: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Compute the percentage-point change in rounded share since the baseline year, from counts per year and mode."""
    share_change = F.round(
        col("pct") - value_in_year("pct", window.baseline_year, "mode"), 1
    )
    return compute_yearly_share(yearly_counts).select(
        "year", "mode", "pct", share_change.alias("change_vs_base_pts")
    )


def decompose_share_change(
    counts: DataFrame, mode: str, first_year: int, last_year: int
) -> DataFrame:
    """Compute a shift-share decomposition of one mode's change in share, in percentage points.

    Expects counts per year, pickup zone and mode. ``within_pts`` is the effect of the mode's share changing within a
    zone, and ``mix_pts`` is the effect of the zone's share of all trips changing. Each is weighted by the midpoint
    of the other factor, so the two sum to the overall change with no residual.
    """
    year_filters = {
        "first": col("year") == first_year,
        "last": col("year") == last_year,
    }
    zone_counts = (
        counts.filter(year_filters["first"] | year_filters["last"])
        .groupBy("pu_location_id")
        .agg(
            *(
                sum_where(in_year).alias(f"all_{period}")
                for period, in_year in year_filters.items()
            ),
            *(
                sum_where(in_year & (col("mode") == mode)).alias(f"own_{period}")
                for period, in_year in year_filters.items()
            ),
        )
    )
    zone_counts, totals = materialize_with_metrics(
        zone_counts, **{period: F.sum(f"all_{period}") for period in year_filters}
    )
    weight = {
        period: col(f"all_{period}") / (totals[period] or 1) for period in year_filters
    }
    observed_share = {
        period: try_divide(f"own_{period}", f"all_{period}") for period in year_filters
    }
    share = {
        period: coalesce(observed_share[period], *observed_share.values())
        for period in year_filters
    }
    return zone_counts.select(
        "pu_location_id",
        (
            100
            * (share["last"] - share["first"])
            * (weight["first"] + weight["last"])
            / 2
        ).alias("within_pts"),
        (
            100
            * (weight["last"] - weight["first"])
            * (share["first"] + share["last"])
            / 2
        ).alias("mix_pts"),
    )


def count_by_distance(trips: DataFrame) -> DataFrame:
    """Count trips per year and distance ``band``. Grouping uses the band index, which is cheaper than its label."""
    band_labels = lit(["unknown", *DISTANCE_BANDS])
    bounds_exceeded = sum(
        (col("trip_distance") > max_miles).cast("int")
        for max_miles in DISTANCE_BANDS.values()
    )
    binned_trips = trips.withColumn(
        "band", when(is_positive("trip_distance"), 1 + bounds_exceeded).otherwise(0)
    )
    return count_by(binned_trips, "year", "band").withColumn(
        "band", band_labels[col("band")]
    )


def compute_share_shift_by_service_zone(
    yearly_counts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute mode share per service zone and its change between years, from counts per year, pickup zone and mode."""
    service_zones = zones.selectExpr("location_id AS pu_location_id", "service_zone")
    counts = roll_up(
        yearly_counts.join(service_zones, "pu_location_id"),
        "service_zone",
        "year",
        "mode",
    )
    return with_mode_shift(counts, "service_zone")


def mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mode's yearly trip count and share directly from the raw tables."""
    return compute_yearly_share(open_raw(spark, data_dir).trip_counts("year"))


def share_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mode's change in share since the baseline year, in percentage points."""
    raw = open_raw(spark, data_dir)
    return compute_share_change_from_baseline(raw.trip_counts("year"), raw.window)


def share_shift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose rideshare's gain in share into mode shift within zones and demand shift between zones."""
    raw = open_raw(spark, data_dir).endpoints()
    counts = raw.trip_counts("year", "pu_location_id")
    return decompose_share_change(
        counts, RIDESHARE.mode, raw.window.baseline_year, raw.window.latest_year
    )


def distance_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mode share per distance band, to show whether yellow taxis lost short or long trips."""
    counts = apply_per_mode(
        count_by_distance, open_raw(spark, data_dir).trips_by_mode(), after="band"
    )
    return counts.withColumn("pct", share_within("year", "band"))


def service_zone_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mode share per service zone, to show whether yellow taxis retained city core and airport share."""
    raw = open_raw(spark, data_dir)
    return compute_share_shift_by_service_zone(
        raw.trip_counts("year", "pu_location_id"), raw.zones()
    )
