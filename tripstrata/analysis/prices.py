"""Price trends: like-for-like fare indices and additional charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tripstrata.functions.clock import resolve_dimensions
from tripstrata.functions.measures import MAX_FARE, has_plausible_fare, has_route
from tripstrata.functions.shares import percent, sum_where, value_in_year
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import RIDESHARE, ROUTE_KEYS, YELLOW
from tripstrata.sources.raw_data import open_raw
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

# Charges reported by both modes, and their source columns in each feed.
# Yellow taxi meters record tips only for card payments.
CHARGES = {
    "tip": "recorded_tip",
    "tolls": "tolls",
    "congestion": "congestion_surcharge",
}
RAW_CHARGES = {
    YELLOW: (
        "if(payment_type = 1, tip_amount, NULL) AS recorded_tip",
        "tolls_amount AS tolls",
        "congestion_surcharge",
    ),
    RIDESHARE: ("tips AS recorded_tip", "tolls", "congestion_surcharge"),
}


def compute_fare_indices(
    trips: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Compute the yearly mean fare index, ``fare_index`` (baseline year = 100), and its price and mix components.

    ``price_index`` is the Fisher index over routes present in both years, which cover ``matched_pct`` of the year's
    trips. ``mix_index`` is the residual factor, attributed to shifts toward longer or shorter routes.
    """
    route_stats = (
        trips.filter(has_route() & has_plausible_fare())
        .groupBy(resolve_dimensions("year", *ROUTE_KEYS))
        .agg(count("*").alias("trips"), avg("fare_amount").alias("fare"))
        .withColumns(
            {
                f"base_{name}": value_in_year(name, window.baseline_year, *ROUTE_KEYS)
                for name in ("trips", "fare")
            }
        )
    )
    is_matched = col("base_fare").isNotNull()

    def compute_price_ratio(weight_column: str) -> Column:
        quantity = when(is_matched, col(weight_column))
        return F.sum(quantity * col("fare")) / F.sum(quantity * col("base_fare"))

    return (
        route_stats.groupBy("year")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum(col("trips") * col("fare")) / F.sum("trips")).alias("avg_fare"),
            percent(sum_where(is_matched), F.sum("trips")).alias("matched_pct"),
            (
                100
                * sqrt(compute_price_ratio("base_trips") * compute_price_ratio("trips"))
            ).alias("price_index"),
        )
        .withColumn(
            "fare_index",
            percent(col("avg_fare"), value_in_year("avg_fare", window.baseline_year)),
        )
        .withColumn("mix_index", percent(col("fare_index"), col("price_index")))
    )


def charges_by_year(trips: DataFrame) -> DataFrame:
    """Summarize each ``charge`` by year: share of trips charged, mean nonzero amount and total as a share of fares.

    ``trips`` is counted separately for each charge, over rows with a plausible fare and a non-null, in-range charge.
    """
    summary_exprs = []
    for charge, column in CHARGES.items():
        is_valid = col(column).between(0, MAX_FARE)
        charged_amount = when(is_valid & (col(column) > 0), col(column))
        summary_exprs.append(
            struct(
                lit(charge).alias("charge"),
                count_if(is_valid).alias("trips"),
                percent(count(charged_amount), count_if(is_valid)).alias("charged_pct"),
                avg(charged_amount).alias("avg_amount"),
                percent(
                    zeroifnull(F.sum(charged_amount)),
                    sum_where(is_valid, of="fare_amount"),
                ).alias("pct_of_fares"),
            )
        )
    yearly_stats = (
        trips.filter(has_plausible_fare())
        .groupBy(resolve_dimensions("year"))
        .agg(array(*summary_exprs).alias("summaries"))
    )
    return yearly_stats.select("year", inline("summaries")).filter(col("trips") > 0)


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell higher prices from longer trips, by a route-for-route fare index against the baseline year."""
    raw = open_raw(spark, data_dir)
    return apply_per_mode(
        lambda trips: compute_fare_indices(trips, raw.window),
        raw.trips_by_mode(),
        after="year",
    )


def charges_beyond_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tips, tolls and congestion surcharges added to fares, per year and mode."""
    raw = open_raw(spark, data_dir)
    trips_by_mode = {
        feed.mode: raw.trips_of(feed, *columns) for feed, columns in RAW_CHARGES.items()
    }
    return apply_per_mode(charges_by_year, trips_by_mode, after="year")
