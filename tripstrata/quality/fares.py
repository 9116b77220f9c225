"""Audits of fare reversals and high-fare outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from tripstrata.functions.clock import resolve_dimensions, with_pickup_parts
from tripstrata.functions.measures import has_route, is_finite, is_positive
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.operators.quantiles import exact_median
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import ROUTE_KEYS, YELLOW
from tripstrata.sources.raw_data import open_raw


def count_net_of_reversals(trips: DataFrame) -> DataFrame:
    """Count monthly trips net of reversals and the charges they cancel.

    A reversal is a duplicate of a trip with the fare negated. Matching trips with p charges and n reversals form
    min(p, n) pairs, so counting positive and negative fares avoids a self-join.
    """
    fare = when(is_finite("fare_amount"), col("fare_amount"))
    trip_groups = trips.groupBy(
        "pickup_datetime", "dropoff_datetime", *ROUTE_KEYS, "trip_distance", F.abs(fare)
    ).agg(
        count("*").alias("trips"),
        count_if(fare > 0).alias("charges"),
        count_if(fare < 0).alias("reversals"),
    )
    pair_count = F.sum(least("charges", "reversals"))
    return trip_groups.groupBy(resolve_dimensions("year", "month")).agg(
        F.sum("trips").alias("trips"),
        pair_count.alias("reversed_pairs"),
        (F.sum("reversals") - pair_count).alias("unpaired_negatives"),
        (F.sum("trips") - 2 * pair_count).alias("net_trips"),
    )


def find_overcharges(
    trips: DataFrame, factor: float = 4, min_group_size: int = 5
) -> DataFrame:
    """Find one mode's trips whose fare exceeds ``factor`` times the exact median for their year and route."""
    group_keys = ["year", *ROUTE_KEYS]
    valid_trips = with_pickup_parts(
        trips.filter(has_route() & is_positive("fare_amount")), "year"
    )
    medians = broadcast_if_small(
        exact_median(valid_trips, group_keys, "fare_amount", min_size=min_group_size)
    )
    outliers = valid_trips.join(medians, group_keys).filter(
        col("fare_amount") > factor * col("median")
    )
    return outliers.selectExpr(
        "pickup_datetime",
        *ROUTE_KEYS,
        "fare_amount",
        "n AS peers",
        "median AS median_fare"
    )


def net_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match yellow taxi fare reversals to the trips they cancel and return monthly trip counts net of both."""
    return count_net_of_reversals(open_raw(spark, data_dir).trips_of(YELLOW))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips whose fare exceeds four times the median for the same mode, year and route."""
    return apply_per_mode(find_overcharges, open_raw(spark, data_dir).trips_by_mode())
