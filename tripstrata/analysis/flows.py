"""Origin-destination flows between zones and between boroughs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, desc, expr, posexplode

from tripstrata.functions.clock import calendar_part_exprs
from tripstrata.functions.measures import has_route
from tripstrata.functions.shares import share_within
from tripstrata.operators.counting import roll_up
from tripstrata.operators.lookup import with_both_zones
from tripstrata.operators.ranking import top_n_per_group
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw


def build_borough_od_matrix(route_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up counts per year, route and mode to borough pairs, with each pair's share of trips from its origin."""
    flows = roll_up(
        with_both_zones(route_counts, zones), "year", "mode", "pu_borough", "do_borough"
    )
    return flows.withColumn("pct_of_origin", share_within("year", "mode", "pu_borough"))


def get_top_routes(route_counts: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` busiest routes per year and mode, breaking ties by ascending location IDs.

    Expects counts per year, route and mode. Routes with either zone missing from the lookup table are excluded.
    """
    ranked = top_n_per_group(
        with_both_zones(route_counts, zones),
        ["year", "mode"],
        [desc("trips"), *ROUTE_KEYS],
        n,
    )
    return ranked.select(
        "year", "mode", "position", *ROUTE_KEYS, "pu_zone_name", "do_zone_name", "trips"
    )


def hourly_balance(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net inflow per zone and hour of day in a single pass over the trips."""
    hour = expr(
        calendar_part_exprs("if(side = 0, pickup_datetime, dropoff_datetime)")["hour"]
    )
    return (
        trips.filter(has_route() & col("dropoff_datetime").isNotNull())
        .select("*", posexplode(array(*ROUTE_KEYS)).alias("side", "location_id"))
        .groupBy("location_id", hour.alias("hour"))
        .agg(
            count_if(col("side") == 0).alias("departures"),
            count_if(col("side") == 1).alias("arrivals"),
        )
        .withColumn("net_inflow", col("arrivals") - col("departures"))
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix for each year and mode."""
    raw = open_raw(spark, data_dir)
    return build_borough_od_matrix(raw.trip_counts("year", *ROUTE_KEYS), raw.zones())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mode's 20 busiest routes in each study year, with zone names."""
    raw = open_raw(spark, data_dir)
    return get_top_routes(raw.trip_counts("year", *ROUTE_KEYS), raw.zones())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow (arrivals minus departures) per mode, zone and hour of day."""
    return apply_per_mode(hourly_balance, open_raw(spark, data_dir).trips_by_mode())
