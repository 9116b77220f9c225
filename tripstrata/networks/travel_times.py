"""Shortest paths between zones by median travel time, including pairs with no direct trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripstrata.functions.clock import resolve_dimensions, duration_minutes
from tripstrata.functions.measures import has_plausible_duration
from tripstrata.networks.links import routes_to_links, get_network_zones
from tripstrata.operators.iteration import iterate_until_converged
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.operators.quantiles import exact_median
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize


def build_median_time_links(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Build yearly directed links, weighted by median ``minutes``, for inter-zone routes with at least ``min_trips``."""
    valid_trips = trips.filter(
        (col("pu_location_id") != col("do_location_id")) & has_plausible_duration()
    )
    durations = valid_trips.select(
        *resolve_dimensions("year", *ROUTE_KEYS), duration_minutes().alias("minutes")
    )
    medians = exact_median(
        durations, ["year", *ROUTE_KEYS], "minutes", min_size=min_trips
    )
    return routes_to_links(
        medians.select("year", *ROUTE_KEYS, col("median").alias("minutes"))
    )


def compute_shortest_times(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all-pairs shortest path times in ``minutes``, omitting unreachable pairs.

    Runs Bellman-Ford from every zone at once. Only paths that improved in the previous iteration are extended.
    """
    links = materialize(links.filter("source <> target"))
    pair_keys = [*keys, "source", "target"]
    next_hops = broadcast_if_small(
        links.selectExpr(
            *keys, "source AS target", "target AS next_zone", "minutes AS leg"
        )
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        extended_paths = (
            paths.filter("improved")
            .join(next_hops, [*keys, "target"])
            .filter("source <> next_zone")
            .selectExpr(*keys, "source", "next_zone", "minutes + leg", "double('inf')")
        )
        candidates = (
            paths.selectExpr(*pair_keys, "minutes", "minutes AS so_far")
            .union(extended_paths)
            .groupBy(*pair_keys)
        )
        return candidates.agg(
            F.min("minutes").alias("minutes"),
            expr("min(minutes) < min(so_far) AS improved"),
        )

    initial_paths = links.select(*pair_keys, "minutes", lit(True).alias("improved"))
    shortest_paths = iterate_until_converged(
        initial_paths,
        relax_edges,
        "improved",
        max_steps=get_network_zones(links, keys).count() + 1,
    )
    return shortest_paths.selectExpr(
        *keys, "source AS from_location_id", "target AS to_location_id", "minutes"
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between zones for each year, using median durations across both modes."""
    return compute_shortest_times(
        build_median_time_links(open_raw(spark, data_dir).trips()), ["year"]
    )
