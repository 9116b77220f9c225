"""Zone PageRank: the stationary distribution of a random walk weighted by trip counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripstrata.networks.links import routes_to_links, get_network_zones
from tripstrata.operators.iteration import find_fixed_point
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 8


def page_rank(
    links: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute each zone's PageRank ``score``, with links weighted by ``trips``. Scores sum to 1 per network.

    Teleportation is uniform across zones, including from dangling nodes, so scores are proportional to the solution of
    ``visits = 1 + damping * inflow(visits)`` and dangling nodes need no special handling.
    """
    links = materialize(links)
    zones = get_network_zones(links, keys)
    departures = links.groupBy(*keys, "source").agg(F.sum("trips").alias("departures"))
    normalized_links = links.join(departures, [*keys, "source"]).selectExpr(
        *keys, "source", "target", "trips / departures"
    )
    # Zero-probability self-loops keep zones with no incoming links in the state.
    self_loops = zones.selectExpr(
        *keys, "location_id", "location_id AS target", "0D AS chance"
    )
    transitions = broadcast_if_small(self_loops.union(normalized_links))

    def update_ranks(state: DataFrame) -> DataFrame:
        incoming = state.join(transitions, [*keys, "location_id"]).groupBy(
            *keys, col("target").alias("location_id")
        )
        return incoming.agg(expr(f"1 + {damping}D * sum(visits * chance) AS visits"))

    # The error shrinks by the damping factor each step; the margin allows for all of it concentrating in one hub.
    max_steps = math.ceil(math.log(tolerance / 2**32, damping))
    initial_ranks = zones.withColumn("visits", lit(1 / (1 - damping)))
    ranks = find_fixed_point(
        initial_ranks,
        update_ranks,
        "visits",
        tolerance,
        max_steps,
        STEPS_PER_CHECKPOINT,
    )
    totals = ranks.groupBy(*keys).agg(F.sum("visits").alias("total"))
    return ranks.join(totals, keys).selectExpr(
        *keys, "location_id", "visits / total AS score"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by centrality in each mode's travel network to track how hubs change between years."""
    return page_rank(
        routes_to_links(open_raw(spark, data_dir).trip_counts("year", *ROUTE_KEYS)),
        ["year", "mode"],
    )
