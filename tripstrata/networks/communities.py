"""Community detection for travel markets: groups of zones with more internal trips than their volumes would predict.

As in the Louvain method (Blondel et al., 2008), zones and whole communities are moved to increase modularity. The
search is initialized from both singletons and boroughs, so the result is never worse than either. Simultaneous moves
can conflict, so each iteration evaluates several subsets of moves (trials) in parallel and keeps the best.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, stack, struct

from tripstrata.networks.links import routes_to_links
from tripstrata.operators.counting import roll_up
from tripstrata.operators.iteration import iterate_until_converged
from tripstrata.operators.lookup import with_both_zones
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder, materialize
from tripstrata.sources.tables import overwrite_and_read

MIN_GAIN = 1e-7
MAX_STEPS = 2000

# Predicates selecting each trial's candidate moves. The best move alone always raises modularity, ensuring progress.
TRIAL_CONDITIONS = (
    "NOT whole",
    "NOT whole AND draw % 4 > 0",
    "NOT whole AND draw % 2 = 0",
    "NOT whole AND draw % 8 = 1",
    "NOT whole AND gain > best.gain / 4",
    "whole AND move < unit",
    "whole = best.whole AND unit = best.unit",
)


def build_undirected_links(
    routes: DataFrame, zones: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate route counts into symmetric links between distinct known zones, with the source's ``district``."""
    directed_links = routes_to_links(with_both_zones(routes, zones)).filter(
        "source <> target"
    )
    both_directions = stack(
        lit(2), "source", "target", "pu_borough", "target", "source", "do_borough"
    )
    link_cols = ["source", "target", "district"]
    return roll_up(
        directed_links.select(*keys, "trips", both_directions.alias(*link_cols)),
        *keys,
        *link_cols,
    )


def find_communities(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each zone's ``community``, labelled by its lowest zone ID, and the network's overall ``modularity``."""
    links = materialize(links)
    totals = links.groupBy(*keys).agg(F.sum("trips").alias("total"))
    shares = materialize(
        links.join(totals, list(keys)).withColumn("share", col("trips") / col("total"))
    )
    initial_state = (
        shares.groupBy(*keys, "source", "district")
        .agg(F.sum("share").alias("weight"))
        .selectExpr(
            *keys,
            "source",
            "weight",
            "posexplode(array(source, xxhash64(district))) AS (start, label)",
        )
    )
    with ScratchFolder(links.sparkSession, "communities") as scratch:
        zones = iterate_until_converged(
            initial_state,
            _CommunitySearch(shares, keys, scratch.path).step,
            "moved",
            MAX_STEPS,
        )
    best_runs = zones.groupBy(*keys).agg(
        max_by("start", struct(F.round("modularity", 12), "start")).alias("start")
    )
    community_ids = zones.groupBy(*keys, "start", "label").agg(
        F.min("source").alias("community")
    )
    assignments = zones.join(best_runs, [*keys, "start"]).join(
        community_ids, [*keys, "start", "label"]
    )
    return assignments.selectExpr(
        *keys, "source AS location_id", "community", "modularity"
    )


class _CommunitySearch:
    """Modularity optimizer per network and initialization, over rows of zone (``source``), ``weight`` and ``label``."""

    def __init__(
        self, shares: DataFrame, keys: Sequence[str], scratch_dir: str
    ) -> None:
        self._shares, self._folder = shares, scratch_dir
        self._network = list(keys)
        self._grouping = [*keys, "start"]

    def step(self, state: DataFrame) -> DataFrame:
        zone_cols = [*self._grouping, "source", "weight"]
        zones = state.select(*zone_cols, "label")
        candidate_moves = overwrite_and_read(
            self._wishes(zones), f"{self._folder}/wishes"
        )
        trials = overwrite_and_read(
            self._trials(zones, candidate_moves), f"{self._folder}/trials"
        )
        with_best_trial = trials.join(self._best_trials(trials), self._grouping)
        return with_best_trial.selectExpr(
            *zone_cols, "labels[trial] AS label", "modularity", "moved"
        )

    def _links_between(self, zones: DataFrame, column: str) -> DataFrame:
        """Join each link to its source zone's row and its target zone's ``column``, aliased as ``there``."""
        targets = zones.selectExpr(
            *self._grouping, "source AS target", f"{column} AS there"
        )
        return self._shares.join(zones, [*self._network, "source"]).join(
            targets, [*self._grouping, "target"]
        )

    def _wishes(self, zones: DataFrame) -> DataFrame:
        """Find the ``move`` with the highest standalone ``gain`` for each ``unit`` (a zone or ``whole`` community)."""
        group_keys = self._grouping
        sizes = zones.groupBy(*group_keys, "label").agg(F.sum("weight").alias("size"))
        # Besides joining a neighbouring community, a unit can stay in its own or start a new one.
        default_candidates = zones.selectExpr(
            "*",
            "explode(array(label, xxhash64(label, source))) AS there",
            "0D AS share",
        )
        link_weights = (
            self._links_between(zones, "label")
            .select(default_candidates.columns)
            .union(default_candidates)
            .selectExpr(
                "*", "stack(2, false, bigint(source), true, label) AS (whole, unit)"
            )
            .groupBy(*group_keys, "whole", "unit", "label", "there")
            .agg(F.sum("share").alias("tie"), F.max("weight").alias("weight"))
        )
        move_scores = (
            link_weights.join(sizes, [*group_keys, "label"])
            .join(
                sizes.toDF(*group_keys, "there", "size_there"),
                [*group_keys, "there"],
                "left",
            )
            .withColumn("weight", expr("IF(whole, size, weight)"))
            .withColumn(
                "pull",
                expr(
                    "tie - weight * (zeroifnull(size_there) - IF(there = label, weight, 0))"
                ),
            )
        )
        best_moves = move_scores.groupBy(*group_keys, "whole", "unit").agg(
            expr("max_by(there, struct(round(pull, 14), there)) AS move"),
            expr(
                "round(2 * (max(pull) - max(IF(there = label, pull, NULL))), 14) AS gain"
            ),
        )
        return best_moves.filter(col("gain") > MIN_GAIN)

    def _trials(self, zones: DataFrame, candidate_moves: DataFrame) -> DataFrame:
        """Compute each zone's ``labels``, one per trial; ``moved`` flags a candidate move for it or its community."""
        best_moves = candidate_moves.groupBy(self._grouping).agg(
            F.max(struct("gain", "whole", "unit")).alias("best")
        )
        hashed_moves = candidate_moves.join(best_moves, self._grouping).withColumn(
            "draw", expr("xxhash64(unit, best.unit) & 255")
        )
        units = zones.selectExpr(
            "*", "stack(2, false, bigint(source), true, label) AS (whole, unit)"
        )
        labels_sql = ", ".join(
            f"coalesce(max(IF({condition}, move, NULL)), label)"
            for condition in TRIAL_CONDITIONS
        )
        moves_by_zone = units.join(
            hashed_moves, [*self._grouping, "whole", "unit"], "left"
        ).groupBy(zones.columns)
        return moves_by_zone.agg(
            expr(f"array({labels_sql}) AS labels"), expr("count(move) > 0 AS moved")
        )

    def _best_trials(self, trials: DataFrame) -> DataFrame:
        """Select the ``trial`` with the highest ``modularity`` for each network and initialization."""
        trial_exprs = [*self._grouping, "posexplode(labels) AS (trial, own)"]
        trial_links = self._links_between(trials, "labels").selectExpr(
            *trial_exprs, "there", "share", "0D AS weight"
        )
        modularity_terms = (
            trial_links.filter("own = there[trial]")
            .drop("there")
            .union(trials.selectExpr(*trial_exprs, "0D", "weight"))
        )
        return (
            modularity_terms.groupBy(*self._grouping, "trial", "own")
            .agg(expr("sum(share) - pow(sum(weight), 2) AS surplus"))
            .groupBy(*self._grouping, "trial")
            .agg(F.sum("surplus").alias("total"))
            .groupBy(self._grouping)
            .agg(
                expr("max_by(trial, struct(round(total, 12), trial)) AS trial"),
                F.max("total").alias("modularity"),
            )
        )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into travel markets for each year across both modes, as an alternative to boroughs."""
    raw = open_raw(spark, data_dir)
    links = build_undirected_links(
        raw.trip_counts("year", *ROUTE_KEYS), raw.zones(), ["year"]
    )
    return find_communities(links, ["year"])
