"""Iterative proportional fitting of a baseline origin-destination (OD) matrix to new zone totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from tripstrata.functions.shares import sum_where
from tripstrata.networks.links import routes_to_links
from tripstrata.operators.iteration import find_fixed_point
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import materialize, materialize_with_metrics

MAX_SWEEPS = 5000
ITERATIONS_PER_CHECKPOINT = 4
CELLS_PER_BLOCK = 1_000_000


def balance_od_matrix(
    links: DataFrame,
    keys: Sequence[str],
    smoothing: float = 0.01,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Scale the ``before`` counts into a dense OD matrix over the origins and destinations with ``after`` trips.

    ``expected`` is ``before + smoothing`` times an origin factor and a destination factor, fitted so that its marginal
    totals match those of ``after`` for every origin and destination.
    """
    cells = materialize(
        _build_dense_matrix(materialize(links), keys).withColumn(
            "seed", col("before") + float(smoothing)
        )
    )

    def rescale(factors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        grouped = cells.join(factors, [*keys, join_key]).groupBy(*keys, group_key)
        return grouped.agg(
            expr(f"max({group_key}_total) / sum(seed * factor) AS factor")
        )

    def update_origin_factors(factors: DataFrame) -> DataFrame:
        return rescale(rescale(factors, "source", "target"), "target", "source")

    initial_factors = cells.groupBy(*keys, "source").agg(
        expr("max(source_total) / sum(seed) AS factor")
    )
    origin_factors = find_fixed_point(
        initial_factors,
        update_origin_factors,
        "factor",
        tolerance,
        MAX_SWEEPS,
        ITERATIONS_PER_CHECKPOINT,
    )
    destination_factors = rescale(origin_factors, "source", "target").withColumnRenamed(
        "factor", "to_factor"
    )
    with_factors = cells.join(origin_factors, [*keys, "source"]).join(
        destination_factors, [*keys, "target"]
    )
    return with_factors.selectExpr(
        *keys,
        "source",
        "target",
        "before",
        "after",
        "seed * factor * to_factor AS expected",
    )


def _build_dense_matrix(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build every OD pair with its marginal totals, hash-partitioning origins into blocks to parallelize the join."""
    origins, destinations = (
        links.filter("after > 0")
        .groupBy(*keys, endpoint)
        .agg(F.sum("after").alias(f"{endpoint}_total"))
        for endpoint in ("source", "target")
    )
    origins, metrics = materialize_with_metrics(origins, zones=count("*"))
    num_blocks = 1 + metrics["zones"] * destinations.count() // CELLS_PER_BLOCK
    partitioned = origins.withColumn(
        "block", pmod(F.hash("source"), lit(num_blocks))
    ).repartition(num_blocks, *keys, "block")
    cells = partitioned.join(
        destinations.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        ),
        [*keys, "block"],
    )
    return (
        cells.drop("block")
        .join(links, [*keys, "source", "target"], "left")
        .fillna(0, ["before", "after"])
    )


def route_matrix_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale baseline route counts to the latest year's zone totals to find changes those totals do not explain."""
    raw = open_raw(spark, data_dir).endpoints()
    baseline_year = raw.window.baseline_year
    latest_year = raw.window.latest_year
    routes = routes_to_links(raw.trip_counts("year", *ROUTE_KEYS))
    links = routes.groupBy("mode", "source", "target").agg(
        sum_where(col("year") == baseline_year).alias("before"),
        sum_where(col("year") == latest_year).alias("after"),
    )
    return balance_od_matrix(links, ["mode"]).toDF(
        "mode",
        *ROUTE_KEYS,
        f"trips_{baseline_year}",
        f"trips_{latest_year}",
        f"expected_{latest_year}",
    )
