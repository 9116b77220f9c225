"""Approximate aggregations with documented error, for queries that do not need exact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    when,
)

from tripstrata.functions.clock import resolve_dimensions, duration_minutes
from tripstrata.functions.measures import has_route, is_positive
from tripstrata.functions.shares import share_within
from tripstrata.operators.counting import count_by
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.feeds import ROUTE_KEYS
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder, materialize
from tripstrata.sources.tables import overwrite_and_read

PERCENTILES = (50, 90, 99)

# With this size a KLL sketch's rank error has a standard deviation of about 0.014% of the number of values.
QUANTILE_SKETCH_SIZE = 8192

# Number of input partitions whose sketches are merged together in the first merge stage.
MERGE_FAN_IN = 256

# 2^14 HyperLogLog registers give a distinct-count standard error of 0.8% and use at most 16 KB.
SKETCH_LOG2_REGISTERS = 14


def estimate_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate yearly percentiles of the finite, positive distances, fares and durations in a single pass.

    Sketches are merged in two stages so that no single task receives a sketch from every input partition.
    """
    measure_columns = {
        "distance": "trip_distance",
        "fare": "fare_amount",
        "minutes": "minutes",
    }
    sketch_exprs = [
        kll_sketch_agg_double(
            when(is_positive(column), col(column)), QUANTILE_SKETCH_SIZE
        ).alias(measure)
        for measure, column in measure_columns.items()
    ]
    yearly_sketches = (
        trips.withColumn("minutes", duration_minutes())
        .withColumn("block", expr(f"spark_partition_id() div {MERGE_FAN_IN}"))
        .groupBy(resolve_dimensions("year", "block"))
        .agg(*sketch_exprs)
        .unpivot("year", list(measure_columns), "measure", "sketch")
        .groupBy("year", "measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
        .filter(col("n") > 0)
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in PERCENTILES])
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), estimates)).alias(
        "percentile", "estimate"
    )
    return yearly_sketches.select("*", by_percentile).select(
        "year", "measure", "percentile", "n", "estimate"
    )


def sketch_routes(trips: DataFrame) -> DataFrame:
    """Return the monthly count of trips with a route and a HyperLogLog ``sketch`` of those routes."""
    route_key = col("pu_location_id").cast("bigint") * 2**32 + pmod(
        "do_location_id", lit(2**32)
    )
    return (
        trips.filter(has_route())
        .groupBy(resolve_dimensions("year", "month"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(route_key, SKETCH_LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct routes per mode from monthly sketches. Yearly rows have a null month."""
    monthly_keys = ["mode", "year", "month"]
    yearly_keys = ["mode", "year"]
    return sketches.groupingSets([monthly_keys, yearly_keys], *monthly_keys).agg(
        F.sum("trips").alias("trips"),
        _estimate_distinct_count(hll_union_agg("sketch")).alias("routes"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    An unmerged sketch's estimate depends on insertion order. A union with itself makes it order-independent.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def find_heavy_hitter_routes(
    route_counts: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Filter counts per year, route and mode to routes with at least ``min_share`` of their mode's yearly trips.

    The counts are exact. The map-side combine needs only one counter per route and spills if there are too many,
    so a frequent-items sketch would lose accuracy with no benefit.
    """
    route_counts = materialize(route_counts.filter(has_route()))
    totals = route_counts.groupBy("year", "mode").agg(
        F.sum("trips").alias("total_trips")
    )
    heavy_hitters = route_counts.join(totals, ["year", "mode"]).filter(
        col("trips") >= min_share * col("total_trips")
    )
    return heavy_hitters.select(
        "year", "mode", *ROUTE_KEYS, col("trips").alias("est_trips"), "total_trips"
    )


def estimate_share_from_sample(
    trips: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate yearly volume and mode share from a Bernoulli sample with probability ``1 / sampling_factor``."""
    return count_by(
        trips.sample(fraction=1 / sampling_factor, seed=seed), "year", "mode"
    ).select(
        "year",
        "mode",
        col("trips").alias("sampled_trips"),
        (col("trips") * sampling_factor).alias("est_trips"),
        share_within("year").alias("est_pct"),
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail distance, fare and duration per year and mode, within 0.1% rank error."""
    return apply_per_mode(
        estimate_quantiles, open_raw(spark, data_dir).trips_by_mode(), after="year"
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per mode and month, then use them to estimate monthly and yearly distinct routes."""
    sketches = apply_per_mode(sketch_routes, open_raw(spark, data_dir).trips_by_mode())
    return estimate_distinct_routes(
        overwrite_and_read(sketches, f"{ScratchFolder(spark, 'sketches').path}/routes")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.15% of a mode's trips in a year."""
    return find_heavy_hitter_routes(
        open_raw(spark, data_dir).trip_counts("year", *ROUTE_KEYS)
    )


def sampled_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly volume and mode share from a 10% random sample of trips."""
    return estimate_share_from_sample(open_raw(spark, data_dir).trips())
