"""Exact per-group quantiles using iterative histogram refinement instead of a full sort.

Spark's built-in ``median`` and ``percentile`` collect all of a group's distinct values in one task. Here the first pass
builds a log-scale histogram and keeps the bucket containing each target rank (its bracket). Later passes consider only
values within those brackets: small brackets are resolved by counting each distinct value, and large ones are split into
equal-width buckets. Every pass is a count with a map-side combine, and two passes are usually enough.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, log, when

from tripstrata.functions.windows import cumulative_window
from tripstrata.operators.lookup import (
    join_null_safe,
    estimate_row_bytes,
    with_join_strategy,
)
from tripstrata.sources.scratch import materialize_with_metrics

# First-pass buckets are about 6% wide, so fewer than 24,000 cover all positive doubles.
CELLS_PER_LOG_UNIT = 16
CELLS_PER_BRACKET = 4096
MAX_VALUES_PER_TASK = 1_000_000

CELL_COLUMNS = ("size", "low", "high")

RankFunction = Callable[[Column], Column]


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFunction],
    min_size: int = 1,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` and the values at the given 1-based ranks per group of at least ``min_size`` rows.

    ``ranks`` maps each output column to a function of ``n``. Values must be finite and positive; keys may be null.
    Columns listed in ``sums`` are summed during the first pass, saving the caller a separate scan.
    """
    values = rows.select(*keys, *sums, col(value).cast("double").alias("value"))
    rank_conditions = {
        name: _contains_rank(rank(col("n"))) for name, rank in ranks.items()
    }
    contains_any_rank = reduce(or_, rank_conditions.values())
    brackets = _build_log_histogram(values, keys, sums).filter(
        contains_any_rank & (col("n") >= min_size)
    )
    converged = False
    while not converged:
        buckets, converged = _refine_brackets(values.drop(*sums), keys, brackets)
        brackets = buckets.filter(contains_any_rank)
    rank_values = [
        F.max(when(condition, col("low"))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return brackets.groupBy(*keys, "n", *sums).agg(*rank_values)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, min_size: int = 1
) -> DataFrame:
    """Return the row count ``n`` and ``median`` per group, averaging the two middle values when ``n`` is even."""
    middle_ranks = {
        "lower": lambda n: floor((n + 1) / 2),
        "upper": lambda n: floor(n / 2) + 1,
    }
    stats_df = compute_order_statistics(rows, keys, value, middle_ranks, min_size)
    return stats_df.select(
        *keys, "n", (col("lower") / 2 + col("upper") / 2).alias("median")
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` and the requested nearest-rank percentiles per group."""
    ranks = {
        name: partial(_percentile_rank, percent)
        for name, percent in percentiles.items()
    }
    return compute_order_statistics(rows, keys, value, ranks, sums=sums)


def _percentile_rank(percent: int, n: Column) -> Column:
    return greatest(ceil(n * percent / 100), lit(1))


def _contains_rank(rank: Column) -> Column:
    return (col("below") < rank) & (rank <= col("below") + col("size"))


def _bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _build_log_histogram(
    values: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Return each bucket's ``size``, range (``low``, ``high``), count of smaller values ``below`` and group size ``n``."""
    buckets = values.groupBy(*keys, floor(log("value") * CELLS_PER_LOG_UNIT)).agg(
        *_bucket_aggregates(), *(F.sum(name).alias(name) for name in sums)
    )
    running_window = cumulative_window(keys, "low")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets.select(
        *keys,
        F.sum("size").over(group_window).alias("n"),
        *(F.sum(name).over(group_window).alias(name) for name in sums),
        (F.sum("size").over(running_window) - col("size")).alias("below"),
        *CELL_COLUMNS,
    )


def _refine_brackets(
    values: DataFrame, keys: Sequence[str], brackets: DataFrame
) -> tuple[DataFrame, bool]:
    """Split brackets with multiple distinct values. Return the buckets and whether all are known to be resolved."""
    value = col("value")
    low = col("low")
    high = col("high")
    is_unresolved = low < high
    brackets, metrics = materialize_with_metrics(
        brackets,
        bytes=F.sum(when(is_unresolved, estimate_row_bytes(brackets))),
        largest=F.max(when(is_unresolved, col("size"))),
    )
    if metrics["largest"] is None:
        return brackets, True

    unresolved_brackets = with_join_strategy(
        brackets.filter(is_unresolved), metrics["bytes"]
    )
    values_in_range = join_null_safe(values, unresolved_brackets, keys).filter(
        value.between(low, high)
    )
    equal_width_bucket = floor((value - low) / (high - low) * CELLS_PER_BRACKET)
    bucket = when(col("size") <= MAX_VALUES_PER_TASK, value).otherwise(
        equal_width_bucket
    )
    buckets = values_in_range.groupBy(
        *brackets.drop(*CELL_COLUMNS).columns, bucket
    ).agg(*_bucket_aggregates())
    count_below = (
        col("below")
        + F.sum("size").over(cumulative_window([*keys, "below"], "low"))
        - col("size")
    )
    ranked_buckets = buckets.withColumn("below", count_below).select(*brackets.columns)
    return (
        brackets.filter(~is_unresolved).unionByName(ranked_buckets),
        metrics["largest"] <= MAX_VALUES_PER_TASK,
    )
