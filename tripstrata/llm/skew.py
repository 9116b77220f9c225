"""Support for joining rows to their per-key aggregates when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_for_skew_join(
    df: DataFrame, key: str, /, **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per ``key`` so that a subsequent join can split a hot key across tasks.

    Adaptive query execution can split skewed partitions only if both sides are shuffled for the join. The key is
    therefore returned as an aggregate too, which stops Spark from reusing the aggregation's output partitioning.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupBy(col(key).alias("grouped_by"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("grouped_by")
    )
