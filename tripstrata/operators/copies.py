"""Hot key pre-aggregation to reduce skew before a shuffle that has no map-side combine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tripstrata.sources.scratch import materialize_with_metrics

NUM_BUCKETS = 1 << 16
HOT_KEY_FACTOR = 4


def preaggregate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns for each hot key, passing most other rows through unchanged.

    Keys are counted in a fixed number of hash buckets, which also bounds the broadcast size. Only buckets with several
    times the average row count are aggregated, so this shuffles far less data than a full aggregation.
    """
    bucketed = df.withColumn("bucket", pmod(xxhash64(*keys), lit(NUM_BUCKETS)))
    counts, metrics = materialize_with_metrics(
        bucketed.groupBy("bucket").count(), rows=F.sum("count")
    )
    hot_buckets = broadcast(
        counts.filter(
            col("count") > HOT_KEY_FACTOR * (1 + (metrics["rows"] or 0) // NUM_BUCKETS)
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    aggregated = (
        bucketed.join(hot_buckets, "bucket", "semi").groupBy(*keys).agg(*sum_exprs)
    )
    return aggregated.unionByName(
        bucketed.join(hot_buckets, "bucket", "anti").drop("bucket")
    )
