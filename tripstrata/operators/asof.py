"""As-of join implemented as a forward fill over a merged timeline, which avoids generating row pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, last, unix_micros, when

from tripstrata.functions.clock import floor_micros, timedelta_to_micros
from tripstrata.functions.windows import cumulative_window

# Time bucket width as a multiple of the lookback. About one value in this many is replicated to the next bucket.
LOOKBACKS_PER_BUCKET = 8


def with_latest_value(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Forward-fill ``value_col`` per key with the latest non-null value at or before each row, within ``lookback``.

    The timeline must have one row per key and timestamp. It is partitioned into time buckets to spread hot keys across
    tasks. A value that is still valid at the end of its bucket is replicated to the next one.
    """
    lookback_micros = timedelta_to_micros(lookback)
    time_micros = unix_micros(time_col)
    has_value = col(value_col).isNotNull()
    bucket_width = LOOKBACKS_PER_BUCKET * lookback_micros
    bucket_start = floor_micros(time_micros, bucket_width)
    crosses_boundary = has_value & (
        time_micros + lookback_micros >= bucket_start + bucket_width
    )
    buckets = when(
        crosses_boundary, array(bucket_start, bucket_start + bucket_width)
    ).otherwise(array(bucket_start))

    window = cumulative_window([*keys, "slot"], time_col)
    age_micros = time_micros - F.max(when(has_value, time_micros)).over(window)
    latest_value = when(
        age_micros <= lookback_micros, last(value_col, ignorenulls=True).over(window)
    )
    filled = timeline.withColumn("slot", explode(buckets)).withColumn(
        value_col, latest_value
    )
    return filled.filter(time_micros >= col("slot")).drop("slot")
