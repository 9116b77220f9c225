"""Detect distribution drift in distances, fares and durations between consecutive monthly files.

A change of unit, tariff or meter software leaves individual values plausible, so row-level validation misses it. It
does shift the distribution, which shows up in the Kolmogorov-Smirnov (KS) distance between the two files' histograms.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    floor,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    when,
)

from tripstrata.functions.clock import duration_minutes
from tripstrata.functions.measures import is_positive
from tripstrata.operators.stacking import apply_per_mode
from tripstrata.sources.raw_data import open_raw

MEASURES = {"distance": "trip_distance", "fare": "fare_amount", "minutes": "minutes"}

# Each histogram bucket is about 13% wide.
BUCKETS_PER_LOG_UNIT = 8

# Maximum month-over-month KS distance expected from seasonality.
DRIFT_TOLERANCE = 0.05

# Critical value of the two-sample KS test at a significance level of 0.1%.
CRITICAL_VALUE = 1.95


def build_file_histograms(reported_df: DataFrame) -> DataFrame:
    """Count finite, positive values by file, ``measure`` and logarithmic bucket (``cell``)."""
    buckets = [
        when(is_positive(column), floor(log(column) * BUCKETS_PER_LOG_UNIT))
        for column in MEASURES.values()
    ]
    return (
        reported_df.withColumn("minutes", duration_minutes())
        .select("file_month", posexplode(array(*buckets)).alias("measure", "cell"))
        .filter(col("cell").isNotNull())
        .groupBy("file_month", "measure", "cell")
        .count()
        .withColumn("measure", lit(list(MEASURES))[col("measure")])
    )


def compare_with_previous_file(reported_df: DataFrame) -> DataFrame:
    """Compute the KS distance (``shift``, 0 to 1) per file and measure against the previous file with valid values.

    ``has_drifted`` is true when the distance exceeds the seasonal tolerance plus the margin for sampling error.
    """
    histograms_df = build_file_histograms(reported_df).withColumns(
        {
            "number": dense_rank().over(
                Window.partitionBy("measure").orderBy("file_month")
            ),
            "n": F.sum("count").over(Window.partitionBy("measure", "file_month")),
        }
    )
    # Each file is the current sample in its own comparison and the baseline in the next file's.
    samples_df = histograms_df.selectExpr(
        "*", "explode(array(number, number + 1)) AS comparison"
    )
    is_current = col("comparison") == col("number")
    cumulative_window = Window.partitionBy("measure", "comparison").orderBy("cell")
    cdf_diff = F.sum(when(is_current, 1).otherwise(-1) * col("count") / col("n")).over(
        cumulative_window
    )
    comparisons_df = (
        samples_df.withColumn("gap", F.abs(cdf_diff))
        .groupBy("measure", "comparison")
        .agg(
            F.max("file_month").alias("file_month"),
            F.min("file_month").alias("previous_file"),
            max_by("n", "file_month").alias("n"),
            min_by("n", "file_month").alias("previous_n"),
            F.max("gap").alias("shift"),
        )
        .filter(col("previous_file") < col("file_month"))
    )
    has_drifted = f"shift > {DRIFT_TOLERANCE} + {CRITICAL_VALUE} * sqrt(1 / n + 1 / previous_n) AS has_drifted"
    return comparisons_df.selectExpr(
        "file_month", "measure", "previous_file", "n", "shift", has_drifted
    )


def file_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly files whose distance, fare or duration distribution has drifted from the previous file."""
    return apply_per_mode(
        compare_with_previous_file, open_raw(spark, data_dir).reported_by_mode()
    )
