"""Trip anomaly scoring based on deviation from similar trips, used to detect faulty meters.

Three checks each produce a log-scale z-score: distance given the route, duration given the distance, location and
time, and fare given the distance and duration. Peer group statistics are computed in one pass over the plausible
trips. Scores are leave-one-out, so an outlier cannot mask itself by skewing the statistics of a small group.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    nullif,
    sqrt,
    stack,
    var_pop,
    when,
)

from tripstrata.functions.clock import duration_minutes, with_pickup_parts
from tripstrata.functions.measures import (
    has_plausible_distance,
    has_plausible_duration,
    has_plausible_fare,
    is_positive,
)
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.sources.raw_data import open_raw


class AnomalyCheck(NamedTuple):
    """SQL expressions for the value to score and the keys that define its peer group."""

    value: str
    peers: str


CHECKS = {
    "distance": AnomalyCheck(
        "log_miles", peers="pu_location_id, isnull(pu_location_id), do_location_id"
    ),
    "duration": AnomalyCheck(
        "log_minutes - log_miles",
        peers="pu_location_id, hour div 3, weekday > 5, floor(log_miles)",
    ),
    "fare": AnomalyCheck(
        "log_fare", peers="mode, year, floor(4 * log_miles), floor(4 * log_minutes)"
    ),
}

# Each group's standard deviation is shrunk towards PRIOR_STDDEV with weight PRIOR_TRIPS and floored at MIN_STDDEV.
PRIOR_TRIPS = 5
PRIOR_STDDEV = 0.3
MIN_STDDEV = 0.1

ANOMALY_THRESHOLD = 5.0

# Missing, zero and negative values have no logarithm but indicate a fault, so they get a fixed score.
INVALID_VALUE_SCORE = 10.0


def _with_check_features(trips: DataFrame) -> DataFrame:
    """Add each check's value and peer group key, and a ``plausible`` flag for trips to include in the statistics."""
    log_columns = {
        "log_miles": "trip_distance",
        "log_minutes": "minutes",
        "log_fare": "fare_amount",
    }
    return (
        with_pickup_parts(trips, "year", "weekday", "hour")
        .withColumn("minutes", duration_minutes())
        .withColumns(
            {
                name: when(is_positive(column), log(column))
                for name, column in log_columns.items()
            }
        )
        .withColumn(
            "plausible",
            has_plausible_distance() & has_plausible_duration() & has_plausible_fare(),
        )
        .withColumns(
            {f"{name}_value": expr(check.value) for name, check in CHECKS.items()}
        )
        .withColumns(
            {
                f"{name}_peers": expr(f"xxhash64('{name}', {check.peers})")
                for name, check in CHECKS.items()
            }
        )
    )


def compute_peer_stats(trips: DataFrame) -> DataFrame:
    """Compute the count (``n``), ``mean`` and sum of squared deviations (``squares``) per check and peer group."""
    stacked_checks = stack(
        lit(len(CHECKS)),
        *(f"{name}_{suffix}" for name in CHECKS for suffix in ("peers", "value")),
    )
    observations = (
        _with_check_features(trips)
        .filter("plausible")
        .select(stacked_checks.alias("peers", "value"))
    )
    return observations.groupBy("peers").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        (count("*") * var_pop("value")).alias("squares"),
    )


def _z_score(value: Column) -> Column:
    """Return the leave-one-out z-score from the joined peer statistics, or null if the trip has no peers."""
    n, deviation = col("n"), value - col("mean")
    self_count = when(col("plausible"), 1).otherwise(0)
    peer_count = nullif(n - self_count, lit(0))
    residual = deviation * n / peer_count
    variance = (
        col("squares")
        - self_count * deviation * residual
        + PRIOR_TRIPS * PRIOR_STDDEV**2
    ) / (peer_count - 1 + PRIOR_TRIPS)
    return residual / sqrt(
        greatest(variance, lit(MIN_STDDEV**2)) * (1 + 1 / peer_count)
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add per-check z-scores, the largest absolute score as ``anomaly_score``, and a flag and ``reason`` for anomalies."""
    peer_stats = broadcast_if_small(compute_peer_stats(trips))
    scored = _with_check_features(trips)
    for name in CHECKS:
        joined = scored.withColumnRenamed(f"{name}_peers", "peers").join(
            peer_stats, "peers", "left"
        )
        scored = joined.withColumn(f"{name}_z", _z_score(col(f"{name}_value"))).drop(
            *peer_stats.columns
        )

    has_invalid_value = (
        col("log_miles") + col("log_minutes") + col("log_fare")
    ).isNull()
    scores = {"unusable_value": when(has_invalid_value, INVALID_VALUE_SCORE)} | {
        name: F.abs(f"{name}_z") for name in CHECKS
    }
    max_score = col("anomaly_score")
    reason = coalesce(
        *(when(score == max_score, name) for name, score in scores.items())
    )
    return scored.withColumn(
        "anomaly_score", greatest(lit(0.0), *scores.values())
    ).select(
        *trips.columns,
        *(f"{name}_z" for name in CHECKS),
        max_score,
        (max_score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        when(max_score >= ANOMALY_THRESHOLD, reason).alias("reason"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for an unusual combination of time, route, distance, duration and fare."""
    return score_anomalies(open_raw(spark, data_dir).trips())
