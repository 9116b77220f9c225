"""Data quality predicates for trip values.

Spark orders NaN above every number, so ``fare > 0`` alone would accept NaN. Each range check here has an upper bound.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan

from tripstrata.functions.clock import MICROS_PER_MINUTE, duration_micros

# Values outside these limits are treated as meter errors.
MAX_MILES = 100
MAX_FARE = 500
MIN_MINUTES = 1
MAX_MINUTES = 180


def is_false_or_null(condition: Column) -> Column:
    """Check whether a condition evaluates to false or null."""
    return ~condition.eqNullSafe(True)


def is_finite(column: str) -> Column:
    return F.abs(column) < math.inf


def is_positive(column: str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (col(column) > 0) & (col(column) < math.inf)


def is_non_negative(column: str) -> Column:
    """Check whether a value is finite and at least zero."""
    return (col(column) >= 0) & (col(column) < math.inf)


def exceeds(column: str, threshold: float) -> Column:
    """Check whether a value is strictly greater than the threshold and is not NaN."""
    return (col(column) > threshold) & ~isnan(column)


def has_route() -> Column:
    return col("pu_location_id").isNotNull() & col("do_location_id").isNotNull()


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_MILES)


def has_plausible_fare() -> Column:
    return (col("fare_amount") > 0) & (col("fare_amount") <= MAX_FARE)


def has_plausible_duration() -> Column:
    return duration_micros().between(
        MIN_MINUTES * MICROS_PER_MINUTE, MAX_MINUTES * MICROS_PER_MINUTE
    )
