"""Trip count aggregations used by nearly every report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripstrata.functions.clock import resolve_dimensions
from tripstrata.functions.shares import change_from_previous_year, share_within
from tripstrata.operators.stacking import union_modes


def count_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Count ``trips`` grouped by the given columns or pickup date parts.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    return trips.groupBy(resolve_dimensions(*keys)).agg(count("*").alias("trips"))


def count_trips(trips_by_mode: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Apply ``count_by`` to each ``mode`` and union the results.

    The mode is added after aggregation: hashing a string key for every trip would nearly double the cost of the scan.
    """
    return union_modes(
        {mode: count_by(trips, *keys) for mode, trips in trips_by_mode.items()}
    )


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum finer-grained trip counts by the given keys."""
    return counts.groupBy(*keys).agg(F.sum("trips").alias("trips"))


def fill_with_zeros(counts: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Add a count of 0 for each key combination in ``expected_keys`` that has no trips."""
    return roll_up(
        counts.unionByName(expected_keys.withColumn("trips", lit(0))),
        *expected_keys.columns
    )


def with_mode_shift(counts: DataFrame, *partition_keys: str) -> DataFrame:
    """Add each mode's yearly share (``pct``) and the change from its previous year (``change_vs_prev_pts``).

    The change is computed from shares already rounded to one decimal, so it is consistent with the published values.
    """
    shares = counts.withColumn("pct", F.round(share_within(*partition_keys, "year"), 1))
    return shares.withColumn(
        "change_vs_prev_pts",
        F.round(change_from_previous_year("pct", *partition_keys, "mode"), 1),
    )
