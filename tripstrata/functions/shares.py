"""Percentage and comparison expressions for aggregated counts.

Apply the window expressions here only to pre-aggregated rows, never to trip-level data.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, min_by, struct, try_divide, when


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null for a zero denominator. Multiplying first keeps .5 values exact."""
    return try_divide(numerator * 100, denominator)


def share_within(*keys: str, of: str = "trips") -> Column:
    """Return each row's percentage of the total for its ``keys`` group."""
    return percent(col(of), F.sum(of).over(Window.partitionBy(*keys)))


def change_from_previous_year(column: str, *keys: str) -> Column:
    """Return the difference from the most recent earlier year present in the same ``keys`` group."""
    return col(column) - lag(column).over(Window.partitionBy(*keys).orderBy("year"))


def value_in_year(column: str, year: int, *keys: str) -> Column:
    """Return the value for the given year in the same ``keys`` group, or null if there is no such row."""
    return F.max(when(col("year") == year, col(column))).over(Window.partitionBy(*keys))


def sum_where(condition: Column, of: str = "trips") -> Column:
    """Return an aggregate that sums the rows matching a condition, giving 0 if none match."""
    return F.sum(when(condition, col(of)).otherwise(0))


def argmax_label(label: str, of: str = "trips") -> Column:
    """Aggregate to the label with the largest count; ties go to the smallest label and null counts are ignored."""
    return min_by(label, when(col(of).isNotNull(), struct(-col(of), label)))


def argmin_label(label: str, of: str = "trips") -> Column:
    """Aggregate to the label with the smallest count; ties go to the smallest label and null counts are ignored."""
    return min_by(label, when(col(of).isNotNull(), struct(of, label)))
