"""Window specifications."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec


def cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    """Return a window from the start of the partition up to and including the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
