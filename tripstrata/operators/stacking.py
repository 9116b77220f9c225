"""DataFrame unions by column name."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripstrata.errors import SchemaConflictError
from tripstrata.session import run_concurrently


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in any order, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_modes(
    dfs_by_mode: Mapping[str, DataFrame], columns: Sequence[str] | None = None
) -> DataFrame:
    """Union one DataFrame per mode, selecting ``columns`` if given and appending a ``mode`` column."""
    for mode, df in dfs_by_mode.items():
        if columns and (missing_columns := sorted(set(columns) - set(df.columns))):
            raise SchemaConflictError(
                f"{mode} trips have no column {', '.join(missing_columns)}"
            )
    return union_all(
        df.select(*(columns or ["*"]), lit(mode).alias("mode"))
        for mode, df in dfs_by_mode.items()
    )


def apply_per_mode(
    transform: Callable[[DataFrame], DataFrame],
    dfs_by_mode: Mapping[str, DataFrame],
    after: str | None = None,
) -> DataFrame:
    """Transform each mode separately and union the results, placing ``mode`` first or ``after`` a given column.

    This is about twice as fast as grouping the unioned trips by mode: it avoids hashing a string per trip, and the
    first step of the transform is compiled into the scan.
    """
    spark = next(iter(dfs_by_mode.values())).sparkSession
    union_df = union_modes(
        dict(
            zip(
                dfs_by_mode,
                run_concurrently(spark, transform, dfs_by_mode.values()),
                strict=True,
            )
        )
    )
    *columns, mode_col = union_df.columns
    columns.insert(columns.index(after) + 1 if after else 0, mode_col)
    return union_df.selectExpr(*columns)
