"""Joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tripstrata.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 8


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory row size in bytes for a table with a flat schema."""
    string_sizes = [
        f"ifnull(octet_length({name}), 0)"
        for name, data_type in table.dtypes
        if data_type == "string"
    ]
    return expr(
        " + ".join([f"{BYTES_PER_FIELD * (len(table.columns) + 1)}L", *string_sizes])
    )


def with_join_strategy(lookup_df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table is within the broadcast limit.

    Larger tables get a sort-merge hint, so adaptive query execution can split skewed partitions.
    """
    return (
        broadcast(lookup_df)
        if size_bytes <= BROADCAST_LIMIT_BYTES
        else lookup_df.hint("merge")
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a flat lookup table and choose the join strategy from its measured size."""
    materialized_df, metrics = materialize_with_metrics(
        lookup_df, bytes=F.sum(estimate_row_bytes(lookup_df))
    )
    return with_join_strategy(materialized_df, metrics["bytes"] or 0)


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Inner join using null-safe equality on ``keys`` and cheaper standard equality on ``never_null``."""
    key_aliases = {key: f"other_{key}" for key in (*keys, *never_null)}
    condition = " AND ".join(
        f"{key} {'<=>' if key in keys else '='} {other_key}"
        for key, other_key in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), expr(condition)).drop(
        *key_aliases.values()
    )


def alias_zone_columns(zones: DataFrame, prefix: str) -> DataFrame:
    """Alias the zone lookup columns with the pickup (``pu``) or dropoff (``do``) prefix."""
    return zones.selectExpr(
        f"location_id AS {prefix}_location_id",
        f"Borough AS {prefix}_borough",
        f"zone_name AS {prefix}_zone_name",
    )


def with_pickup_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``Borough``, dropping rows whose pickup zone is null or missing from the lookup."""
    return rows.join(
        zones.selectExpr("location_id AS pu_location_id", "Borough"), "pu_location_id"
    )


def with_both_zones(rows: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add pickup and dropoff boroughs and zone names. Use ``how="left"`` to keep rows with unmatched zones."""
    joined_df = rows.join(alias_zone_columns(zones, "pu"), "pu_location_id", how).join(
        alias_zone_columns(zones, "do"), "do_location_id", how
    )
    return joined_df.select(
        *rows.columns, "pu_borough", "pu_zone_name", "do_borough", "do_zone_name"
    )
