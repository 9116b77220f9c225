"""Definitions of the two trip feeds and their raw-to-silver column mappings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tripstrata.errors import SchemaConflictError
from tripstrata.operators.stacking import union_all
from tripstrata.sources.drift import group_files_by_schema

# Silver column types, shared by all feeds.
SILVER_TYPES = {
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "double",
    "trip_distance": "double",
    "pu_location_id": "int",
    "do_location_id": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """Source definition for one service's trip records.

    ``service`` names its files and its silver table, and ``mode`` labels its trips in reports. ``columns`` maps each
    silver column to its raw name. ``layouts`` holds each version of the raw schema, for readers that require an
    explicit schema.
    """

    service: str
    mode: str
    columns: Mapping[str, str]
    layouts: Mapping[str, str]

    @property
    def silver_schema(self) -> str:
        return ", ".join(f"{name} {SILVER_TYPES[name]}" for name in self.columns)

    def conform(self, raw_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Rename and cast raw columns to the silver schema, appending any extra SQL expressions over the raw columns.

        Values that cannot be cast become null.
        """
        casts = [
            f"try_cast(`{source}` AS {SILVER_TYPES[target]}) AS {target}"
            for target, source in self.columns.items()
        ]
        return raw_df.selectExpr(*casts, *extra_exprs)

    def read_files(
        self, spark: SparkSession, patterns: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Read raw files whose column types may differ and conform them to the silver schema."""
        groups = group_files_by_schema(spark, patterns)
        for group in groups:
            file_columns = {name.lower() for name in group.schema.names}
            if missing := [
                name
                for name in self.columns.values()
                if name.lower() not in file_columns
            ]:
                raise SchemaConflictError(
                    f"{group.paths[0]} is no {self.service} file: it lacks {', '.join(missing)}"
                )
        return union_all(
            self.conform(
                group.read(spark, _with_utc_timestamps(group.schema)), *extra_exprs
            )
            for group in groups
        )


def _with_utc_timestamps(schema: StructType) -> StructType:
    """Replace ``timestamp_ntz`` with ``timestamp`` so the scan reads values as UTC, avoiding a per-value conversion."""
    return StructType(
        [
            (
                StructField(f.name, TimestampType())
                if isinstance(f.dataType, TimestampNTZType)
                else f
            )
            for f in schema
        ]
    )


def _yellow_raw_schema(count_type: str) -> str:
    return (
        "file_month date, vendorid bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
        f"passenger_count {count_type}, trip_distance double, ratecodeid {count_type}, store_and_fwd_flag string, "
        "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double, "
        "tip_amount double, tolls_amount double, total_amount double, congestion_surcharge double"
    )


RIDESHARE_RAW_SCHEMA = (
    "file_month date, hvfhs_license_num string, dispatching_base_num string, request_datetime timestamp, "
    "pickup_datetime timestamp, dropoff_datetime timestamp, pulocationid bigint, dolocationid bigint, "
    "trip_miles double, base_passenger_fare double, tolls double, congestion_surcharge double, tips double, "
    "driver_pay double, shared_request_flag string"
)

YELLOW = Feed(
    service="yellow",
    mode="yellow",
    columns={
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
        "passenger_count": "passenger_count",
        "trip_distance": "trip_distance",
        "pu_location_id": "pulocationid",
        "do_location_id": "dolocationid",
        "payment_type": "payment_type",
        "fare_amount": "fare_amount",
        "tip_amount": "tip_amount",
        "total_amount": "total_amount",
    },
    layouts={
        "yellow_older": _yellow_raw_schema("double"),
        "yellow_newer": _yellow_raw_schema("bigint") + ", airport_fee double",
    },
)

RIDESHARE = Feed(
    service="fhvhv",
    mode="rideshare",
    columns={
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
        "pu_location_id": "pulocationid",
        "do_location_id": "dolocationid",
        "trip_distance": "trip_miles",
        "fare_amount": "base_passenger_fare",
        "tip_amount": "tips",
    },
    layouts={"rideshare_trips": RIDESHARE_RAW_SCHEMA},
)

FEEDS = (YELLOW, RIDESHARE)

# Columns shared by all modes, and the two that identify a route.
TRIP_COLUMNS = tuple(RIDESHARE.columns)
ROUTE_KEYS = ("pu_location_id", "do_location_id")


def explode_modes() -> Column:
    """Return a column expression that explodes each row into one row per ``mode``."""
    return explode(lit([feed.mode for feed in FEEDS])).alias("mode")
