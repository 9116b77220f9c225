"""Views of the conformed data at each stage from raw rows to aggregates, as starting points for ad hoc analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.functions.clock import PICKUP_PARTS, resolve_dimensions
from tripstrata.operators.counting import roll_up
from tripstrata.operators.lookup import broadcast_if_small, with_pickup_borough
from tripstrata.operators.ranking import top_n
from tripstrata.sources.feeds import RIDESHARE, TRIP_COLUMNS, YELLOW
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import overwrite_and_read
from tripstrata.sources.zones import read_zone_csv

HEAD_ROWS = 100
HEAD_ORDER = ("pickup_datetime", "mode", "pu_location_id")


def conform_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw yellow rows conformed to the silver schema, unfiltered, with their source file."""
    return open_raw(spark, data_dir).reported(YELLOW)


def conform_rideshare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rideshare rows conformed to the silver schema, unfiltered, with their source file."""
    return open_raw(spark, data_dir).reported(RIDESHARE)


def zone_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup from CSV, as the warehouse jobs do, and add the pickup count for each zone."""
    raw = open_raw(spark, data_dir)
    zones = read_zone_csv(spark, raw.zone_csv(ScratchFolder(spark, "zones").path))
    pickup_counts = roll_up(
        raw.trip_counts("pu_location_id"), col("pu_location_id").alias("location_id")
    )
    return zones.join(pickup_counts, "location_id", "left").fillna(0, "trips")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of both modes on their shared columns, unfiltered, with their source file."""
    return open_raw(spark, data_dir).all_reported()


def filter_study_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with a pickup in a study year, including those before the start date."""
    raw = open_raw(spark, data_dir)
    return raw.all_reported().filter(raw.window.whole_years().contains())


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with a pickup on or after the start date, including those outside the study years."""
    raw = open_raw(spark, data_dir)
    return raw.all_reported().filter(raw.window.has_begun())


def study_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows that count as trips: those with a pickup in a study year, on or after the start date."""
    raw = open_raw(spark, data_dir)
    return raw.all_reported().filter(raw.window.contains())


def trips_with_mode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Union the trips of both modes on all or some of their shared columns, with a ``mode`` label."""
    return open_raw(spark, data_dir).trips(columns)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time with the year, month, day, weekday and hour that the reports group by."""
    return (
        open_raw(spark, data_dir)
        .trips()
        .select(resolve_dimensions("mode", "pickup_datetime", *PICKUP_PARTS))
    )


def join_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the borough mart: trips whose pickup zone is in the lookup, with their borough."""
    raw = open_raw(spark, data_dir)
    trips_with_borough = with_pickup_borough(
        raw.trips(), broadcast_if_small(raw.zones())
    )
    return trips_with_borough.select(
        "mode", "pickup_datetime", "pu_location_id", "Borough"
    )


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 trips ordered by pickup time, mode and pickup zone."""
    return top_n(
        open_raw(spark, data_dir).trips().select(*HEAD_ORDER), HEAD_ORDER, HEAD_ROWS
    )


def trips_by_year_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per study year and mode, directly from the raw data."""
    return open_raw(spark, data_dir).trip_counts("year").select("year", "mode", "trips")


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip counts per day, pickup zone and mode to a table, then read it back sorted by key."""
    key_columns = ["day", "pu_location_id", "mode"]
    counts = (
        open_raw(spark, data_dir)
        .trip_counts("day", "pu_location_id")
        .select(*key_columns, "trips")
    )
    return overwrite_and_read(
        counts, f"{ScratchFolder(spark, 'gold').path}/daily_pickups"
    ).orderBy(*key_columns)
