"""Exploratory queries on the raw feeds, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripstrata.functions.clock import resolve_dimensions
from tripstrata.functions.measures import exceeds
from tripstrata.operators.stacking import union_all
from tripstrata.sources.drift import read_with_merged_schema, group_files_by_schema
from tripstrata.sources.feeds import FEEDS, RIDESHARE, YELLOW
from tripstrata.sources.raw_data import open_raw

LONG_TRIP_MILES = 10
PREVIEW_ROWS = 10
PREVIEW_COLUMNS = (
    "tpep_pickup_datetime",
    "trip_distance",
    "total_amount",
    "pulocationid",
)


def ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all yellow files into one DataFrame, automatically detecting and merging their schemas."""
    return read_with_merged_schema(spark, open_raw(spark, data_dir).paths(YELLOW))


def scan_parquet_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first revision of every rideshare file with one glob pattern, merging their schemas."""
    return read_with_merged_schema(spark, open_raw(spark, data_dir).paths(RIDESHARE))


def scan_parquet_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of raw files that share a schema and can be read in one scan, with their row counts."""
    raw = open_raw(spark, data_dir)
    return union_all(
        group.read(spark).select(
            lit(feed.service).alias("service"),
            lit(", ".join(sorted(group.schema.names))).alias("column_names"),
            count("*").alias("row_count"),
        )
        for feed in FEEDS
        for group in group_files_by_schema(spark, raw.paths(feed))
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the preview columns from the raw yellow data; column pruning avoids reading the rest."""
    return ingest_schema_drift(spark, data_dir).select(*PREVIEW_COLUMNS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preview columns of ten arbitrary raw yellow rows; the scan stops once the limit is reached."""
    return project_columns(spark, data_dir).limit(PREVIEW_ROWS)


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and total amount of raw yellow trips longer than ten miles."""
    trips = open_raw(spark, data_dir).reported(YELLOW)
    return trips.filter(exceeds("trip_distance", LONG_TRIP_MILES)).select(
        "trip_distance", "total_amount"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's raw rows without reading any column data."""
    raw = open_raw(spark, data_dir)
    return union_all(
        raw.reported(feed).select(
            lit(feed.service).alias("service"), count("*").alias("row_count")
        )
        for feed in FEEDS
    )


def raw_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unfiltered raw yellow rows per pickup year, to expose out-of-range and null dates."""
    return (
        open_raw(spark, data_dir)
        .reported(YELLOW)
        .groupBy(resolve_dimensions("year"))
        .count()
    )


def raw_study_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw yellow rows per full study year, before the modes are aligned to a common start date."""
    raw = open_raw(spark, data_dir)
    trips = raw.within(raw.window.whole_years()).trips_of(YELLOW)
    return trips.groupBy(resolve_dimensions("year")).count()
