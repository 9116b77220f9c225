"""The five marts: small trip volume aggregates, fully refreshed from the silver tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripstrata.errors import MissingInput
from tripstrata.operators.counting import count_trips, roll_up, with_mode_shift
from tripstrata.operators.lookup import with_pickup_borough
from tripstrata.plans.silver import Staging, stage_all
from tripstrata.session import run_concurrently
from tripstrata.sources.feeds import FEEDS, YELLOW, Feed
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder, materialize
from tripstrata.sources.tables import read_table, replace_table
from tripstrata.sources.zones import read_zone_csv

COLUMN_TYPES = {
    "year": "int",
    "month": "int",
    "hour": "int",
    "Borough": "string",
    "mode": "string",
    "count": "bigint",
    "trips": "bigint",
    "pct": "double",
    "change_vs_prev_pts": "double",
}


def _rename_trips_to_count(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("trips", "count")


@dataclass(frozen=True)
class Mart:
    """A mart of trip counts for ``feeds`` grouped by ``key``, which includes ``mode`` unless there is only one feed.

    ``finish`` derives the ``measures``; the first measure is the trip count.
    """

    name: str
    key: tuple[str, ...]
    feeds: tuple[Feed, ...] = FEEDS
    measures: tuple[str, ...] = ("count",)
    finish: Callable[[DataFrame], DataFrame] = _rename_trips_to_count

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {COLUMN_TYPES[name]}" for name in self.key + self.measures
        )

    @property
    def count_column(self) -> str:
        return self.measures[0]

    @property
    def needs_zones(self) -> bool:
        return "Borough" in self.key

    @property
    def grain(self) -> tuple[str, ...]:
        """The grouping columns for each mode. Boroughs are looked up after aggregation to avoid a trip-level join."""
        return tuple(
            "pu_location_id" if name == "Borough" else name
            for name in self.key
            if name != "mode"
        )

    def from_counts(
        self, counts: DataFrame, zones: DataFrame | None = None
    ) -> DataFrame:
        """Build the mart's rows, sorted by key, from per-``mode`` trip counts at its grain."""
        counts = counts.filter(col("mode").isin([feed.mode for feed in self.feeds]))
        if self.needs_zones:
            if zones is None:
                raise MissingInput(f"the mart {self.name} needs the zone lookup")
            counts = roll_up(with_pickup_borough(counts, zones), *self.key)
        return self.finish(counts).select(*self.key, *self.measures).orderBy(*self.key)


TRIPS_BY_YEAR = Mart("trips_by_year", key=("year",), feeds=(YELLOW,))
TRIPS_BY_PERIOD = Mart("trips_by_period", key=("year", "month", "mode"))
TRIPS_BY_HOUR = Mart("trips_by_hour", key=("hour", "mode"))
TRIPS_BY_ZONE = Mart("trips_by_zone", key=("Borough", "mode"))
MODE_SHIFT_YOY = Mart(
    "mode_shift_yoy",
    key=("year", "mode"),
    measures=("trips", "pct", "change_vs_prev_pts"),
    finish=with_mode_shift,
)

CROSS_MODE_MARTS = (TRIPS_BY_PERIOD, TRIPS_BY_HOUR, TRIPS_BY_ZONE, MODE_SHIFT_YOY)
ALL_MARTS = (TRIPS_BY_YEAR, *CROSS_MODE_MARTS)


def counts_for(marts: Sequence[Mart], staging: Staging) -> dict[Mart, DataFrame]:
    """Compute the trip counts for all given marts with a single scan of each silver table.

    Counts are additive, so marts can share one fine-grained aggregate instead of caching or rescanning the trips.
    Grouping sets roll it up to every mart's grain at once, leaving only a few hundred rows to materialize.
    """
    feeds = list(dict.fromkeys(feed for mart in marts for feed in mart.feeds))
    keys = list(dict.fromkeys(name for mart in marts for name in mart.grain))
    base_counts = count_trips(staging.trips_by_mode(feeds), *keys)
    grains = list(dict.fromkeys(mart.grain for mart in marts))
    if len(grains) == 1:
        return dict.fromkeys(marts, base_counts)
    grouped = base_counts.groupingSets(
        [["mode", *grain] for grain in grains], "mode", *keys
    )
    rollup_counts = materialize(
        grouped.agg(F.sum("trips").alias("trips"), F.grouping_id().alias("left_out"))
    )

    def filter_to_grain(grain: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        return rollup_counts.filter(col("left_out") == grouping_id).select(
            *grain, "mode", "trips"
        )

    return {mart: filter_to_grain(mart.grain) for mart in marts}


class MartStore:
    """Reads and writes mart tables under a base directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, mart: Mart) -> str:
        return f"{self.folder}/{mart.name}"

    def write(self, mart: Mart, counts: DataFrame, zone_csv: str | None = None) -> None:
        zones = (
            read_zone_csv(self.spark, zone_csv)
            if mart.needs_zones and zone_csv
            else None
        )
        replace_table(mart.from_counts(counts, zones), self.path(mart))

    def build(
        self, marts: Sequence[Mart], staging: Staging, zone_csv: str | None = None
    ) -> None:
        """Overwrite the given marts, sharing a single scan of each silver table."""
        counts = counts_for(marts, staging)
        run_concurrently(
            self.spark, lambda mart: self.write(mart, counts[mart], zone_csv), marts
        )

    def read(self, mart: Mart) -> DataFrame:
        return read_table(self.spark, self.path(mart), mart.schema)


def _build_from_raw(spark: SparkSession, data_dir: str, *marts: Mart) -> MartStore:
    """Stage the raw data, build marts from the stored silver tables and keep only the marts."""
    raw = open_raw(spark, data_dir)
    store = MartStore(spark, f"{ScratchFolder(spark, 'gold').path}/marts")
    with ScratchFolder(spark, "silver") as scratch:
        staging = stage_all(
            raw,
            scratch.path,
            [feed for feed in FEEDS if any(feed in mart.feeds for mart in marts)],
        )
        zone_csv = (
            raw.zone_csv(scratch.path)
            if any(mart.needs_zones for mart in marts)
            else None
        )
        store.build(marts, staging, zone_csv)
    return store


def _build_and_read(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return _build_from_raw(spark, data_dir, mart).read(mart)


def trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of yellow trips per study year."""
    return _build_and_read(spark, data_dir, TRIPS_BY_YEAR)


def trips_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of trips per month and mode, which shows the drop and recovery in trip volume."""
    return _build_and_read(spark, data_dir, TRIPS_BY_PERIOD)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of trips per hour of day and mode, aggregated across all years."""
    return _build_and_read(spark, data_dir, TRIPS_BY_HOUR)


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of pickups per borough and mode, excluding null or unmatched zones."""
    return _build_and_read(spark, data_dir, TRIPS_BY_ZONE)


def mode_shift_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of each mode's yearly share and its change from the previous study year."""
    return _build_and_read(spark, data_dir, MODE_SHIFT_YOY)


def cross_mode_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four cross-mode marts in one pass over the trips and return the union of their rows."""
    store = _build_from_raw(spark, data_dir, *CROSS_MODE_MARTS)
    mart_dfs = [
        store.read(mart)
        .withColumnRenamed(mart.count_column, "trips")
        .withColumn("mart", lit(mart.name))
        for mart in CROSS_MODE_MARTS
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mart_dfs
    )
    return union_df.select(
        "mart", "year", "month", "hour", "Borough", "mode", *MODE_SHIFT_YOY.measures
    )
