"""Silver tables partitioned by pickup year, so each year can be read or rebuilt independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripstrata.functions.clock import PICKUP_PARTS
from tripstrata.operators.stacking import union_modes
from tripstrata.plans.silver import Staging
from tripstrata.session import run_concurrently
from tripstrata.sources.feeds import FEEDS, Feed
from tripstrata.sources.raw_data import open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import read_table, replace_partitions, replace_table
from tripstrata.study import StudyWindow

PARTITION_COLUMN = "pickup_year"


class YearPartitionedSilverTable:
    """A feed's silver table, partitioned by pickup year. It can also be read with ``Staging.read``."""

    def __init__(self, staging: Staging, feed: Feed) -> None:
        self.staging = staging
        self.feed = feed
        self.path = staging.path(feed)

    def build(self, raw_patterns: Sequence[str]) -> None:
        """Overwrite the entire table."""
        replace_table(self._from_raw(raw_patterns), self.path, [PARTITION_COLUMN])

    def rebuild_year(self, raw_patterns: Sequence[str], year: int) -> None:
        """Overwrite one year's partition. Pass all raw files, since late-arriving rows appear in later years' files."""
        trips = self._from_raw(raw_patterns).filter(StudyWindow((year,)).contains())
        replace_partitions(trips, self.path, PARTITION_COLUMN, [year])

    def read_year(self, year: int) -> DataFrame:
        """Read one year's trips with the silver schema. Partition pruning skips the other years' files."""
        return (
            self._stored().filter(col(PARTITION_COLUMN) == year).drop(PARTITION_COLUMN)
        )

    def describe_years(self) -> DataFrame:
        """Return the trip count and the first and last pickup time for each year partition."""
        return (
            self._stored()
            .groupBy(col(PARTITION_COLUMN).alias("year"))
            .agg(
                count("*").alias("trips"),
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
            )
        )

    def _from_raw(self, raw_patterns: Sequence[str]) -> DataFrame:
        trips = self.staging.replacement_trips(self.feed, raw_patterns)
        return trips.withColumn(PARTITION_COLUMN, expr(PICKUP_PARTS["year"]))

    def _stored(self) -> DataFrame:
        return read_table(
            self.staging.spark,
            self.path,
            f"{self.feed.silver_schema}, {PARTITION_COLUMN} int",
        )


def silver_partitioned_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables partitioned by pickup year and summarize each partition."""
    raw = open_raw(spark, data_dir)
    staging = Staging(spark, ScratchFolder(spark, "silver").path, raw.window)
    tables = {feed.mode: YearPartitionedSilverTable(staging, feed) for feed in FEEDS}
    run_concurrently(
        spark, lambda table: table.build(raw.paths(table.feed)), tables.values()
    )
    partition_stats = union_modes(
        {mode: table.describe_years() for mode, table in tables.items()}
    )
    return partition_stats.select(
        "mode", "year", "trips", "first_pickup", "last_pickup"
    )
