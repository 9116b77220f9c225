"""Silver tables: one conformed row per trip in the study window.

Only the pickup time is cleaned. Duplicates, negative amounts and invalid drop-offs are kept and reported by the audits.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripstrata.errors import LayoutConflictError
from tripstrata.operators.stacking import union_modes
from tripstrata.session import configure, run_concurrently, clone_session_with_setting
from tripstrata.sources.feeds import FEEDS, RIDESHARE, TRIP_COLUMNS, YELLOW, Feed
from tripstrata.sources.raw_data import FIRST_REVISION, RawData, open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.storage import Journal, exists
from tripstrata.sources.tables import read_table, overwrite_with_metrics, replace_table
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

logger = logging.getLogger(__name__)

LOAD_JOURNAL_DIR = "_loads"


class Staging:
    """The staging directory, containing one silver table per service.

    ``split_megabytes`` overrides the session's input split size for a service's raw files. Smaller splits mean more
    tasks and smaller silver files, which suits a feed with a few very large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: StudyWindow = DEFAULT_STUDY_WINDOW,
        split_megabytes: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.window = window
        self.split_megabytes = split_megabytes or {}

    def path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.service}"

    def loads(self, feed: Feed) -> Journal:
        """Return the journal of file revisions loaded into an incremental table."""
        return Journal(self.spark, f"{self.path(feed)}/{LOAD_JOURNAL_DIR}")

    def is_kept_by_file(self, feed: Feed) -> bool:
        return exists(self.spark, self.loads(feed).folder)

    def replacement_trips(self, feed: Feed, raw_patterns: Sequence[str]) -> DataFrame:
        """Read raw trips for an overwrite, raising ``LayoutConflictError`` if it would revert a reissued file."""
        loaded_files = (
            entry for load in self.loads(feed).records() for entry in load.values()
        )
        if any(entry["revision"] > FIRST_REVISION for entry in loaded_files):
            raise LayoutConflictError(
                f"{self.path(feed)} holds reissued files, which a full build would undo"
            )
        spark = self.spark
        if megabytes := self.split_megabytes.get(feed.service):
            spark = clone_session_with_setting(
                spark, "spark.sql.files.maxPartitionBytes", f"{megabytes}m"
            )
        return feed.read_files(spark, raw_patterns).filter(self.window.contains())

    def build(self, feed: Feed, raw_patterns: Sequence[str]) -> int:
        """Overwrite a feed's table from raw files and return its row count. The job requires no shuffle."""
        trips = self.replacement_trips(feed, raw_patterns)
        row_count = overwrite_with_metrics(trips, self.path(feed), rows=count("*"))[
            "rows"
        ]
        logger.info("wrote %d rows to %s", row_count, self.path(feed))
        return row_count

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's trips with the silver schema, regardless of how the table is partitioned."""
        return read_table(self.spark, self.path(feed), feed.silver_schema).select(
            *feed.columns
        )

    def trips_by_mode(self, feeds: Sequence[Feed] = FEEDS) -> dict[str, DataFrame]:
        return {feed.mode: self.read(feed) for feed in feeds}

    def trips(self, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
        """Union the stored trips of both modes, returning the given columns and ``mode``."""
        return union_modes(self.trips_by_mode(), columns)


def stage_all(raw: RawData, folder: str, feeds: Sequence[Feed] = FEEDS) -> Staging:
    """Write the given feeds as silver tables in a new ``<folder>/staging`` directory."""
    staging = Staging(raw.spark, f"{folder}/staging", raw.window)

    def write_feed(feed: Feed) -> None:
        replace_table(raw.trips_of(feed).select(*feed.columns), staging.path(feed))

    run_concurrently(raw.spark, write_feed, feeds)
    return staging


def _build_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    raw = open_raw(spark, data_dir)
    staging = Staging(
        spark, f"{ScratchFolder(spark, 'silver').path}/staging", raw.window
    )
    staging.build(feed, raw.paths(feed))
    return staging.read(feed)


def build_silver_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the yellow silver table, conforming both raw schema versions to one schema."""
    return _build_and_read(spark, data_dir, YELLOW)


def build_silver_rideshare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the rideshare silver table, using the yellow table's column names."""
    return _build_and_read(spark, data_dir, RIDESHARE)
