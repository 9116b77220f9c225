"""Incremental silver loads that add new months and overwrite reissued months.

The table has one partition per source file, so loading a file is an idempotent partition overwrite.
A load is journaled only after its data is written; if a run is interrupted, the next one retries the unrecorded files.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tripstrata.operators.stacking import union_modes
from tripstrata.plans.silver import Staging
from tripstrata.session import run_concurrently
from tripstrata.sources.feeds import FEEDS, RIDESHARE, Feed
from tripstrata.sources.monthly import (
    find_monthly_files,
    file_month_filter,
    read_monthly_files,
)
from tripstrata.sources.raw_data import FIRST_REVISION, with_first_revision, open_raw
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import (
    read_table,
    replace_partitions,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)


class LoadedFile(NamedTuple):
    file_month: date
    revision: int
    raw_rows: int
    load_run: int


class IncrementalSilverTable:
    """A feed's silver table, partitioned by source file. Also readable through ``Staging.read``."""

    def __init__(self, staging: Staging, feed: Feed) -> None:
        self.spark = staging.spark
        self.window = staging.window
        self.feed = feed
        self.path = staging.path(feed)
        self._journal = staging.loads(feed)

    def read(self) -> DataFrame:
        """Read the stored trips, with the source ``file_month`` and ``revision`` as the first columns."""
        trips = read_table(
            self.spark,
            self.path,
            f"revision int, {self.feed.silver_schema}, file_month date",
        )
        return trips.select("file_month", "revision", *self.feed.columns)

    def loaded_files(self) -> dict[date, LoadedFile]:
        """Return the latest load journal entry for each file month."""
        loads = (
            LoadedFile(
                date.fromisoformat(month),
                metadata["revision"],
                metadata["raw_rows"],
                run,
            )
            for run, record in enumerate(self._journal.records(), start=1)
            for month, metadata in record.items()
        )
        return {load.file_month: load for load in loads}

    def load_new_files(self, raw_dir: str) -> list[date]:
        """Load monthly files not yet in the journal and return their months. Already loaded files are not opened."""
        loaded = self.loaded_files()
        available_files = find_monthly_files(self.spark, raw_dir, self.feed)
        new_files = {
            month: path
            for month, path in available_files.items()
            if month not in loaded
        }
        source_df = read_monthly_files(self.spark, self.feed, new_files.values())
        row_counts = dict(source_df.groupBy("file_month").count().collect())
        file_metadata = {
            month: {"revision": FIRST_REVISION, "raw_rows": row_counts.get(month, 0)}
            for month in new_files
        }
        self._store(with_first_revision(source_df), file_metadata)
        return sorted(new_files)

    def apply_editions(self, source_df: DataFrame, reload: bool = False) -> list[date]:
        """Upsert whole files from conformed, unfiltered rows with ``file_month`` and ``revision`` columns.

        A file is replaced only by a higher revision, so duplicate and out-of-order deliveries are safe. A revision
        replaces the previous one even if all its rows fall outside the study window. With ``reload``, the currently
        stored revision is also reloaded. Returns the upserted months.
        """
        loaded = self.loaded_files()
        revision_counts = source_df.groupBy("file_month", "revision").count().collect()
        updates = {
            month: {"revision": revision, "raw_rows": row_count}
            for month, revision, row_count in sorted(revision_counts)
            if month not in loaded
            or revision >= loaded[month].revision + (0 if reload else 1)
        }
        self._store(source_df.filter(_revision_filter(updates)), updates)
        return sorted(updates)

    def among_loaded(self, source_df: DataFrame) -> DataFrame:
        """Keep rows that match the loaded ``revision`` of their ``file_month``, or whose month is not loaded yet."""
        loaded = {month: load._asdict() for month, load in self.loaded_files().items()}
        return source_df.filter(_revision_filter(loaded) | ~file_month_filter(loaded))

    def describe_files(self) -> DataFrame:
        """Return the load run, raw row count and stored row count for each loaded file."""
        journal_df = create_small_dataframe(
            self.spark,
            self.loaded_files().values(),
            "file_month date, revision int, raw_rows bigint, load_run int",
        )
        file_stats = journal_df.join(
            self.read().groupBy("file_month").count(), "file_month", "left"
        )
        return file_stats.select(
            "file_month", "load_run", "raw_rows", zeroifnull("count").alias("kept_rows")
        )

    def _store(self, source_df: DataFrame, file_metadata: Mapping[date, dict]) -> None:
        trips = source_df.filter(self.window.contains()).select(
            "revision", *self.feed.columns, "file_month"
        )
        replace_partitions(trips, self.path, "file_month", file_metadata)
        self._journal.append(
            {month.isoformat(): metadata for month, metadata in file_metadata.items()}
        )
        logger.info("loaded %d %s files", len(file_metadata), self.feed.service)


def _revision_filter(file_metadata: Mapping[date, dict]) -> Column:
    """Build a filter for the given file revisions, using one month list per revision to allow predicate pushdown."""
    condition = lit(False)
    for revision in sorted(
        {metadata["revision"] for metadata in file_metadata.values()}
    ):
        months = [
            month
            for month, metadata in file_metadata.items()
            if metadata["revision"] == revision
        ]
        condition |= (col("revision") == revision) & file_month_filter(months)
    return condition


def load_arrived_files(
    staging: Staging, raw_dir: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Add each feed's newly published monthly files to its silver table."""
    run_concurrently(
        staging.spark,
        lambda feed: IncrementalSilverTable(staging, feed).load_new_files(raw_dir),
        feeds,
    )


def read_load_history(staging: Staging, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the load run and row counts of every loaded file, by ``mode``."""
    file_stats = union_modes(
        {
            feed.mode: IncrementalSilverTable(staging, feed).describe_files()
            for feed in feeds
        }
    )
    return file_stats.select("mode", "file_month", "load_run", "raw_rows", "kept_rows")


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rideshare silver table from the initial revisions, upsert the reissued files and read it back."""
    raw = open_raw(spark, data_dir)
    table = IncrementalSilverTable(
        Staging(spark, ScratchFolder(spark, "silver").path, raw.window), RIDESHARE
    )
    table.apply_editions(with_first_revision(raw.reported(RIDESHARE)))
    table.apply_editions(raw.reissued())
    return table.read()
