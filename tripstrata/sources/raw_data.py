"""Read raw data from a directory in either supported layout: published monthly files or a snapshot."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.errors import MissingInput
from tripstrata.operators.counting import count_trips, roll_up
from tripstrata.operators.lookup import with_pickup_borough
from tripstrata.operators.stacking import union_modes, union_all
from tripstrata.session import configure
from tripstrata.sources import monthly, storage
from tripstrata.sources.feeds import (
    FEEDS,
    RIDESHARE,
    RIDESHARE_RAW_SCHEMA,
    TRIP_COLUMNS,
    Feed,
)
from tripstrata.sources.tables import create_small_dataframe
from tripstrata.sources.zones import (
    ZONE_FILE,
    conform_zones,
    read_zone_csv,
    write_zone_csv,
)
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

FIRST_REVISION = 1
ZONES_RAW_SCHEMA = (
    "locationid bigint, borough string, zone_name string, service_zone string"
)


class RawData(ABC):
    """Lazy views of the raw data. "Reported" rows are unfiltered; "trips" are filtered to the study window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: StudyWindow = DEFAULT_STUDY_WINDOW,
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.window = window

    @abstractmethod
    def datasets(self, feed: Feed) -> dict[str, str]:
        """Return the paths or glob patterns of a feed's first-revision files, keyed by dataset name."""

    @abstractmethod
    def reported(self, feed: Feed, *raw_columns: str) -> DataFrame:
        """Return all conformed first-revision rows of a feed, with ``file_month`` and any requested raw columns."""

    @abstractmethod
    def reissued(self) -> DataFrame:
        """Return all conformed rows from later revisions of rideshare files, with ``file_month`` and ``revision``."""

    @abstractmethod
    def reissue_source(self) -> str:
        """Return the path or glob pattern of the later revisions."""

    @abstractmethod
    def zone_source(self) -> str:
        """Return the path of the raw zone lookup."""

    @abstractmethod
    def zones(self) -> DataFrame:
        """Return the conformed zone lookup."""

    @abstractmethod
    def zone_csv(self, fallback_dir: str) -> str:
        """Return the path of the zone lookup CSV, writing one to ``fallback_dir`` if the source has none."""

    def within(self, window: StudyWindow) -> Self:
        """Return a view of the same data with a different study window."""
        view = copy(self)
        view.window = window
        return view

    def endpoints(self) -> Self:
        """Return a view restricted to the study window's baseline and latest years."""
        return self.within(self.window.endpoints())

    def paths(self, feed: Feed) -> list[str]:
        return list(self.datasets(feed).values())

    def editions(self, feed: Feed) -> DataFrame:
        """Return all conformed rows from every revision of a feed's files, with ``file_month`` and ``revision``."""
        first_revision_df = with_first_revision(self.reported(feed))
        has_later_revisions = feed is RIDESHARE and storage.matches_any(
            self.spark, self.reissue_source()
        )
        return (
            first_revision_df.unionByName(self.reissued())
            if has_later_revisions
            else first_revision_df
        )

    def reported_by_mode(self) -> dict[str, DataFrame]:
        return {feed.mode: self.reported(feed) for feed in FEEDS}

    def all_reported(self) -> DataFrame:
        """Union the unfiltered rows of both feeds, selecting ``mode``, ``file_month`` and the shared columns."""
        columns = ["file_month", *TRIP_COLUMNS]
        return union_modes(self.reported_by_mode(), columns).select("mode", *columns)

    def trips_of(self, feed: Feed, *raw_columns: str) -> DataFrame:
        return self.reported(feed, *raw_columns).filter(self.window.contains())

    def trips_by_mode(self) -> dict[str, DataFrame]:
        return {feed.mode: self.trips_of(feed) for feed in FEEDS}

    def trips(self, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
        """Union the trips of both modes, selecting ``mode`` and the given columns, which must exist in every mode."""
        return union_modes(self.trips_by_mode(), columns)

    def trip_counts(self, *keys: str) -> DataFrame:
        """Count trips by ``mode`` and the given columns or date parts."""
        return count_trips(self.trips_by_mode(), *keys)

    def borough_counts(self, *keys: str) -> DataFrame:
        """Like ``trip_counts``, but also group by pickup ``Borough``. The lookup is joined to pre-aggregated counts."""
        zone_counts_df = self.trip_counts(*keys, "pu_location_id")
        return roll_up(
            with_pickup_borough(zone_counts_df, self.zones()), "Borough", *keys, "mode"
        )


class MonthlyFiles(RawData):
    """Monthly files beside ``taxi_zone_lookup.csv``. Later editions lie in subfolders named ``revision=<number>``."""

    def datasets(self, feed: Feed) -> dict[str, str]:
        return {feed.service: monthly.file_pattern(self.folder, feed)}

    def reported(self, feed: Feed, *raw_columns: str) -> DataFrame:
        if not (files := monthly.find_monthly_files(self.spark, self.folder, feed)):
            raise MissingInput(f"{self.folder} holds no monthly {feed.service} file")
        return monthly.read_monthly_files(
            self.spark, feed, files.values(), *raw_columns
        )

    def reissued(self) -> DataFrame:
        revision_dfs = [
            create_small_dataframe(
                self.spark,
                [],
                f"{RIDESHARE.silver_schema}, file_month date, revision int",
            )
        ]
        for name in storage.list_names(self.spark, self.folder):
            if (match := re.fullmatch(r"revision=(\d+)", name)) and int(
                match[1]
            ) > FIRST_REVISION:
                files = monthly.find_monthly_files(
                    self.spark, f"{self.folder}/{name}", RIDESHARE
                )
                df = monthly.read_monthly_files(self.spark, RIDESHARE, files.values())
                revision_dfs.append(df.withColumn("revision", lit(int(match[1]))))
        return union_all(revision_dfs)

    def reissue_source(self) -> str:
        return f"{storage.escape_pattern(self.folder)}/revision=*/*"

    def zone_source(self) -> str:
        return f"{self.folder}/{ZONE_FILE}"

    def zones(self) -> DataFrame:
        return read_zone_csv(self.spark, self.zone_source())

    def zone_csv(self, fallback_dir: str) -> str:
        return self.zone_source()


class Snapshot(RawData):
    """A snapshot of five Parquet tables, each a file or directory named ``<table>.parquet``.

    ``yellow_older`` and ``yellow_newer`` hold the two schema versions of the yellow feed. ``rideshare_trips`` holds the
    first revisions of the rideshare files, ``rideshare_reissued`` their later revisions, and ``taxi_zones`` the lookup.
    The ``file_month`` column identifies each trip's source file.
    """

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def datasets(self, feed: Feed) -> dict[str, str]:
        return {table: self.path(table) for table in feed.layouts}

    def reported(self, feed: Feed, *raw_columns: str) -> DataFrame:
        return union_all(
            feed.conform(self._read(table, schema), "file_month", *raw_columns)
            for table, schema in feed.layouts.items()
        )

    def reissued(self) -> DataFrame:
        df = self._read("rideshare_reissued", f"revision int, {RIDESHARE_RAW_SCHEMA}")
        return RIDESHARE.conform(
            df.filter(col("revision") > FIRST_REVISION), "file_month", "revision"
        )

    def reissue_source(self) -> str:
        return self.path("rideshare_reissued")

    def zone_source(self) -> str:
        return self.path("taxi_zones")

    def zones(self) -> DataFrame:
        return conform_zones(self._read("taxi_zones", ZONES_RAW_SCHEMA))

    def zone_csv(self, fallback_dir: str) -> str:
        path = f"{fallback_dir}/{ZONE_FILE}"
        write_zone_csv(self._read("taxi_zones", ZONES_RAW_SCHEMA), path)
        return path

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def open_raw(
    spark: SparkSession, source: str | RawData, window: StudyWindow | None = None
) -> RawData:
    """Open a raw data directory, detecting its layout. Uses the default study window unless ``window`` is given.

    ``source`` may also be a ``RawData`` instance, which keeps its window by default so reports can use a custom one.
    """
    if isinstance(source, RawData):
        return source.within(window or source.window)
    window = window or DEFAULT_STUDY_WINDOW
    if monthly.has_monthly_files(spark, source):
        return MonthlyFiles(spark, source, window)
    snapshot = Snapshot(spark, source, window)
    if not any(
        storage.exists(spark, path) for feed in FEEDS for path in snapshot.paths(feed)
    ):
        raise MissingInput(
            f"{source} holds neither monthly trip files nor the tables of a snapshot"
        )
    return snapshot


def with_first_revision(df: DataFrame) -> DataFrame:
    return df.withColumn("revision", lit(FIRST_REVISION))
