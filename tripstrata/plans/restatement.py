"""Incremental restatement of the monthly mart for reissued files, without recounting the other files.

Each file's contribution to each pickup month is stored alongside the mart. Merging a new revision subtracts the old
contribution and adds the new one. Every merge with changes creates a new version, and older versions remain readable.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, lit, rank, when

from tripstrata.errors import MissingInput
from tripstrata.operators.counting import count_trips, roll_up
from tripstrata.operators.stacking import union_all
from tripstrata.plans.marts import TRIPS_BY_PERIOD
from tripstrata.session import configure, run_concurrently
from tripstrata.sources.feeds import RIDESHARE
from tripstrata.sources.raw_data import with_first_revision, open_raw
from tripstrata.sources.scratch import ScratchFolder, materialize_with_metrics
from tripstrata.sources.storage import Journal
from tripstrata.sources.tables import read_table, replace_table, create_small_dataframe
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

KEY_COLUMNS = list(TRIPS_BY_PERIOD.key)
SCHEMAS = {
    "mart": TRIPS_BY_PERIOD.schema,
    "contributions": "file_month date, revision int, year int, month int, trips bigint, mode string",
}


class VersionedPeriodMart:
    """Versioned mart of trip counts by month and mode. Version 0 is the empty mart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: StudyWindow = DEFAULT_STUDY_WINDOW,
    ) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.window = window
        self._journal = Journal(spark, f"{folder}/_versions")

    def latest_version(self) -> int:
        return len(self._journal.records())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the mart as of the given version, defaulting to the latest."""
        latest = self.latest_version()
        if version is not None and not 0 <= version <= latest:
            raise MissingInput(
                f"{self.folder} has no version {version}; its latest is {latest}"
            )
        return self._stored("mart", latest if version is None else version)

    def merge(self, revisions_by_mode: Mapping[str, DataFrame]) -> int:
        """Merge conformed, unfiltered rows with ``file_month`` and ``revision`` columns, and return the latest version.

        Revisions that are not newer than the one already merged are ignored.
        """
        version = self.latest_version()
        is_changed = col("counts_now") != col("counted_before")
        reconciled = _reconcile_contributions(
            self._stored("contributions", version),
            self._contributions(revisions_by_mode),
        )
        reconciled, metrics = materialize_with_metrics(
            reconciled, changed=count_if(is_changed)
        )
        if not metrics["changed"]:
            return version
        deltas = reconciled.filter(is_changed).selectExpr(
            *KEY_COLUMNS, "if(counts_now, trips, -trips)"
        )
        merged = roll_up(
            self._stored("mart", version).union(deltas).toDF(*KEY_COLUMNS, "trips"),
            *KEY_COLUMNS,
        )
        tables = {
            "mart": TRIPS_BY_PERIOD.from_counts(
                merged.filter("year IS NOT NULL AND trips > 0")
            ),
            "contributions": reconciled.filter("counts_now").drop(
                "counts_now", "counted_before"
            ),
        }
        run_concurrently(
            self.spark,
            lambda name: replace_table(tables[name], self._path(name, version + 1)),
            tables,
        )
        self._journal.append({"version": version + 1})
        return version + 1

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Compare the monthly counts of two versions, with the change type in ``action``."""
        old = self.read(old_version).withColumnRenamed("count", "count_before")
        new = self.read(new_version).withColumnRenamed("count", "count_after")
        action = (
            when(col("count_before") == 0, "inserted")
            .when(col("count_after") == 0, "deleted")
            .when(col("count_before") == col("count_after"), "unchanged")
            .otherwise("updated")
        )
        return (
            old.join(new, KEY_COLUMNS, "full")
            .fillna(0, ["count_before", "count_after"])
            .withColumn("action", action)
        )

    def _contributions(self, revisions_by_mode: Mapping[str, DataFrame]) -> DataFrame:
        """Count trips by file, revision and pickup month.

        Rows outside the study window get a null month, so a revision with no trips in the window is still recorded.
        """
        pickup = when(self.window.contains(), col("pickup_datetime"))
        trips_by_mode = {
            mode: df.withColumn("pickup_datetime", pickup)
            for mode, df in revisions_by_mode.items()
        }
        return count_trips(trips_by_mode, "file_month", "revision", "year", "month")

    def _stored(self, table_name: str, version: int) -> DataFrame:
        if version == 0:
            return create_small_dataframe(self.spark, [], SCHEMAS[table_name])
        return read_table(
            self.spark, self._path(table_name, version), SCHEMAS[table_name]
        )

    def _path(self, table_name: str, version: int) -> str:
        return f"{self.folder}/v{version:06d}/{table_name}"


def _reconcile_contributions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union existing and incoming contributions, flagging whether each is counted before and after the merge."""
    contributions = union_all(
        [
            existing.withColumn("counted_before", lit(True)),
            incoming.withColumn("counted_before", lit(False)),
        ]
    )
    revision_window = Window.partitionBy("mode", "file_month").orderBy(
        desc("revision"), desc("counted_before")
    )
    return contributions.withColumn("counts_now", rank().over(revision_window) == 1)


def merge_period_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the first revisions, merge the reissued files and compare the two versions."""
    raw = open_raw(spark, data_dir)
    mart = VersionedPeriodMart(spark, ScratchFolder(spark, "gold").path, raw.window)
    old_version = mart.merge(
        {mode: with_first_revision(df) for mode, df in raw.reported_by_mode().items()}
    )
    new_version = mart.merge({RIDESHARE.mode: raw.reissued()})
    return mart.compare(old_version, new_version)
