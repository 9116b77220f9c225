"""Streaming source that reads trips from the landing directory."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripstrata.errors import LayoutConflictError
from tripstrata.operators.stacking import union_modes, union_all
from tripstrata.session import configure
from tripstrata.sources import storage
from tripstrata.sources.feeds import FEEDS, TRIP_COLUMNS, Feed
from tripstrata.sources.tables import STREAM_METADATA_DIR
from tripstrata.study import DEFAULT_STUDY_WINDOW, StudyWindow

PROGRESS = "progress"


@dataclass(frozen=True)
class Landing:
    """A directory with one subdirectory per raw layout, into which fully written Parquet files are moved.

    ``files_per_batch`` caps the files read per layout in each micro-batch. With a trigger ``interval`` such as
    ``"5 minutes"``, a job keeps polling the directory; without one, it processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    window: StudyWindow = DEFAULT_STUDY_WINDOW

    def __post_init__(self) -> None:
        configure(self.spark)

    def path(self, layout: str) -> str:
        return f"{self.folder}/{layout}"

    def trips_of(self, feed: Feed) -> DataFrame:
        trips_df = union_all(
            feed.conform(self._files(layout, schema))
            for layout, schema in feed.layouts.items()
        )
        return trips_df.filter(self.window.contains())

    def trips(self) -> DataFrame:
        return union_modes(
            {feed.mode: self.trips_of(feed) for feed in FEEDS}, TRIP_COLUMNS
        )

    def check_target(self, table_path: str, checkpoint: str) -> None:
        """Reject a non-empty table with no checkpoint, since a new stream would hide or double-count its rows."""
        if storage.find_any_entry(self.spark, table_path) and not storage.exists(
            self.spark, f"{checkpoint}/{PROGRESS}"
        ):
            raise LayoutConflictError(
                f"{table_path} was not written from the checkpoint {checkpoint}; choose a new table"
            )

    def check_sink_log(self, table_path: str, checkpoint: str) -> None:
        """Refuse to resume a file sink whose metadata log is missing, since a new log would hide existing rows."""
        has_committed = any(
            map(
                str.isdigit,
                storage.list_names(self.spark, f"{checkpoint}/{PROGRESS}/commits"),
            )
        )
        if has_committed and not storage.exists(
            self.spark, f"{table_path}/{STREAM_METADATA_DIR}"
        ):
            raise LayoutConflictError(
                f"{table_path} has lost the log that {checkpoint} continues; start both anew"
            )

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start a query that saves its progress to ``checkpoint`` and resumes from it on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{checkpoint}/{PROGRESS}")
            .trigger(**trigger)
            .start()
        )

    def _files(self, layout: str, schema: str) -> DataFrame:
        storage.make_folder(self.spark, self.path(layout))
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
        return reader.option("maxFileAge", "36500d").parquet(self.path(layout))


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
