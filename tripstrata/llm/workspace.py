"""Intermediate tables for multi-step operators, stored in the shared folder so they survive executor loss."""

from typing import Any, Self

from pyspark.sql import Column, DataFrame

from tripstrata.session import with_observation, temporary_setting
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import overwrite_and_read

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Tracks materialized tables. A ``with`` block deletes them on exit; otherwise they remain for lazy reads."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and free its upstream shuffle files."""
        folder = ScratchFolder(df.sparkSession, self._purpose)
        try:
            with temporary_setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
                materialized_df = overwrite_and_read(df, f"{folder.path}/rows")
        except BaseException:
            folder.discard()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def store_and_measure(
        self, df: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` like ``store`` and collect ``aggregates`` as observed metrics during the write."""
        observed_df, observation = with_observation(df, aggregates)
        return self.store(observed_df), observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this workspace did not store."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)
