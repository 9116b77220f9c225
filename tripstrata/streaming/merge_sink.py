"""A sink that merges each micro-batch into a partitioned Parquet table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from tripstrata.sources import storage
from tripstrata.sources.scratch import ScratchFolder
from tripstrata.sources.tables import (
    is_complete,
    read_table,
    overwrite_with_metrics,
    replace_partitions,
    replace_table,
    create_small_dataframe,
)

PERIOD = "period"


class PartitionRewrite(NamedTuple):
    """The period partitions to overwrite and their complete replacement rows."""

    periods: list[str]
    rows: DataFrame


MergeFunction = Callable[[DataFrame, list[str]], PartitionRewrite]


@dataclass(frozen=True)
class MergedTable:
    """A table partitioned by period, where ``period_of`` is a SQL expression returning a row's period as a string."""

    spark: SparkSession
    path: str
    schema: str
    period_of: str

    def read(self, periods: list[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``periods``. The result is empty before the first batch."""
        if not is_complete(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        df = read_table(self.spark, self.path, f"{self.schema}, {PERIOD} string")
        return (df if periods is None else df.filter(col(PERIOD).isin(periods))).drop(
            PERIOD
        )

    def stored_periods(self) -> list[str]:
        prefix = f"{PERIOD}="
        names = storage.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def sink(
        self, checkpoint: str, merge_fn: MergeFunction
    ) -> Callable[[DataFrame, int], None]:
        """Return a ``foreachBatch`` function. ``merge_fn`` maps a batch and its periods to a ``PartitionRewrite``.

        Partition overwrites are not atomic, and a merge must not read its own output. The result is therefore fully
        staged under the checkpoint and recorded in a manifest first. A replayed batch republishes the staged data.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            work_dir = f"{checkpoint}/merges/{batch_id}"
            with ScratchFolder(self.spark, "batch", parent=work_dir) as scratch:
                # Evaluating the batch updates the query's state, so materialize it exactly once, even on replay.
                metrics = overwrite_with_metrics(
                    batch_df, scratch.path, periods=collect_set(expr(self.period_of))
                )
                if metrics["periods"] and not storage.exists(
                    self.spark, f"{work_dir}/published.json"
                ):
                    updates_df = read_table(self.spark, scratch.path, batch_df.schema)
                    self._apply(
                        partial(merge_fn, updates_df, sorted(metrics["periods"])),
                        work_dir,
                    )

        return write_batch

    def _apply(self, merge_fn: Callable[[], PartitionRewrite], work_dir: str) -> None:
        staging_dir = None
        if (
            manifest := storage.read_record(self.spark, f"{work_dir}/prepared.json")
        ) is None:
            rewrite = merge_fn()
            staging_dir = ScratchFolder(self.spark, "rows", parent=work_dir)
            replace_table(rewrite.rows, staging_dir.path)
            manifest = {"periods": rewrite.periods, "rows": staging_dir.path}
            storage.write_record(self.spark, f"{work_dir}/prepared.json", manifest)
        staged_df = read_table(self.spark, manifest["rows"], self.schema).withColumn(
            PERIOD, expr(self.period_of)
        )
        replace_partitions(
            staged_df.hint("rebalance", PERIOD), self.path, PERIOD, manifest["periods"]
        )
        storage.write_record(
            self.spark, f"{work_dir}/published.json", {"periods": manifest["periods"]}
        )
        if staging_dir is not None:
            staging_dir.discard()
