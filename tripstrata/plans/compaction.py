"""Compact a silver table into a fixed number of evenly sized files."""

import logging
import math
import uuid
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tripstrata.errors import CountMismatchError, LayoutConflictError
from tripstrata.operators.lookup import estimate_row_bytes, with_join_strategy
from tripstrata.plans.silver import LOAD_JOURNAL_DIR, Staging
from tripstrata.plans.yearly import PARTITION_COLUMN
from tripstrata.sources import storage
from tripstrata.sources.feeds import Feed
from tripstrata.sources.scratch import materialize_with_metrics
from tripstrata.sources.tables import STREAM_METADATA_DIR, read_table, replace_table

logger = logging.getLogger(__name__)

DEFAULT_FILES = 48
VERIFIED_RECORD = "_verified.json"


@dataclass(frozen=True)
class FileSizes:
    """File count and size statistics, in bytes, for a table's data files."""

    files: int
    smallest: int
    largest: int
    total: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        files = storage.read_file_listing(spark, [storage.escape_pattern(path)])
        stats = files.agg(
            count("*"), F.min("length"), F.max("length"), F.sum("length")
        ).first()
        return cls(*(stat or 0 for stat in stats))

    def __str__(self) -> str:
        return f"{self.files} files of {self.smallest:,} to {self.largest:,} bytes, {self.total:,} in all"


class CompactionResult(NamedTuple):
    rows: int
    before: FileSizes
    after: FileSizes
    old_files_at: str


def estimate_file_count(staging: Staging, feed: Feed, megabytes: int) -> int:
    """Estimate a feed's file count for a target file size. One task writes each file, so this suits large tables."""
    return max(
        1,
        math.ceil(
            FileSizes.of(staging.spark, staging.path(feed)).total / (megabytes * 2**20)
        ),
    )


def compact(
    staging: Staging, feed: Feed, files: int = DEFAULT_FILES
) -> CompactionResult:
    """Compact a feed's silver table into at most ``files`` files without changing its rows.

    The new files are written to a temporary directory and swapped in only after the row count is verified. The old
    files are moved to ``_replaced`` for manual cleanup. Tables partitioned by year or source file keep their
    partitions, columns and load journal, at the cost of one extra file per partition. Streaming tables are rejected
    because their metadata log references the existing files.
    """
    spark, path = staging.spark, staging.path(feed)
    temp_path = f"{staging.folder}/_compacting/{feed.service}"
    if not storage.exists(spark, path) and storage.exists(
        spark, f"{temp_path}/{VERIFIED_RECORD}"
    ):
        logger.info(
            "an earlier compaction stopped between its two renames; finishing it"
        )
        storage.rename(spark, temp_path, path)

    schema, partition_cols = _get_table_layout(staging, feed)
    trips = read_table(spark, path, schema).select(StructType.fromDDL(schema).names)
    sizes_before = FileSizes.of(spark, path)
    row_count, repartitioned_df = _repartition_evenly(trips, files)
    replace_table(repartitioned_df, temp_path, partition_cols)
    if (written_count := read_table(spark, temp_path, schema).count()) != row_count:
        raise CountMismatchError(
            f"{path} holds {row_count} rows but its compacted copy {written_count}; the table was left as it is"
        )
    for record in staging.loads(feed).records():
        storage.Journal(spark, f"{temp_path}/{LOAD_JOURNAL_DIR}").append(record)
    storage.write_record(spark, f"{temp_path}/{VERIFIED_RECORD}", {"rows": row_count})

    backup_path = f"{staging.folder}/_replaced/{feed.service}-{uuid.uuid4().hex}"
    storage.rename(spark, path, backup_path)
    storage.rename(spark, temp_path, path)
    result = CompactionResult(
        row_count, sizes_before, FileSizes.of(spark, path), backup_path
    )
    logger.info("compacted %d rows from %s to %s; the old files are in %s", *result)
    return result


def _get_table_layout(staging: Staging, feed: Feed) -> tuple[str, list[str]]:
    """Return the schema and partition columns expected by the job that maintains the table."""
    spark, path = staging.spark, staging.path(feed)
    if storage.exists(spark, f"{path}/{STREAM_METADATA_DIR}"):
        raise LayoutConflictError(
            f"{path} is kept by a stream, whose log would no longer match compacted files"
        )
    if staging.is_kept_by_file(feed):
        return f"revision int, {feed.silver_schema}, file_month date", ["file_month"]
    if storage.matches_any(
        spark, f"{storage.escape_pattern(path)}/{PARTITION_COLUMN}=*"
    ):
        return f"{feed.silver_schema}, {PARTITION_COLUMN} int", [PARTITION_COLUMN]
    return feed.silver_schema, []


def _repartition_evenly(df: DataFrame, num_partitions: int) -> tuple[int, DataFrame]:
    """Return a file-backed table's row count and its rows split into evenly sized partitions.

    A row's global position is its index within its file plus the row count of all preceding files. Partitioning by
    position stays balanced with duplicate rows, is deterministic across task retries, and keeps adjacent months
    together, whereas a round-robin shuffle would spread them across every file.
    """
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS index"
    )
    start_offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets = indexed_df.groupBy("file").count().withColumn("start", start_offset)
    offsets, metrics = materialize_with_metrics(
        offsets, rows=F.sum("count"), bytes=F.sum(estimate_row_bytes(offsets))
    )
    row_count = metrics["rows"] or 0
    rows_per_partition = max(1, -(-row_count // num_partitions))
    joined_df = indexed_df.join(
        with_join_strategy(offsets, metrics["bytes"] or 0), "file"
    )
    with_partition_id = joined_df.selectExpr(
        *df.columns, f"int((start + index) div {rows_per_partition}) AS slice"
    )
    return row_count, with_partition_id.repartitionById(num_partitions, "slice").drop(
        "slice"
    )
