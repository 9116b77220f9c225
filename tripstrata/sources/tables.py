"""Utilities for reading Parquet tables and overwriting them in full or by partition."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.errors import LayoutConflictError, MissingInput
from tripstrata.session import with_observation
from tripstrata.sources import storage
from tripstrata.sources.storage import SUCCESS_MARKER

STREAM_METADATA_DIR = "_spark_metadata"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last full write finished. File sink tables always qualify, as they expose only committed files."""
    return any(
        storage.exists(spark, f"{path}/{marker}")
        for marker in (SUCCESS_MARKER, STREAM_METADATA_DIR)
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a fully written table. The explicit schema avoids an inference job and preserves an empty table's columns."""
    if not is_complete(spark, path):
        raise MissingInput(
            f"{path} is missing or was only partly written; run the job that builds it"
        )
    return spark.read.schema(schema).parquet(storage.escape_pattern(path))


def _create_overwrite_writer(rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options)


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table so that reruns are idempotent."""
    _create_overwrite_writer(rows, "static").partitionBy(*partition_by).parquet(path)


def overwrite_with_metrics(
    rows: DataFrame, path: str, /, **aggregates: Column
) -> dict[str, Any]:
    """Overwrite a table and return aggregate metrics observed during the write, avoiding a second scan."""
    observed_df, observation = with_observation(rows, aggregates)
    replace_table(observed_df, path)
    return observation.get


def overwrite_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back."""
    replace_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable[object]
) -> None:
    """Overwrite the partitions listed in ``values`` with ``rows``, leaving all others untouched.

    Spark's dynamic overwrite skips partitions that have no new rows, so those are truncated explicitly.
    """
    spark = rows.sparkSession
    if _has_matching_entry(spark, path, "{part-*,*=*}") and not _has_matching_entry(
        spark, path, f"{column}=*"
    ):
        raise LayoutConflictError(
            f"{path} is not split by {column}, so it cannot be replaced in parts; use another folder"
        )
    partition_dirs = [f"{path}/{column}={value}" for value in values]
    old_files = {
        partition_dir: storage.find_any_entry(spark, partition_dir)
        for partition_dir in partition_dirs
    }
    if partition_dirs:
        _create_overwrite_writer(rows, "dynamic").partitionBy(column).parquet(path)
    for partition_dir, old_file in old_files.items():
        if old_file and storage.exists(spark, old_file):
            replace_table(
                create_small_dataframe(spark, [], rows.drop(column).schema),
                partition_dir,
            )
    if not is_complete(spark, path):
        storage.write_text(spark, f"{path}/{SUCCESS_MARKER}", "")


def _has_matching_entry(spark: SparkSession, path: str, name_pattern: str) -> bool:
    return storage.matches_any(spark, f"{storage.escape_pattern(path)}/{name_pattern}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from metadata rows, such as file names. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
