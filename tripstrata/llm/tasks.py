"""Helpers for running vectorized Python text processing on executors in size-bounded chunks."""

import io
import re
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tripstrata
from tripstrata.llm.arrays import sizes_to_offsets, run_start_mask
from tripstrata.sources import storage
from tripstrata.sources.scratch import get_shared_folder

Columns = Mapping[str, Any]

CHUNK_BYTES = 4 * 1024 * 1024
ROW_BYTES = 32

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(tripstrata.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{get_shared_folder(spark)}/{package_dir.name}.zip"
    file_system, hadoop_path = storage.locate(spark, zip_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _split_on_value_change(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    run_starts = np.flatnonzero(run_start_mask(values)).tolist()
    return (batch[start:stop] for start, stop in pairwise([*run_starts, len(batch)]))


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose total ``sizes`` exceed ``limit`` by at most one row."""
    return _split_on_value_change(
        batch, sizes_to_offsets(sizes + ROW_BYTES)[:-1] // limit
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in chunks of about ``limit`` bytes of text. Individual texts are never split."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )


def groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows into (key, batch iterator) pairs. The input must be sorted by the integer column ``key_col``."""

    def iter_key_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_on_value_change(batch, batch[key_col].to_numpy())

    return groupby(iter_key_runs(), lambda run: run[key_col][0].as_py())


def get_texts(chunk: pa.RecordBatch) -> list[bytes]:
    return chunk["text"].to_pylist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk to any number of output rows with ``func``. Requires a binary ``text`` column."""
    return map_batches(df, lambda batches: map(func, iter_text_chunks(batches)), schema)


def annotate(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``func`` computes for each row from ``text`` and any ``extra_cols``.

    The other columns stay in the JVM, and no shuffle is required.
    """
    ship_package(docs_df.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def annotation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            yield pa.record_batch(func(chunk), schema=arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    result = annotation.asNondeterministic()(F.struct(text_bytes(), *extra_cols))
    # Reuse an output column name for the temporary struct to avoid colliding with other columns.
    temp_col = struct.names[0]
    return docs_df.withColumn(temp_col, result).withColumns(
        {name: col(temp_col)[name] for name in struct.names}
    )


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing folder for ``open_folder``, resolving Hadoop mount points."""
    file_system, hadoop_path = storage.locate(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", file_system.resolvePath(hadoop_path).toUri().toASCIIString()
    )


def open_folder(uri: str) -> pyarrow.fs.FileSystem:
    """Return a PyArrow file system rooted at ``uri`` for use inside a task."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    return pyarrow.fs.SubTreeFileSystem(path, file_system)
