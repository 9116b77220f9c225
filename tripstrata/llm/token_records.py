"""Storage for token ids as checksummed record files, with a separate offset index for random access.

Dataset folder layout:

* ``records/`` holds one framed record per document (see ``framing``). The payload is the document's token ids as
  2-byte little-endian integers, or 4-byte integers if the vocabulary requires them.
* ``index/`` is a Parquet table with each record's ``doc_id``, ``file``, ``offset`` and ``n_tokens``.
* ``manifest.json`` stores the token id width and the totals. It is written last and marks the dataset as complete.

Each task attempt writes uniquely named files, and only the attempt that Spark commits appears in the index. A lost
executor can therefore leave orphaned files, but readers never open them.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tripstrata.errors import LayoutConflictError, MissingInput
from tripstrata.llm.arrays import to_binary_array, sizes_to_offsets, run_start_mask
from tripstrata.llm.framing import FRAME_OVERHEAD_BYTES, frame_records, unframe_records
from tripstrata.llm.tasks import (
    Columns,
    map_batches,
    open_folder,
    shuffle_partitions,
    split_batch_by_size,
    text_bytes,
    iter_text_chunks,
    get_texts,
    resolve_executor_uri,
)
from tripstrata.llm.tokenizing import ID_BYTES, Encoder
from tripstrata.operators.lookup import broadcast_if_small
from tripstrata.sources import storage
from tripstrata.sources.tables import read_table, overwrite_with_metrics

INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, n_tokens bigint, start_in_file bigint"
)
TARGET_FILE_BYTES = 256 * 1024 * 1024


def write_token_records(
    docs_df: DataFrame, encoder: Encoder, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order, in files of about ``file_bytes``.

    Null ids sort first, ties are broken by text hash, and duplicate rows are preserved. A null or empty text produces
    a record containing only the end token id, and empty input produces an empty dataset. Other columns are dropped.
    ``path`` must be empty or not yet exist.
    """
    spark = docs_df.sparkSession
    if storage.find_any_entry(spark, path):
        raise LayoutConflictError(
            f"{path} is not empty; token records are only written to a new folder"
        )
    storage.make_folder(spark, f"{path}/records")
    id_bytes = 2 if encoder.largest_id() < 1 << 16 else 4
    folder_uri = resolve_executor_uri(spark, f"{path}/records")
    write_partition = partial(
        _write_files,
        spark.sparkContext.broadcast(encoder),
        folder_uri,
        id_bytes,
        file_bytes,
    )
    texts_df = docs_df.select(col("doc_id").cast("bigint"), text_bytes()).withColumn(
        "tie", xxhash64("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    totals = overwrite_with_metrics(
        map_batches(sorted_df, write_partition, INDEX_SCHEMA),
        f"{path}/index",
        n_records=F.count("*"),
        n_tokens=coalesce(F.sum("n_tokens"), lit(0)),
    )
    storage.write_record(
        spark, f"{path}/manifest.json", {"id_bytes": id_bytes, **totals}
    )


def _write_files(
    encoder: Broadcast,
    folder_uri: str,
    id_bytes: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition's records and yield their index rows. File names sort in record order."""
    file_system = open_folder(folder_uri)
    chunks = iter_text_chunks(batches)
    for file_idx, first_chunk in zip(count(), chunks):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex}.records"
        written_bytes = written_tokens = 0
        with file_system.open_output_stream(file_name) as file:
            for chunk in chain([first_chunk], chunks):
                ids, bounds = encoder.value.encode(get_texts(chunk))
                packed_ids = ids.astype(f"<u{id_bytes}")
                records = frame_records(
                    [
                        packed_ids[start:stop].tobytes()
                        for start, stop in pairwise(bounds.tolist())
                    ]
                )
                file.write(b"".join(records))
                offsets = written_bytes + sizes_to_offsets(
                    [len(record) for record in records]
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(chunk)),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(bounds),
                    "start_in_file": written_tokens + bounds[:-1],
                }
                written_bytes, written_tokens = offsets[-1], written_tokens + len(ids)
                if written_bytes >= file_bytes:
                    break


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a dataset through its index, in stored order or in random order if ``shuffle_seed`` is set.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian 32-bit
    integers). A corrupt record fails the read with ``CorruptRecord``.
    """
    if (manifest := storage.read_record(spark, f"{path}/manifest.json")) is None:
        raise MissingInput(f"{path} holds no complete set of token records")
    index_df = read_table(spark, f"{path}/index", INDEX_SCHEMA)
    files_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    base = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    joined_df = index_df.join(
        broadcast_if_small(files_df.select("file", base.alias("file_start"))), "file"
    ).selectExpr(
        "doc_id", "file", "offset", "n_tokens", "file_start + start_in_file AS start"
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    n_partitions = max(
        shuffle_partitions(spark),
        manifest["n_tokens"] * manifest["id_bytes"] // TARGET_FILE_BYTES,
    )
    return map_batches(
        joined_df.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
            sort_key
        ),
        partial(
            _read_records,
            resolve_executor_uri(spark, f"{path}/records"),
            manifest["id_bytes"],
        ),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_records(
    folder_uri: str, id_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system = open_folder(folder_uri)
    for batch in batches:
        for index_rows in split_batch_by_size(
            batch, id_bytes * batch["n_tokens"].to_numpy()
        ):
            payloads = unframe_records(
                _fetch_record_bytes(file_system, index_rows, id_bytes)
            )
            ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype("<u4")
            n_tokens = [len(payload) // id_bytes for payload in payloads]
            yield {
                "doc_id": index_rows["doc_id"],
                "start": index_rows["start"],
                "n_tokens": n_tokens,
                "ids": to_binary_array(ids, ID_BYTES * sizes_to_offsets(n_tokens)),
            }


def _fetch_record_bytes(
    file_system: pa.fs.FileSystem, index_rows: pa.RecordBatch, id_bytes: int
) -> list[bytes]:
    """Fetch the raw records referenced by ``index_rows``, coalescing adjacent records into a single read."""
    starts = index_rows["offset"].to_numpy()
    stops = starts + FRAME_OVERHEAD_BYTES + id_bytes * index_rows["n_tokens"].to_numpy()
    is_range_start = run_start_mask(
        index_rows["file"].dictionary_encode().indices.to_numpy()
    )
    is_range_start[1:] |= starts[1:] != stops[:-1]
    records = []
    for lo, hi in pairwise([*np.flatnonzero(is_range_start).tolist(), len(index_rows)]):
        offset = starts[lo]
        with file_system.open_input_file(index_rows["file"][lo].as_py()) as file:
            data = file.read_at(stops[hi - 1] - offset, offset)
        records += [
            data[start:stop]
            for start, stop in zip(starts[lo:hi] - offset, stops[lo:hi] - offset)
        ]
    return records
