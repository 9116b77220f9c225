"""Build each document's set of word shingles, sorted by ascending document frequency across the corpus.

Exploding to one row per shingle would be many times the size of the corpus. Instead, documents are hash-partitioned
into blocks and shingle hashes into buckets, and the number of each scales with the corpus to keep them small. A block
sends each bucket one packed message of its shingles and gets back those that also occur in another document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from xxhash import xxh3_128_digest

from tripstrata.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    distinct,
    run_start_mask,
)
from tripstrata.llm.tasks import (
    ROW_BYTES,
    Columns,
    groups,
    map_batches,
    text_bytes,
    iter_text_chunks,
    get_texts,
)
from tripstrata.llm.words import WHITESPACE_SPLIT_TABLE, Words
from tripstrata.llm.workspace import Workspace

BLOCK_BYTES = 3 * 1024 * 1024
LEVELS_PER_DOUBLING = 6
MESSAGE_SCHEMA = "block int, bucket int, shingles binary, counts binary"
SHINGLE_SET_SCHEMA = (
    "doc_id bigint, variant int, size bigint, digest binary, shared array<bigint>"
)


def build_shingle_sets(
    workspace: Workspace, docs: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``variant`` (a text hash) and the ``size`` of its shingle set.

    If at least ``percent`` percent of a set's shingles occur in other documents, the row also gets a ``digest`` of the
    set and the 64-bit hashes of those ``shared`` shingles in global frequency order. Other sets cannot reach the
    similarity threshold, so both columns are null.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), F.hash("text").alias("variant"), text_bytes()
    )
    total_bytes = texts.agg(F.sum(length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "variant"), lit(n_blocks)).cast("int")
    )

    partial_counts = map_batches(
        _repartition_and_sort(texts, "block"),
        partial(_emit_partial_counts, width, n_blocks),
        MESSAGE_SCHEMA,
    )
    doc_freqs = workspace.store(
        map_batches(
            _repartition_and_sort(partial_counts, "bucket"),
            _aggregate_document_frequencies,
            MESSAGE_SCHEMA,
        )
    )
    freqs_and_texts = texts.unionByName(doc_freqs, allowMissingColumns=True).withColumn(
        "turn", 2 * col("block") + col("text").isNotNull().cast("int")
    )
    blocks = freqs_and_texts.repartition("block").sortWithinPartitions("turn")
    sets = workspace.store(
        map_batches(
            blocks,
            partial(_sort_sets_by_frequency, width, percent, n_blocks),
            SHINGLE_SET_SCHEMA,
        )
    )
    workspace.release(doc_freqs)
    return sets


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _extract_distinct_shingles(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [
        distinct(shingles)
        for shingles in Words(get_texts(chunk), WHITESPACE_SPLIT_TABLE).shingles(width)
    ]


def _build_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket id above the low 32 hash bits. Key collisions inflate frequencies but never drop a match."""
    return ((shingles >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        shingles & 0xFFFFFFFF
    )


def _unpack(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages[column].to_pylist()), dtype)


def _message_sizes(messages: pa.Table) -> np.ndarray:
    return pc.binary_length(messages["shingles"]).to_numpy() // 4


def _emit_partial_counts(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit each block's partial document counts per shingle, packed by bucket."""
    for block, block_batches in groups(batches, "block"):
        for chunk in iter_text_chunks(block_batches):
            keys = np.sort(
                _build_count_keys(
                    np.concatenate(_extract_distinct_shingles(chunk, width)), n_buckets
                )
            )
            run_starts = np.flatnonzero(run_start_mask(keys))
            keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
            offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
            yield {
                "block": np.full(len(offsets) - 1, block),
                "bucket": keys[offsets[:-1]] >> 32,
                "shingles": to_binary_array(keys.astype(np.uint32), 4 * offsets),
                "counts": to_binary_array(counts.astype(np.uint32), 4 * offsets),
            }


def _aggregate_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Filter each message to the shingles found in two or more documents, with log-scaled document frequencies."""
    for _, bucket_batches in groups(batches, "bucket"):
        messages = pa.Table.from_batches(bucket_batches)
        shingles = _unpack(messages, "shingles", np.uint32)
        _, inverse = np.unique(shingles, return_inverse=True)
        doc_freqs = np.bincount(inverse, _unpack(messages, "counts", np.uint32))[
            inverse
        ]
        shared = np.flatnonzero(doc_freqs > 1)
        offsets = np.searchsorted(shared, sizes_to_offsets(_message_sizes(messages)))
        yield {
            "block": messages["block"].to_numpy(),
            "bucket": messages["bucket"].to_numpy(),
            "shingles": to_binary_array(shingles[shared], 4 * offsets),
            "counts": to_binary_array(
                (LEVELS_PER_DOUBLING * np.log2(doc_freqs[shared])).astype(np.uint8),
                offsets,
            ),
        }


def _sort_sets_by_frequency(
    width: int, percent: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load each block's document frequencies, then use them to sort the shingle sets of its documents."""
    freqs_by_block = {}
    for sort_key, group_batches in groups(batches, "turn"):
        block, is_text_group = divmod(sort_key, 2)
        if is_text_group:
            keys, log_freqs = freqs_by_block.get(
                block, (np.zeros(0, np.uint64), np.zeros(0, np.uint8))
            )
            for chunk in iter_text_chunks(group_batches):
                sets = _extract_distinct_shingles(chunk, width)
                indices = pc.index_in(
                    _build_count_keys(np.concatenate(sets), n_buckets), pa.array(keys)
                )
                yield _build_set_columns(
                    chunk,
                    sets,
                    pa.array(log_freqs).take(indices).fill_null(0).to_numpy(),
                    percent,
                )
        else:
            messages = pa.Table.from_batches(group_batches)
            buckets = np.repeat(
                messages["bucket"].to_numpy().astype(np.uint64),
                _message_sizes(messages),
            )
            keys = buckets << 32 | _unpack(messages, "shingles", np.uint32)
            freqs_by_block = {block: (keys, _unpack(messages, "counts", np.uint8))}


def _build_set_columns(
    chunk: pa.RecordBatch, sets: list[np.ndarray], log_freqs: np.ndarray, percent: int
) -> Columns:
    sizes = [len(shingles) for shingles in sets]
    digests = [None] * len(sets)
    shared = [None] * len(sets)
    for row, (start, stop) in enumerate(pairwise(sizes_to_offsets(sizes).tolist())):
        n_shared = np.count_nonzero(log_freqs[start:stop])
        if n_shared and 100 * n_shared >= percent * sizes[row]:
            digests[row] = xxh3_128_digest(sets[row].tobytes())
            shared[row] = sets[row][
                np.argsort(log_freqs[start:stop], kind="stable")[-n_shared:]
            ].view(np.int64)
    return {
        "doc_id": chunk["doc_id"],
        "variant": chunk["variant"],
        "size": sizes,
        "digest": digests,
        "shared": shared,
    }
