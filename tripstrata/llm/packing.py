"""Pack tokenized documents into fixed-length training sequences with little padding and few document splits.

``tokenize_and_split_documents`` produces pieces, ``pack`` assigns each a sequence and an offset, and
``assemble_sequences`` concatenates their token ids. The driver plans packing patterns from a length histogram alone and
broadcasts them as a small slot table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
)

from tripstrata.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from tripstrata.llm.cutting_stock import plan_patterns, choose_size_classes
from tripstrata.llm.tasks import Columns, map_chunks, text_bytes, get_texts
from tripstrata.llm.tokenizing import ID_BYTES, Encoder
from tripstrata.llm.workspace import Workspace
from tripstrata.sources.tables import create_small_dataframe

SEQUENCE_TOKENS = 4096
N_RANK_BUCKETS = 1024
SLOT_SCHEMA = "size_class int, first_rank bigint, stop_rank bigint, per_sequence bigint, first_sequence bigint"


def tokenize_and_split_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full-length pieces and a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in its document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields one piece containing only the end token. Rows are not
    deduplicated, and other columns are dropped.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, bounds = broadcast_encoder.value.encode(get_texts(chunk))
        doc_tokens = np.diff(bounds)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = sizes_to_parent_indices(n_pieces)
        start = capacity * concat_ranges(0, n_pieces)
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), ID_BYTES * sizes_to_offsets(length)
            ),
        }

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    return map_chunks(
        texts,
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_classes: int = 256
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece, given its ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, filled contiguously from offset 0 and never exceed ``capacity``. For planning,
    lengths are rounded up into at most ``max_classes`` size classes. Pieces in a class are ranked by hash to randomize
    corpus order, then assigned to its slots by rank; every row gets its own slot, including duplicates and rows with a
    null id. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input yields no sequences.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    key_exprs = [
        "monotonically_increasing_id() AS piece_id",
        "length",
        "xxhash64(doc_id, start) AS draw",
    ]
    materialized = Workspace("pieces").store(
        pieces.selectExpr(*key_exprs, "struct(*) AS piece")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    sizes = choose_size_classes(lengths, counts, max_classes)
    classes = np.searchsorted(sizes, lengths)
    plan = (
        plan_patterns(sizes, np.bincount(classes, counts), capacity)
        if histogram
        else []
    )

    # Both tables are bounded by the capacity and the number of classes, so they are safe to broadcast.
    class_table = create_small_dataframe(
        spark, zip(lengths.tolist(), classes.tolist()), "length bigint, size_class int"
    )
    slot_table = create_small_dataframe(spark, _allocate_slots(plan), SLOT_SCHEMA)
    assignments = (
        _rank_within_class(
            materialized.drop("piece").join(broadcast(class_table), "length"),
            len(sizes),
        )
        .join(broadcast(slot_table), "size_class")
        .filter("rank >= first_rank AND rank < stop_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size_class"), "rank"
    )
    piece_offsets = assignments.select(
        "piece_id",
        "sequence_id",
        (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
    )
    return materialized.join(piece_offsets, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def _allocate_slots(plan: list[tuple[np.ndarray, int]]) -> list[tuple]:
    """Map rank ranges within each size class to the sequences of each packing pattern."""
    slots, next_rank, next_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for size_class in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(size_class, 0)
            per_sequence = int(pattern[size_class])
            next_rank[size_class] = first_rank + n_sequences * per_sequence
            slots.append(
                (
                    size_class,
                    first_rank,
                    next_rank[size_class],
                    per_sequence,
                    next_sequence,
                )
            )
        next_sequence += n_sequences
    return slots


def _rank_within_class(pieces: DataFrame, n_classes: int) -> DataFrame:
    """Rank pieces from 0 within each size class, using ``N_RANK_BUCKETS`` buckets so no task sorts a whole class."""
    pieces = pieces.withColumn("lane", pmod("draw", lit(N_RANK_BUCKETS)))
    size_class, bucket, count = map(
        np.asarray, pieces.groupBy("size_class", "lane").count().toArrow().columns
    )
    counts = np.zeros((n_classes, N_RANK_BUCKETS), np.int64)
    counts[size_class, bucket] = count
    bucket_offsets = enumerate((counts.cumsum(axis=1) - counts).tolist())
    offset_table = create_small_dataframe(
        pieces.sparkSession, bucket_offsets, "size_class int, before array<bigint>"
    )
    bucket_window = Window.partitionBy("size_class", "lane").orderBy(
        "draw", "length", "piece_id"
    )
    numbered = pieces.withColumn("number", row_number().over(bucket_window)).join(
        broadcast(offset_table), "size_class"
    )
    return numbered.withColumn("rank", expr("before[int(lane)] + number - 1"))


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``ids``, unpadded ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can be batched as is.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(ids, ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
