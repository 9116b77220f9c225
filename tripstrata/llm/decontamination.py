"""Benchmark contamination detection for training documents, using a word-level FM-index per shard.

The documents are not shuffled. Each task indexes one shard at a time, runs a backward search for every benchmark
n-gram, locates the occurrences and merges them into spans.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tripstrata.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    distinct,
    flatten_spans,
    merge_spans,
    sizes_to_parent_indices,
    concat_ranges,
)
from tripstrata.llm.fm_index import FMIndex
from tripstrata.llm.tasks import ROW_BYTES, Columns, annotate, text_bytes, get_texts
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tripstrata.llm.workspace import Workspace

SHARD_BYTES = 2 * 1024 * 1024
BENCHMARK_BLOCK_BYTES = 8 * 1024 * 1024
ABSENT, SEPARATOR, FIRST_WORD = 0, 1, 2


class BenchmarkNgrams:
    """The n-grams to search for: every ``width`` consecutive words of an item, or the whole item if it is shorter."""

    def __init__(self, items: Sequence[Row], width: int) -> None:
        words = Words([bytes(item.text) for item in items], PUNCTUATION_SPLIT_TABLE)
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
        )
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.vocabulary, self.codes = words.encode()
        self.items = sizes_to_parent_indices(ngram_counts)
        self.starts = concat_ranges(words.bounds[:-1], ngram_counts)
        self.lengths = np.minimum(words.counts, width)[self.items]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Adds ``n_words``,
    ``hit_spans`` (merged, zero-based word spans to remove), ``n_hit`` (their word count), ``item_ids`` (sorted as
    strings) and ``contaminated`` (at least one word and at least ``min_percent`` of all words match).

    A null or empty document or item has no words and matches nothing. Item ids are deduplicated, and a null id becomes
    the empty string. Document rows are evaluated independently, so duplicates and null ids need no special handling.
    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), text_bytes()
    )
    total_bytes = (
        items.agg(F.sum(length("text") + octet_length("item_id") + ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1

    workspace = Workspace("contamination")
    checkpoint = None
    annotated = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block_id in range(n_blocks):
        if block_id:
            annotated = workspace.store(annotated)
            workspace.release(checkpoint)
            checkpoint = annotated
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).distinct()
        search = partial(
            _search_shard,
            docs.sparkSession.sparkContext.broadcast(
                BenchmarkNgrams(block.collect(), window)
            ),
        )
        schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
        annotated = annotate(
            annotated, search, schema, "hit_spans", "item_ids", chunk_bytes=SHARD_BYTES
        )
    return (
        annotated.withColumn("item_ids", sort_array(array_distinct("item_ids")))
        .withColumn(
            "n_hit",
            expr(
                "aggregate(hit_spans, 0L, (total, hit) -> total + hit.stop - hit.start)"
            ),
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def _search_shard(block: Broadcast, shard: pa.RecordBatch) -> Columns:
    """Search a shard for one benchmark block and merge the matches into each document's existing hits."""
    ngrams: BenchmarkNgrams = block.value
    words = Words(get_texts(shard), PUNCTUATION_SPLIT_TABLE)
    vocabulary, codes = words.encode()
    index = FMIndex(np.insert(codes + FIRST_WORD, words.bounds[1:], SEPARATOR))
    doc_starts = words.bounds + np.arange(len(shard) + 1)

    symbols = (
        pc.add(pc.index_in(ngrams.vocabulary, vocabulary), FIRST_WORD)
        .fill_null(ABSENT)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[ngrams.codes], ngrams.starts, ngrams.lengths
    )
    matched = np.flatnonzero(counts)
    # Identical n-grams share their index rows and length. Deduplicate them so that each phrase is located once.
    dedup_keys = first_rows[matched] * doc_starts[-1] + ngrams.lengths[matched]
    _, unique_indices, ngram_to_phrase = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    phrases = matched[unique_indices]
    positions = index.locate(concat_ranges(first_rows[phrases], counts[phrases]))
    phrase_ids = sizes_to_parent_indices(counts[phrases])
    doc_rows = np.searchsorted(doc_starts, positions, "right") - 1
    starts = positions - doc_starts[doc_rows]

    hits = (doc_rows, starts, starts + ngrams.lengths[phrases][phrase_ids])
    spans = merge_spans(
        *map(np.concatenate, zip(hits, flatten_spans(shard["hit_spans"]))), len(shard)
    )
    hit_rows, hit_items = _join_pairs(
        (doc_rows, phrase_ids), (ngram_to_phrase, ngrams.items[matched])
    )
    item_ids = _append_to_lists(
        shard["item_ids"], hit_rows, ngrams.item_ids.take(hit_items)
    )
    return {"n_words": words.counts, "hit_spans": spans, "item_ids": item_ids}


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


def _join_pairs(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join the left pairs (a, b) with the right pairs (b, c) on b and return the distinct pairs (a, c)."""
    (left_values, left_keys), (right_keys, right_values) = _distinct_pairs(
        *left
    ), _distinct_pairs(*right)
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, "right") - starts
    return _distinct_pairs(
        np.repeat(left_values, counts), right_values[concat_ranges(starts, counts)]
    )


def _append_to_lists(
    lists: pa.ListArray, rows: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Return the lists with each value appended to the list at its row index."""
    rows = np.concatenate(
        [sizes_to_parent_indices(lists.value_lengths().to_numpy()), rows]
    )
    order = np.argsort(rows, kind="stable")
    merged = pa.concat_arrays([lists.flatten().cast(values.type), values]).take(order)
    return to_list_array(
        merged, np.searchsorted(rows[order], np.arange(len(lists) + 1))
    )
