import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import documents, split_words, read_stored_rows
from tripstrata.llm import queries
from tripstrata.llm.decontamination import find_contamination
from tripstrata.llm.fm_index import FMIndex, build_suffix_array
from tripstrata.sources.tables import create_small_dataframe


def reference_contamination(rows, items, ngram_size):
    """Yield the ID, word count, matched word positions and matched benchmark item IDs for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), hit_positions, sorted(matched_ids)


def test_fm_index_finds_all_occurrences():
    text = np.concatenate(
        [np.random.default_rng(0).integers(1, 4, 400), np.tile([5, 1], 100)]
    )
    terminated = [*text.tolist(), 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(text)
    starts = np.arange(0, 590, 7)
    lengths = np.arange(85) % 9 + 1
    for start, length, first_row, count in zip(
        starts, lengths, *index.search(text[::-1], starts, lengths)
    ):
        pattern = text[::-1][start : start + length].tolist()
        expected = [
            offset
            for offset in range(len(text))
            if terminated[offset : offset + length] == pattern
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_contamination_matches_sliding_window_reference(spark, any_corpus):
    items = read_stored_rows(any_corpus, "benchmark", ["item_id", "text"])
    assert Counter(
        map(tuple, queries.benchmark_contamination(spark, any_corpus).collect())
    ) == Counter(
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < n <= 20 * len(hits),
        )
        for doc_id, n, hits, ids in reference_contamination(
            read_stored_rows(any_corpus), items, 13
        )
    )


def test_merges_spans_across_benchmark_blocks(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 30))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(3, 8))))
        for item_id in range(12)
    ]
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    actual = sorted(
        find_contamination(
            documents(spark, rows), benchmark, window=4, block_bytes=200
        ).collect()
    )
    for row, (_, n_words, hits, item_ids) in zip(
        actual, reference_contamination(rows, items, 4), strict=True
    ):
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hits)
        assert all(
            left.stop < right.start
            for left, right in zip(row.hit_spans, row.hit_spans[1:])
        )
        assert (row.n_words, row.n_hit, row.item_ids, row.score) == (
            n_words,
            len(hits),
            item_ids,
            "extra",
        )
