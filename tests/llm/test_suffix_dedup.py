import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import documents, generate_text, read_stored_rows
from tripstrata.llm import collection_bwt, queries
from tripstrata.llm.suffix_dedup import remove_repeated_substrings
from tripstrata.llm.tasks import open_folder


def reference_suffix_dedup(rows, window):
    """Yield the ID, original bytes, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining


@pytest.mark.parametrize(
    ("block_rows", "max_prefix"), [(1, 4), (7, 300), (64, 6), (10_000, 300)]
)
def test_bwt_and_lcp_match_sorted_suffix_reference(
    tmp_path, monkeypatch, block_rows, max_prefix
):
    monkeypatch.setattr(collection_bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    strings = [
        bytes(rng.choices(b"\x00aaaab\xff", k=rng.randint(0, 16))) for _ in range(14)
    ] + [b"abab"] * 2
    strings.sort(key=len, reverse=True)
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )

    bwt, lcp, full_string_rows = collection_bwt.build(
        strings, max_prefix, open_folder(tmp_path.as_uri())
    )
    assert bwt.tolist() == [
        strings[i][offset - 1] if offset else 0 for _, i, offset in suffixes
    ]
    prefix_lengths = [
        len(commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [min(length, max_prefix) for length in [0, *prefix_lengths]]
    assert [suffixes[row][1:] for row in full_string_rows] == [
        (i, 0) for i in range(len(strings))
    ]
    assert not list(tmp_path.iterdir())


def test_removed_bytes_match_sliding_window_reference(spark, any_corpus):
    assert Counter(
        map(tuple, queries.repeated_bytes(spark, any_corpus).collect())
    ) == Counter(
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, spans, remaining in reference_suffix_dedup(
            read_stored_rows(any_corpus), 200
        )
    )


@pytest.mark.parametrize("max_pieces_per_anchor", [1, 5, 1000])
def test_splitting_skewed_anchors_preserves_results(spark, max_pieces_per_anchor):
    rng = random.Random(2)
    passage = generate_text(20, 15)
    texts = [
        generate_text(n, 3)
        + passage[rng.randint(0, 30) : rng.randint(45, 90)]
        + generate_text(-n, 3)
        for n in range(100, 220)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=150)) for _ in range(30)] + [
        "xy" * 40,
        "q" * 24,
        "r" * 25,
    ]
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), window=24, max_pieces_per_anchor=max_pieces_per_anchor
    )
    assert sorted(
        (r.doc_id, list(map(tuple, r.removed_spans)), r.kept, r.spans)
        for r in deduped_df.collect()
    ) == [
        (doc_id, spans, remaining, "extra")
        for doc_id, _, spans, remaining in reference_suffix_dedup(rows, 24)
    ]


def test_removed_spans_can_expand_to_utf8_character_boundaries(spark):
    # The characters before the repeated substring share their last UTF-8 byte; those after it share their first.
    rows = [(1, "left é0123456789abcdefé right"), (2, "up ©0123456789abcdefè down")]
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), window=16, whole_characters=True
    ).select("doc_id", "kept")
    assert dict(deduped_df.collect()) == {1: b"left  right", 2: b"up  down"}
