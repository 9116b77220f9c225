"""Tests on megabyte-scale synthetic documents, with the expected matches at the very end of the text."""

import pytest

from tests.llm.corpus import QUESTION, replace_words, generate_text, write_corpus
from tripstrata.llm import queries

N_WORDS = 400_000
LONG_TEXT = generate_text(40, N_WORDS)
TEXT_SUFFIX = f"MIT License {QUESTION}"
EDIT_POSITIONS = range(1000, N_WORDS, 1000)
ROWS = [
    (1, LONG_TEXT),
    (2, f"{replace_words(LONG_TEXT, *EDIT_POSITIONS)} {TEXT_SUFFIX}"),
    (3, "z" * 1_000_000),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("long"), ROWS)
    return lambda query, column: [
        row[column] for row in query(spark, data_dir).orderBy("doc_id").collect()
    ]


def test_finds_matches_at_end_of_long_text(results):
    assert results(queries.license_labels, "first_word") == [None, N_WORDS, None]
    assert results(queries.benchmark_contamination, "n_hit") == [0, 30, 0]
    assert results(queries.document_languages, "lang_pred") == ["en"] * 3


def test_clusters_long_near_duplicates_and_removes_shared_spans(results):
    assert results(queries.near_duplicate_components, "component_id") == [1, 1, 3]
    assert results(queries.repeated_bytes, "n_spans") == [
        len(EDIT_POSITIONS) + 1,
        len(EDIT_POSITIONS) + 1,
        1,
    ]


def test_tokenizes_long_texts_without_truncation(results):
    first, second, third = results(queries.stored_token_records, "n_tokens")
    assert N_WORDS < first < second and third > 100_000
