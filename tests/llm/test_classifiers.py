"""Tests for the toxicity and quality classifiers, using synthetic texts and labels."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, read_stored_rows
from tripstrata.llm import queries
from tripstrata.llm.hashed_terms import sample_training_data
from tripstrata.llm.quality import text_terms, train_ordinal
from tripstrata.llm.toxicity import train_factorization_machine, word_sets
from tripstrata.sources.tables import create_small_dataframe

FILLER_WORDS = generate_text(30, 300).split()


def generate_texts_with_words(rng, word_lists):
    return [
        " ".join([*rng.sample(FILLER_WORDS, 12), *words]).encode()
        for words in word_lists
    ]


def test_factorization_machine_learns_interactions_that_linear_model_cannot():
    # Each word in the pairs is equally frequent in toxic and non-toxic texts, so none is predictive on its own.
    pairs = list(product(["rotten", "evicted"], ["martians", "apples"])) * 200
    labels = np.array(
        [pair in (("rotten", "martians"), ("evicted", "apples")) for pair in pairs]
    )
    rng = random.Random(0)
    features = word_sets(generate_texts_with_words(rng, pairs))
    held_out = generate_texts_with_words(rng, pairs)

    def accuracy(rank):
        return np.mean(
            (
                train_factorization_machine(features, labels, rank).probabilities(
                    held_out
                )
                >= 0.5
            )
            == labels
        )

    assert accuracy(rank=8) > 0.97 and accuracy(rank=0) < 0.7


def test_detects_toxic_word_in_long_benign_text():
    rng = random.Random(2)
    rare_words = generate_text(31, 3000).split()
    labels = np.arange(2000) % 10 == 0
    texts = generate_texts_with_words(
        rng, [rng.sample(rare_words, 30) + ["nitwit"] * int(toxic) for toxic in labels]
    )
    padding = " ".join(rare_words)
    benign_score, toxic_score = train_factorization_machine(
        word_sets(texts), labels
    ).probabilities([padding.encode(), f"{padding} nitwit".encode()])
    assert benign_score < 0.5 < toxic_score


def test_ordinal_model_learns_unevenly_spaced_grades():
    rng = random.Random(1)
    quality_words = ["clear", "sourced", "thorough", "balanced"]
    grades = [1, 2, 3, 5, 8]
    word_lists = [rng.sample(quality_words, rng.randint(0, 4)) for _ in range(800)]
    labels = np.array([grades[len(words)] for words in word_lists])
    model = train_ordinal(
        text_terms(generate_texts_with_words(rng, word_lists)), labels
    )
    probabilities = model.grade_probabilities(
        generate_texts_with_words(rng, word_lists)
    )
    assert model.grades.tolist() == grades and np.all(np.diff(model.thresholds) > 0)
    assert np.all(probabilities >= 0) and probabilities.sum(axis=1) == pytest.approx(1)
    assert np.mean(model.grades[probabilities.argmax(axis=1)] == labels) > 0.95
    assert (model.grade_probabilities([b"", b" ?! "]) @ model.grades).tolist() == [1, 1]


def test_models_handle_empty_or_single_class_training_data():
    assert train_factorization_machine(word_sets([]), np.zeros(0, bool)).probabilities(
        [b"", b"text"]
    ) == pytest.approx(0.25)
    model = train_ordinal(text_terms([b"text"]), np.array([4]))
    assert (model.grade_probabilities([b"", b"other"]) @ model.grades).tolist() == [
        4,
        4,
    ]


def test_training_sample_respects_size_limits(spark):
    docs = documents(
        spark,
        [(doc_id, f"word{doc_id:06d}") for doc_id in range(40)] * 2
        + [(40, "long " * 100)],
    )
    labels = create_small_dataframe(
        spark, [*enumerate(range(41))] * 2 + [(1, None)], "doc_id bigint, label int"
    )
    assert sorted(
        sample_training_data(docs, labels, word_sets, 100, 10_000)[1]
    ) == list(range(41))
    assert len(sample_training_data(docs, labels, word_sets, 7, 10_000)[0]) == 7
    assert len(sample_training_data(docs, labels, word_sets, 100, 125)[0]) == 12


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )


def test_quality_selection_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_stored_rows(medium_dir, "labels", ["doc_id", "quality", "toxic"])
    expected = {doc_id: (quality, toxic) == (1, 0) for doc_id, quality, toxic in labels}
    rows = queries.quality_grades(spark, medium_dir).collect()
    assert (
        np.mean(
            [
                row.selected == expected[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in expected
            ]
        )
        > 0.9
    )


def test_every_row_is_scored(spark, any_corpus):
    scores = [row.score for row in queries.toxicity_scores(spark, any_corpus).collect()]
    grades = queries.quality_grades(spark, any_corpus).collect()
    assert len(scores) == len(grades) == len(read_stored_rows(any_corpus))
    assert all(0 <= score <= 1 for score in scores)
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade + 1e-9 <= 2 + 2e-9
        for row in grades
    )
