import zlib
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, read_stored_rows
from tripstrata.llm import queries
from tripstrata.llm.language_id import fit_language_model, identify_languages
from tripstrata.llm.viterbi import decode_spans
from tripstrata.sources.tables import create_small_dataframe

# Synthetic test languages, each defined by its alphabet.
ALPHABETS = {"soft": "aeilmnou", "hard": "aekrstxz", "greek": "αβγδελμο"}


@pytest.mark.parametrize("penalty", [0.5, 3.0, 40.0])
def test_viterbi_decoding_finds_optimal_score_for_each_sequence(penalty):
    scores = np.random.default_rng(0).normal(size=(1500, 3))
    bounds = np.array([0, 0, 1, 256, 1300, 1300, 1500])
    spans = decode_spans(scores, bounds, penalty)
    for seq_id, (seq_start, seq_end) in enumerate(pairwise(bounds)):
        best_scores, path = np.zeros(3), spans[spans[:, 0] == seq_id]
        for step_scores in scores[seq_start:seq_end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        assert [
            step for _, start, end, _ in path for step in range(start, end)
        ] == list(range(seq_start, seq_end))
        actual = sum(
            scores[start:end, label].sum() for _, start, end, label in path
        ) - penalty * max(len(path) - 1, 0)
        assert actual == pytest.approx(best_scores.max())


def test_splits_mixed_language_text_but_ignores_single_foreign_word(spark):
    examples = [
        (generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    examples += [(None, "soft"), ("text", None)]
    model = fit_language_model(
        create_small_dataframe(spark, examples, "text string, lang string")
    )
    soft, hard, greek = (
        generate_text(50, size, ALPHABETS[lang])
        for lang, size in (("soft", 60), ("hard", 25), ("greek", 2))
    )
    rows = [
        (0, f"{soft}. {hard.upper()}, «{greek}»"),
        (1, f"{soft} xzkrst {soft}"),
        (2, "これは"),
        (3, "́ 12"),
    ]
    mixed, foreign_word, unknown, no_letters = sorted(
        identify_languages(documents(spark, rows), model).collect()
    )

    assert [
        (mixed.text[span.start : span.stop].lower(), span.lang)
        for span in mixed.lang_spans
    ] == [
        (soft, "soft"),
        (hard, "hard"),
        (greek, "greek"),
    ]
    assert mixed.lang_pred == "soft" and 0.6 < mixed.score < 0.8
    assert [span.lang for span in foreign_word.lang_spans] == ["soft"]
    assert unknown.lang_pred in ALPHABETS and unknown.score == 0
    assert (no_letters.lang_pred, no_letters.score, no_letters.lang_spans) == (
        "und",
        0,
        [],
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, columns=["doc_id", "lang"]))
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, any_corpus):
    rows = queries.document_languages(spark, any_corpus).collect()
    input_rows = read_stored_rows(any_corpus)
    assert len(rows) == len(input_rows) and all(0 <= row.score <= 1 for row in rows)
    ids_without_letters = {
        doc_id for doc_id, text in input_rows if not any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == ids_without_letters
