"""Quality grades from an ordinal cumulative-link regression on hashed text (McCullagh, 1980).

A single weight vector gives each text a latent score, and ordered thresholds map it to cumulative grade probabilities:
``P(grade >= k) = sigmoid(score - threshold[k])``. The features are the text's words and binned text statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.llm.arrays import distinct, mix64, sizes_to_parent_indices
from tripstrata.llm.hashed_terms import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    SparseWeights,
    TermSets,
    compute_adaptive_l1_penalties,
    iter_minibatches,
    sigmoid,
    sample_training_data,
)
from tripstrata.llm.tasks import Columns, annotate, get_texts
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words

TRAINING_STEPS = 500
WEIGHT_RATE, THRESHOLD_RATE = 3.0, 0.3

CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"!,.:;?",
    b"\n",
    b" ",
)
SHARE_BIN_EDGES = np.array([0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
LENGTH_BIN_EDGES = np.array([1, 5, 10, 20, 30, 50, 100, 300, 1000, 10_000])


def text_terms(texts: Sequence[bytes]) -> TermSets:
    """Extract hashed features: words, plus threshold indicators for length, repetition and character-class ratios."""
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    ratios = np.array(
        [_shares(text, trigrams) for text, trigrams in zip(texts, words.shingles(3))]
    )
    ratio_indicators = (ratios[:, :, None] >= SHARE_BIN_EDGES).reshape(len(texts), -1)
    rows, indicator_ids = np.nonzero(
        np.hstack([ratio_indicators, words.counts[:, None] < LENGTH_BIN_EDGES])
    )
    hashes = np.append(words.hashes(), mix64(indicator_ids.astype(np.uint64) + 1))
    return TermSets.from_hashes(
        np.append(sizes_to_parent_indices(words.counts), rows), hashes, len(texts)
    )


def _shares(text: bytes, trigrams: np.ndarray) -> list[float]:
    lines = [line for line in text.splitlines() if line]
    return [
        *(
            (len(text) - len(text.translate(None, chars))) / max(len(text), 1)
            for chars in CHARACTER_CLASSES
        ),
        (len(trigrams) - len(distinct(trigrams))) / max(len(trigrams), 1),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


@dataclass(frozen=True)
class OrdinalModel:
    """A weight for each hashed term of ``vocabulary``, the ascending ``grades``, and the thresholds between them."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = (
            text_terms(texts).select_terms(self.vocabulary).sum_by_row(self.weights)
        )
        scores[
            [not text.translate(PUNCTUATION_SPLIT_TABLE).strip() for text in texts]
        ] = -np.inf
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def train_ordinal(features: TermSets, ratings: np.ndarray) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood. Threshold gaps are learned in log space to keep them positive."""
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    if len(grades) < 2:
        return OrdinalModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
        )
    vocabulary = features.common_terms()
    features = features.select_terms(vocabulary)
    cumulative_counts = np.cumsum(counts)[:-1]
    marginal_logits = np.log(cumulative_counts / (len(ratings) - cumulative_counts))
    binary_labels = (ratings >= grade for grade in grades[1:])
    weights = SparseWeights(
        features.n_terms,
        WEIGHT_RATE,
        compute_adaptive_l1_penalties(features, *binary_labels),
    )
    bias = SparseWeights(1, WEIGHT_RATE)
    log_scales = SparseWeights(len(grades) - 2, THRESHOLD_RATE)

    thresholds = marginal_logits
    for batch_indices in iter_minibatches(len(features), TRAINING_STEPS):
        batch = features.select_rows(batch_indices)
        batch_levels = levels[batch_indices]
        scores = batch.sum_by_row(weights.values)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        prob_below = sigmoid(edges[batch_levels] - scores)
        prob_above = sigmoid(scores - edges[batch_levels + 1])
        gap_term = 1 / np.expm1(np.diff(edges).clip(max=50))[batch_levels]
        edge_grads = np.bincount(batch_levels, prob_below + gap_term, len(edges))
        edge_grads -= np.bincount(batch_levels + 1, prob_above + gap_term, len(edges))
        grad_suffix_sums = np.cumsum(edge_grads[-2:0:-1])[::-1] / len(batch)

        weights.update(batch.sum_by_term(prob_above - prob_below) / len(batch))
        bias.update(grad_suffix_sums[0])
        log_scales.update(grad_suffix_sums[1:] * np.diff(thresholds))
        thresholds = np.cumsum(
            [
                marginal_logits[0] + bias.values[0],
                *np.diff(marginal_logits) * np.exp(log_scales.values),
            ]
        )
    is_nonzero = weights.values != 0
    return OrdinalModel(
        vocabulary[is_nonzero], weights.values[is_nonzero], grades, thresholds
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> OrdinalModel:
    """Fit a quality model on ``ratings`` (``doc_id``, ``label``). Labels are integer grades; higher is better.

    Trains on a random sample capped at ``max_rows`` ratings and ``max_bytes`` of total text. Null ratings are dropped,
    identical ratings are deduplicated, and conflicting ratings of a document are all kept. If the sample has a single
    grade, the model always predicts it; if it has none, the model predicts grade 0.
    """
    return train_ordinal(
        *sample_training_data(docs, ratings, text_terms, max_rows, max_bytes)
    )


def grade_quality(docs: DataFrame, model: OrdinalModel, min_grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)`` and is meant for filtering.

    Texts that are null or have no words get the lowest grade with probability 1.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_chunk(chunk: pa.RecordBatch) -> Columns:
        grades = broadcast_model.value.grades
        probs = broadcast_model.value.grade_probabilities(get_texts(chunk))
        tail_probs = probs[:, grades >= min_grade].sum(axis=1)
        return {
            "expected_grade": probs @ grades,
            "tail_probability": tail_probs.clip(0, 1),
        }

    return annotate(docs, grade_chunk, "expected_grade double, tail_probability double")
