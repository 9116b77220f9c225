"""Toxicity scoring with a factorization machine over hashed words (Rendle, 2010).

Each word has a linear weight and a latent vector, and each word pair in a text adds the dot product of its vectors.
This lets the model learn interactions, such as an insult and a group name that are toxic together but harmless alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tripstrata.llm.arrays import sizes_to_parent_indices
from tripstrata.llm.hashed_terms import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    SparseWeights,
    TermSets,
    compute_adaptive_l1_penalties,
    estimate_gradient_noise,
    iter_minibatches,
    sigmoid,
    sample_training_data,
)
from tripstrata.llm.tasks import annotate, get_texts
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words

LINEAR_STEPS, JOINT_STEPS = 200, 200
WEIGHT_RATE, FACTOR_RATE = 3.0, 0.5
FACTOR_L2_PENALTY = 1.0
FACTOR_INIT_SCALE = 0.1


def word_sets(texts: Sequence[bytes]) -> TermSets:
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    return TermSets.from_hashes(
        sizes_to_parent_indices(words.counts), words.hashes(), len(texts)
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a weight and a column of ``factors`` for each hashed term in ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        features = word_sets(texts)
        return sigmoid(
            self.evaluate(
                features.select_terms(self.vocabulary),
                _compute_interaction_scales(features),
            )[0]
        )

    def evaluate(
        self, features: TermSets, interaction_scales: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's logit and the per-factor sums used to compute pairwise interactions in linear time."""
        factor_sums = [features.sum_by_row(factor) for factor in self.factors]
        interactions = (
            sum(total**2 for total in factor_sums)
            - features.sum_by_row((self.factors**2).sum(axis=0))
        ) / 2
        return (
            self.bias
            + features.sum_by_row(self.weights)
            + interaction_scales * interactions,
            factor_sums,
        )


def _compute_interaction_scales(features: TermSets) -> np.ndarray:
    """Downweight interactions in long texts, where word pairs are far more numerous and less likely to be related."""
    return 1 / np.sqrt(np.maximum(features.sizes, 1))


def train_factorization_machine(
    features: TermSets, labels: np.ndarray, rank: int = 8
) -> FactorizationMachine:
    """Minimize logistic loss with the linear weights first, then jointly with the factors to fit the residual."""
    vocabulary = features.common_terms()
    interaction_scales = _compute_interaction_scales(features)
    features = features.select_terms(vocabulary)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 2)
    base_logit = np.log(base_rate / (1 - base_rate))
    bias = SparseWeights(1, WEIGHT_RATE)
    weights = SparseWeights(
        features.n_terms, WEIGHT_RATE, compute_adaptive_l1_penalties(features, labels)
    )
    factors = np.zeros((0, features.n_terms))
    adagrad_norms = np.full(features.n_terms, 1e-3)
    weight_decay = FACTOR_L2_PENALTY * estimate_gradient_noise(features)
    # Upweight the rare toxic examples to offset class imbalance without letting them dominate.
    sample_weights = np.where(labels, np.sqrt((1 - base_rate) / base_rate), 1)

    for step, batch_indices in enumerate(
        iter_minibatches(len(features), LINEAR_STEPS + JOINT_STEPS)
    ):
        if step == LINEAR_STEPS:
            factors = np.random.default_rng(0).normal(
                0, FACTOR_INIT_SCALE, (rank, features.n_terms)
            )
        batch = features.select_rows(batch_indices)
        model = FactorizationMachine(
            vocabulary, base_logit + bias.values[0], weights.values, factors
        )
        logits, factor_sums = model.evaluate(batch, interaction_scales[batch_indices])
        errors = (
            sample_weights[batch_indices]
            * (sigmoid(logits) - labels[batch_indices])
            / len(batch)
        )
        bias.update(errors.sum())
        weights.update(batch.sum_by_term(errors))
        if factor_sums:
            errors *= interaction_scales[batch_indices]
            gradient = np.array(
                [batch.sum_by_term(errors * total) for total in factor_sums]
            )
            gradient -= factors * batch.sum_by_term(errors)
            adagrad_norms = np.sqrt(adagrad_norms**2 + (gradient**2).sum(axis=0))
            learning_rates = FACTOR_RATE / adagrad_norms
            factors = (factors - learning_rates * gradient) / (
                1 + learning_rates * weight_decay
            )
    return FactorizationMachine(
        vocabulary, base_logit + bias.values[0], weights.values, factors
    )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rank: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> FactorizationMachine:
    """Train on the documents labelled in ``labels_df`` (``doc_id``, ``label``), where a label above 0 means toxic.

    Training uses a random sample of at most ``max_rows`` labelled documents and ``max_bytes`` of total text. Null
    labels are dropped and duplicate rows count once. With no labels, every text scores 0.25.
    """
    features, labels = sample_training_data(
        docs_df, labels_df, word_sets, max_rows, max_bytes
    )
    return train_factorization_machine(features, labels > 0, rank)


def score_toxicity(docs_df: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` column in [0, 1], where 0.5 or higher means toxic. Null or empty texts use only the bias."""
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs_df,
        lambda chunk: {"score": model_bc.value.probabilities(get_texts(chunk))},
        "score double",
    )
