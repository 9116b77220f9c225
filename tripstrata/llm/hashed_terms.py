"""Shared utilities for the text classifiers: hashed term features, bounded sampling, and sparse online learning."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tripstrata.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    concat_ranges,
)
from tripstrata.llm.tasks import annotate, get_texts
from tripstrata.sources.tables import create_small_dataframe

TERM_BITS = 22
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 * 1024 * 1024
MIN_DOCUMENTS_PER_TERM = 2
MAX_TERMS = 1 << 17
SPARSITY = 0.5
BATCH_ROWS = 256


@dataclass(frozen=True)
class TermSets:
    """A sparse binary matrix in CSR format: row ``i`` has ones in columns ``terms[bounds[i] : bounds[i + 1]]``."""

    terms: np.ndarray
    bounds: np.ndarray
    n_terms: int = 1 << TERM_BITS

    @classmethod
    def from_hashes(cls, rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> Self:
        flat_indices = distinct(
            rows << TERM_BITS | (hashes >> (64 - TERM_BITS)).view(np.int64)
        )
        return cls(
            flat_indices & ((1 << TERM_BITS) - 1),
            np.searchsorted(flat_indices, np.arange(n_rows + 1) << TERM_BITS),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def select_rows(self, rows: np.ndarray) -> "TermSets":
        sizes = self.sizes[rows]
        return TermSets(
            self.terms[concat_ranges(self.bounds[rows], sizes)],
            sizes_to_offsets(sizes),
            self.n_terms,
        )

    def select_terms(self, vocabulary: np.ndarray) -> "TermSets":
        """Select the given columns, reindexed by their position in ``vocabulary``."""
        term_to_index = np.full(self.n_terms, -1, np.int32)
        term_to_index[vocabulary] = np.arange(len(vocabulary))
        reindexed = term_to_index[self.terms]
        in_vocabulary = np.flatnonzero(reindexed >= 0)
        return TermSets(
            reindexed[in_vocabulary].astype(np.int64),
            np.searchsorted(in_vocabulary, self.bounds),
            len(vocabulary),
        )

    def common_terms(self) -> np.ndarray:
        """Return up to ``MAX_TERMS`` of the most frequent terms that meet the minimum document frequency."""
        doc_freqs = np.bincount(self.terms)
        frequent_terms = np.flatnonzero(doc_freqs >= MIN_DOCUMENTS_PER_TERM)
        return frequent_terms[
            np.argsort(-doc_freqs[frequent_terms], kind="stable")[:MAX_TERMS]
        ]

    def sum_by_row(self, per_term: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(per_term[self.terms], 0), self.bounds)[:-1]
        return np.where(self.sizes > 0, sums, 0.0)

    def sum_by_term(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, np.repeat(per_row, self.sizes), self.n_terms)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    extract: Callable[[Sequence[bytes]], TermSets],
    max_rows: int,
    max_bytes: int,
) -> tuple[TermSets, np.ndarray]:
    """Return the terms and labels of up to ``max_rows`` whole documents, totalling at most ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and an integer ``label``; rows with a null in either are dropped. Documents are
    deduplicated by text and label, and sampled deterministically by text hash.
    """
    hashed_docs = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("draw"), "text"
    )
    candidates = (
        hashed_docs.select(
            "doc_id", "draw", coalesce(octet_length("text"), lit(0)).alias("n_bytes")
        )
        .join(
            labels.select("doc_id", col("label").cast("int")).dropna().distinct(),
            "doc_id",
        )
        .groupBy("draw", "n_bytes", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for row in candidates.orderBy("draw", "doc_id", "label").take(max_rows):
        if row.n_bytes <= remaining_bytes:
            sampled_rows.append((len(sampled_rows), row.doc_id, row.draw, row.label))
            remaining_bytes -= row.n_bytes

    def featurize_chunk(chunk: pa.RecordBatch) -> dict:
        term_sets = extract(get_texts(chunk))
        return {
            "terms": to_list_array(term_sets.terms.astype(np.int32), term_sets.bounds)
        }

    sample_keys = create_small_dataframe(
        docs.sparkSession,
        sampled_rows,
        "place int, doc_id bigint, draw bigint, label int",
    )
    featurized = annotate(
        hashed_docs.join(broadcast(sample_keys), ["doc_id", "draw"]),
        featurize_chunk,
        "terms array<int>",
    )
    sample = (
        featurized.select("place", "label", "terms")
        .dropDuplicates(["place"])
        .toArrow()
        .sort_by("place")
    )
    terms = sample["terms"].combine_chunks()
    return (
        TermSets(
            terms.flatten().to_numpy(),
            sizes_to_offsets(terms.value_lengths().to_numpy()),
        ),
        sample["label"].to_numpy(),
    )


def iter_minibatches(n_rows: int, n_steps: int) -> Iterator[np.ndarray]:
    """Yield the row indices of each minibatch, sampled with a fixed seed. Yield nothing if ``n_rows`` is 0."""
    rng = np.random.default_rng(0)
    for _ in range(n_steps if n_rows else 0):
        yield rng.choice(n_rows, min(n_rows, BATCH_ROWS), replace=False)


class SparseWeights:
    """Weights learned by FTRL-Proximal (McMahan et al., 2013).

    A weight stays exactly 0 unless the magnitude of its mean gradient exceeds the L1 penalty ``sparsity``. This keeps
    noise from accumulating over the many terms of a long text.
    """

    def __init__(
        self, size: int, learning_rate: float, sparsity: float | np.ndarray = 0.0
    ) -> None:
        self.values, self._pull, self._scale = np.zeros((3, size))
        self._rate = learning_rate
        self._sparsity = sparsity
        self._steps = 0

    def update(self, gradient: np.ndarray | float) -> None:
        scale = np.sqrt(self._scale**2 + gradient**2)
        self._pull += (scale - self._scale) / self._rate * self.values - gradient
        self._scale, self._steps = scale, self._steps + 1
        soft_thresholded = np.maximum(
            np.abs(self._pull)
            - self._sparsity * (self._steps + 4 * np.sqrt(self._steps)),
            0,
        )
        self.values = (
            np.copysign(soft_thresholded, self._pull)
            * self._rate
            / (scale + 1 / BATCH_ROWS)
        )


def estimate_gradient_noise(term_sets: TermSets) -> np.ndarray:
    """Estimate the standard error of each term's mean gradient, assuming random residuals of magnitude 1."""
    return np.sqrt(term_sets.sum_by_term(np.ones(len(term_sets)))) / max(
        len(term_sets), 1
    )


def compute_adaptive_l1_penalties(
    term_sets: TermSets, *class_masks: np.ndarray
) -> np.ndarray:
    """Compute per-term L1 penalties, lower for terms that better discriminate any of the binary ``class_masks``.

    As in the adaptive lasso (Zou, 2006), a rare but predictive term gets a nonzero weight even when other terms already
    explain its documents, while an uninformative term stays at zero.
    """

    def compute_term_scores(class_mask: np.ndarray) -> np.ndarray:
        """Return the absolute log ratio of each term's frequencies in the two classes, minus its standard error."""
        pos_counts, neg_counts = (
            term_sets.sum_by_term(mask.astype(np.float64)) + 0.5
            for mask in (class_mask, ~class_mask)
        )
        ratio = (
            pos_counts / neg_counts * ((~class_mask).sum() + 1) / (class_mask.sum() + 1)
        )
        return np.maximum(
            np.abs(np.log(ratio)) - np.sqrt(1 / pos_counts + 1 / neg_counts), 0.01
        )

    return (
        SPARSITY
        * estimate_gradient_noise(term_sets)
        / np.max([compute_term_scores(mask) for mask in class_masks], axis=0) ** 2
    )
