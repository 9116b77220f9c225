"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored by its character n-grams. Viterbi decoding with a
switch penalty then labels the words, so that a single outlier word does not start a new span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripstrata.llm.arrays import to_list_array, sizes_to_offsets
from tripstrata.llm.scripts import (
    MAX_NGRAM_LENGTH,
    N_NGRAM_BUCKETS,
    N_SCRIPTS,
    ScriptWords,
)
from tripstrata.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    annotate,
    map_batches,
    text_bytes,
    iter_text_chunks,
    get_texts,
)
from tripstrata.llm.viterbi import decode_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.02
BACKGROUND_SHARE = 0.002
MAX_WORD_EVIDENCE = 8.0
EXCLUDED_SCORE = -1000.0

# Feature layout per language: n-gram counts, one unused slot, then letter counts per script.
SCRIPT_FEATURE_OFFSET = N_NGRAM_BUCKETS + 1
N_FEATURES = SCRIPT_FEATURE_OFFSET + N_SCRIPTS
PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, stop: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram weights, script usage and log priors."""

    languages: list[str]
    gram_weights: np.ndarray
    uses_script: np.ndarray
    priors: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return the log-likelihood per distinct word and language, relative to the word's most likely language."""
        position_scores = sum(
            self.gram_weights.take(ngrams, axis=0) for ngrams in words.grams()
        )
        scores = np.add.reduceat(
            position_scores, sizes_to_offsets(words.lengths + 2)[:-1]
        )
        # If no language uses a script, all languages remain candidates.
        candidates = (self.uses_script | ~self.uses_script.any(axis=1, keepdims=True))[
            words.scripts
        ]
        scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            candidates,
            np.maximum(scores, -MAX_WORD_EVIDENCE),
            np.float32(EXCLUDED_SCORE),
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` of all documents with a non-null ``lang``, without deduplicating rows.

    Only a bounded number of counts per language is collected to the driver. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes()
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the documents have more than {MAX_LANGUAGES} different values of lang"
        )
    partial_counts = map_batches(
        labelled, _count_features, "lang string, feature int, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((N_FEATURES, len(languages)))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["feature"].to_numpy(), lang_indices] = totals["n"].to_numpy()

    ngram_counts = counts[:SCRIPT_FEATURE_OFFSET]
    letter_counts = counts[SCRIPT_FEATURE_OFFSET:]
    ngram_freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    background = ngram_freqs.sum(axis=1, keepdims=True)
    relative_freqs = np.divide(
        ngram_freqs, background, out=np.zeros_like(ngram_freqs), where=background > 0
    )
    # N-grams of different lengths cover the same letters, so average their weights instead of summing them.
    weights = np.log1p(relative_freqs / BACKGROUND_SHARE) / MAX_NGRAM_LENGTH
    priors = np.log((letter_counts.sum(axis=0) + 1) / (letter_counts.sum() + 1))
    uses_script = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    return LanguageModel(
        languages, weights.astype(np.float32), uses_script, priors.astype(np.float32)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts_by_language = defaultdict(lambda: np.zeros(N_FEATURES))
    for chunk in iter_text_chunks(batches):
        for language in chunk["lang"].unique():
            words = ScriptWords(
                get_texts(chunk.filter(pc.equal(chunk["lang"], language)))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.lengths))
            counts = counts_by_language[language.as_py()]
            position_counts = np.repeat(
                word_counts.astype(np.float64), words.lengths + 2
            )
            for ngrams in words.grams():
                counts[:N_NGRAM_BUCKETS] += np.bincount(
                    ngrams, position_counts, N_NGRAM_BUCKETS
                )[:N_NGRAM_BUCKETS]
            counts[SCRIPT_FEATURE_OFFSET:] += np.bincount(
                words.scripts, word_counts * words.lengths, N_SCRIPTS
            )
    for language, counts in counts_by_language.items():
        feature_indices = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(feature_indices)),
            "feature": feature_indices,
            "n": counts[feature_indices],
        }


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_spans`` (character offsets), ``lang_pred`` (the language with the most letters) and ``score``.

    The score, from 0 to 1, is the fraction of letters in that language, weighted by span confidence; letters in scripts
    it does not use contribute nothing. Ties are broken alphabetically. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with a score of 0 and no spans. Only ``text`` is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = 4 * CHUNK_BYTES // max(len(model.languages), 8)
    return annotate(
        docs,
        partial(_identify_chunk_languages, broadcast_model, switch_penalty),
        PREDICTION_SCHEMA,
        chunk_bytes=chunk_bytes,
    )


def _identify_chunk_languages(
    shared: Broadcast, switch_penalty: float, chunk: pa.RecordBatch
) -> Columns:
    model: LanguageModel = shared.value
    words = ScriptWords(get_texts(chunk))
    n_texts = len(chunk)
    if not model.languages or not len(words.codes):
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "lang_spans": [[]] * n_texts,
        }
    has_words = np.diff(words.bounds) > 0
    scores = model.word_scores(words).take(words.codes, axis=0)
    scores[words.bounds[:-1][has_words]] += model.priors
    text_indices, starts, stops, lang_indices = decode_spans(
        scores, words.bounds, switch_penalty
    ).T

    span_scores = np.add.reduceat(scores, starts, dtype=np.float64)
    confidence = np.exp(
        span_scores[np.arange(len(starts)), lang_indices]
        - np.logaddexp.reduce(span_scores, axis=1)
    )
    word_lengths = words.lengths[words.codes]
    in_script_lengths = (
        word_lengths
        * model.uses_script[
            words.scripts[words.codes], np.repeat(lang_indices, stops - starts)
        ]
    )
    letter_counts, weighted_counts = np.zeros((2, n_texts, len(model.languages)))
    np.add.at(
        letter_counts,
        (text_indices, lang_indices),
        np.add.reduceat(word_lengths, starts),
    )
    np.add.at(
        weighted_counts,
        (text_indices, lang_indices),
        confidence * np.add.reduceat(in_script_lengths, starts),
    )

    labels = pa.array(model.languages)
    predictions = letter_counts.argmax(axis=1)
    spans = [
        words.starts[starts],
        words.starts[stops - 1] + word_lengths[stops - 1],
        labels.take(lang_indices),
    ]
    return {
        "lang_pred": pc.if_else(has_words, labels.take(predictions), UNDETERMINED),
        "score": np.clip(
            weighted_counts[np.arange(n_texts), predictions]
            / np.maximum(letter_counts.sum(axis=1), 1),
            0,
            1,
        ),
        "lang_spans": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "stop", "lang"]),
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
        ),
    }
