"""Detect license texts and notices in documents by matching marked-up templates (see ``templates``)."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.llm.arrays import flatten_spans, merge_spans
from tripstrata.llm.license_texts import LICENSE_TEMPLATES
from tripstrata.llm.tasks import Columns, annotate, get_texts
from tripstrata.llm.templates import Match, TemplateAutomaton
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words

# Phrases that identify a license family without specifying its version or terms.
FAMILY_MENTIONS = {
    "apache": "Apache License",
    "gpl": "General Public License",
    "mit": "MIT License",
}
DEFAULT_TEMPLATES = FAMILY_MENTIONS | LICENSE_TEMPLATES

LICENSE_SCAN_SCHEMA = "n_words bigint, license_matches array<struct<label: string, start: bigint, stop: bigint>>, coverage double"


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Add ``n_words``, the ordered ``license_matches``, and ``coverage``, the fraction of words within a match.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matches of different templates
    may overlap; a match nested in another match of the same template is dropped. A null or empty text has no words, no
    matches and a coverage of 0. Rows are scanned independently, without a shuffle.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(TemplateAutomaton(templates))

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words(get_texts(chunk), PUNCTUATION_SPLIT_TABLE)
        matches = [
            _drop_nested_matches(doc_matches)
            for doc_matches in automaton.value.find(words)
        ]
        spans = [
            (row, match.start, match.stop)
            for row, doc_matches in enumerate(matches)
            for match in doc_matches
        ]
        rows, starts, stops = flatten_spans(
            merge_spans(*np.array(spans, np.int64).reshape(-1, 3).T, len(chunk))
        )
        coverage = np.bincount(rows, stops - starts, len(chunk)) / np.maximum(
            words.counts, 1
        )
        return {
            "n_words": words.counts,
            "license_matches": matches,
            "coverage": coverage,
        }

    return annotate(docs, scan_chunk, LICENSE_SCAN_SCHEMA)


def _drop_nested_matches(matches: list[Match]) -> list[Match]:
    outer_matches, max_stop_by_label = [], {}
    for match in matches:
        if match.stop > max_stop_by_label.get(match.label, 0):
            outer_matches.append(match)
            max_stop_by_label[match.label] = match.stop
    return outer_matches
