"""Tokenize text into words (runs of letters in one Unicode script) and hash their character n-grams."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow.compute as pc

from tripstrata.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Unicode blocks of the widely used scripts, as inclusive (first, last) code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3347F)],
}
NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1
LETTER_CODE_POINT_LIMIT = 0x34000

NGRAM_HASH_BITS = 17
N_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
MAX_NGRAM_LENGTH = 4


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: lowercase form, letter flag, and script id (letters and marks only)."""
    characters = list(map(chr, range(LETTER_CODE_POINT_LIMIT)))
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(LETTER_CODE_POINT_LIMIT, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return lowercase, categories == "L", scripts * np.isin(categories, ["L", "M"])


class ScriptWords:
    """Dictionary-encoded lowercase words of a batch of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` holds each word's character offset within its text. ``codes`` holds its index into the dictionary of
    distinct words, which ``scripts``, ``lengths`` and ``grams`` describe.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        lowercase, is_letter, script_lookup = _build_character_tables()
        strings = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        scripts = script_lookup.take(code_points, mode="clip")
        run_starts = np.flatnonzero(run_start_mask(scripts))
        word_runs = np.flatnonzero(scripts[run_starts] != NO_SCRIPT)
        encoded = (
            to_binary_array(lowercase.take(code_points, mode="clip"), 4 * run_starts)
            .take(word_runs)
            .dictionary_encode()
        )

        self.lengths = pc.binary_length(encoded.dictionary).to_numpy() // 4
        self._points = np.frombuffer(
            encoded.dictionary.buffers()[2] or b"", np.uint32, self.lengths.sum()
        )
        word_offsets = sizes_to_offsets(self.lengths)[:-1]
        self.scripts = script_lookup[self._points[word_offsets]]

        codes = encoded.indices.to_numpy()
        has_letter = np.logical_or.reduceat(is_letter[self._points], word_offsets)[
            codes
        ]
        self.codes = codes[has_letter]
        starts = run_starts[word_runs[has_letter]]
        text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
        self.bounds = np.searchsorted(starts, text_starts)
        self.starts = starts - np.repeat(text_starts[:-1], np.diff(self.bounds))

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the n-gram hashes at the ``length + 2`` positions of every distinct word.

        Words are padded with a boundary marker at both ends. N-grams that would extend past the padding get the
        sentinel ``N_NGRAM_BUCKETS``.
        """
        sizes = self.lengths + 2
        remaining = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
        padded = np.ones(len(remaining) + MAX_NGRAM_LENGTH, np.uint64)
        padded[concat_ranges(sizes_to_offsets(sizes)[:-1] + 1, self.lengths)] = (
            self._points
        )
        hashes = np.zeros(len(remaining), np.uint64)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ (hashes >> 29) ^ padded[shift : shift + len(hashes)]
            ) * GOLDEN_RATIO
            yield np.where(
                remaining > shift,
                (hashes >> (64 - NGRAM_HASH_BITS)).view(np.int64),
                N_NGRAM_BUCKETS,
            )
