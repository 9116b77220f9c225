"""Vectorized word splitting and shingling for batches of UTF-8 encoded texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tripstrata.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """A flat sequence of the words in a batch of texts, where text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    Only ASCII letters are lowercased, and non-ASCII characters are never treated as separators.
    """

    def __init__(self, texts: Sequence[bytes], split_table: bytes) -> None:
        self._data = b" ".join([b"", *texts, b""]).translate(split_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts, self._stops = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __getitem__(self, number: int) -> bytes:
        return self._data[self._starts[number] : self._stops[number]]

    def __len__(self) -> int:
        return len(self._starts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        words_and_gaps = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64_view(self._data)
        lengths = self._stops - self._starts
        hashes = mix64(
            blocks[self._starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            blocks[self._starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tails ^ mix64(offsets.view(np.uint64))))
        return mix64(hashes)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
        hashes = self.hashes()
        ngrams = [hashes]
        for shift in range(1, width):
            ngrams.append(mix64(ngrams[-1][:-1] * GOLDEN_RATIO + hashes[shift:]))
        widths = np.clip(self.counts, 1, width).tolist()
        starts = self.bounds.tolist()
        counts = self.counts.tolist()
        return [
            ngrams[n - 1][start : start + count - n + 1]
            for n, start, count in zip(widths, starts, counts)
        ]
