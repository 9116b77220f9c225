"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorized batch search."""

import numpy as np

from tripstrata.llm.arrays import sizes_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_masks
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, with all left children before all right ones.

    It branches on the least significant bit first, so the leaves are sorted by symbol. Traversing from a position to a
    leaf therefore gives the symbol's rank at that position plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            is_right = (symbols & (1 << depth)) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols that are smaller than each given symbol, or equal to it and before its position.

        If ``symbols`` is omitted, use the symbols stored at ``positions``.
        """
        for depth, level in enumerate(self._levels):
            is_right = level[positions] if symbols is None else symbols >> depth & 1
            n_ones = level.rank(positions)
            positions = np.where(is_right, level.n_zeros + n_ones, positions - n_ones)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on the rows still tied. The text must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]
    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = reordered = suffixes[tied_rows[order]]
        is_run_start = run_start_mask(keys[order])
        rank[reordered] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            rank[suffixes[tied_rows]] * size + rank[suffixes[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffixes


class FMIndex:
    """The Burrows-Wheeler transform of a text of positive symbols, with a suffix array sampled every 16 positions."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase ``symbols[start : start + length]`` by backward search."""
        rows = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        pending, n_matched = np.arange(len(starts)), 0
        while len(
            pending := pending[
                (rows[0, pending] < rows[1, pending]) & (lengths[pending] > n_matched)
            ]
        ):
            n_matched += 1
            preceding = symbols[starts[pending] + lengths[pending] - n_matched]
            rows[:, pending] = self._transform.sorted_rank(rows[:, pending], preceding)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions
