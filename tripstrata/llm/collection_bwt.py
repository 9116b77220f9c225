"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements Bauer, Cox and Rosone (2013) with the longest common prefix (LCP) array of Cox, Garofalo, Rosone and
Sciortino (2016). Each pass inserts one more suffix of every string, from right to left. It streams the previous pass's
rows from one file into the next while computing the insertion positions for the next pass. Each row is packed into one
*cell*: the high bits hold its LCP with the previous row, and the low byte holds the symbol that precedes its suffix.
"""

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tripstrata.llm.arrays import sizes_to_offsets

BLOCK_ROWS = 1 << 18
ALPHABET = np.arange(256, dtype=np.uint8)
NONE = -1


@dataclass
class _SuffixColumn:
    """One suffix per string: its row, its preceding symbol, and its LCPs with the rows above and below."""

    rows: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _InsertionScanner:
    """Scans the rows in order to find each new suffix's insertion position once its preceding symbol is prepended.

    Suffixes with the same preceding symbol keep their order when it is prepended. The extended suffix's position is
    therefore given by the symbol's rank, and its LCP with either neighbour is one more than the minimum LCP over the
    range to the nearest row with that symbol.
    """

    def __init__(self, n_strings: int) -> None:
        self.ranks, self.above, self.below = np.zeros((3, n_strings), np.int64)
        self.totals = np.zeros(len(ALPHABET), np.int64)
        self._least_since = np.full(len(ALPHABET), NONE)
        self._waiting = np.full(len(ALPHABET), NONE)

    def read(
        self, cells: np.ndarray, new_rows: np.ndarray, string_ids: np.ndarray
    ) -> None:
        """Process the next block, in which the ascending ``new_rows`` hold the latest suffixes of ``string_ids``."""
        symbols = cells.astype(np.uint8)
        by_symbol = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, ALPHABET, sorter=by_symbol), len(cells)
        )
        is_new = np.zeros(len(cells), bool)
        is_new[new_rows] = True
        positions = np.flatnonzero(is_new.take(by_symbol, mode="clip"))
        order = np.argsort(symbols[new_rows], kind="stable")
        rows = new_rows[order]
        string_ids = string_ids[order]
        new_symbols = symbols[rows].astype(np.int64)
        is_first = positions == bucket_offsets[new_symbols]
        is_last = positions + 1 == bucket_offsets[new_symbols + 1]

        present = np.flatnonzero(np.diff(bucket_offsets))
        prev_lcp, next_lcp, head_lcp, tail_lcp = _range_min_lcp(
            cells,
            (np.where(is_first, 0, by_symbol[positions - 1] + 1), rows + 1),
            (rows[~is_last] + 1, by_symbol[positions[~is_last] + 1] + 1),
            (np.zeros_like(present), by_symbol[bucket_offsets[present]] + 1),
            (
                by_symbol[bucket_offsets[present + 1] - 1] + 1,
                np.full_like(present, len(cells)),
            ),
        )
        self.ranks[string_ids] = (
            self.totals[new_symbols] + positions - bucket_offsets[new_symbols]
        )
        self.above[string_ids] = 1 + np.where(
            is_first, np.minimum(prev_lcp, self._least_since[new_symbols]), prev_lcp
        )
        self.below[string_ids[~is_last]] = 1 + next_lcp
        pending = self._waiting[present] != NONE
        self.below[self._waiting[present[pending]]] = (
            1 + np.minimum(head_lcp, self._least_since[present])[pending]
        )

        self.totals += np.diff(bucket_offsets)
        self._least_since = np.minimum(self._least_since, int(cells.min()) >> 8)
        self._least_since[present] = tail_lcp
        self._waiting[present] = NONE
        self._waiting[new_symbols[is_last]] = string_ids[is_last]


def _range_min_lcp(
    cells: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    """Return the minimum LCP in each half-open span of rows. Only a span at the very end may be empty."""
    starts, stops = map(np.concatenate, zip(*spans))
    # Sort in descending order so that ``reduceat`` skips the gaps between spans.
    order = np.argsort(starts)[::-1]
    boundaries = np.stack([starts[order], stops[order]], axis=1).ravel()
    min_lcp = np.empty(len(order), np.int64)
    min_lcp[order] = (
        np.minimum.reduceat(np.append(cells, ~cells.dtype.type(0)), boundaries)[::2]
        >> 8
    )
    return np.split(
        min_lcp, sizes_to_offsets([len(starts) for starts, _ in spans])[1:-1]
    )


def _insert_suffixes(
    source: pa.NativeFile,
    dtype: np.dtype,
    size: int,
    column: _SuffixColumn,
    scanner: _InsertionScanner,
) -> Iterator[np.ndarray]:
    """Merge the column's suffixes into the stored rows and yield the resulting ``size`` rows in blocks."""
    string_ids = np.argsort(column.rows)
    rows = column.rows[string_ids]
    for block_start in range(0, size, BLOCK_ROWS):
        cells = np.empty(min(BLOCK_ROWS, size - block_start), dtype)
        in_block = slice(
            *np.searchsorted(rows, [block_start, block_start + len(cells)])
        )
        predecessors = slice(
            *np.searchsorted(rows, [block_start - 1, block_start + len(cells) - 1])
        )
        new_rows = rows[in_block] - block_start
        next_rows = rows[predecessors] + 1 - block_start
        is_existing = np.ones(len(cells), bool)
        is_existing[new_rows] = False
        cells[is_existing] = np.frombuffer(
            source.read((len(cells) - len(new_rows)) * dtype.itemsize), dtype
        )
        cells[new_rows] = (
            column.above[string_ids[in_block]] << 8
            | column.symbols[string_ids[in_block]]
        )
        cells[next_rows] = (
            column.below[string_ids[predecessors]] << 8 | cells[next_rows] & 0xFF
        )
        scanner.read(cells, new_rows, string_ids[in_block])
        yield cells


def build(
    strings: Sequence[bytes], max_lcp: int, scratch_fs: pyarrow.fs.FileSystem
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the BWT, the LCP array capped at ``max_lcp``, and the row of each full string.

    The strings must be sorted longest first. The first rows are their empty suffixes, and equal suffixes follow the
    input order. Temporary files in ``scratch_fs`` have unique names and are deleted once read.
    """
    dtype = np.dtype(np.uint16 if max_lcp < 1 << 8 else np.uint32)
    lengths = np.array([len(string) for string in strings])
    max_length = len(strings[0])
    padded = b"".join(b"\0" + string.ljust(max_length, b"\0") for string in strings)
    preceding = np.frombuffer(padded, np.uint8).reshape(len(strings), max_length + 1)

    file_prefix, size = uuid.uuid4().hex, 0
    scratch_fs.open_output_stream(f"{file_prefix}-{max_length + 1}").close()
    positions = prev_lcp = next_lcp = np.zeros(0, np.int64)
    for offset in range(max_length, -1, -1):
        n_active = np.count_nonzero(lengths >= offset)
        new_ids = np.arange(len(positions), n_active)
        prev_lcp, next_lcp = (
            np.append(np.minimum(lcp, max_lcp), 0 * new_ids)
            for lcp in (prev_lcp, next_lcp)
        )
        column = _SuffixColumn(
            np.append(n_active + positions, new_ids),
            preceding[:n_active, offset].copy(),
            prev_lcp,
            next_lcp,
        )
        size = size + n_active
        scanner = _InsertionScanner(n_active)
        input_path = f"{file_prefix}-{offset + 1}"
        output_path = f"{file_prefix}-{offset}"
        with scratch_fs.open_input_stream(
            input_path
        ) as source, scratch_fs.open_output_stream(output_path) as target:
            for cells in _insert_suffixes(source, dtype, size, column, scanner):
                target.write(cells)
        scratch_fs.delete_file(input_path)
        positions, prev_lcp, next_lcp = (
            sizes_to_offsets(scanner.totals)[column.symbols] + scanner.ranks,
            scanner.above,
            scanner.below,
        )

    with scratch_fs.open_input_stream(output_path) as source:
        cells = np.frombuffer(source.read(size * dtype.itemsize), dtype)
    scratch_fs.delete_file(output_path)
    return cells.astype(np.uint8), cells >> 8, column.rows


def find_repeated_windows(
    strings: Sequence[bytes], window: int, scratch_fs: pyarrow.fs.FileSystem
) -> np.ndarray:
    """Return a mask, indexed by string and offset, of the ``window``-byte substrings that occur more than once.

    Every string must be at least ``window`` bytes long. Strings are deduplicated before building the BWT.
    """
    counts = Counter(strings)
    unique_strings = sorted(counts, key=len, reverse=True)
    lengths, has_duplicate = np.array(
        [(len(string), counts[string] > 1) for string in unique_strings]
    ).T
    bwt, lcp, rows = build(unique_strings, window, scratch_fs)
    shares_window = lcp >= window
    shares_window[:-1] |= shares_window[1:]

    # Sorting the BWT gives the inverse LF mapping, from each suffix's row to that of the suffix one symbol shorter.
    proper_suffix_rows = np.delete(np.arange(len(bwt)), rows)
    inverse_lf = proper_suffix_rows[np.argsort(bwt[proper_suffix_rows], kind="stable")]
    is_repeated = np.zeros((len(unique_strings), lengths.max() - window + 1), bool)
    for offset in range(is_repeated.shape[1]):
        rows = rows[: np.count_nonzero(lengths >= offset + window)]
        is_repeated[: len(rows), offset] = (
            shares_window[rows] | has_duplicate[: len(rows)]
        )
        rows = inverse_lf[rows - len(unique_strings)]
    index_by_string = {string: index for index, string in enumerate(unique_strings)}
    return is_repeated[[index_by_string[string] for string in strings]]
