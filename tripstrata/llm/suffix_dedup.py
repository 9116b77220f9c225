"""Exact substring deduplication across a corpus, by sorting the suffixes of many small collections.

A single suffix array over the whole corpus cannot be built column by column, since that takes one pass per symbol of
the longest text. The corpus is therefore partitioned so that identical windows are always co-located:

1. Each window selects an *anchor*, a substring determined only by its content. Consecutive windows with the same anchor
   form a short *piece*. A piece whose anchor occurs nowhere else contains no duplicates.
2. Identical pieces are collapsed into one, and their full spans are marked as duplicates.
3. The distinct pieces of an anchor are trimmed of outer windows that cannot match and added to one collection, whose
   Burrows-Wheeler transform and common prefixes identify exactly which windows repeat (see ``collection_bwt``).
4. A hot anchor with too many distinct pieces, as at the edge of a very common passage, has its pieces split again with
   a longer anchor. The longest anchor is the window itself, so no duplicate is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tripstrata.llm.arrays import (
    GOLDEN_RATIO,
    SPANS_TYPE,
    sizes_to_offsets,
    distinct,
    sliding_uint64_view,
    flatten_spans,
    merge_spans,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tripstrata.llm.collection_bwt import find_repeated_windows
from tripstrata.llm.skew import aggregate_for_skew_join
from tripstrata.llm.tasks import (
    Columns,
    annotate,
    map_batches,
    map_chunks,
    open_folder,
    shuffle_partitions,
    text_bytes,
    get_texts,
    resolve_executor_uri,
)
from tripstrata.llm.workspace import Workspace
from tripstrata.sources.scratch import ScratchFolder

MIN_WINDOW = 16
MAX_PIECES_PER_ANCHOR = 256
COLLECTION_PIECES = 8192
WINDOWS_PER_BATCH = 1 << 15

# Documents are keyed by id and text hash, so that rows sharing an id keep their own spans.
DOCUMENT_KEY = ["doc_id", "variant"]
LOCATION_SCHEMA = "doc_id bigint, variant int, start bigint"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once, within or across documents.

    Texts are compared as UTF-8 bytes without normalization. All occurrences are removed, and matches never cross
    document boundaries. Adds ``removed_spans`` (the maximal runs of removed bytes), ``n_removed`` and ``kept`` (the
    remaining bytes). With ``whole_characters``, spans expand to character boundaries so that ``kept`` is valid UTF-8.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as ordinary
    duplicates, and rows with null or equal ids are distinguished by their text. Pieces are considered identical if two
    64-bit hashes match.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"the window must be at least {MIN_WINDOW} bytes")
    key_exprs = (
        coalesce(col("doc_id").cast("bigint"), xxhash64("text")),
        F.hash("text"),
    )
    texts = docs.select(
        *(key.alias(name) for key, name in zip(key_exprs, DOCUMENT_KEY)), text_bytes()
    )
    passages = texts.withColumn("start", lit(0).cast("bigint"))

    with Workspace("repeats") as workspace, ScratchFolder(
        docs.sparkSession, "columns"
    ) as scratch_dir:
        span_dfs, candidate_dfs = [], []
        for anchor_bytes in (window // 2, window - 8, window):
            duplicate_spans, candidates = _split_duplicates_and_candidates(
                workspace, passages, window, anchor_bytes
            )
            is_hot_anchor = (
                col("n_pieces") > max_pieces_per_anchor
                if anchor_bytes < window
                else lit(False)
            )
            pieces, metrics = workspace.store_and_measure(
                _with_piece_text(candidates, passages), crowded=count_if(is_hot_anchor)
            )
            span_dfs.append(duplicate_spans)
            candidate_dfs.append(pieces.filter(~is_hot_anchor))
            passages = pieces.filter(is_hot_anchor).drop("anchor", "n_pieces")
            if not metrics["crowded"]:
                break
        by_anchor = reduce(DataFrame.union, candidate_dfs).repartition(
            shuffle_partitions(docs.sparkSession), "anchor"
        )
        find_spans = partial(
            _find_duplicate_spans,
            window,
            resolve_executor_uri(docs.sparkSession, scratch_dir.path),
        )
        bwt_spans = map_batches(
            by_anchor.sortWithinPartitions("anchor"),
            find_spans,
            f"{LOCATION_SCHEMA}, stop bigint",
        )
        span_dfs.append(workspace.store(bwt_spans))
        per_document = reduce(DataFrame.unionByName, span_dfs).groupBy(*DOCUMENT_KEY)
        doc_spans = Workspace("repeats").store(
            per_document.agg(collect_set(struct("start", "stop")).alias("spans"))
        )

    # Nest the spans under "kept", which the output overwrites anyway, to avoid name collisions with input columns.
    join_condition = (key_exprs[0] == col("kept.doc_id")) & (
        key_exprs[1] == col("kept.variant")
    )
    joined = docs.drop("kept").join(
        doc_spans.select(struct("*").alias("kept")), join_condition, "left"
    )
    schema = f"kept binary, removed_spans {SPANS_TYPE}, n_removed bigint"
    return annotate(
        joined,
        partial(_remove_spans, whole_characters),
        schema,
        col("kept.spans").alias("spans"),
    )


def _split_duplicates_and_candidates(
    workspace: Workspace, passages: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate pieces, and one location per distinct piece whose anchor needs suffix sorting."""
    schema = f"{LOCATION_SCHEMA}, origin bigint, length int, anchor bigint, digest bigint, n_anchors int"
    pieces = workspace.store(
        map_chunks(passages, partial(_split_by_anchor, window, anchor_bytes), schema)
    )
    repeated_anchors = aggregate_for_skew_join(
        pieces, "anchor", n=F.sum("n_anchors")
    ).filter("n > 1")
    candidates = workspace.store(pieces.join(repeated_anchors, "anchor", "left_semi"))
    workspace.release(pieces)

    # All of these aggregates take their value from the same row, the first in the group.
    first_location = [
        F.first(name).alias(name)
        for name in (*DOCUMENT_KEY, "origin", "start", "length")
    ]
    distinct_pieces = workspace.store(
        candidates.groupBy("anchor", "digest").agg(
            count("*").alias("n_copies"), *first_location
        )
    )
    duplicates = candidates.join(
        distinct_pieces.filter("n_copies > 1"), ["anchor", "digest"], "left_semi"
    )
    anchor_stats = aggregate_for_skew_join(
        distinct_pieces, "anchor", n_pieces=count("*"), fewest=F.min("n_copies")
    )
    bwt_candidates = distinct_pieces.join(anchor_stats.filter("fewest = 1"), "anchor")
    return (
        duplicates.selectExpr(*DOCUMENT_KEY, "start", "start + length AS stop"),
        bwt_candidates,
    )


def _select_anchors(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the selected anchor changes, and the start offsets of those anchors.

    A window's anchor starts at its minimizer: the leftmost position whose eight bytes have the smallest hash.
    """
    uint64_view = sliding_uint64_view(data)
    n_candidates = window - anchor_bytes + 1
    n_windows = len(data) - window + 1
    positions = np.arange(WINDOWS_PER_BATCH + n_candidates, dtype=np.uint64)
    window_starts = [np.zeros(0, np.int64)]
    anchor_starts = [np.zeros(0, np.int64)]
    for offset in range(0, n_windows, WINDOWS_PER_BATCH):
        minimizers = (
            uint64_view[
                offset : min(offset + WINDOWS_PER_BATCH, n_windows) + n_candidates - 1
            ]
            * GOLDEN_RATIO
        )
        minimizers &= np.uint64(0xFFFFFFFF << 32)
        minimizers |= positions[: len(minimizers)]
        covered = 1
        while step := min(covered, n_candidates - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        changes = np.flatnonzero(run_start_mask(minimizers))
        window_starts.append(offset + changes)
        anchor_starts.append(
            offset + (minimizers[changes] & 0xFFFFFFFF).astype(np.int64)
        )
    window_starts = np.concatenate(window_starts)
    anchor_starts = np.concatenate(anchor_starts)
    is_new_anchor = run_start_mask(anchor_starts)
    return window_starts[is_new_anchor], anchor_starts[is_new_anchor]


def _split_by_anchor(window: int, anchor_bytes: int, chunk: pa.RecordBatch) -> Columns:
    """Split passages into pieces. ``origin`` is the passage start; ``n_anchors`` counts a piece's anchor positions."""
    chunk = chunk.filter(pc.binary_length(chunk["text"]).to_numpy() >= window)
    texts = get_texts(chunk)
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    changes, anchor_starts = _select_anchors(data, window, anchor_bytes)
    run_starts = distinct(np.append(changes, text_offsets[:-1]))
    rows = np.searchsorted(text_offsets, run_starts, "right") - 1
    window_limits = text_offsets[rows + 1] - window + 1
    within_text = run_starts < window_limits
    run_stops = np.minimum(np.append(run_starts[1:], len(data)), window_limits)[
        within_text
    ]
    run_starts, rows = run_starts[within_text], rows[within_text]
    anchor_starts = anchor_starts[np.searchsorted(changes, run_starts, "right") - 1]
    anchors = _hash_at_offsets(
        data, anchor_starts, [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]
    ).view(np.int64)

    # In periodic text the same anchor repeats every few bytes, so merge its runs up to a bounded length.
    is_start = run_start_mask(anchors) | run_start_mask(rows)
    is_start |= run_start_mask(
        (run_starts - np.maximum.accumulate(run_starts * is_start))
        // (window - anchor_bytes + 1)
    )
    starts, stops, rows = (
        run_starts[is_start],
        run_stops[np.roll(is_start, -1)] + window - 1,
        rows[is_start],
    )
    return {
        **{name: chunk[name].take(rows) for name in DOCUMENT_KEY},
        "origin": chunk["start"].take(rows),
        "start": chunk["start"].to_numpy()[rows] + starts - text_offsets[rows],
        "length": stops - starts,
        "anchor": anchors[is_start],
        "digest": _hash_byte_ranges(data, starts, stops),
        "n_anchors": np.diff(np.append(np.flatnonzero(is_start), len(is_start))),
    }


def _hash_at_offsets(
    data: bytes, starts: np.ndarray, offsets: Iterable[int]
) -> np.ndarray:
    """Return one hash per start position, combining the eight bytes at each of the given relative offsets."""
    uint64_view = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in offsets:
        hashes = mix64(hashes + uint64_view[starts + offset])
    return hashes


def _hash_byte_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _with_piece_text(pieces: DataFrame, passages: DataFrame) -> DataFrame:
    """Add each piece's ``text``. Pieces are grouped by passage first, so each passage is joined only once."""
    pieces_by_passage = pieces.groupBy(*DOCUMENT_KEY, col("origin").alias("start")).agg(
        collect_list(struct("anchor", "n_pieces", "start", "length")).alias("wanted")
    )
    schema = f"{LOCATION_SCHEMA}, anchor bigint, n_pieces bigint, text binary"
    return map_chunks(
        passages.join(pieces_by_passage, [*DOCUMENT_KEY, "start"]),
        _slice_pieces,
        schema,
    )


def _slice_pieces(chunk: pa.RecordBatch) -> Columns:
    rows = sizes_to_parent_indices(chunk["wanted"].value_lengths().to_numpy())
    anchors, n_pieces, starts, lengths = (
        field.to_numpy() for field in chunk["wanted"].flatten().flatten()
    )
    texts = get_texts(chunk)
    offsets = starts - chunk["start"].to_numpy()[rows]
    return {
        **{name: chunk[name].take(rows) for name in DOCUMENT_KEY},
        "start": starts,
        "anchor": anchors,
        "n_pieces": n_pieces,
        "text": [
            texts[row][start:stop]
            for row, start, stop in zip(rows, offsets, offsets + lengths)
        ],
    }


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Batch pieces, already sorted by anchor, into collections of bounded size without splitting an anchor group."""
    collection = []
    for _, pieces in groupby(
        (piece for batch in batches for piece in batch.to_pylist()),
        itemgetter("anchor"),
    ):
        # Deduplicate by text, since duplicate document rows emit the same pieces again.
        collection += {piece["text"]: piece for piece in pieces}.values()
        if len(collection) >= COLLECTION_PIECES:
            yield collection
            collection = []
    if collection:
        yield collection


def _trim_to_candidate_windows(pieces: list[dict], window: int) -> Iterator[dict]:
    """Trim each piece to the range of its windows whose first and last eight bytes match those of another window."""
    sizes = np.array([len(piece["text"]) for piece in pieces])
    piece_indices = sizes_to_parent_indices(sizes - window + 1)
    offsets = concat_ranges(0, sizes - window + 1)
    boundary_hashes = _hash_at_offsets(
        b"".join(piece["text"] for piece in pieces),
        sizes_to_offsets(sizes)[piece_indices] + offsets,
        [0, window - 8],
    )
    _, inverse, counts = np.unique(
        boundary_hashes, return_inverse=True, return_counts=True
    )
    piece_indices = piece_indices[counts[inverse] > 1]
    offsets = offsets[counts[inverse] > 1]
    is_start = run_start_mask(piece_indices)
    first_offsets = offsets[is_start].tolist()
    last_offsets = offsets[np.roll(is_start, -1)].tolist()
    for piece_index, first, last in zip(
        piece_indices[is_start].tolist(), first_offsets, last_offsets
    ):
        piece = pieces[piece_index]
        yield piece | {
            "start": piece["start"] + first,
            "text": piece["text"][first : last + window],
        }


def _find_duplicate_spans(
    window: int, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for pieces in filter(
        None,
        (
            list(_trim_to_candidate_windows(collection, window))
            for collection in _batch_by_anchor(batches)
        ),
    ):
        is_repeated = find_repeated_windows(
            [piece["text"] for piece in pieces], window, open_folder(folder_uri)
        )
        piece_indices, edges = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        columns = {
            name: np.array([piece[name] for piece in pieces])[piece_indices[::2]]
            for name in (*DOCUMENT_KEY, "start")
        }
        yield columns | {
            "start": columns["start"] + edges[::2],
            "stop": columns["start"] + edges[1::2] + window - 1,
        }


def _remove_spans(whole_characters: bool, chunk: pa.RecordBatch) -> Columns:
    texts = get_texts(chunk)
    rows, starts, stops = flatten_spans(chunk["spans"])
    if whole_characters:
        is_continuation = (
            np.frombuffer(b" ".join([*texts, b""]), np.uint8) & 0xC0 == 0x80
        )
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])[rows]
        for _ in range(3):
            starts = starts - (is_continuation[offsets + starts] & (starts > 0))
            stops = stops + is_continuation[offsets + stops]
    spans = merge_spans(rows, starts, stops, len(texts))
    deduped_texts = list(texts)
    for row, row_spans in groupby(
        zip(*(part.tolist() for part in flatten_spans(spans))), itemgetter(0)
    ):
        edges = [
            0,
            *(edge for _, start, stop in row_spans for edge in (start, stop)),
            len(texts[row]),
        ]
        deduped_texts[row] = b"".join(
            texts[row][start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
    n_removed = [
        len(text) - len(deduped) for text, deduped in zip(texts, deduped_texts)
    ]
    return {"kept": deduped_texts, "removed_spans": spans, "n_removed": n_removed}
