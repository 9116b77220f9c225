"""Batched Viterbi decoding with a constant penalty for each label change."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

LANE_STEPS = 256


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Find the labels that maximize each sequence's total score minus ``penalty`` per label change.

    ``scores`` has one row per step and one column per label, and ``offsets`` delimits the sequences. Returns the
    single-label spans in order, as rows of (sequence, start step, stop step, label). Ties favour keeping the current
    label, then the lowest label index.
    """
    relative_scores = _forward_pass(scores, offsets, penalty)
    switch_points = [
        np.append(-1, np.flatnonzero(label_scores < -penalty))
        for label_scores in relative_scores
    ]
    spans = [
        (sequence_idx, *span)
        for sequence_idx, (start, stop) in enumerate(pairwise(offsets.tolist()))
        for span in reversed(
            list(_backtrack(relative_scores, switch_points, start, stop))
        )
    ]
    return np.array(spans, np.int64).reshape(-1, 4)


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the score of the best path ending at each (label, step), relative to the best path at that step.

    Steps are split into fixed-size, vectorized lanes, so one long sequence costs no more than many short ones. To keep
    the result exact, a lane is recomputed whenever its initial state differs from the previous lane's final state.
    """
    n_steps, n_labels = scores.shape
    n_lanes = n_steps // LANE_STEPS + 1
    padded = np.zeros((n_lanes * LANE_STEPS, n_labels), scores.dtype)
    padded[:n_steps] = scores
    carry_mask = np.ones(len(padded), scores.dtype)
    carry_mask[offsets] = 0
    padded = padded.reshape(n_lanes, LANE_STEPS, n_labels)
    carry_mask = carry_mask.reshape(n_lanes, LANE_STEPS)

    relative_scores = np.empty((n_labels, n_lanes, LANE_STEPS), scores.dtype)
    initial_states = np.zeros((n_labels, n_lanes + 1), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = initial_states[:, stale_lanes]
        lane_scores = padded[stale_lanes].transpose(1, 2, 0).copy()
        for step_scores, step_mask in zip(lane_scores, carry_mask[stale_lanes].T):
            step_scores += state * step_mask
            step_scores -= step_scores.max(axis=0)
            state = np.maximum(step_scores, -penalty)
        relative_scores[:, stale_lanes] = lane_scores.transpose(1, 2, 0)
        changed = (state != initial_states[:, stale_lanes + 1]).any(axis=0)
        initial_states[:, stale_lanes + 1] = state
        stale_lanes = stale_lanes[changed & (stale_lanes + 1 < n_lanes)] + 1
    return relative_scores.reshape(n_labels, -1)[:, :n_steps]


def _backtrack(
    relative_scores: np.ndarray, switch_points: list[np.ndarray], start: int, stop: int
) -> Iterator[tuple]:
    """Yield spans in reverse. Each starts after the last step where its label trailed by more than the penalty."""
    while stop > start:
        label = relative_scores[:, stop - 1].argmax()
        span_start = max(
            start, switch_points[label][switch_points[label].searchsorted(stop) - 1] + 1
        )
        yield span_start, stop, label
        stop = span_start
