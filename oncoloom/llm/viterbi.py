"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

from oncoloom.llm import arrays


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score for each label and element, relative to that element's maximum.

    Elements are packed in time-major order, longest sequence first, so each step advances all
    active sequences at once.
    """
    lengths = np.diff(offsets)
    positions = arrays.concat_ranges(0, lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(positions))
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[positions] + np.repeat(ranks, lengths)
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_indices] = scores.T
    bounds = step_offsets.tolist()
    switch_score = scores.dtype.type(-penalty)
    for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:]):
        previous = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            previous - np.maximum.reduce(previous), switch_score
        )
    return (path_scores - path_scores.max(axis=0)).take(packed_indices, axis=1)


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the span offsets and labels maximizing total score minus ``penalty`` per transition.

    ``scores`` has one row per element and one column per label, and ``offsets`` marks the sequence
    boundaries. Ties are broken by fewer transitions, then by the lower label.
    """
    relative_scores = _forward_pass(scores, offsets, penalty)
    non_empty = np.flatnonzero(np.diff(offsets))
    first_pos = offsets[non_empty]
    last_pos = offsets[non_empty + 1] - 1
    is_span_start = np.roll(relative_scores < -penalty, 1, axis=1)
    is_span_start[:, first_pos] = True
    span_starts = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )

    start_labels = np.full(len(scores), -1)
    while len(last_pos):
        labels = relative_scores[:, last_pos].argmax(axis=0)
        starts = span_starts[labels, last_pos]
        start_labels[starts] = labels
        first_pos, last_pos = (
            first_pos[starts > first_pos],
            starts[starts > first_pos] - 1,
        )
    return arrays.run_offsets(start_labels >= 0), start_labels[start_labels >= 0]
