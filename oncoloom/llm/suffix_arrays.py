"""Two-stage suffix array construction (Itoh and Tanaka, 1999) for the text in a single task.

Only S-type suffixes (those smaller than the next suffix) are sorted by byte comparison. Each L-type
suffix is one byte followed by a smaller suffix, so a single bucket scan induces their order.
"""

import numpy as np

from oncoloom.llm import arrays

_BYTE_LIMITS = np.array([1 << shift for shift in range(0, 64, 8)], np.uint64)


def _find_s_type_suffixes(data: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return the positions of S-type suffixes, treating the empty suffix as the smallest."""
    values = data[run_offsets[:-1]]
    return np.flatnonzero(
        np.repeat(np.append(values[:-1] < values[1:], False), np.diff(run_offsets))
    )


def _sort_by_prefix(packed: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time up to ``depth``, re-sorting only unsorted tie groups."""
    suffixes = suffixes[np.argsort(packed[suffixes])]
    is_group_start = arrays.run_start_mask(packed[suffixes])
    for offset in range(8, depth, 8):
        keys = packed[offset:].take(suffixes)
        group_offsets = arrays.run_offsets(is_group_start)
        inversions = np.flatnonzero((keys[:-1] > keys[1:]) & ~is_group_start[1:])
        unsorted = np.searchsorted(group_offsets, inversions, "right") - 1
        unsorted = unsorted[arrays.run_start_mask(unsorted)]
        sizes = group_offsets[unsorted + 1] - group_offsets[unsorted]
        indices = arrays.concat_ranges(group_offsets[unsorted], sizes)
        order = np.argsort(keys[indices])
        sources = indices[
            order[arrays.stable_argsort(np.repeat(unsorted, sizes)[order])]
        ]
        suffixes[indices], keys[indices] = suffixes[sources], keys[sources]
        is_group_start |= arrays.run_start_mask(keys)
    return suffixes


def _induced_sort(
    data: np.ndarray, run_offsets: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, appending each L-type predecessor to its first byte's bucket."""
    l_buckets = [[s_suffixes[:0]] for _ in range(256)]
    l_buckets[data[-1]].append(np.array([len(data) - 1]))
    bounds = arrays.lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    prev_byte = np.append(np.uint8(0), data[:-1])
    run_remaining = np.zeros(len(data), np.int32)
    run_remaining[run_offsets[1:] - 1] = np.diff(run_offsets) - 1
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        # Predecessors starting with the same byte go in this bucket, round-robin across runs.
        run_ends = np.concatenate(l_buckets[byte])
        long_run_ends = run_ends[run_remaining[run_ends] > 0]
        steps = arrays.concat_ranges(1, run_remaining[long_run_ends])
        run_suffixes = (np.repeat(long_run_ends, run_remaining[long_run_ends]) - steps)[
            arrays.stable_argsort(steps)
        ]
        bucket = np.concatenate(
            [run_ends, run_suffixes, s_suffixes[bounds[byte] : bounds[byte + 1]]]
        )
        buckets.append(bucket)

        targets = prev_byte.take(bucket)
        l_indices = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets <= byte) :
        ]
        induced = bucket[l_indices] - 1
        targets = targets[l_indices]
        group_offsets = arrays.run_offsets(arrays.run_start_mask(targets)).tolist()
        for start, end in zip(group_offsets, group_offsets[1:]):
            l_buckets[targets[start]].append(induced[start:end])
    return np.concatenate(buckets)


def _compute_lcp(packed: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    lcp = np.full(len(suffixes), depth, np.int32)
    lcp[:1] = 0
    for offset in range(0, depth, 8):
        keys = packed[offset:].take(suffixes)
        mismatches = np.flatnonzero((keys[:-1] != keys[1:]) & (lcp[1:] == depth))
        n_unmatched = np.searchsorted(
            _BYTE_LIMITS, keys[mismatches] ^ keys[mismatches + 1], "right"
        )
        lcp[mismatches + 1] = np.minimum(offset + 8 - n_unmatched, depth)
    return lcp


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes with zero padding.

    Also returns each suffix's longest common prefix (LCP) length with the previous one, capped
    at ``depth``.
    """
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    packed = arrays.sliding_uint64(padded, ">").astype(np.uint64)
    run_offsets = arrays.run_offsets(arrays.run_start_mask(padded))
    s_suffixes = _sort_by_prefix(
        packed, _find_s_type_suffixes(padded, run_offsets), depth
    )
    suffixes = _induced_sort(padded, run_offsets, s_suffixes)
    suffixes = suffixes[suffixes < len(data)]
    return suffixes, _compute_lcp(packed, suffixes, depth)
