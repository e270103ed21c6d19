"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element and each element that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of integers in [0, 2**32) at the speed of a plain sort."""
    packed = values.astype(np.uint64) << 32
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed.view(np.int64)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    row_offsets = rows.astype(np.int64) << 32
    order = np.argsort(row_offsets + starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    row_offsets = row_offsets[order]
    max_ends = np.maximum.accumulate(row_offsets + ends[order]) - row_offsets
    is_run_start = run_start_mask(rows)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    runs = run_offsets(is_run_start)
    return rows[runs[:-1]], starts[runs[:-1]], max_ends[runs[1:] - 1]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping spans to a boolean mask of length ``size``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of integers in [0, 2**31) as dense ids, one per distinct pair."""
    packed = left.astype(np.int64) << 32 | right
    return pa.array(packed).dictionary_encode().indices.to_numpy()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs of integers in [0, 2**31) and their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Encode all sliding windows of ``width`` elements as dense ids, one per distinct window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = pair_ids(ids[:-step], ids[step:])
        current_width += step
    return ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    shifted = values >> 30
    mixed = values ^ shifted
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= np.right_shift(mixed, 27, out=shifted)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= np.right_shift(mixed, 31, out=shifted)
    return mixed


def positional_hashes(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with their 1-based positions; the results sum to the sequence hash."""
    return mix64(values + positions.astype(np.uint64) * _GOLDEN_RATIO)


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each sequence of 64-bit values."""
    return segment_sums(
        positional_hashes(values, concat_ranges(1, np.diff(offsets))),
        offsets,
        np.uint64,
    )


def window_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` hashes spaced ``stride`` apart."""
    n_windows = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(stride, width * stride, stride):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, f"{byte_order}u8", padded, strides=(1,))


def window_positions(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and relative start of every window that fits within a segment."""
    counts = np.maximum(lengths - width + 1, 0)
    return np.repeat(np.arange(len(lengths)), counts), concat_ranges(0, counts)


def build_list_array(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
    """Group values, already sorted by row index, into an Arrow array of ``n_rows`` lists."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
