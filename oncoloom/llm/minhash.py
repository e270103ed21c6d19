"""Word shingling, MinHash LSH banding, and exact Jaccard similarity for small batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oncoloom.llm import arrays
from oncoloom.llm.texts import Texts

_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles, and per-text offsets into them.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = texts.words()
    counts = words.counts
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    starts = arrays.lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = words.spelled.hashes()
    n_shingles = np.maximum(padded_counts - width + 1, 0)
    hashes = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(starts[:-1], n_shingles)
    ]
    return hashes, arrays.lengths_to_offsets(n_shingles)


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` hashes."""

    bands: int
    rows: int

    @staticmethod
    def for_recall(
        similarity: float, recall: float, max_hashes: int = 192
    ) -> "Banding":
        """Return the most selective banding that reaches ``recall`` at ``similarity``.

        The signature is limited to ``max_hashes`` hashes.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if Banding(bands, rows).recall(similarity) >= recall:
                    return Banding(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's band hashes, seeded per band. Texts without shingles have none."""
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = arrays.mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        signatures = np.empty((len(non_empty), len(seeds)), np.uint64)
        for i, (multiplier, increment) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            signatures[:, i] = np.minimum.reduceat(permuted, starts)
        bands = arrays.sequence_hashes(
            (signatures ^ seeds).ravel(), np.arange(0, signatures.size + 1, self.rows)
        )
        return arrays.build_list_array(
            np.repeat(non_empty, self.bands), len(offsets) - 1, bands.view(np.int64)
        )


def _build_shingle_sets(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique shingle hashes and the sorted, distinct (shingle id, text index) pairs."""
    hashes, offsets = hash_shingles(texts, width)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_ids, rows, _ = arrays.count_pairs(
        shingle_ids, arrays.offsets_to_segment_ids(offsets)
    )
    return unique_hashes, shingle_ids, rows


def find_consensus_shingles(texts: Texts, width: int) -> np.ndarray:
    """Return the shingles that occur in more than half of the texts."""
    unique_hashes, shingle_ids, _ = _build_shingle_sets(texts, width)
    return unique_hashes[2 * np.bincount(shingle_ids) > len(texts)]


def jaccard_to_reference(reference: np.ndarray, texts: Texts, width: int) -> np.ndarray:
    """Return the exact Jaccard similarity between each text's shingle set and ``reference``."""
    unique_hashes, shingle_ids, rows = _build_shingle_sets(texts, width)
    intersections = np.bincount(
        rows, np.isin(unique_hashes, reference)[shingle_ids], len(texts)
    )
    return intersections / (
        np.bincount(rows, minlength=len(texts)) + len(reference) - intersections
    )


def pairwise_jaccard(texts: Texts, n_queries: int, width: int) -> np.ndarray:
    """Return the exact Jaccard similarities between the first ``n_queries`` texts and all texts."""
    _, shingle_ids, rows = _build_shingle_sets(texts, width)
    set_sizes = np.bincount(rows, minlength=len(texts))

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    rows = rows[is_shared]
    columns = np.cumsum(arrays.run_start_mask(shingle_ids[is_shared])) - 1
    intersections = np.zeros((n_queries, len(texts)))
    block_offsets = arrays.run_offsets(
        arrays.run_start_mask(columns // (_MAX_MATRIX_CELLS // len(texts)))
    )
    for start, end in zip(block_offsets, block_offsets[1:]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence[:n_queries] @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:n_queries, None] + set_sizes - intersections)
