"""Exact substring deduplication using adjacent entries in suffix arrays.

A corpus-wide suffix array would not fit on one machine, so one is built per batch of passages.
Windows are partitioned by their *minimizer*, the half-window substring with the smallest hash.
Identical windows share a minimizer and therefore land in the same array. A window whose minimizer
appears in no other document cannot be a duplicate and does not need to be sorted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays, passages
from oncoloom.llm.distribution import with_struct_fields
from oncoloom.llm.suffix_arrays import build_suffix_array
from oncoloom.llm.texts import Texts, map_texts

_RESULT_SCHEMA = (
    f"kept binary, n_bytes long, n_removed long, removed_spans {passages.SPANS_TYPE}"
)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class SuffixMatcher:
    """A ``passages.Matcher`` that finds duplicate byte windows with a suffix array."""

    window: int

    def lengths(self, texts: Texts) -> np.ndarray:
        return texts.lengths

    def seeds(self, texts: Texts) -> passages.Seeds:
        n_blocks = max(self.window // 16, 1)
        hashes = arrays.window_hashes(
            arrays.sliding_uint64(texts.data).copy(), n_blocks, stride=8
        )
        tagged_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(tagged_hashes, self.window - 8 * n_blocks + 1)

        eligible_rows = np.flatnonzero(texts.lengths >= self.window)
        start_limits = texts.offsets[1:] - self.window + 1
        is_boundary = arrays.run_start_mask(minimizers)
        is_boundary[texts.offsets[eligible_rows]] = is_boundary[
            start_limits[eligible_rows]
        ] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(texts.offsets[1:-1], bounds[:-1], "right")
        valid_runs = np.flatnonzero(bounds[:-1] < start_limits[rows])
        rows = rows[valid_runs]
        first_pos = bounds[valid_runs]
        last_pos = bounds[valid_runs + 1] - 1
        return passages.Seeds(
            rows,
            starts=first_pos - texts.offsets[rows],
            ends=last_pos + self.window - texts.offsets[rows],
            fingerprints=arrays.mix64(hashes[minimizers[first_pos] & _POSITION_MASK]),
            indexed=np.ones(len(rows), bool),
        )

    def excerpts(
        self, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Texts:
        return texts.excerpts(texts.offsets[rows] + starts, texts.offsets[rows] + ends)

    def repeated(self, texts: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Flag the start of each window that also occurs in a document with a lower ID."""
        suffixes, lcp = build_suffix_array(texts.data, self.window)
        run_ids = np.cumsum(lcp < self.window, dtype=np.int32)
        start_limits = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        in_bounds = arrays.spans_to_mask(
            texts.offsets[:-1], start_limits, len(texts.data)
        )[suffixes]
        suffixes = suffixes[in_bounds]
        run_offsets = arrays.run_offsets(arrays.run_start_mask(run_ids[in_bounds]))
        suffix_doc_ids = np.repeat(doc_ids, texts.lengths)[suffixes]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, run_offsets[:-1]), np.diff(run_offsets)
        )
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[suffixes[suffix_doc_ids > min_doc_ids]] = True
        return is_duplicate


def _remove_byte_spans(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    rows, starts, ends = passages.merge_span_lists(spans)
    deduplicated = texts.without(
        texts.offsets[rows] + starts, texts.offsets[rows] + ends
    )
    return arrays.build_struct_array(
        kept=deduplicated.binaries(),
        n_bytes=texts.lengths,
        n_removed=texts.lengths - deduplicated.lengths,
        removed_spans=arrays.build_list_array(
            rows, len(texts), arrays.build_struct_array(start=starts, end=ends)
        ),
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, block_bytes: int = passages.BLOCK_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a lower doc_id.

    Texts are compared as UTF-8 against the original input, and matches never cross documents.
    Returns every input row with ``kept`` (the remaining bytes, possibly split mid-character),
    ``n_bytes`` (the original length), ``n_removed`` and ``removed_spans`` (the merged removed
    ranges, zero-based and end-exclusive). Other columns pass through unless their names collide
    with these.

    Null text is treated as empty. Rows with a null ID are excluded from matching, and rows with
    the same ID are not deduplicated against each other. Texts are never truncated, and empty
    input produces empty output.
    """
    if window < 8:
        raise ValueError("A window has at least 8 bytes")
    spans_df = passages.with_repeated_spans(
        docs, SuffixMatcher(window), "removed_spans", block_bytes
    )
    return with_struct_fields(
        spans_df,
        map_texts(
            _remove_byte_spans, _RESULT_SCHEMA, F.col("text"), F.col("removed_spans")
        ),
    )
