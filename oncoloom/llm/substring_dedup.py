"""Deduplicate word sequences across documents using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, called *anchors*, so every
window fully contains at least one. Only anchors are indexed. Every sliding block of words probes
the index, and each hit is extended word by word in both directions. Hits that reach a full window
are merged into maximal duplicate spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays, passages
from oncoloom.llm.distribution import with_struct_fields
from oncoloom.llm.texts import Texts, map_texts

_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {passages.SPANS_TYPE}"
)


@dataclass(frozen=True)
class AnchorMatcher:
    """Word-level implementation of ``passages.Matcher``."""

    window: int

    @property
    def block(self) -> int:
        """The largest anchor size for which every window contains a full anchor."""
        return (self.window + 1) // 2

    def lengths(self, texts: Texts) -> np.ndarray:
        return texts.words().counts

    def seeds(self, texts: Texts) -> passages.Seeds:
        words = texts.words()
        counts = np.where(words.counts >= self.window, words.counts, 0)
        rows, starts = arrays.window_positions(counts, self.block)
        hashes = arrays.window_hashes(words.spelled.hashes(), self.block)
        return passages.Seeds(
            rows,
            starts=np.maximum(starts + self.block - self.window, 0),
            ends=np.minimum(starts + self.window, counts[rows]),
            fingerprints=hashes[words.offsets[rows] + starts],
            indexed=starts % self.block == 0,
        )

    def excerpts(
        self, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Texts:
        unique_rows, rows = np.unique(rows, return_inverse=True)
        words = Texts.of(texts.binaries().take(unique_rows)).words()
        word_indices = arrays.concat_ranges(words.offsets[rows] + starts, ends - starts)
        offsets = pa.array(arrays.lengths_to_offsets(ends - starts), pa.int32())
        word_lists = pa.ListArray.from_arrays(
            offsets, words.spelled.binaries().take(word_indices)
        )
        return Texts.of(pc.binary_join(word_lists, b" "))

    def repeated(self, texts: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window also found under a smaller doc_id.

        All hits of an anchor are extended together to avoid pairwise comparisons on frequent
        anchors. Hits stay in the same equivalence class while their next words match. A hit reaches
        a full window if some left/right split of the remaining words puts it in the same class as
        an anchor from an earlier document.
        """
        words = texts.words()
        _, word_ids = words.spelled.distinct()
        rows, starts = arrays.window_positions(words.counts, self.block)
        positions = words.offsets[rows] + starts
        block_ids = arrays.window_ids(word_ids, self.block)[positions]
        is_hit = np.isin(block_ids, block_ids[starts % self.block == 0])
        rows = rows[is_hit]
        starts = starts[is_hit]
        positions = positions[is_hit]
        block_ids = block_ids[is_hit]
        hit_doc_ids = doc_ids[rows]
        is_anchor = starts % self.block == 0
        words_after = words.counts[rows] - starts - self.block

        n_remaining = self.window - self.block
        left_classes = [block_ids]
        right_classes = [block_ids]
        for step in range(1, n_remaining + 1):
            left_word_ids = word_ids.take(positions - step, mode="clip")
            right_word_ids = word_ids.take(
                positions + self.block - 1 + step, mode="clip"
            )
            left_classes.append(arrays.pair_ids(left_classes[-1], left_word_ids))
            right_classes.append(arrays.pair_ids(right_classes[-1], right_word_ids))

        is_repeated = np.zeros(len(word_ids), bool)
        for n_left in range(n_remaining + 1):
            in_bounds = (starts >= n_left) & (words_after >= n_remaining - n_left)
            classes = arrays.pair_ids(
                left_classes[n_left], right_classes[n_remaining - n_left]
            )
            min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids,
                classes[in_bounds & is_anchor],
                hit_doc_ids[in_bounds & is_anchor],
            )
            is_repeated[
                positions[in_bounds & (min_doc_ids[classes] < hit_doc_ids)] - n_left
            ] = True
        return is_repeated


def _remove_word_spans(
    texts: Texts, spans: pa.ListArray, is_null: pa.BooleanArray
) -> pa.StructArray:
    rows, starts, ends = passages.merge_span_lists(spans)
    words = texts.words()
    first_word = words.offsets[rows] + starts
    last_word = words.offsets[rows] + ends - 1
    byte_starts = np.where(starts == 0, texts.offsets[rows], words.ends[first_word - 1])
    next_word_starts = np.minimum(
        np.append(words.starts, len(texts.data))[last_word + 1], texts.offsets[rows + 1]
    )
    byte_ends = np.where(starts == 0, next_word_starts, words.ends[last_word])
    return arrays.build_struct_array(
        text=pc.if_else(is_null, None, texts.without(byte_starts, byte_ends).strings()),
        n_words=words.counts,
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        removed_spans=arrays.build_list_array(
            rows, len(texts), arrays.build_struct_array(start=starts, end=ends)
        ),
    )


def remove_repeated_words(
    docs: DataFrame, window: int = 13, block_bytes: int = passages.BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller doc_id.

    Words are split on ASCII whitespace and matched exactly against the original input. Returns
    every input row with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (maximal spans as zero-based, end-exclusive word positions). Each span is
    removed with its leading whitespace, or its trailing whitespace at the start of a text; all
    other whitespace is preserved. Other columns pass through unless they have one of those names.

    A null text stays null and has no words. Rows with a null id are excluded from matching, and
    rows with the same id are not deduplicated against each other. Texts are never truncated, and
    empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    annotated_df = passages.with_repeated_spans(
        docs, AnchorMatcher(window), "removed_spans", block_bytes
    )
    text = F.col("text")
    spans = F.col("removed_spans")
    return with_struct_fields(
        annotated_df,
        map_texts(_remove_word_spans, _RESULT_SCHEMA, text, spans, text.isNull()),
    )
