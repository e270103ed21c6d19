"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, any
match contains at least one segment exactly. An Aho-Corasick automaton finds all segments in a
single pass over the text. The same principle applies to groups of adjacent segments: at least one
group has fewer edits than segments. Each hit is therefore verified against its group, which fits
in a machine word, before it is verified against the full item.
"""

from collections import defaultdict
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import (
    compute_num_partitions,
    broadcast_model,
    stage_table,
)
from oncoloom.llm.edit_distance import (
    WORD_BITS,
    character_masks,
    infix_distance,
    infix_distances,
)
from oncoloom.llm.texts import Texts, map_texts

# Group verification uses only the low bits of each character. Collisions can add false positives
# but never drop a match.
_FOLDED_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 8192
_CHUNK_BYTES = 1 << 19
_MATCH_ARROW_TYPE = pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
_MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"


def _normalize(text: str) -> str:
    return " ".join(text.casefold().split())


class BenchmarkIndex:
    """Search index over the segments of a set of benchmark items.

    Each group is stored as (item, start, length, max edits). Each posting (an occurrence of a
    segment) is stored as (group, position of the segment's last character in the item).
    """

    def __init__(
        self, items: list[tuple[int | None, str | None]], error_rate: float
    ) -> None:
        unique_items = dict.fromkeys(
            (item_id, _normalize(text or "")) for item_id, text in items
        )
        self._items = [(item_id, text) for item_id, text in unique_items if text]
        self._lengths = np.array([len(text) for _, text in self._items], np.int64)
        self._budgets = (self._lengths * error_rate + 1e-9).astype(np.int64)

        postings = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (_, text) in enumerate(self._items):
            n_segments = int(self._budgets[item_idx]) + 1
            segment_offsets = [
                len(text) * i // n_segments for i in range(n_segments + 1)
            ]
            group_size = max(WORD_BITS // (len(text) // n_segments + 1), 1)
            for group_start in range(0, n_segments, group_size):
                bounds = segment_offsets[group_start : group_start + group_size + 1]
                for start, end in zip(bounds, bounds[1:]):
                    postings[text[start:end]].append((len(groups), end - 1))
                pattern = text[bounds[0] : bounds[-1]][:WORD_BITS]
                groups.append((item_idx, bounds[0], len(pattern), len(bounds) - 2))
                masks.append(np.zeros(_FOLDED_ALPHABET_SIZE, np.uint64))
                for character, mask in character_masks(pattern).items():
                    masks[-1][ord(character) % _FOLDED_ALPHABET_SIZE] |= np.uint64(mask)

        self._groups = np.array(groups)
        self._masks = np.array(masks)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_offsets = arrays.lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()])
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self._automaton.add_word(segment, segment_id)
        self._automaton.make_automaton()

    def _verify_groups(self, folded_text: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Return the item index and implied text offset of each hit whose group matches."""
        posting_starts = self._use_offsets[hits[:, 1]]
        n_postings = self._use_offsets[hits[:, 1] + 1] - posting_starts
        groups, segment_ends = self._uses[
            arrays.concat_ranges(posting_starts, n_postings)
        ].T
        item_starts = np.repeat(hits[:, 0], n_postings) - segment_ends
        items, group_starts, lengths, max_edits = self._groups[groups].T
        steps = np.arange((lengths + 2 * max_edits).max())
        positions = item_starts + group_starts - max_edits + steps[:, None]
        masks = self._masks.take(
            groups * _FOLDED_ALPHABET_SIZE + folded_text.take(positions, mode="clip")
        )
        return np.stack([items, item_starts])[
            :, infix_distances(masks, lengths) <= max_edits
        ]

    def _candidates(self, text: str) -> tuple[np.ndarray, ...]:
        """Return candidate items and the text spans to verify them against."""
        hit_iter = self._automaton.iter(text) if self._items else ()
        hits = np.fromiter(chain.from_iterable(hit_iter), np.int64).reshape(-1, 2)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        folded_text = (code_points % _FOLDED_ALPHABET_SIZE).astype(np.uint8)
        verified_hits = [
            self._verify_groups(
                folded_text, hits[batch_start : batch_start + _HIT_BATCH_SIZE]
            )
            for batch_start in range(0, len(hits), _HIT_BATCH_SIZE)
        ]
        items, item_starts = np.hstack([np.zeros((2, 0), np.int64), *verified_hits])
        starts = np.maximum(item_starts - self._budgets[items], 0)
        ends = np.minimum(
            item_starts + self._lengths[items] + self._budgets[items], len(text)
        )
        return arrays.merge_spans(items, starts, ends)

    def search(self, texts: Texts) -> pa.ListArray:
        """Return the matching item ids and their edit distances for each text."""
        normalized = [_normalize(text) for text in texts.strings().to_pylist()]
        offsets = arrays.lengths_to_offsets(
            np.array([len(text) + 1 for text in normalized])
        )
        distances = [{} for _ in normalized]
        for item_idx, start, end in zip(*self._candidates("\n".join(normalized))):
            item_id, pattern = self._items[item_idx]
            for row in range(
                offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
            ):
                span_text = normalized[row][
                    max(start - offsets[row], 0) : end - offsets[row]
                ]
                distance = (
                    0 if pattern in span_text else infix_distance(pattern, span_text)
                )
                if distance <= self._budgets[item_idx]:
                    distances[row][item_id] = min(
                        distance, distances[row].get(item_id, distance)
                    )
        return pa.array(
            [list(matches.items()) for matches in distances],
            pa.list_(_MATCH_ARROW_TYPE),
        )


def _find_matches(items: DataFrame, error_rate: float) -> Column:
    index = broadcast_model(
        items.sparkSession, BenchmarkIndex(items.collect(), error_rate)
    )
    text = F.make_valid_utf8("text")
    return map_texts(
        lambda texts: index.value.search(texts),
        _MATCHES_TYPE,
        text,
        chunk_bytes=_CHUNK_BYTES,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    index_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``matches`` array of (``item_id``, ``distance``) and a ``contaminated`` flag.

    An item matches if its edit distance to some substring of the text is at most ``error_rate``
    times its length, after case folding and collapsing whitespace in both. There are no false
    negatives. The benchmark is scanned for its size and broadcast, so documents are never
    shuffled. A benchmark over ``index_chars`` characters is searched in passes of about that size.

    Null and blank items are ignored, and matches are deduplicated by item id. Null or empty texts
    are never flagged. Document ids are not read, and texts are never truncated. Existing columns
    are preserved unless they share a name with an output column. Either input may be empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1")
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    n_passes = compute_num_partitions(
        items, F.coalesce(F.length("text"), F.lit(0)) + 16, index_chars
    )
    assigned_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    docs = docs.withColumn(
        "matches", _find_matches(items.filter(assigned_pass == 0), error_rate)
    )
    for pass_idx in range(1, n_passes):
        pass_matches = _find_matches(
            items.filter(assigned_pass == pass_idx), error_rate
        )
        docs = stage_table(docs).withColumn(
            "matches", F.concat("matches", pass_matches)
        )
    dedup_expr = "filter(matches, (m, i) -> i = 0 OR NOT m.item_id <=> get(matches, i - 1).item_id)"
    docs = docs.withColumn("matches", F.sort_array("matches"))
    return docs.withColumns(
        {"matches": F.expr(dedup_expr), "contaminated": F.size("matches") > 0}
    )
