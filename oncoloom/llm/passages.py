"""Co-locate and match candidate duplicate passages across a corpus, with no false negatives.

Word-level and byte-level deduplication share this algorithm, each with its own ``Matcher``:

1. Documents are hash-partitioned into blocks of a few megabytes. Each block sends its distinct seed
   fingerprints to a sharded index, so even the most frequent seed costs one record per block.
2. Each shard returns the indexed seeds that occur in at least two documents, along with each seed's
   *owner*: the first document that contains it, or a section of that document if it is very long.
3. Blocks extract the passages around those seeds and shuffle them by owner. Identical windows share
   a seed, so they are grouped together; a copied span has one owner, so it is not fragmented.
4. The matcher compares the distinct passages exactly. Skewed owners are salted across tasks, and
   the few windows that are first occurrences within their task are then compared in a group-by.

Fingerprints are used only for routing. A collision shuffles an extra passage but changes no result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import (
    compute_num_partitions,
    unique_column_name,
    compute_partitions_per_key,
    add_salt,
    stage_table,
)
from oncoloom.llm.texts import Texts
from oncoloom.operators.relational import skew_safe_join

BLOCK_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SEED_CHUNK_BYTES = 1 << 17
# Maximum lengths of a passage and of a document section, as multiples of the window size.
_PASSAGE_WINDOWS, _SECTION_WINDOWS = 256, 2048
# A record holds a seed's key without the shard bits, its owner, and flags for whether it is indexed
# anywhere and occurs in multiple documents. Records are shuffled in batched binary messages
# (parcels) rather than as individual rows.
_INDEXED, _SHARED = np.uint8(1), np.uint8(2)
_RECORD_DTYPE = np.dtype([("tail", "<u4"), ("owner", "<i8"), ("flags", "u1")])
_MESSAGES_SCHEMA = "address int, sender int, records binary"
_PASSAGES_SCHEMA = "owner long, doc_id long, text_hash long, start long, passage binary"
_MATCH_RESULTS_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, undecided binary"
)


class Seeds(NamedTuple):
    """Seed fingerprints in text order, each with the range its enclosing windows can cover."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    indexed: np.ndarray


class Matcher(Protocol):
    """Interface for finding duplicate windows of ``window`` units (words or bytes)."""

    window: int

    def lengths(self, texts: Texts) -> np.ndarray:
        """Return the number of units in each text."""

    def seeds(self, texts: Texts) -> Seeds:
        """Return seeds such that every window shares an indexed seed with all identical windows."""

    def excerpts(
        self, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Texts:
        """Extract unit ranges from the given rows, normalized so equal units have equal bytes."""

    def repeated(self, texts: Texts, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the units that start a window also found under a smaller doc_id."""


def _serialize_records(
    destinations: np.ndarray, sender: int, records: np.ndarray
) -> pa.Table:
    """Serialize each run of equal destinations to one row, as byte planes to aid compression."""
    run_offsets = arrays.run_offsets(arrays.run_start_mask(destinations))
    byte_matrix = records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize)
    payloads = [
        byte_matrix[start:end].T.copy().tobytes()
        for start, end in zip(run_offsets, run_offsets[1:])
    ]
    return pa.table(
        {
            "address": destinations[run_offsets[:-1]].astype(np.int32),
            "sender": np.full(len(payloads), sender, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_records(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and records."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(_RECORD_DTYPE.itemsize, -1)
        for payload in parcels["records"].to_pylist()
    ]
    senders = np.repeat(
        parcels["sender"].to_numpy(), [planes.shape[1] for planes in byte_planes]
    )
    return (
        senders,
        np.ascontiguousarray(np.hstack(byte_planes).T).view(_RECORD_DTYPE).ravel(),
    )


def _combine_by_key(
    order: np.ndarray, run_offsets: np.ndarray, records: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Merge each run of equal keys in ``order``, flagging keys from multiple sources as shared."""
    combined = records.take(order[run_offsets[:-1]])
    sizes = np.diff(run_offsets)
    dup_runs = np.flatnonzero(sizes > 1)
    dup_indices = order[arrays.concat_ranges(run_offsets[dup_runs], sizes[dup_runs])]
    records = records.take(dup_indices)
    sources = sources[dup_indices]
    starts = arrays.lengths_to_offsets(sizes[dup_runs])[:-1]
    is_shared = np.minimum.reduceat(sources, starts) != np.maximum.reduceat(
        sources, starts
    )
    combined["owner"][dup_runs] = np.minimum.reduceat(records["owner"], starts)
    combined["flags"][dup_runs] = (
        np.bitwise_or.reduceat(records["flags"], starts) | is_shared * _SHARED
    )
    return combined


def _iter_keyed_seeds(
    matcher: Matcher, n_shards: int, docs: pa.Table
) -> Iterator[tuple[pa.Table, Texts, Seeds, np.ndarray]]:
    """Yield a block's seeds in chunks, keyed by shard id and the low 32 fingerprint bits."""
    for rows, texts in Texts.of(docs["text"]).chunks(_SEED_CHUNK_BYTES):
        seeds = matcher.seeds(texts)
        shards = (seeds.fingerprints >> 32) * np.uint64(n_shards) >> 32
        yield docs[rows], texts, seeds, shards << 32 | seeds.fingerprints & 0xFFFFFFFF


def _partition_seeds_by_shard(
    matcher: Matcher, n_shards: int, docs: pa.Table
) -> pa.Table:
    """Deduplicate a block's seeds and serialize them into one message per index shard."""
    seed_chunks = [
        (
            keys,
            chunk["doc_id"].to_numpy()[seeds.rows],
            seeds.starts,
            seeds.indexed * _INDEXED,
        )
        for chunk, _, seeds, keys in _iter_keyed_seeds(matcher, n_shards, docs)
    ]
    keys, doc_ids, starts, flags = map(np.concatenate, zip(*seed_chunks))
    records = np.empty(len(keys), _RECORD_DTYPE)
    records["tail"], records["flags"] = keys.astype(np.uint32), flags
    records["owner"] = doc_ids ^ (starts // (_SECTION_WINDOWS * matcher.window) << 48)
    order = np.argsort(keys)
    keys = keys[order]
    run_offsets = arrays.run_offsets(arrays.run_start_mask(keys))
    records = _combine_by_key(order, run_offsets, records, doc_ids)
    return _serialize_records(
        keys[run_offsets[:-1]] >> 32, docs["block"][0].as_py(), records
    )


def _find_shard_hits(parcels: pa.Table) -> pa.Table:
    """Return a shard's indexed, shared seeds and their owners, as one message per source block."""
    senders, records = _deserialize_records(parcels)
    order = arrays.stable_argsort(records["tail"])
    run_offsets = arrays.run_offsets(arrays.run_start_mask(records["tail"][order]))
    seeds = _combine_by_key(order, run_offsets, records, senders)
    hits = np.flatnonzero(seeds["flags"] == _INDEXED | _SHARED)
    blocks_per_hit = np.diff(run_offsets)[hits]
    block_ids = senders[order[arrays.concat_ranges(run_offsets[hits], blocks_per_hit)]]
    block_order = arrays.stable_argsort(block_ids)
    hit_records = seeds.take(np.repeat(hits, blocks_per_hit)[block_order])
    return _serialize_records(
        block_ids[block_order], parcels["address"][0].as_py(), hit_records
    )


class _OwnerLookup:
    """Maps a block's hit keys to owners. A low-bits prefilter skips the search for most misses."""

    def __init__(self, answers: pa.Table) -> None:
        shards = np.zeros(0, np.int32)
        records = np.zeros(0, _RECORD_DTYPE)
        if len(answers):
            shards, records = _deserialize_records(answers.sort_by("sender"))
        # Append a sentinel key that matches no seed, so binary search results stay in bounds.
        self._keys = np.append(
            shards.astype(np.uint64) << 32 | records["tail"], ~np.uint64(0)
        )
        self._owners = records["owner"].copy()
        self._is_used = np.zeros(8 << len(records).bit_length(), bool)
        self._is_used[self._low_bits(self._keys)] = True

    def _low_bits(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & len(self._is_used) - 1

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys and their owners, sorted by owner."""
        hits = np.flatnonzero(self._is_used[self._low_bits(keys)])
        positions = np.searchsorted(self._keys, keys[hits])
        is_match = self._keys[positions] == keys[hits]
        hits = hits[is_match]
        owners = self._owners[positions[is_match]]
        order = np.argsort(owners, kind="stable")
        return hits[order], owners[order]


def _extract_passages(
    matcher: Matcher, n_shards: int, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    """Merge a block's adjacent hits with the same owner into passages, splitting very long ones."""
    owner_lookup = _OwnerLookup(answers)
    max_length = _PASSAGE_WINDOWS * matcher.window
    tables = []
    for chunk, texts, seeds, keys in _iter_keyed_seeds(matcher, n_shards, docs):
        hits, owners = owner_lookup.find(keys)
        rows = seeds.rows[hits]
        starts = seeds.starts[hits]
        ends = seeds.ends[hits]
        is_run_start = arrays.run_start_mask(owners, rows, starts // max_length)
        is_run_start[1:] |= starts[1:] > ends[:-1]
        run_offsets = arrays.run_offsets(is_run_start)
        first_hits = run_offsets[:-1]
        last_hits = run_offsets[1:] - 1
        passages = matcher.excerpts(
            texts, rows[first_hits], starts[first_hits], ends[last_hits]
        )
        location_cols = _build_location_columns(
            chunk, rows[first_hits], starts[first_hits]
        )
        tables.append(
            pa.table(
                {
                    "owner": owners[first_hits],
                    **location_cols,
                    "passage": passages.binaries(),
                }
            )
        )
    return pa.concat_tables(tables)


def _build_location_columns(
    table: pa.Table, rows: np.ndarray, starts: np.ndarray
) -> dict:
    return {name: table[name].take(rows) for name in ("doc_id", "text_hash")} | {
        "start": starts
    }


def _build_match_results(
    passages: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray | int,
    ends: np.ndarray,
    undecided: Texts | None = None,
) -> pa.Table:
    """Build match results, converting passage-relative spans to document positions."""
    base_offsets = passages["start"].to_numpy()[rows]
    undecided_text = (
        pa.nulls(len(rows), pa.binary()) if undecided is None else undecided.binaries()
    )
    location_cols = _build_location_columns(passages, rows, base_offsets + starts)
    return pa.table(
        {**location_cols, "end": base_offsets + ends, "undecided": undecided_text}
    )


def _match_passages(
    matcher: Matcher, passages: pa.Table, lengths: np.ndarray
) -> pa.Table:
    """Return duplicate spans, plus windows of salted owners that may also occur in another task."""
    texts = Texts.of(passages["passage"])
    offsets = arrays.lengths_to_offsets(lengths)

    def windows_to_spans(
        first_starts: np.ndarray, last_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows = np.searchsorted(offsets, first_starts, "right") - 1
        return (
            rows,
            first_starts - offsets[rows],
            last_starts - offsets[rows] + matcher.window,
        )

    is_repeated = matcher.repeated(texts, passages["doc_id"].to_numpy())
    is_run_start = arrays.run_start_mask(is_repeated)
    is_run_start[offsets[:-1]] = True
    run_offsets = arrays.run_offsets(is_run_start)
    dup_runs = np.flatnonzero(is_repeated[run_offsets[:-1]])
    spans = arrays.merge_spans(
        *windows_to_spans(run_offsets[dup_runs], run_offsets[dup_runs + 1] - 1)
    )

    salted_rows = np.flatnonzero(passages["n_parts"].to_numpy() > 1)
    starts = arrays.concat_ranges(
        offsets[salted_rows], lengths[salted_rows] - matcher.window + 1
    )
    starts = starts[~is_repeated[starts]]
    windows = windows_to_spans(starts, starts)
    undecided = _build_match_results(
        passages, *windows, matcher.excerpts(texts, *windows)
    )
    return pa.concat_tables([_build_match_results(passages, *spans), undecided])


def _match_batch(matcher: Matcher, passages: pa.Table) -> pa.Table:
    """Return the match results for a batch of passages.

    Among identical passages, only those with the smallest doc_id go through the matcher. The rest
    are reported as duplicates in full.
    """
    distinct, passage_ids = Texts.of(passages["passage"]).distinct()
    doc_ids = passages["doc_id"].to_numpy()
    lengths = matcher.lengths(distinct)[passage_ids]
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    is_dup = doc_ids > min_doc_ids[passage_ids]
    duplicates = _build_match_results(
        passages, np.flatnonzero(is_dup), 0, lengths[is_dup]
    )
    return pa.concat_tables(
        [
            duplicates,
            _match_passages(matcher, passages.filter(~is_dup), lengths[~is_dup]),
        ]
    )


def _find_candidate_passages(
    docs: DataFrame, matcher: Matcher, block_bytes: int
) -> DataFrame:
    """Find candidate duplicate passages (steps 1-3). Blocks are shuffled once and read twice."""
    docs = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= matcher.window)
    )
    n_blocks = compute_num_partitions(docs, F.octet_length("text"), block_bytes)
    blocks = (
        docs.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        .withColumn("block", F.pmod(F.hash("doc_id", "text_hash"), F.lit(n_blocks)))
        .groupBy("block")
    )
    partition_seeds = partial(_partition_seeds_by_shard, matcher, n_blocks)
    extract = partial(_extract_passages, matcher, n_blocks)
    seeds_df = blocks.applyInArrow(
        lambda block: partition_seeds(block), _MESSAGES_SCHEMA
    )
    hits_by_block = (
        seeds_df.groupBy("address")
        .applyInArrow(_find_shard_hits, _MESSAGES_SCHEMA)
        .groupBy("address")
    )
    return blocks.cogroup(hits_by_block).applyInArrow(
        lambda block, hits: extract(block, hits), _PASSAGES_SCHEMA
    )


def _find_repeated_spans(
    passages: DataFrame, matcher: Matcher, partition_bytes: int
) -> DataFrame:
    """Find duplicate spans (step 4). Matching is exact, so small owners can share a batch."""
    size = F.octet_length("passage")
    partitions_per_owner = compute_partitions_per_key(
        passages, ["owner"], size, partition_bytes
    )
    batch_id = F.pmod(
        F.xxhash64("owner", "part"),
        F.lit(compute_num_partitions(passages, size, partition_bytes // 4)),
    )
    batches = (
        add_salt(passages, partitions_per_owner, "doc_id", "start")
        .withColumn("batch", batch_id)
        .groupBy("batch")
    )
    matches_df = stage_table(
        batches.applyInArrow(
            lambda batch: _match_batch(matcher, batch), _MATCH_RESULTS_SCHEMA
        )
    )

    undecided_df = matches_df.filter("undecided IS NOT NULL")
    id_ranges_df = undecided_df.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates_df = skew_safe_join(
        undecided_df, id_ranges_df.filter("first_id < last_id"), ["undecided"]
    )
    duplicates_df = duplicates_df.filter("doc_id > first_id").select(
        *matches_df.columns
    )
    return matches_df.filter("undecided IS NULL").unionByName(duplicates_df)


def with_repeated_spans(
    docs: DataFrame, matcher: Matcher, output_col: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``output_col`` with spans covering every window also found under a smaller doc_id.

    The spans are unordered and may overlap; use ``merge_span_lists`` to merge them. The column is
    null for documents without duplicates. ``block_bytes`` affects task size but never the result.
    """
    passages_df = stage_table(_find_candidate_passages(docs, matcher, block_bytes))
    spans_df = _find_repeated_spans(passages_df, matcher, block_bytes // 8)
    id_col = unique_column_name(docs, "repeat_id")
    hash_col = unique_column_name(docs, "repeat_hash")
    spans_by_doc = spans_df.groupBy(
        F.col("doc_id").alias(id_col), F.col("text_hash").alias(hash_col)
    )
    spans_by_doc = spans_by_doc.agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    return (
        docs.drop(output_col)
        .join(stage_table(spans_by_doc), join_condition, "left")
        .drop(id_col, hash_col)
    )


def merge_span_lists(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Merge each row's spans into maximal intervals and return their rows, starts and ends."""
    flat = spans.flatten()
    counts = spans.value_lengths().fill_null(0).to_numpy()
    rows = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(counts))
    return arrays.merge_spans(
        rows, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )
