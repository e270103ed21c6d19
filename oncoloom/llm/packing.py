"""Pack documents into fixed-length training sequences with balanced attention cost.

With attention masked at document boundaries, a segment of ``n`` tokens costs ``n`` for the dense
layers plus a multiple of ``n`` squared. A training step waits for its most expensive sequence, so
segments are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.

Documents are hash-partitioned into pools of a few megabytes that are packed independently. Each
pool is a random sample, so it packs as well as the full corpus, and token ids are never shuffled.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import compute_num_partitions, broadcast_model
from oncoloom.llm.texts import Texts
from oncoloom.llm.tokenizer import BytePairTokenizer

POOL_BYTES = 3 << 20

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class SequencePacker:
    """Bin-packs documents into sequences of ``capacity`` tokens for a given ``model_width``.

    If ``cut_to_fit`` is set, a segment that fits in no sequence is split across those with the most
    free space, keeping total padding below one sequence. Otherwise it starts a new sequence.
    """

    capacity: int = 1024
    model_width: int = 768
    cut_to_fit: bool = True

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate a segment's compute cost in units of one token's dense-layer cost.

        Per token and layer, the dense cost is 24 d**2 and the attention cost is 4 n d.
        """
        return length + length * length / (6 * self.model_width)

    def plan(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Return a (document index, start, length, sequence id, offset) tuple for each segment."""
        pending = [
            (-min(self.capacity, length - start), doc_index, start)
            for doc_index, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapq.heapify(pending)
        n_sequences = math.ceil(sum(lengths) / self.capacity)
        # A sequence moves from space_heap to cost_heap once segments are short enough to fit in it.
        space_heap = [(-self.capacity, 0.0, seq_id) for seq_id in range(n_sequences)]
        cost_heap, segments = [], []
        while pending:
            neg_size, doc_index, start = heapq.heappop(pending)
            length = -neg_size
            while space_heap and -space_heap[0][0] >= length:
                neg_size, cost, seq_id = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_id, -neg_size))
            if cost_heap:
                cost, seq_id, free_space = heapq.heappop(cost_heap)
            elif self.cut_to_fit:
                neg_size, cost, seq_id = heapq.heappop(space_heap)
                free_space = -neg_size
                heapq.heappush(
                    pending, (free_space - length, doc_index, start + free_space)
                )
                length = free_space
            else:
                cost, seq_id, free_space = 0.0, n_sequences, self.capacity
                n_sequences += 1
            segments.append(
                (doc_index, start, length, seq_id, self.capacity - free_space)
            )
            heapq.heappush(
                space_heap, (length - free_space, cost + self.cost(length), seq_id)
            )
        return segments


def _pack_pool(
    tokenizer: BytePairTokenizer, packer: SequencePacker, end_id: int, docs: pa.Table
) -> pa.Table:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoded = [
        tokenizer.encode(texts)
        for _, texts in Texts.of(docs["text"]).chunks(2 * POOL_BYTES)
    ]
    token_ids = np.concatenate(
        [np.insert(ids, offsets[1:], end_id) for ids, offsets in encoded]
    )
    doc_tokens = np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])

    segments = np.array(sorted(packer.plan(doc_tokens.tolist())), np.int64)
    doc_indices, starts, lengths, seq_ids, offsets = segments.T
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": docs["pool"][0].as_py() << 32 | seq_ids,
            "offset": offsets,
            "cost": packer.cost(lengths),
            "ids": Texts(
                token_ids.astype("<u4").view(np.uint8),
                4 * arrays.lengths_to_offsets(lengths),
            ).binaries(),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    packer: SequencePacker = SequencePacker(),
    end_id: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and return one row per packed segment.

    A segment covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``.
    ``ids`` holds them as little-endian 32-bit integers and ``cost`` is their compute cost. The
    segment is placed at ``offset`` in sequence ``sequence_id``. Sequences have no gaps; their ids
    are unique but not consecutive, and do not depend on input order or partitioning.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are each packed.
    Texts longer than a sequence are split into multiple segments, and ties in length are broken by
    doc_id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_pools = compute_num_partitions(
        docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 16, pool_bytes
    )
    pooled_df = docs.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))
    )
    return pooled_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(tokenizer_bc.value, packer, end_id, pool),
        _PIECES_SCHEMA,
    )
