"""Compute exact token counts without fully tokenizing each document.

A pre-token always splits into the same subword pieces, so piece counts are computed once per
distinct pre-token in the corpus. A document's token count is the sum of frequency times piece
count over its pre-tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import broadcast_model, stage_table
from oncoloom.llm.texts import Texts, map_texts
from oncoloom.llm.tokenizer import BytePairTokenizer
from oncoloom.operators.relational import skew_safe_join

_CHUNK_BYTES = 2 << 20
_MAX_COMMON_PRE_TOKEN_BYTES = 32
_TERMS_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, n_rows int, settled long, "
    "rare array<struct<pre_token: binary, frequency: long>>"
)


def _build_vocabulary(docs: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and ``n_pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
                distinct, inverse = tokenizer_bc.value.pre_tokens(texts)[0].distinct()
                yield pa.record_batch(
                    {"pre_token": distinct.binaries(), "uses": np.bincount(inverse)}
                )

    def count_pieces(pre_tokens: Texts) -> pa.Array:
        return pa.array(tokenizer_bc.value.pieces(pre_tokens)[1])

    partial_counts_df = docs.select("text").mapInArrow(
        count_pre_tokens, "pre_token binary, uses long"
    )
    totals_df = partial_counts_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return totals_df.withColumn(
        "n_pieces", map_texts(count_pieces, "long", F.col("pre_token"))
    )


def _collect_common_pre_tokens(vocabulary_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` frequent short pre-tokens, using a power-of-two frequency cutoff."""
    short_df = vocabulary_df.filter(
        F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    short_df = short_df.withColumn("magnitude", F.floor(F.log2("uses")))
    min_magnitude, n_rows = 64, 0
    for magnitude, count in sorted(
        short_df.groupBy("magnitude").count().collect(), reverse=True
    ):
        n_rows += count
        if n_rows <= max_rows:
            min_magnitude = magnitude
    return (
        short_df.filter(F.col("magnitude") >= min_magnitude)
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _lookup_piece_counts(pre_tokens: Texts, lookup: pa.Table) -> np.ndarray:
    """Return each pre-token's piece count, or 0 if not in ``lookup``. Hashes the smaller side."""
    indices = (
        pc.index_in(lookup["pre_token"], pre_tokens.binaries()).fill_null(-1).to_numpy()
    )
    n_pieces = np.zeros(len(pre_tokens), np.int64)
    n_pieces[indices[indices >= 0]] = lookup["n_pieces"].to_numpy()[indices >= 0]
    return n_pieces


def _compute_term_frequencies(
    tokenizer: BytePairTokenizer, lookup: pa.Table, texts: Texts
) -> dict:
    """Return each text's token subtotal for common pre-tokens and its rare pre-token frequencies."""
    pre_tokens, offsets = tokenizer.pre_tokens(texts)
    distinct, inverse = pre_tokens.distinct()
    rows, term_ids, frequencies = arrays.count_pairs(
        arrays.offsets_to_segment_ids(offsets), inverse
    )
    n_pieces = _lookup_piece_counts(distinct, lookup)[term_ids]
    rare_indices = np.flatnonzero(n_pieces == 0)
    rare_terms = arrays.build_struct_array(
        pre_token=distinct.binaries().take(term_ids[rare_indices]),
        frequency=frequencies[rare_indices],
    )
    return {
        "settled": np.bincount(rows, frequencies * n_pieces, len(texts)).astype(
            np.int64
        ),
        "rare": arrays.build_list_array(rows[rare_indices], len(texts), rare_terms),
    }


def count_tokens(
    docs: DataFrame, tokenizer: BytePairTokenizer, max_broadcast_rows: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without adding BOS/EOS tokens.

    Frequencies are joined to piece counts in two parts. The most frequent pre-tokens, which would
    be hot keys, use a map-side join against a broadcast of at most ``max_broadcast_rows`` entries
    of up to 32 bytes each. The rest use a shuffle join.

    Null text is treated as empty, and rows with null or duplicate IDs are counted independently.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    vocabulary_df = stage_table(_build_vocabulary(docs, tokenizer_bc))
    lookup_bc = broadcast_model(
        docs.sparkSession,
        _collect_common_pre_tokens(vocabulary_df, max_broadcast_rows).combine_chunks(),
    )

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
                keys = {name: batch[name][rows] for name in ("doc_id", "text_hash")}
                sizes = {
                    "n_bytes": texts.lengths,
                    "n_rows": np.ones(len(texts), np.int32),
                }
                yield pa.record_batch(
                    keys
                    | sizes
                    | _compute_term_frequencies(
                        tokenizer_bc.value, lookup_bc.value, texts
                    )
                )

    keyed_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    terms_df = stage_table(keyed_df.mapInArrow(extract_terms, _TERMS_SCHEMA))
    rare_df = terms_df.select("doc_id", "text_hash", F.inline("rare"))
    joined_df = skew_safe_join(
        rare_df, vocabulary_df.select("pre_token", "n_pieces"), ["pre_token"]
    )
    joined_df = joined_df.selectExpr(
        "doc_id", "text_hash", "frequency * n_pieces AS settled"
    )
    totals_df = (
        terms_df.drop("rare")
        .unionByName(joined_df, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(settled) DIV sum(n_rows) AS n_tokens"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    exploded_df = totals_df.withColumn("copy", F.explode(F.expr("sequence(1, n_rows)")))
    return exploded_df.select("doc_id", "n_bytes", "n_tokens")
