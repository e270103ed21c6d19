"""Test tokenization, token counts and sequence packing against ``tokenizers`` on full texts."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoloom.llm import queries
from oncoloom.llm.packing import SequencePacker, pack_documents
from oncoloom.llm.texts import Texts
from oncoloom.llm.token_counts import count_tokens
from oncoloom.llm.tokenizer import BytePairTokenizer
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0 \x85\x1c'stmd1½é漢!🙂",
    "re",
    "ll",
    "'ve",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts | st.text(max_size=10), max_size=6))
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(Texts.of(pa.array(texts, pa.string())))
    ids_by_text = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert ids_by_text == [library_ids(text) for text in texts]


def test_special_token_is_not_matched_across_text_boundaries(tokenizer, library_ids):
    texts = ["a <|endof", "text|> b"]
    ids, _ = tokenizer.encode(Texts.of(pa.array(texts)))
    assert ids.tolist() == library_ids(texts[0]) + library_ids(texts[1])


def test_load_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(f"{tokenizer_folder}/word_bpe_49k.json")


@pytest.mark.parametrize(
    ("rows", "broadcast"),
    [(make_edge_case_documents(), 0), (make_edge_case_documents(), 300), ([], 9)],
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer, library_ids, rows, broadcast
):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(
            with_conflicting_columns(make_df(spark, rows)), tokenizer, broadcast
        ),
        expected,
    )


def test_token_counts_query_matches_reference(spark, generated_dataset, library_ids):
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(library_ids(text)),
            n_tokens > 1024,
        )
        for doc_id, text in read_table_rows(
            generated_dataset, "documents", "doc_id", "text"
        )
    ]
    assert_rows(queries.token_counts(spark, generated_dataset), expected)


@given(st.lists(st.integers(1, 16), max_size=40))
def test_plan_assigns_documents_to_lowest_cost_sequence_with_capacity(lengths):
    packer = SequencePacker(capacity=16, model_width=1, cut_to_fit=False)
    seq_lengths = [0] * -(-sum(lengths) // 16)
    costs = defaultdict(float)
    expected = []
    for doc_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        candidates = [
            i for i, used in enumerate(seq_lengths) if used + lengths[doc_idx] <= 16
        ]
        if not candidates:
            seq_lengths.append(0)
        seq_idx = min(candidates or [len(seq_lengths) - 1], key=lambda i: costs[i])
        expected.append((doc_idx, 0, lengths[doc_idx], seq_idx, seq_lengths[seq_idx]))
        seq_lengths[seq_idx] += lengths[doc_idx]
        costs[seq_idx] += packer.cost(lengths[doc_idx])
    assert packer.plan(lengths) == expected


def test_plan_balances_cost_better_than_sequential_packing():
    rng = random.Random(0)
    packer = SequencePacker(model_width=64)
    lengths = [min(int(rng.lognormvariate(4.5, 0.8)) + 1, 400) for _ in range(3000)]
    balanced_costs = defaultdict(float)
    sequential_costs = defaultdict(float)
    position = 0
    for _, _, length, seq_idx, _ in packer.plan(lengths):
        balanced_costs[seq_idx] += packer.cost(length)
    for length in lengths:
        head_length = min(length, 1024 - position % 1024)
        sequential_costs[position // 1024] += packer.cost(head_length)
        sequential_costs[position // 1024 + 1] += packer.cost(length - head_length)
        position += length
    assert max(balanced_costs.values()) < 0.9 * max(sequential_costs.values())


def check_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_packs_each_token_exactly_once_for_edge_cases(
    spark, tokenizer, library_ids, rows
):
    docs = with_conflicting_columns(make_df(spark, rows))
    chunks = pack_documents(
        docs, tokenizer, SequencePacker(128), end_id=7, pool_bytes=100_000
    ).collect()
    check_sequences(chunks, 128)
    packed_tokens = [
        (str(chunk.doc_id), chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ]
    tokenized_docs = [(str(doc_id), [*library_ids(text), 7]) for doc_id, text in rows]
    assert sorted(packed_tokens) == sorted(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )


def test_packing_does_not_depend_on_row_order(spark, tokenizer):
    rows = [
        (doc_id, make_random_text(doc_id % 7, 20 + doc_id % 7)) for doc_id in range(60)
    ]
    forward, backward = (
        pack_documents(
            make_df(spark, input_rows), tokenizer, SequencePacker(128), pool_bytes=4000
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(forward.collect()) == sorted(backward.collect())


def test_packing_query_packs_all_tokens_into_fewest_sequences(
    spark, generated_dataset, library_ids
):
    chunks = sorted(queries.balanced_packing(spark, generated_dataset).collect())
    rows = read_table_rows(generated_dataset, "documents", "doc_id", "text")
    ids = {doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in rows}
    n_packed = dict.fromkeys(ids, 0)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            n_packed[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        n_packed[chunk.doc_id] += chunk.length
    assert n_packed == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert check_sequences(chunks, 1024) == -(-sum(n_packed.values()) // 1024)
