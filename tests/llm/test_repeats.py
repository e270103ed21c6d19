"""Test word- and byte-level substring deduplication against a brute-force index of all windows."""

import hashlib
import random
import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoloom.llm import arrays, passages, queries
from oncoloom.llm.substring_dedup import remove_repeated_words
from oncoloom.llm.suffix_arrays import build_suffix_array
from oncoloom.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def words_of(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def bytes_of(text):
    return (text or "").encode()


def brute_force(rows, tokenize, window):
    """Yield each row's ID, token (word or byte) count, retained tokens and removed spans."""
    tokenized = [(doc_id, tokenize(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for pos in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tokens[pos : pos + window], doc_id)
    for doc_id, tokens in tokenized:
        dup_mask = [False] * len(tokens)
        for pos in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tokens[pos : pos + window]] < doc_id
            ):
                dup_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(tokens)), dup_mask.__getitem__)
            if is_dup
        ]
        retained = type(tokens)(
            token for token, is_dup in zip(tokens, dup_mask) if not is_dup
        )
        yield doc_id, len(tokens), retained, [(run[0], run[-1] + 1) for run in runs]


def check_words(spark, rows, window=13, **options):
    result = remove_repeated_words(
        with_conflicting_columns(make_df(spark, rows)), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, words_of(r.text), list(map(tuple, r.removed_spans)))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force(rows, words_of, window), key=repr
    )
    assert all(
        r.n_removed == r.n_words - len(words_of(r.text)) and r.extra == "mine"
        for r in result
    )


def check_bytes(spark, rows, window=50, **options):
    result = remove_repeated_bytes(
        with_conflicting_columns(make_df(spark, rows)), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), list(map(tuple, r.removed_spans)))
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force(rows, bytes_of, window), key=repr
    )
    assert all(
        r.n_removed == r.n_bytes - len(r.kept) and r.extra == "mine" for r in result
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=120),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_suffix_array_sorts_suffixes_and_computes_lcp(values, n_copies, depth):
    data = bytes(values) * n_copies
    suffixes, lcp = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("check", [check_words, check_bytes])
@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, check, rows):
    check(spark, rows)


@pytest.mark.parametrize(
    ("check", "window"), [(check_words, 13), (check_words, 8), (check_bytes, 37)]
)
def test_handles_frequent_anchors_from_two_word_vocabulary(spark, check, window):
    rows = [
        (seed * 37 % 101, make_random_text(seed, seed % 70, vocabulary=2))
        for seed in range(101)
    ]
    check(spark, rows, window)


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_high_frequency_passage_is_split_across_tasks(spark, check):
    rng = random.Random(1)
    passage = make_random_text(0, 40).split()
    rows = []
    for doc_id in rng.sample(range(1000), 200):
        excerpt = " ".join(passage[rng.randrange(15) : rng.randrange(20, 41)])
        rows.append(
            (
                doc_id,
                f"{make_random_text(doc_id, 9, 3)} {excerpt} {make_random_text(-doc_id, 9, 3)}",
            )
        )
    check(spark, rows, block_bytes=8000)


@pytest.mark.parametrize(
    ("check", "window"),
    [(check_words, 13), (check_words, 1), (check_bytes, 50), (check_bytes, 8)],
)
def test_keeps_duplicate_passages_only_in_first_document(spark, check, window):
    text = make_random_text(4, 60)
    rows = [
        (9, text),
        (5, text),
        (5, text),
        (7, text),
        (3, text[:120]),
        (5, f"{text} more"),
    ]
    check(spark, rows, window)


@given(st.lists(st.sampled_from([0, 1, 2**31, 2**32 - 1])))
def test_stable_argsort_preserves_order_of_ties(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert arrays.stable_argsort(np.array(values, np.uint32)).tolist() == expected


def test_long_duplicate_is_compared_in_chunks(spark):
    text = make_random_text(8, 70_000, vocabulary=10**6)
    docs = make_df(spark, [(1, text), (2, f"x {text}")])
    candidates = passages._find_candidate_passages(
        docs, SuffixMatcher(50), passages.BLOCK_BYTES
    )
    sizes = (
        candidates.selectExpr("owner", "length(passage) AS size")
        .groupBy("owner")
        .sum("size")
    )
    assert max(size for _, size in sizes.collect()) < len(text) / 2
    assert_rows(
        remove_repeated_bytes(docs).select("doc_id", "n_removed"),
        [(1, 0), (2, len(text))],
    )


def test_deduplicated_text_preserves_original_whitespace(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\ty a b c\n\nz "),
        (3, " a  b c\nrest"),
        (4, "a b c "),
        (5, None),
    ]
    result = remove_repeated_words(make_df(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_rows(
        result, [(1, " a b c\n"), (2, "x\ty\n\nz "), (3, "rest"), (4, ""), (5, None)]
    )


def test_word_query_matches_brute_force(spark, generated_dataset):
    rows = read_table_rows(generated_dataset, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n,
            n - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n, retained, _ in brute_force(rows, words_of, 13)
    ]
    assert_rows(queries.substring_dedup(spark, generated_dataset), expected)


def test_byte_query_matches_brute_force(spark, generated_dataset):
    rows = read_table_rows(generated_dataset, "documents", "doc_id", "text")
    expected = [
        (doc_id, n, n - len(retained), len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, n, retained, spans in brute_force(rows, bytes_of, 50)
    ]
    assert_rows(queries.suffix_array_dedup(spark, generated_dataset), expected)
