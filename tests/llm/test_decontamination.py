"""Test benchmark decontamination against brute-force edit distance for all document/item pairs."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoloom.llm import queries
from oncoloom.llm.decontamination import BenchmarkIndex, find_contamination
from oncoloom.llm.edit_distance import infix_distance
from oncoloom.llm.texts import Texts
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.05, 0.1, 0.25])
@pytest.mark.parametrize("alphabet", ["ab", "abcdeáš漢"])
def test_search_has_no_false_positives_or_negatives(error_rate, alphabet):
    rng = random.Random(1)
    items = [
        "".join(rng.choices(alphabet, k=length)) for length in (1, 9, 40, 64, 65, 130)
    ]
    texts = [
        rng.choice(["", "abba"])
        + apply_random_edits(rng, item, round(len(item) * edit_rate), alphabet)
        + rng.choice(["", "b"])
        for item in items
        for edit_rate in (0, 0.05, 0.1, 0.15, 0.2, 0.4)
    ]
    texts += [items[-1][:60], items[-1][60:]]
    index = BenchmarkIndex(list(enumerate(items)), error_rate)
    results = index.search(Texts.of(pa.array(texts))).to_pylist()
    for text, matches in zip(texts, results):
        distances = {
            item_id: reference_edit_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: d
            for item_id, d in distances.items()
            if d <= error_rate * len(items[item_id])
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("index_chars", [10_000, 150])
def test_handles_edge_cases_in_single_and_multiple_passes(spark, index_chars):
    question = "Which river flows through the made-up town of Oxbow?"
    items = [
        (1, question),
        (1, question),
        (1, question + "!"),
        (None, make_random_text(3, 30)),
        (3, None),
        (4, " "),
    ]
    contaminated_text = (
        make_random_text(9, 30_000)
        + " WHICH river\n flows thru the made-up town of oxbow?"
    )
    docs = with_conflicting_columns(
        make_df(spark, [*make_edge_case_documents(), (20, contaminated_text)])
    )
    rows = find_contamination(
        docs,
        with_conflicting_columns(make_df(spark, items, **ITEMS_SCHEMA)),
        index_chars=index_chars,
    ).collect()
    actual = {
        row.doc_id: list(map(tuple, row.matches)) for row in rows if row.contaminated
    }
    assert actual == {5: [(None, 0)], 20: [(1, 3)]}
    assert [row.extra for row in rows] == ["mine"] * (
        len(make_edge_case_documents()) + 1
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        make_df(spark, []), make_df(spark, [(1, "item")], **ITEMS_SCHEMA)
    ).isEmpty()
    empty_items = make_df(spark, [], **ITEMS_SCHEMA)
    assert (
        not find_contamination(make_df(spark, [(1, "text")]), empty_items)
        .first()
        .contaminated
    )


def test_contamination_query_matches_substring_search(spark, generated_dataset):
    items, docs = (
        [
            (key, " ".join(text.casefold().split()))
            for key, text in read_table_rows(generated_dataset, *table_and_key, "text")
        ]
        for table_and_key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    rows = queries.benchmark_contamination(spark, generated_dataset).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected and any(
        expected.values()
    )
