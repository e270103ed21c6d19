"""Test text statistics against a pure-Python reference, and rule learning against known rules."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from oncoloom.llm import queries
from oncoloom.llm.decision_lists import first_matching_rule, learn_rules
from oncoloom.llm.distribution import read_table
from oncoloom.llm.quality import apply_quality_rules, fit_quality_rules
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_learns_rules_from_noisy_labels_and_applies_them_as_case_expression(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((3000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    rules = learn_rules(
        features[:2000], (true_labels ^ (rng.random(3000) < 0.03))[:2000]
    )

    case_expr = first_matching_rule(rules, {name: F.col(name) for name in features})
    actual = [
        row[0]
        for row in spark.createDataFrame(features[2000:]).select(case_expr).collect()
    ]
    rule_matches = np.array([rule.holds(features[2000:]) for rule in rules]).T
    assert actual == [
        str(rules[row.argmax()]) if row.any() else None for row in rule_matches
    ]
    assert np.mean(rule_matches.any(axis=1) == true_labels[2000:]) > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_statistics_with_edge_case_documents_and_labels(spark):
    texts = [
        "a a a",
        "a a a a",
        "x\nx\n \n \nx\r\n\n<é|>\nx",
        "p q",
        "r p q r",
        make_random_text(1, 60, 2),
        "\x1c \xa0",
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 20))
    docs = with_conflicting_columns(make_df(spark, rows))
    labels = make_df(
        spark,
        [(None, 0), (1, 0), (5, 1), (5, 0), (5, 1), (7, None), (8, 1)],
        **LABELS_SCHEMA
    )
    result = apply_quality_rules(
        docs, fit_quality_rules(docs, with_conflicting_columns(labels))
    )
    expected = [reference_statistics(*row) for row in rows]
    assert_rows(
        result.select(*BASE_COLUMNS, "kept", "extra"),
        [(*row, not row[-1], "mine") for row in expected],
    )


def test_handles_empty_input(spark):
    docs = make_df(spark, [])
    assert fit_quality_rules(docs, make_df(spark, [], **LABELS_SCHEMA)) == []
    assert apply_quality_rules(docs, []).isEmpty()


def test_query_statistics_match_reference(spark, generated_dataset):
    rows = read_table_rows(generated_dataset, "documents", "doc_id", "text")
    result = queries.quality_rules(spark, generated_dataset)
    assert_rows(
        result.select(*BASE_COLUMNS), [reference_statistics(*row) for row in rows]
    )


def test_held_out_accuracy(spark, generated_dataset):
    docs, labels = (
        read_table(spark, generated_dataset, name) for name in ("documents", "labels")
    )
    result = apply_quality_rules(
        docs, fit_quality_rules(docs, labels.where("doc_id % 4 > 0"))
    )
    held_out = (
        result.where("NOT base_failed AND doc_id % 4 = 0")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in held_out]) > 0.95
