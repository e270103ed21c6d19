"""Tests for prefiltering rows before a join when the key set is too large to broadcast."""

import re

import pytest

from oncoloom.operators import relational
from tests.support.physical import get_query_plan


def test_prefilter_avoids_shuffle_when_keys_are_too_large_to_broadcast(spark):
    df = spark.range(100_000).selectExpr("id", "repeat('x', 2000) || id AS name")
    keys_df = df.filter("id % 3 = 0").select("name")
    assert not relational.is_small(keys_df)
    filtered_df = relational.prefilter_by_keys(df, keys_df)
    assert (
        filtered_df.filter("id % 3 = 0").count() == 33_334
        and filtered_df.count() < 34_000
    )
    assert not re.search(r"\bExchange", get_query_plan(filtered_df))


@pytest.mark.parametrize("n_words", [1, 64])
def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch, n_words):
    monkeypatch.setattr(relational, "_FILTER_WORDS", n_words)
    df = spark.range(3000).selectExpr(
        "id", "string(id) AS name", "nullif(id % 5, 0) AS part"
    )
    filtered_df = relational.bloom_filter_by_keys(
        df, df.filter("id < 1000").select("part", "name")
    )
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("id < 1000").count() == 1000
    )
