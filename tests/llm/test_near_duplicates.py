"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from oncoloom.llm import near_duplicates, queries
from oncoloom.llm.minhash import Banding, hash_shingles
from oncoloom.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from oncoloom.llm.texts import Texts
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def brute_force(rows):
    """Return ``(doc_id, class_id, class_size, n_links)`` for each row by comparing all pairs."""
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    shingle_sets = [
        {
            " ".join(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    clusters, n_links = [{idx} for idx in range(len(rows))], [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(left), len(right)])
        if (
            left
            and 5 * sizes[0] >= 4 * sizes[1]
            and 9 * len(left & right) >= 4 * sum(sizes)
        ):
            n_links[i] += 1
            n_links[j] += 1
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if idx in merged else cluster
                for idx, cluster in enumerate(clusters)
            ]
    member_ids = [
        [rows[idx][0] for idx in cluster if rows[idx][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], min(ids, default=None), len(cluster), degree)
        for row, ids, cluster, degree in zip(rows, member_ids, clusters, n_links)
    ]


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9)
    assert (
        banding.recall(0.8)
        >= 0.9
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    full_texts = [make_random_text(seed, 54, 10**6) for seed in range(2000)]
    truncated_texts = [" ".join(text.split()[:44]) for text in full_texts]
    left, right = (
        np.array(
            banding.band_hashes(
                *hash_shingles(Texts.of(pa.array(texts)), 5)
            ).to_pylist()
        )
        for texts in (full_texts, truncated_texts)
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


@pytest.mark.parametrize("tile_texts", [3, 16])
def test_large_cluster_and_transitive_matches_across_tiles(spark, tile_texts):
    rng = random.Random(3)
    words = make_random_text(0, 400).split()
    texts = []
    for i in range(120):
        edited_words = words[:100]
        for pos in rng.sample(range(100), i % 4):
            edited_words[pos] = f"changed{rng.randrange(3)}"
        texts.append(" ".join(edited_words))
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    docs = make_df(spark, rows)
    join = JaccardJoin(tile_texts=tile_texts)
    expected = brute_force(rows)
    assert_rows(cluster_near_duplicates(docs, join), expected)
    assert_rows(
        drop_near_duplicates(docs, join).select("doc_id"),
        {row[1:2] for row in expected},
    )


def test_counts_highly_similar_documents_without_pairwise_comparison(
    spark, monkeypatch
):
    words = make_random_text(0, 200).split()
    texts = [
        " ".join([*words[:pos], f"changed{pos}", *words[pos + 1 :]])
        for pos in range(150)
    ]
    outlier = " ".join(words[:170])
    rows = list(enumerate([*texts, *texts[:9], outlier]))
    original_links = near_duplicates._links
    probe_node_counts = []

    def spy_on_links(tiled_docs, probes, join):
        probe_node_counts.append(probes.select("node").distinct().count())
        return original_links(tiled_docs, probes, join)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    clusters = cluster_near_duplicates(make_df(spark, rows), JaccardJoin(tile_texts=16))
    assert_rows(clusters, brute_force(rows))
    assert probe_node_counts == [1]


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), (20, " one "), (21, "one two")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_rows(
        cluster_near_duplicates(with_conflicting_columns(make_df(spark, rows))),
        brute_force(rows),
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = make_random_text(1, 100)
    other_text = make_random_text(2, 100)
    expected = [(3, text + " end"), (None, other_text), (7, None), (7, None), (8, " ")]
    rows = [(5, text), (None, text), (3, text + " end"), (None, other_text), *expected]
    docs = with_conflicting_columns(make_df(spark, rows))
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.select("doc_id", "text", "node"), [(*row, "mine") for row in expected]
    )


def test_query_matches_brute_force(spark, generated_dataset):
    rows = read_table_rows(generated_dataset, "documents", "doc_id", "text")
    assert_rows(queries.jaccard_join(spark, generated_dataset), brute_force(rows))
