"""Test that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from operator import itemgetter

from oncoloom.jobs.summaries import GeneSummaries
from oncoloom.operators import sketches
from oncoloom.plans import estimates
from oncoloom.schema import MUTATION_KEY
from tests.support.builders import call, make_df, read_table
from tests.support.compare import assert_rows

get_mutation_key = itemgetter(*MUTATION_KEY)


def test_cardinality_estimates_are_within_tolerance(spark, dataset):
    calls = defaultdict(list)
    for row in read_table(dataset, "variants"):
        if row["filter"] == "PASS":
            calls[row["gene"]].append(row)
    rows = estimates.approx_gene_cardinalities(spark, dataset).collect()
    assert {row.gene: row.n_calls for row in rows} == {
        gene: len(calls[gene]) for gene in calls
    }
    for row in rows:
        n_samples = len({variant["sample_id"] for variant in calls[row.gene]})
        n_mutations = len(set(map(get_mutation_key, calls[row.gene])))
        assert math.isclose(row.approx_samples, n_samples, rel_tol=0.04, abs_tol=1)
        assert math.isclose(row.approx_mutations, n_mutations, rel_tol=0.04, abs_tol=1)


def test_summaries_merge_across_batches_and_refresh_overwrites_batch(spark, tmp_path):
    summaries = GeneSummaries(spark, str(tmp_path))
    summaries.refresh(make_df(spark, "variants", [call("S1", 1)]))
    summaries.refresh(make_df(spark, "variants", [call("S1", 1, batch_id="b2")]))
    summaries.refresh(make_df(spark, "variants", [call("S1", 1), call("", 1)]))
    assert_rows(summaries.cardinalities(), [(None, 3, 2, 1)])


def test_quantile_estimates_are_within_rank_error(spark, dataset):
    values = defaultdict(list)
    for row in read_table(dataset, "variants"):
        for metric in sketches.QUANTILE_METRICS:
            if row[metric] is not None and not math.isnan(row[metric]):
                values[row["batch_id"], metric].append(row[metric])
    rows = estimates.approx_call_quantiles(spark, dataset).collect()
    assert {row[:2]: row.n_values for row in rows} == {
        key: len(values[key]) for key in values
    }
    for row in rows:
        sorted_values = sorted(values[row[:2]])
        tolerance = 0.005 * row.n_values + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_values
                <= max_rank + tolerance
            )


def assert_frequent(result_df, true_counts):
    total = true_counts.total()
    approx_counts = {row[:4]: row.approx_calls for row in result_df.collect()}
    assert all(
        mutation in approx_counts
        for mutation, n in true_counts.items()
        if n >= 0.001 * total
    )
    for mutation, estimate in approx_counts.items():
        assert (
            true_counts[mutation]
            >= 0.0005 * total
            >= abs(estimate - true_counts[mutation])
        )


def test_finds_frequent_mutations(spark, dataset):
    true_counts = Counter(map(get_mutation_key, read_table(dataset, "variants")))
    assert_frequent(estimates.approx_frequent_mutations(spark, dataset), true_counts)


def test_finds_frequent_mutations_when_sketch_capacity_is_exceeded(spark):
    # 10% of the calls share positions with steadily increasing frequencies; the rest are unique.
    pos_expr = "if(id % 10 = 0, -floor(sqrt(id / 40)), id) AS pos"
    calls = spark.range(0, 400_000, 1, 5).selectExpr(
        "'' chrom", pos_expr, "'C' ref", "'T' alt"
    )
    true_counts = Counter(map(get_mutation_key, calls.toArrow().to_pylist()))
    assert_frequent(sketches.estimate_frequent_mutations(calls), true_counts)
