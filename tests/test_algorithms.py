"""Test the distributed algorithms against brute-force results on adversarial inputs."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest

from oncoloom.operators import associations, diagnoses, graphs, mutations, similarity
from oncoloom.plans import cohort
from tests.support.builders import call, make_df, read_table, sample
from tests.support.compare import assert_rows


def test_connected_components_handles_long_path_star_and_cycle(spark):
    path = Random(1).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((450, leaf) for leaf in range(400, 500))]
    edges += [(601, 602), (602, 600), (600, 601), (601, 600), (700, 700)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 400) for node in range(401, 500)
    ]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert_rows(components, [*expected, (601, 600), (602, 600)])


def test_finds_forest_roots_at_any_depth(spark):
    edges = [*((node, node - 1) for node in range(1, 70)), (101, 100), (102, 100)]
    roots = graphs.find_forest_roots(
        spark.createDataFrame(edges, "node int, parent int")
    )
    assert_rows(
        roots,
        [*((node, 0, node) for node in range(1, 70)), (101, 100, 1), (102, 100, 1)],
    )


@pytest.mark.parametrize(
    ("min_jaccard", "min_mutations"), [(0.5, 10), (0.3, 5), (0.8, 4), (1, 2)]
)
def test_similarity_search_matches_brute_force(spark, min_jaccard, min_mutations):
    # Generate groups of overlapping sets of varying size, with duplicates and shared hotspots.
    rng, runs = Random(2), {}
    for size in (4, 8, 12, 16, 20, 33, 64, 130):
        pool = [*range(3), *rng.sample(range(3, 400), size)]
        for run_index in range(14):
            n_chosen = len(pool) if run_index < 3 else rng.randint(size // 3, len(pool))
            runs[f"S{size}-{run_index % 12}", f"b{run_index}"] = set(
                rng.sample(pool, n_chosen)
            )
    expected = [
        (*a, *b, len(runs[a] & runs[b]), jaccard, None)
        for a, b in combinations(
            sorted(run for run in runs if len(runs[run]) >= min_mutations), 2
        )
        if a[0] != b[0]
        if (jaccard := len(runs[a] & runs[b]) / len(runs[a] | runs[b])) >= min_jaccard
    ]
    calls = [
        call(name, pos, batch_id=batch)
        for (name, batch), run in runs.items()
        for pos in run
    ]
    tables = make_df(spark, "samples", []), make_df(spark, "variants", calls)
    assert_rows(
        similarity.find_similar_runs(*tables, min_jaccard, min_mutations), expected
    )


def test_candidate_pairs_exclude_runs_of_same_sample(spark):
    runs = [*(("S1", f"b{n}") for n in range(200)), ("S2", "b0")]
    rows = [
        call(s, pos, batch_id=b)
        for n, (s, b) in enumerate(runs)
        for pos in (*range(12), 100 + n)
    ]
    calls = make_df(spark, "variants", rows)
    fingerprints = similarity._fingerprint_runs(calls, 10)
    candidates = similarity._candidates(
        similarity._get_shared_mutations(calls, fingerprints), fingerprints, 0.5
    )
    assert candidates.count() == 200


def test_maps_very_long_diagnoses_to_canonical_spelling(spark):
    text = "".join(Random(3).choices("abcé\N{DNA DOUBLE HELIX}", k=50_000))
    one_edit = text[:20_000] + text[20_001:]
    two_edits = "x" + text[1:20_000] + text[20_001:]
    rows = [
        sample(diagnosis=value)
        for value in [text] * 3 + [one_edit] * 2 + [two_edits, text[2:] + "yz"]
    ]
    groups = diagnoses.map_canonical_spellings(make_df(spark, "samples", rows))
    result_df = groups.select(
        "n_rows", groups.canonical == text, "n_steps", "group_rows"
    )
    assert_rows(
        result_df, [(3, True, 0, 6), (2, True, 1, 6), (1, True, 2, 6), (1, False, 0, 1)]
    )


def test_merges_clusters_across_region_boundaries(spark):
    long_cluster = range(2**20 - 1000, 3 * 2**20 + 5000, 1000)
    next_cluster = range(long_cluster[-1] + 1001, long_cluster[-1] + 1007)
    undersized_cluster = range(5 * 2**20 - 2, 5 * 2**20 + 3)
    calls = [
        call(pos=pos) for pos in (*long_cluster, *next_cluster, *undersized_cluster)
    ]
    expected = [
        ("S1", "b1", "chr1", c[0], c[-1], len(c)) for c in (long_cluster, next_cluster)
    ]
    assert_rows(
        mutations.clustered_mutations(make_df(spark, "variants", calls)), expected
    )


def test_cooccurrence_spans_multiple_gene_blocks(spark):
    rng = Random(4)
    carriers = {f"G{n:03}": set(rng.sample(range(12), 3)) for n in range(300)}
    calls = [
        call(f"S{sample_index}", pos, gene=gene, impact="HIGH")
        for pos, gene in enumerate(carriers)
        for sample_index in carriers[gene]
    ]
    pairs = associations.gene_cooccurrence(make_df(spark, "variants", calls))
    expected = [
        (a, b, len(carriers[a] & carriers[b])) for a, b in combinations(carriers, 2)
    ]
    assert_rows(pairs.select("gene_a", "gene_b", "n_both"), expected)


def _pearson_chi_square(table):
    row_sums = [*map(sum, table)]
    col_sums = [*map(sum, zip(*table))]
    total = sum(map(sum, table))
    if 0 in row_sums + col_sums:
        return 0.0
    cells = [
        (table[i][j], row_sums[i] * col_sums[j] / total) for i in (0, 1) for j in (0, 1)
    ]
    return sum((observed - expected) ** 2 / expected for observed, expected in cells)


def test_enrichment_matches_chi_square_with_benjamini_hochberg_correction(
    spark, dataset
):
    altered_genes = defaultdict(set)
    for row in read_table(dataset, "variants"):
        is_protein_altering = row["filter"] == "PASS" and row["impact"] in (
            "HIGH",
            "MODERATE",
        )
        altered_genes[row["sample_id"], row["batch_id"]].add(
            row["gene"] if is_protein_altering else None
        )
    runs = [
        (row["tissue"], altered_genes[run] - {None})
        for row in read_table(dataset, "samples")
        if (run := (row["sample_id"], row["batch_id"])) in altered_genes
        and row["tissue"] is not None
    ]
    pair_counts = Counter((tissue, gene) for tissue, genes in runs for gene in genes)
    results = []
    for gene, n_gene in Counter(gene for _, genes in runs for gene in genes).items():
        for tissue, n_tissue in Counter(tissue for tissue, _ in runs).items():
            n = pair_counts[tissue, gene]
            n_neither = len(runs) - n_tissue - n_gene + n
            statistic = _pearson_chi_square(
                [[n, n_tissue - n], [n_gene - n, n_neither]]
            )
            p_value = max(math.erfc(math.sqrt(statistic / 2)), 1e-300)
            results.append(
                (tissue, gene, n, n_tissue * n_gene / len(runs), statistic, p_value)
            )
    results.sort(key=lambda result: -result[-1])
    ranks = range(len(results), 0, -1)
    scaled_p = [
        result[-1] * len(results) / rank for rank, result in zip(ranks, results)
    ]
    expected = [
        (*result, q_value)
        for result, q_value in zip(results, accumulate(scaled_p, min))
    ]
    assert_rows(cohort.gene_tissue_enrichment(spark, dataset), expected)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cohort.gene_carriers, ["vaf"]),
        (cohort.gene_carriers_any_batch, ["vaf"]),
        (cohort.high_impact_variants, ["vaf"]),
        (cohort.gene_variant_counts, ["n_samples", "n_variants"]),
        (cohort.top_mutated_genes, ["n_variants"]),
    ],
)
def test_results_are_sorted_descending_with_nulls_last(
    spark, generated_dataset, query, columns
):
    rows = query(spark, generated_dataset).collect()
    keys = [
        [-math.inf if row[name] is None else row[name] for name in columns]
        for row in rows
    ]
    assert keys and keys == sorted(keys, reverse=True)
