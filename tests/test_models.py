"""Tests that models beat their baselines on held-out data and handle edge cases and small inputs."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from oncoloom.models import clones, purity, tissue
from oncoloom.operators.profiles import SUBSTITUTION_CLASSES
from oncoloom.plans import cohort, models
from oncoloom.schema import RUN_KEY
from oncoloom.sources.dataset import Dataset
from tests.support.builders import call, read_table, sample, write_dataset
from tests.support.compare import assert_rows, collect_rows

SCORE_COLUMNS = {
    models.tissue_of_origin_model: "confidence",
    models.call_filter_model: "pass_score",
    models.purity_estimation_model: "predicted_purity",
    models.mutation_signatures: "c_t",
    models.molecular_subtypes: "subtype / 8",
}


def _sum_of_squares(df):
    return np.square(df).to_numpy().sum()


def _two_means(values):
    low, centroids = None, (min(values), max(values))
    while (
        new_low := [value for value in values if value <= sum(centroids) / 2]
    ) != low:
        low = new_low
        high = [value for value in values if value > sum(centroids) / 2]
        centroids = fmean(low), fmean(high)
    return len(low), len(high), *centroids


@pytest.mark.parametrize("max_values_per_row", [clones.MAX_VALUES_PER_ROW, 7])
def test_clone_split_matches_python_reference(spark, dataset, max_values_per_row):
    vafs_by_run = defaultdict(list)
    for row in read_table(dataset, "variants"):
        if row["filter"] == "PASS" and row["vaf"] is not None and 0 <= row["vaf"] <= 1:
            vafs_by_run[row["sample_id"], row["batch_id"]].append(row["vaf"])
    expected = [
        (*run_key, *_two_means(vafs))
        for run_key, vafs in vafs_by_run.items()
        if len(vafs) >= 10 and len(set(vafs)) > 1
    ]
    variants_df = Dataset(spark, dataset).variants
    assert_rows(
        clones.split_clones(variants_df, max_values_per_row=max_values_per_row),
        expected,
    )


def test_tissue_model_beats_majority_class_baseline(spark, generated_dataset):
    predictions = models.tissue_of_origin_model(spark, generated_dataset).toPandas()
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    baseline_accuracy = (test.tissue == train.tissue.mode()[0]).mean()
    assert (test.predicted_tissue == test.tissue).mean() >= baseline_accuracy + 0.3
    assert predictions.predicted_tissue.isin(train.tissue).all()


def test_call_filter_model_meets_auc_threshold(spark, generated_dataset):
    test = (
        models.call_filter_model(spark, generated_dataset)
        .where("role = 'test'")
        .toPandas()
    )
    n_pass = test.is_pass.sum()
    n_fail = (~test.is_pass).sum()
    u_statistic = test.pass_score.rank()[test.is_pass].sum() - n_pass * (n_pass + 1) / 2
    assert u_statistic / (n_pass * n_fail) >= 0.9


def test_purity_model_halves_mean_baseline_mae(spark, generated_dataset):
    predictions = models.purity_estimation_model(spark, generated_dataset).toPandas()
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    baseline_mae = (test.tumor_purity - train.tumor_purity.mean()).abs().mean()
    assert (
        test.tumor_purity - test.predicted_purity
    ).abs().mean() <= 0.5 * baseline_mae


@pytest.mark.parametrize(
    ("model", "label", "subject", "nonsense"),
    [
        (
            tissue.predict_tissue,
            "tissue",
            "coalesce(patient_id, sample_id)",
            "'elsewhere'",
        ),
        (purity.estimate_purity, "tumor_purity", "sample_id", "float(0.01)"),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, generated_dataset, model, label, subject, nonsense
):
    data = Dataset(spark, generated_dataset)
    corrupted_label_expr = (
        f"if(right({subject}, 1) IN ('0', '5'), {nonsense}, {label}) AS {label}"
    )
    corrupted_df = data.samples.selectExpr(*RUN_KEY, "patient_id", corrupted_label_expr)
    expected = collect_rows(model(data.samples, data.variants).drop(label, "role"))
    assert_rows(model(corrupted_df, data.variants).drop(label, "role"), expected)


def test_signatures_beat_pooled_spectrum_baseline(spark, generated_dataset):
    counts = (
        cohort.substitution_spectrum(spark, generated_dataset)
        .toPandas()
        .set_index(RUN_KEY)
    )
    counts = counts[SUBSTITUTION_CLASSES]
    fit = (
        models.mutation_signatures(spark, generated_dataset)
        .toPandas()
        .set_index(RUN_KEY)
    )
    weights = fit[SUBSTITUTION_CLASSES]
    assert len(fit) == 3 * len(counts) and len(weights.drop_duplicates()) == 3
    assert (fit >= 0).all(axis=None) and np.allclose(weights.sum(axis=1), 1)
    fitted = weights.mul(fit.exposure, axis=0).groupby(RUN_KEY).sum()
    pooled = np.outer(counts.sum(axis=1), counts.sum() / counts.to_numpy().sum())
    assert _sum_of_squares(counts - fitted) <= 0.2 * _sum_of_squares(counts - pooled)


def test_within_subtype_variance_is_below_cohort_variance(spark, generated_dataset):
    calls = pd.DataFrame(read_table(generated_dataset, "variants"))
    is_protein_altering = (calls["filter"] == "PASS") & calls.impact.isin(
        ["HIGH", "MODERATE"]
    )
    altered = calls[is_protein_altering][[*RUN_KEY, "gene"]].dropna().drop_duplicates()
    top_genes = [gene for gene, _ in Counter(sorted(altered.gene)).most_common(50)]
    profiles = (
        altered[altered.gene.isin(top_genes)].value_counts().unstack(fill_value=0)
    )
    assignments = (
        models.molecular_subtypes(spark, generated_dataset)
        .toPandas()
        .set_index(RUN_KEY)
    )
    assert assignments.n_genes.to_dict() == profiles.sum(axis=1).to_dict()
    subtype_residuals = profiles - profiles.groupby(assignments.subtype).transform(
        "mean"
    )
    cohort_residuals = profiles - profiles.mean()
    assert _sum_of_squares(subtype_residuals) <= 0.9 * _sum_of_squares(cohort_residuals)


@pytest.mark.parametrize("query", SCORE_COLUMNS)
def test_edge_case_scores_are_in_range(spark, odd_dataset, query):
    scores = [
        score
        for (score,) in query(spark, odd_dataset)
        .selectExpr(SCORE_COLUMNS[query])
        .collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("query", SCORE_COLUMNS)
def test_empty_input_returns_no_rows(spark, empty_dataset, query):
    assert query(spark, empty_dataset).collect() == []


def write_single_run_dataset(dataset_dir, sample_id):
    calls = [
        call(sample_id, pos, vaf=0.25, gene="KRAS", impact="HIGH") for pos in range(5)
    ]
    sample_row = sample(sample_id, tissue="lung", tumor_purity=0.5)
    return write_dataset(dataset_dir, samples=[sample_row], variants=calls)


@pytest.mark.parametrize("query", SCORE_COLUMNS)
def test_model_trains_on_single_run(spark, tmp_path, query):
    scores = (
        query(spark, write_single_run_dataset(tmp_path, "S1"))
        .selectExpr(SCORE_COLUMNS[query])
        .collect()
    )
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_tissue_model_trains_without_gene_annotations(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, samples=[sample(tissue="lung")], variants=[call()]
    )
    assert (
        models.tissue_of_origin_model(spark, dataset_dir).first().predicted_tissue
        == "lung"
    )


def test_predictions_are_null_or_neutral_without_training_data(spark, tmp_path):
    dataset_dir = write_single_run_dataset(tmp_path, "S5")
    predictions_df = models.tissue_of_origin_model(spark, dataset_dir)
    assert_rows(predictions_df, [("S5", "b1", "lung", "test", None, None)])
    assert_rows(
        models.purity_estimation_model(spark, dataset_dir),
        [("S5", "b1", 0.5, "test", None)],
    )
    assert_rows(
        models.call_filter_model(spark, dataset_dir).select("pass_score"), [(0.5,)] * 5
    )
