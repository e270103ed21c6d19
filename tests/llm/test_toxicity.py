"""Tests for toxicity severity grading. The insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from oncoloom.llm import queries
from oncoloom.llm.distribution import sample_per_class
from oncoloom.llm.ordinal import SparseMatrix, fit_cumulative_link
from oncoloom.llm.toxicity import fit_severity_model, grade_toxicity
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}
INSULTS = {0: "", 1: "Dullard", 2: "SCOUNDREL", 5: "villain"}


def make_graded_text(doc_id, grade):
    filler = np.random.default_rng(doc_id).choice(
        "tea cake rain hill road lamp".split(), 30
    )
    return " ".join([*filler, INSULTS[grade]])


def test_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = [0.5, 1.5, 3.5]
    dense = rng.random((6000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    model = fit_cumulative_link(
        SparseMatrix(*np.nonzero(dense), np.ones(dense.sum()), len(dense)), 4, grades
    )
    assert model.weights == pytest.approx(weights, abs=0.2)
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)


def test_predicts_grades_for_held_out_and_edge_case_rows(spark):
    true_grades = {doc_id: list(INSULTS)[doc_id % 4] for doc_id in range(100, 300)}
    rows = [
        (doc_id, make_graded_text(doc_id, grade))
        for doc_id, grade in true_grades.items()
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            rows
            + make_edge_case_documents()
            + [(300, "tea " * 90_000 + "villainous!")],
        )
    )
    labels = list(true_grades.items())[:120] + [
        (None, 5),
        (1, 0),
        (5, 0),
        (5, 0),
        (7, None),
        (999, 2),
    ]
    model = fit_severity_model(
        docs, with_conflicting_columns(make_df(spark, labels, **LABELS_SCHEMA))
    )
    predictions = grade_toxicity(docs, model).collect()
    assert (
        len(predictions) == docs.count()
        and grade_toxicity(make_df(spark, []), model).isEmpty()
    )
    for row in predictions:
        if row.doc_id == 300:
            assert row.toxic
        else:
            expected_grade = true_grades.get(row.doc_id, 0)
            assert (row.grade, row.toxic, row.extra) == (
                expected_grade,
                expected_grade > 0,
                "mine",
            )
            assert row.expected_severity == pytest.approx(expected_grade, abs=0.3)


@pytest.mark.parametrize(("known", "grade"), [([], 0), ([(4, 0)], 0), ([(4, 1)], 1)])
def test_predicts_constant_with_fewer_than_two_grades(spark, known, grade):
    docs = make_df(spark, [(4, "words"), (5, None)])
    model = fit_severity_model(docs, make_df(spark, known, **LABELS_SCHEMA))
    assert [row.expected_severity for row in grade_toxicity(docs, model).collect()] == [
        grade
    ] * 2


def test_sample_size_is_capped_per_class(spark):
    labels = make_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(3000)], **LABELS_SCHEMA
    )
    class_counts = dict(
        sample_per_class(labels, "toxic", 200).groupBy("toxic").count().collect()
    )
    assert 180 <= class_counts[0] <= 200 and class_counts[1] == 20


def test_toxicity_severity_query_matches_labels(spark, generated_dataset):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_severity(spark, generated_dataset).collect()
    }
    labels = read_table_rows(generated_dataset, "labels", "doc_id", "toxic")
    assert (
        np.mean([predictions[doc_id].toxic for doc_id, toxic in labels if toxic]) > 0.85
    )
    assert (
        np.mean([predictions[doc_id].toxic for doc_id, toxic in labels if not toxic])
        < 0.02
    )
    assert {row.grade for row in predictions.values()} == {0, 1, 2, 3}
