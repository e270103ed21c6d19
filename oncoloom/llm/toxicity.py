"""Score toxicity severity using ordinal regression on word and stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import (
    sample_labelled_texts,
    stage_table,
    with_struct_fields,
)
from oncoloom.llm.ordinal import CumulativeLinkModel, SparseMatrix, fit_cumulative_link
from oncoloom.llm.scripts import split_words_by_script
from oncoloom.llm.texts import Texts, map_texts

_STEM_LENGTH = 5
_MAX_TERM_BYTES = 64
# Minimum log-likelihood ratio (about p = 0.005) for a term to be selected as a feature.
# Regularization in the regression suppresses most false positives.
_MIN_G_TEST_SCORE = 4.0
_RESULT_SCHEMA = (
    "toxic boolean, toxic_probability double, grade int, expected_severity double"
)


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return each occurrence's row and term ID, plus the terms (words and ``-``-suffixed stems)."""
    words, _ = split_words_by_script(texts.lower())
    distinct, word_ids = words.spelled.distinct()
    word_strings = distinct.strings()
    rows = words.rows
    stems = pc.utf8_slice_codeunits(word_strings, 0, _STEM_LENGTH).dictionary_encode()
    has_stem = (pc.utf8_length(word_strings).to_numpy() >= _STEM_LENGTH)[word_ids]
    stem_ids = len(word_strings) + stems.indices.to_numpy()[word_ids[has_stem]]
    terms = pa.concat_arrays(
        [word_strings, pc.binary_join_element_wise(stems.dictionary, "-", "")]
    )
    return (
        np.concatenate([rows, rows[has_stem]]),
        np.concatenate([word_ids, stem_ids]),
        terms,
    )


def _build_term_sets(texts: Texts) -> pa.ListArray:
    rows, term_ids, terms = _extract_terms(texts)
    rows, term_ids, _ = arrays.count_pairs(rows, term_ids)
    return arrays.build_list_array(rows, len(texts), terms.take(term_ids))


def _extract_features(texts: Texts, vocabulary: tuple[str, ...]) -> SparseMatrix:
    """Compute ``log2(1 + count)`` for each vocabulary term.

    Counts are not length-normalized, so long texts do not dilute toxic terms.
    """
    rows, term_ids, terms = _extract_terms(texts)
    columns = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    rows, columns, counts = arrays.count_pairs(
        rows[columns >= 0], columns[columns >= 0]
    )
    return SparseMatrix(rows, columns, np.log2(1 + counts), len(texts))


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression with its vocabulary and severity grades in ascending order."""

    vocabulary: tuple[str, ...]
    grades: np.ndarray
    regression: CumulativeLinkModel

    def grade(self, texts: Texts) -> pa.StructArray:
        """Predict toxicity and severity for each text."""
        exceedance = self.regression.exceedance(
            _extract_features(texts, self.vocabulary)
        )
        probabilities = -np.diff(exceedance, prepend=1.0, append=0.0, axis=1)
        toxic_probability = probabilities @ (self.grades > 0)
        return arrays.build_struct_array(
            toxic=toxic_probability > 0.5,
            toxic_probability=toxic_probability,
            grade=self.grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32),
            expected_severity=probabilities @ self.grades,
        )


def _select_informative_terms(train_df: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Select the terms whose grade distribution differs most from that of all terms (G-test)."""
    term_sets_df = train_df.select(
        "label",
        map_texts(_build_term_sets, "array<string>", F.col("text")).alias("terms"),
    )
    terms_df = term_sets_df.select("label", F.explode("terms").alias("term"))
    counts_df = stage_table(terms_df.groupBy("term", "label").count())
    totals = dict(counts_df.groupBy("label").sum("count").collect())
    if len(totals) < 2:
        return ()
    contingency_df = (
        counts_df.groupBy("term").pivot("label", list(totals)).sum("count").fillna(0)
    )
    observed = [F.col(f"`{label}`") for label in totals]
    expected = [
        sum(observed) * total / sum(totals.values()) for total in totals.values()
    ]
    score = sum(
        n * F.log(F.greatest(n, F.lit(1)) / mean) for n, mean in zip(observed, expected)
    )
    candidates_df = contingency_df.filter(
        (score >= _MIN_G_TEST_SCORE) & (F.octet_length("term") <= _MAX_TERM_BYTES)
    )
    return tuple(
        row.term for row in candidates_df.orderBy(score.desc(), "term").take(max_terms)
    )


def _bin_by_toxic_term_count(
    features: SparseMatrix, n_terms: int, binary_labels: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bin toxic examples into grades by quantiles of their weighted toxic term counts."""
    weights = fit_cumulative_link(features, n_terms, binary_labels).weights
    scores = features.times(np.maximum(weights, 0))
    bin_edges = np.quantile(
        scores[binary_labels > 0], np.arange(1, n_grades) / n_grades
    )
    return binary_labels * (1 + np.searchsorted(bin_edges, scores))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    n_toxic_grades: int = 3,
    max_per_grade: int = 10_000,
    max_terms: int = 1000,
) -> SeverityModel:
    """Fit a severity model on the integer ``label_col`` of ``labels``, where 0 means non-toxic.

    Binary (0/1) labels carry no severity, so toxic examples are binned into ``n_toxic_grades`` by
    the weight of their toxic terms. Any other labels are used as given.

    At most ``max_per_grade`` documents are sampled per grade. Up to ``max_terms`` terms are
    selected on the executors, and only their counts are collected to the driver for fitting. Null
    labels are ignored. With a single grade the model always predicts it; with none it predicts 0.
    """
    valid_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    train_df = stage_table(
        sample_labelled_texts(valid_df, labels, label_col, max_per_grade)
    )
    vocabulary = _select_informative_terms(train_df, max_terms)

    def featurize(texts: Texts) -> pa.ListArray:
        rows, columns, values, n_rows = _extract_features(texts, vocabulary)
        return arrays.build_list_array(
            rows, n_rows, arrays.build_struct_array(column=columns, value=values)
        )

    features_col = map_texts(
        featurize, "array<struct<column: long, value: double>>", F.col("text")
    )
    table = train_df.select("doc_id", "label", features_col.alias("cells")).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    entries = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    features = SparseMatrix(
        entries.value_parent_indices().to_numpy(), columns, values, len(table)
    )

    targets = table["label"].to_numpy()
    if set(targets) == {0, 1}:
        targets = _bin_by_toxic_term_count(
            features, len(vocabulary), targets, n_toxic_grades
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    regression = fit_cumulative_link(features, len(vocabulary), ranks)
    return SeverityModel(
        vocabulary, grades if len(grades) else np.zeros(1, int), regression
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if P(grade > 0) exceeds 0.5. Null or empty text is scored like any text with
    no vocabulary terms. IDs are not read and texts are never truncated. Other columns pass
    through unless their names collide with the four outputs, and empty input produces empty
    output.
    """
    return with_struct_fields(
        docs, map_texts(model.grade, _RESULT_SCHEMA, F.make_valid_utf8("text"))
    )
