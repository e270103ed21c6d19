"""Test language identification. The sample sentences are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoloom.llm import arrays, queries, stages
from oncoloom.llm.language import fit_language_model, identify_languages
from oncoloom.llm.viterbi import decode_spans
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

SENTENCES = {
    "en": "the weather is nice and the children are walking through the quiet village",
    "de": "das wetter ist schön und die kinder gehen durch das ruhige dorf nach hause",
    "ru": "погода хорошая и дети идут через тихую деревню",
    "hi": "मौसम अच्छा है और बच्चे गाँव में घूम रहे हैं",
}
DOCUMENTS_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    edge_cases = [
        (None, None, "en"),
        (9, "", "de"),
        (9, "unlabelled words", None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, rows + edge_cases, **DOCUMENTS_SCHEMA))
    )


def label(spark, model, *texts):
    docs = make_df(spark, list(enumerate(texts)))
    return identify_languages(docs, model).orderBy("doc_id").collect()


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=4), st.integers(0, 6), st.integers(0, 999))
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    offsets = arrays.lengths_to_offsets(np.array(lengths))
    scores = (
        np.random.default_rng(seed).integers(-5, 1, (offsets[-1], 3)).astype(np.float32)
    )
    bounds, labels = decode_spans(scores, offsets, penalty)
    decoded = np.repeat(labels, np.diff(bounds))

    def score_path(path, start):
        total = sum(scores[start + i, state] for i, state in enumerate(path))
        return total - penalty * np.count_nonzero(np.diff(path))

    for start, end in zip(offsets, offsets[1:]):
        all_paths = product(range(3), repeat=end - start)
        assert score_path(decoded[start:end], start) == max(
            score_path(path, start) for path in all_paths
        )


def test_labels_each_span_of_multilingual_text(spark, model):
    parts = [
        SENTENCES["de"].upper(),
        SENTENCES["ru"],
        SENTENCES["en"] + " " + SENTENCES["en"],
    ]
    (row,) = label(spark, model, "🙂 " + " — ".join(parts) + "!")
    assert [row.text[span.start : span.end] for span in row.spans] == parts
    assert [span.lang for span in row.spans] == ["de", "ru", "en"]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.6


def test_single_foreign_word_does_not_trigger_language_switch(spark, model):
    (row,) = label(spark, model, "the children are kinder walking through the village")
    assert [span.lang for span in row.spans] == ["en"] and row.score > 0.99


def test_unseen_words_are_classified_by_script(spark, model):
    assert [row.lang_pred for row in label(spark, model, "ъьэ", "ठंडी")] == ["ru", "hi"]
    (unknown,) = label(spark, model, "漢字")
    assert unknown.lang_pred in SENTENCES and unknown.score == pytest.approx(0.25)


def test_mostly_unknown_script_has_low_confidence(spark, model):
    (row,) = label(spark, model, "the children walking " + "漢字 " * 81)
    assert row.lang_pred == "en" and row.identified == pytest.approx(0.1, abs=0.001)
    assert row.score == pytest.approx(0.1 + 0.9 / len(SENTENCES), abs=0.001)


def test_filter_keeps_multilingual_and_drops_unidentified_documents(spark):
    expected = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    expected.append((10, SENTENCES["en"] + " " + SENTENCES["de"], None))
    unidentified = [
        (20, "the " + "漢字 " * 40, None),
        (21, "xq", None),
        (22, "12", None),
    ]
    docs = make_df(spark, expected + unidentified, **DOCUMENTS_SCHEMA)
    assert (
        sorted(map(tuple, stages.keep_identified_languages(spark, docs, "").collect()))
        == expected
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = label(spark, model, "a", "́́", None, "", " 12 + 3 🙂")
    assert [(row.lang_pred, row.score, row.spans) for row in rows[1:]] == [
        ("und", 0.0, [])
    ] * 4


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = identify_languages(
        with_conflicting_columns(make_df(spark, make_edge_case_documents())), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    assert all(0 <= row.score <= 1 and row.extra == "mine" for row in rows)
    assert identify_languages(make_df(spark, []), model).isEmpty()
    untrained_model = fit_language_model(make_df(spark, [], **DOCUMENTS_SCHEMA))
    assert label(spark, untrained_model, "words")[0].lang_pred == "und"


def test_held_out_accuracy(spark, generated_dataset):
    true_labels = dict(
        read_table_rows(generated_dataset, "documents", "doc_id", "lang")
    )
    held_out = (
        queries.language_id(spark, generated_dataset).filter("held_out").collect()
    )
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
