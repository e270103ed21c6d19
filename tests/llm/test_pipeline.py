"""Test the pipeline end to end on a corpus with documents targeting each stage."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.support import make_df, make_random_text, with_conflicting_columns
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}
BENCHMARK_ITEM = "Which river flows through the made-up town of Oxbow?"


def write_corpus(spark, data_dir, documents):
    rows = [
        (doc_id, text, "en" if doc_id != 2 else None, len(text or ""))
        for doc_id, text in documents
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, **DOCUMENTS_SCHEMA)
    ).withColumnRenamed("extra", "a.b")
    df.withColumnRenamed("count", "others").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path, library_ids):
    passage = make_random_text(0, 60)
    unique_text = make_random_text(3, 80)
    clean = {
        1: f"{make_random_text(1, 200)}\n\n{passage} ",
        2: make_random_text(2, 30_000),
        None: make_random_text(4, 30),
    }
    unidentified = [(10, None), (11, ""), (12, "123 456"), (None, None)]
    duplicates = [(1, clean[1]), (20, clean[1]), (21, clean[1] + " more")]
    overlapping = [(30, f"{unique_text}\n{passage}"), (31, passage)]
    contaminated = [(40, f"{make_random_text(5, 50)} {BENCHMARK_ITEM}")]
    write_corpus(
        spark,
        tmp_path,
        [*clean.items(), *unidentified, *duplicates, *overlapping, *contaminated],
    )
    remaining_by_stage = [
        [*duplicates, *overlapping, *contaminated],
        [*overlapping, *contaminated],
        [(30, unique_text), *contaminated],
        [(30, unique_text)],
    ]

    docs = input_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert_rows(docs.select("doc_id", "text"), [*clean.items(), *remaining])
        assert all(
            row.n_chars == len(row.text) and set(row[4:]) == {"mine"} for row in rows
        )

    tokens_by_doc = {}
    packing_stage = dict(corpus_pipeline.STAGES)["packing"]
    for chunk in packing_stage(spark, docs, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in (clean | {30: unique_text}).items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_folder):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
