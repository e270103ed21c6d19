"""Tests for streaming jobs across restarts and micro-batch replays."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from oncoloom.operators import cohort, vcf
from oncoloom.sources.dataset import Dataset
from oncoloom.sources.landing import LandingFolder
from oncoloom.sources.parquet import VersionedTable
from oncoloom.sources.store import CuratedStore
from oncoloom.streaming import loading, monitors
from oncoloom.streaming.dead_letters import DeadLetterTable
from oncoloom.streaming.runner import run_available_now, watch_folder
from tests.support.builders import (
    SCHEMAS,
    write_delivery,
    read_table,
    record,
    write_table,
)
from tests.support.compare import assert_rows, collect_rows

MANIFEST = "sample_manifest.csv"
EVENING = datetime(2026, 8, 1, 23, 30)
MORNING = datetime(2026, 8, 2, 0, 30)


class StreamInputDir:
    """A streaming source directory that tests write to, one file per micro-batch."""

    def __init__(self, spark, parent: Path, table: str):
        self._folder = parent / table
        self._table = table
        self._n_sent = 0
        self._folder.mkdir()
        self.stream = watch_folder(
            spark, str(self._folder), SCHEMAS[table], max_files=1
        )

    def send(self, *rows):
        self._n_sent += 1
        write_table(self._folder / f"{self._n_sent}.parquet", self._table, rows)


def make_file_event(file_name, arrived_at=EVENING, dir_path="b1", size=1000):
    return dict(
        dir_path=dir_path, file_name=file_name, size_bytes=size, arrived_at=arrived_at
    )


def make_manifest_upload(dir_path, arrived_at, csv_body):
    return dict(
        dir_path=dir_path,
        arrived_at=arrived_at,
        csv_text="sample_id,tissue\n" + csv_body,
    )


def run_until_crash(make_job, target, method_name):
    """Run a job and inject a failure after the given method, before the micro-batch commits."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, call_then_raise)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            run_available_now(make_job())


def test_files_load_exactly_once_after_manifest_arrives(spark, tmp_path):
    manifest = "sample_id,batch_id\nS1,b1\nS2,b1\nS3,b1\n"
    write_delivery(
        tmp_path / "b1", manifest, S1=[record()], S2=[record()], S3=[record(pos="x")]
    )
    source = StreamInputDir(spark, tmp_path, "landing_files")
    store = CuratedStore(spark, f"{tmp_path}/store")

    def make_job():
        landing = LandingFolder(str(tmp_path))
        return loading.ingest_on_arrival(
            source.stream, landing, store, f"{tmp_path}/state"
        )

    source.send(make_file_event("S1.somatic.vcf"), make_file_event("S3.somatic.vcf"))
    run_available_now(make_job())
    assert store.variants.read().isEmpty()

    source.send(make_file_event(MANIFEST), make_file_event(MANIFEST))
    run_until_crash(make_job, CuratedStore, "add_samples")
    run_available_now(make_job())
    assert_rows(store.variants.read().select("sample_id"), [("S1",)])

    source.send(
        make_file_event("S2.somatic.vcf"),
        make_file_event("S1.somatic.vcf"),
        make_file_event(MANIFEST),
    )
    run_available_now(make_job())
    assert_rows(store.variants.read().select("sample_id"), [("S1",), ("S2",)])
    assert store.samples.read().count() == 3


def test_keeps_earliest_upload_per_sample(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "manifest_uploads")
    store = CuratedStore(spark, f"{tmp_path}/store")

    def make_job():
        return loading.load_uploaded_manifests(
            source.stream, store, f"{tmp_path}/state"
        )

    source.send(
        make_manifest_upload("z", EVENING, "S1,Lung"),
        make_manifest_upload("a", MORNING, "S1,skin\nS2,skin"),
    )
    run_until_crash(make_job, CuratedStore, "add_samples")
    source.send(make_manifest_upload("b", MORNING, "S2,colon\nS3,colon"))
    run_available_now(make_job())
    expected = [("S1", "lung"), ("S2", "skin"), ("S3", "colon")]
    assert_rows(store.samples.read().select("sample_id", "tissue"), expected)


def test_dead_letter_table_contains_rejected_lines_with_raw_text(
    spark, odd_dataset, tmp_path
):
    source = StreamInputDir(spark, tmp_path, "vcf_lines")
    dead_letters = DeadLetterTable(spark, f"{tmp_path}/dead")
    for batch_index in range(3):
        source.send(*read_table(odd_dataset, "vcf_lines")[batch_index::3])
        run_available_now(dead_letters.job(source.stream))
    lines_df = Dataset(spark, odd_dataset).vcf_lines
    expected_df = vcf.get_invalid_lines(lines_df).select(*lines_df.columns, "reason")
    assert_rows(dead_letters.read(), collect_rows(expected_df))


def test_gene_counts_match_batch_query_after_crash(spark, generated_dataset, tmp_path):
    calls = read_table(generated_dataset, "variants")
    source = StreamInputDir(spark, tmp_path, "variants")
    summary = monitors.gene_counts(source.stream, f"{tmp_path}/summary")
    source.send(*calls[::2])
    run_until_crash(summary.job, VersionedTable, "update")
    source.send(*calls[1::2])
    run_available_now(summary.job())
    actual_df = summary.read().selectExpr(
        "gene", "n_samples", "n_variants", "round(mean_vaf, 4)"
    )
    expected_df = cohort.gene_variant_counts(Dataset(spark, generated_dataset).variants)
    assert_rows(actual_df, collect_rows(expected_df))


def test_daily_arrivals_count_duplicate_and_late_events_once(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "landing_files")
    summary = monitors.daily_arrivals(source.stream, f"{tmp_path}/summary")
    source.send(make_file_event(MANIFEST, MORNING), make_file_event("S1.somatic.vcf"))
    run_available_now(summary.job())
    source.send(
        make_file_event("S1.somatic.vcf"),
        make_file_event("S2.somatic.vcf"),
        make_file_event("x.txt", size=0),
    )
    run_available_now(summary.job())
    first_day = EVENING.date()
    second_day = MORNING.date()
    expected = [
        (first_day, "vcf", 2, 2000),
        (first_day, "other", 1, 0),
        (second_day, "manifest", 1, 1000),
    ]
    assert_rows(summary.read(), expected)


def test_directory_is_complete_when_last_expected_file_arrives(spark, tmp_path):
    manifest_source = StreamInputDir(spark, tmp_path, "manifest_rows")
    event_source = StreamInputDir(spark, tmp_path, "landing_files")
    summary = monitors.sample_deliveries(
        manifest_source.stream, event_source.stream, f"{tmp_path}/summary"
    )
    event_source.send(
        make_file_event("S1.somatic.vcf"),
        make_file_event("S2.somatic.vcf", dir_path="elsewhere"),
    )
    run_available_now(summary.job())
    manifest_source.send(
        *[
            {"dir_path": "b1", "sample_id": cell}
            for cell in ("S1", " S2", "S2", " ", None)
        ]
    )
    run_available_now(summary.job())
    assert_rows(monitors.completeness(summary.read()), [("b1", 2, 1, None)])
    redelivery_event = make_file_event("S1.v2.somatic.vcf", datetime(2026, 9, 9))
    event_source.send(make_file_event("S2.somatic.vcf", MORNING), redelivery_event)
    run_available_now(summary.job())
    assert_rows(monitors.completeness(summary.read()), [("b1", 2, 2, MORNING)])
