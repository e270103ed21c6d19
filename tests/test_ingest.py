"""End-to-end ingestion tests using on-disk batch directories. All data is synthetic."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

import pytest

from oncoloom import cli
from oncoloom.jobs.release import quarantine_table, release_directories
from oncoloom.plans.cohort import gene_carriers
from oncoloom.schema import ADDED_VARIANT_COLUMNS, SAMPLES_SCHEMA, VARIANTS_SCHEMA
from oncoloom.sources import files
from oncoloom.sources.store import CuratedStore
from tests.support.builders import call, write_delivery, make_df, record
from tests.support.compare import assert_rows, collect_rows

JANUARY_MANIFEST = """sample_id,batch_id,collection_date,tissue,tumor_purity,sex_reported,notes
S1,jan,2026/01/12, LUNG ,50%,female,"redraw, ""urgent""
see form"
S2,jan,06/01/2026,Colon,30%,m,
S2,jan,06/01/2026,Colon,0.75,m,
S3,jan,unknown,breast,,x,
S4,jan,Jan 9 2026,stomach,25,Male,
"""
FEBRUARY_MANIFEST = (
    "library_prep,tumor_purity,tissue,batch_id,sample_id\r\nkit,125%,lung,feb,S1"
)


def kras(vaf, info="", **columns):
    return record(
        info=f"{info};CSQ=KRAS|missense|MODERATE", format="VAF", values=vaf, **columns
    )


@pytest.fixture(scope="module")
def batches(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    january_dir = write_delivery(
        landing_dir / "jan",
        JANUARY_MANIFEST,
        S1=[kras(0.25), kras(0.875), record(pos=2), "chr1\t3\t."],
        S2=[kras(0.125, filter="low_depth"), record(pos=4, format="GT:DP")],
        S4=[record(), record(pos="oops")],
        S9=[record()],
    )
    return january_dir, write_delivery(
        landing_dir / "feb", FEBRUARY_MANIFEST, S1=[kras("75.0", info="CCF=0.5")]
    )


def read_stored_rows(store):
    return {
        name: set(collect_rows(table.read())) for name, table in store.tables.items()
    }


@pytest.mark.parametrize("crashes", [False, True])
def test_failed_release_still_fails_on_retry(spark, tmp_path, monkeypatch, crashes):
    batch_dir = write_delivery(
        tmp_path / "b1", "sample_id,tumor_purity\nS1,150%\n", S1=[kras(0.5)]
    )
    store = CuratedStore(spark, str(tmp_path / "store"))
    with monkeypatch.context() as patch, suppress(ZeroDivisionError):
        if crashes:
            patch.setattr(CuratedStore, "add_calls", lambda *_: 1 / 0)
        assert not release_directories(store, batch_dir).succeeded
    rows_before = collect_rows(store.samples.read())

    retry_result = release_directories(store, batch_dir)
    assert not retry_result.succeeded
    assert_rows(
        retry_result.reports["verdicts"],
        [(batch_dir, 0, 0, 1 if crashes else 0, 1, 0, False)],
    )
    assert_rows(store.samples.read(), rows_before)
    assert (
        rows_before[0][-1] < retry_result.load_time
        and store.variants.read().count() == 1
    )


def test_release_quarantines_malformed_files_and_fails_on_invalid_values(
    spark, tmp_path
):
    manifest = "sample_id\nS1\nS2\nS3\nS4\n"
    batch_dir = write_delivery(
        tmp_path / "b1", manifest, S1=[kras(150)], S2=[record(pos="")]
    )
    (tmp_path / "b1" / "S3.somatic.vcf").write_text(record())
    (tmp_path / "b1" / "S4.somatic.vcf").write_text("")
    store = CuratedStore(spark, str(tmp_path / "store"))
    result = release_directories(store, batch_dir)

    assert not result.succeeded
    assert_rows(result.reports["verdicts"], [(batch_dir, 3, 4, 1, 0, 1, False)])
    assert_rows(store.variants.read().select("sample_id", "vaf"), [("S1", 1.5)])
    assert_rows(
        quarantine_table(store)
        .read()
        .groupBy("file_name", "reason")
        .agg({"line": "count"}),
        [
            ("S2.somatic.vcf", "bad_pos", 3),
            ("S3.somatic.vcf", "invalid_header", 1),
            ("S4.somatic.vcf", "invalid_header", 0),
        ],
    )


def test_columns_are_added_without_rewriting_old_files(spark, tmp_path):
    table = CuratedStore(spark, str(tmp_path)).variants
    old_df = make_df(spark, "variants", [call(gene="A")]).drop(*ADDED_VARIANT_COLUMNS)
    replace(table, schema=old_df.schema).append(old_df)
    old_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    table.append(make_df(spark, "variants", [call(batch_id="b2", gene="B", ccf=0.5)]))
    assert_rows(table.read().select("gene", "ccf"), [("A", None), ("B", 0.5)])
    assert old_files and all(
        path.read_bytes() == content for path, content in old_files.items()
    )


def test_cli_ingests_batch_and_reports_missing_directory(
    spark, batches, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    assert (
        cli.main(
            ["ingest", "--store", store_path, batches[1], str(tmp_path / "absent")]
        )
        == 1
    )
    assert "refused_directories: 1 rows" in capsys.readouterr().out
    assert CuratedStore(spark, store_path).variants.read().count() == 1
