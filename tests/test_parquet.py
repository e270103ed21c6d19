"""Tests for append-only tables with special partition values and interrupted writes."""

from oncoloom.schema import CALL_KEY, RUN_KEY, SAMPLES_SCHEMA, VARIANTS_SCHEMA
from oncoloom.sources.parquet import ParquetTable
from tests.support.builders import call, make_df, sample, write_table
from tests.support.compare import assert_rows
from tests.support.odd_cohort import ACCENTED, ASTRAL


def test_retry_does_not_commit_task_output_from_killed_job(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "samples"), SAMPLES_SCHEMA, RUN_KEY
    ).create()
    orphaned_task_dir = (
        tmp_path / "samples" / "_temporary" / "0" / "task_202601010000_0001_m_000000"
    )
    write_table(orphaned_task_dir / "part-0.parquet", "samples", [sample("S1")])
    table.insert_absent(make_df(spark, "samples", [sample("S1"), sample("S2")]))
    assert_rows(table.read().select("sample_id"), [("S1",), ("S2",)])


def test_special_partition_values_round_trip(spark, tmp_path):
    values = [
        "",
        " ",
        "07",
        "1.0",
        "null",
        "..",
        "a/b",
        "%41",
        "a+b",
        "x=y:z",
        "*",
        "\t",
        ACCENTED,
    ]
    values += [ASTRAL, "_x", "x._COPYING_", "__HIVE_DEFAULT_PARTITION__"]
    table = ParquetTable(
        spark, str(tmp_path), VARIANTS_SCHEMA, CALL_KEY, partition_by=["chrom"]
    )
    table.append(make_df(spark, "variants", [call(chrom=value) for value in values]))
    assert_rows(table.read().select("chrom"), [(value,) for value in values])
