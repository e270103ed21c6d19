"""Tests for listing and reading files on disk."""

from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from oncoloom.sources import files as file_access
from oncoloom.sources.files import Sizes, Storage, list_files, read_lines
from oncoloom.sources.landing import LandingFolder
from tests.support.compare import assert_rows
from tests.support.odd_cohort import UNDECODABLE


def directories(spark, *paths):
    return spark.createDataFrame([(str(path),) for path in paths], "dir_path string")


def test_listing_includes_empty_files_and_special_names_but_not_subdirectories(
    spark, tmp_path
):
    contents = {
        "_control.vcf": b"x",
        ".vcf": b"xy",
        "a+b 5%20[1]:.vcf": b"xyz",
        "empty.vcf": b"",
    }
    (tmp_path / "b1" / "old").mkdir(parents=True)
    (tmp_path / "b1" / "old" / "inner.vcf").write_bytes(b"x")
    for name, content in contents.items():
        (tmp_path / "b1" / name).write_bytes(content)
    listing = list_files(
        directories(spark, "b1", "b1", "absent", "b1/.vcf"), f"file:{tmp_path}"
    )
    assert_rows(
        listing, [("b1", name, len(content)) for name, content in contents.items()]
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 10_000])
def test_line_numbers_are_independent_of_block_size(spark, tmp_path, block_bytes):
    lines = [
        "",
        "first",
        "",
        "",
        "x" * 200,
        "\N{DNA DOUBLE HELIX}" * 9,
        "lone\rreturn",
        "",
        "last",
    ]
    (tmp_path / "unix").write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "dos").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty").write_bytes(b"")
    files = list_files(directories(spark, tmp_path))
    lines_df = read_lines(files, Sizes.of(files), block_bytes=block_bytes)
    expected = [
        (name, *numbered)
        for name in ("unix", "dos")
        for numbered in enumerate(lines, 1)
    ]
    assert_rows(lines_df.drop("dir_path"), expected)


def test_read_lines_handles_incorrect_size_and_missing_file(spark, tmp_path):
    (tmp_path / "longer").write_text("one\ntwo\n")
    file_rows = [(str(tmp_path), "longer", 0), (str(tmp_path), "gone", 9)]
    files = spark.createDataFrame(
        file_rows, "dir_path string, file_name string, size_bytes bigint"
    )
    lines_df = read_lines(files, Sizes.of(files), report_errors=True, block_bytes=4)
    result_df = lines_df.selectExpr(
        "file_name", "line_no", "line", "split_part(read_error, ':', 1)"
    )
    expected_lines = [("longer", 1, "one", None), ("longer", 2, "two", None)]
    assert_rows(
        result_df.distinct(),
        [*expected_lines, ("gone", None, None, "FileNotFoundError")],
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_lines(files, Sizes.of(files)).collect()


def test_partition_count_scales_with_total_bytes_not_file_count(spark):
    files = spark.createDataFrame(
        [("b1", "S1.vcf", 9)], ["dir_path", "file_name", "size_bytes"]
    )

    def count_partitions(n_files, total_bytes):
        return read_lines(
            files, Sizes(n_files, total_bytes, 1 << 20)
        ).rdd.getNumPartitions()

    assert count_partitions(500_000, 1 << 30) == count_partitions(50_000, 1 << 30)
    assert count_partitions(50_000, 1 << 20) >= spark.sparkContext.defaultParallelism
    assert count_partitions(500_000, 64 << 30) == 512


def test_scan_keeps_data_lines_and_derives_run_key_from_path(spark, tmp_path):
    # Synthetic content with a byte-order mark and an invalid UTF-8 byte.
    content = b"\xef\xbb\xbf##fileformat=VCFv4.2\na\tb\n\n#late\n \n\xff\n"
    (tmp_path / "lab" / "b1").mkdir(parents=True)
    for name in ("S1.v2.somatic.vcf", "S2.SOMATIC.VCF", "S3.somatic.vcf.bak"):
        (tmp_path / "lab" / "b1" / name).write_bytes(content)
    result_df = LandingFolder(str(tmp_path)).scan_data_lines(
        directories(spark, "lab/b1")
    )
    lines = [(2, 2, "a\tb"), (5, 1, " "), (6, 1, UNDECODABLE)]
    expected = [
        ("lab/b1", "S1.v2.somatic.vcf", n, "S1", "b1", *rest) for n, *rest in lines
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("root", ["/data", "/data/", "file:/data", "file:///data"])
def test_local_paths_resolve_without_url_decoding(spark, root):
    filesystem, path = Storage(spark, root).resolve("b 1", "5%20.vcf")
    assert isinstance(filesystem, LocalFileSystem) and path == "/data/b 1/5%20.vcf"


def test_path_without_scheme_uses_default_filesystem(spark, monkeypatch):
    # The HDFS address is a placeholder; no connection is made.
    hdfs_session = spark.newSession()
    hdfs_session.conf.set("fs.defaultFS", "hdfs://localhost:1")
    filesystem_stub = SimpleNamespace(from_uri=lambda uri: (uri, ""))
    monkeypatch.setattr(file_access, "fs", SimpleNamespace(FileSystem=filesystem_stub))
    assert Storage(hdfs_session).resolve("/landing", "b1") == (
        "hdfs://localhost:1/",
        "/landing/b1",
    )
