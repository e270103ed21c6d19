"""Tests for the WARC writer and reader. All pages, nested records and corruption are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pytest

from oncoloom.llm import queries
from oncoloom.llm.warc_reader import read_warc
from oncoloom.llm.warc_writer import write_warc
from tests.llm.support import (
    make_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def record(block: str, claimed: int | None = None) -> str:
    length = len(block.encode()) if claimed is None else claimed
    return f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:  {length}\r\n\r\n{block}\r\n\r\n"


def make_edge_case_pages():
    large_html = "é" * 500
    nested_records = "\r\n\r\n" + record(record("nested")) * 40
    return [
        (1, "https://example.org/a", large_html),
        (9, "https://example.org/b\r\nContent-Length: 0", large_html),
        (4, None, large_html),
        (4, None, large_html),
        (None, "", large_html),
        (2, "https://example.org/short", "x" * 999),
        (3, "https://example.org/short", "x" * 999),
        (5, "https://example.org/none", None),
        (6, "https://example.org/empty", ""),
        (7, "https://example.org/decoys", nested_records),
        (7, "https://example.org/tie", nested_records),
        (8, "https://example.org/long", make_random_text(1, 400_000)),
    ]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            pid for pid, _, text in pages if text == html and pid is not None
        ]
        original_id = (
            max(matching_ids)
            if len(payload) >= 1000 and page_id != max(matching_ids)
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, original_id


@pytest.mark.parametrize("pages", [make_edge_case_pages(), []], ids=["odd", "empty"])
def test_round_trips_edge_case_pages(spark, tmp_path, pages):
    with_conflicting_columns(make_df(spark, pages, **PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected_records(pages))


def test_round_trips_generated_pages(spark, generated_dataset):
    pages = read_table_rows(generated_dataset, "pages", *PAGES_SCHEMA)
    assert_rows(
        queries.warc_round_trip(spark, generated_dataset), expected_records(pages)
    )


def test_written_archives_can_be_parsed_sequentially(spark, tmp_path):
    write_warc(
        make_df(spark, make_edge_case_pages(), **PAGES_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=10**9,
    )
    payloads = []
    for path in tmp_path.glob("out/part-*"):
        with path.open("rb") as stream:
            while version := stream.readline():
                headers = dict(
                    line[:-2].split(b": ", 1) for line in iter(stream.readline, b"\r\n")
                )
                payloads.append(
                    stream.read(int(headers[b"Content-Length"])).split(b"\r\n\r\n", 1)[
                        1
                    ]
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= headers.keys()
    assert sorted(payloads) == sorted(
        (html or "").encode() for _, _, html in make_edge_case_pages()
    )


@pytest.mark.parametrize("split_bytes", [300, 1 << 20])
def test_reads_only_contiguous_records_and_reports_corruption(
    spark, tmp_path, split_bytes
):
    # The nested "rejoins" record ends exactly where its parent does, so a real record follows it.
    blocks = [
        "first",
        record("decoy") * 20,
        record("rejoins")[:-4],
        "",
        "WARC/1.1\r\n",
        "y" * 900,
        "last",
    ]
    files = {
        "sound.warc": "".join(map(record, blocks)),
        "cut.warc": record("whole") + record(record("hidden") + "z" * 400)[:-50],
        "miscounted.warc": record("whole")
        + record("abcdef", claimed=3)
        + record("lost"),
        "foreign.warc": "junk " + record("unreachable"),
        "empty.warc": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    records_df, corrupt_df = read_warc(spark, str(tmp_path), split_bytes)
    actual = [
        (row.file_name, row.payload.decode())
        for row in records_df.orderBy("file_name", "offset").collect()
    ]
    assert actual == [
        ("cut.warc", "whole"),
        ("miscounted.warc", "whole"),
        *(("sound.warc", b) for b in blocks),
    ]
    error_offset = len(record("whole"))
    assert_rows(
        corrupt_df,
        [
            ("cut.warc", error_offset),
            ("miscounted.warc", error_offset),
            ("foreign.warc", 0),
        ],
    )


def test_gzip_members_nested_in_payload_are_not_read_as_records(spark, tmp_path):
    inner = gzip.compress(record("decoy").encode()) * 10
    outer = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(inner), inner)
    # Compression level 0 stores the payload's nested gzip members verbatim in the file.
    valid_archive = gzip.compress(outer, 0) + gzip.compress(
        record("last" * 9999).encode()
    )
    (tmp_path / "crawl.warc.gz").write_bytes(valid_archive + valid_archive[:60])
    records_df, corrupt_df = read_warc(spark, str(tmp_path), split_bytes=500)
    assert [row.payload for row in records_df.orderBy("offset").collect()] == [
        inner,
        b"last" * 9999,
    ]
    assert_rows(corrupt_df, [("crawl.warc.gz", len(valid_archive))])
