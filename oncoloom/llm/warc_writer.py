"""Write web pages as WARC 1.1 archives, deduplicating large payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.relational import broadcast_if_small, skew_safe_join

PAGE_ID_FIELD = "Page-ID"

_LINE_END = "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages = pages.select(
        "page_id",
        F.coalesce(escaped_url, F.lit("about:blank")).alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Derive record IDs from the content so they are deterministic across task retries.
    record_hash = F.md5(
        F.concat_ws(" ", "digest", F.col("page_id").cast("string"), "uri")
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return pages.withColumn("record_id", uuid)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the original's page ID, URI and record ID to pages with a large duplicated payload."""
    original = F.max(F.struct("page_id", "uri", "record_id")).alias("original")
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    duplicates = (
        large_pages.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .filter("n > 1")
    )
    originals = duplicates.selectExpr(
        "digest",
        "original.page_id AS original_page",
        "original.uri AS original_uri",
        "original.record_id AS original_record",
    )
    return skew_safe_join(pages, broadcast_if_small(originals), ["digest"], "left")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ID becomes a response record and the rest become revisit records. Each task writes one
    uncompressed archive through Spark's text writer, so files appear only when complete.
    ``captured_at`` defaults to the current time.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are percent-encoded. Null IDs sort lowest, and rows tied for the largest ID are all written as
    responses. Other columns are ignored, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = F.expr("original_page IS NOT NULL AND NOT page_id <=> original_page")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original_record")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            PAGE_ID_FIELD: F.col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length("block"),
        },
    )
    records = _with_originals(
        _with_record_metadata(pages), min_revisit_bytes
    ).withColumn("block", block)
    records.select(F.concat(warc_header, "block").cast("string")).write.text(
        output_dir, lineSep=2 * _LINE_END
    )
