"""Summarize landing directories and determine the ingestion status of each file.

``files`` has one row per landed file, with ``dir_path``, ``file_name`` and ``size_bytes``.
Directories are independent: files are matched only with the manifest in the same directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.codes import clean_identifier
from oncoloom.functions.paths import (
    batch_of_directory,
    is_manifest,
    is_vcf,
    sample_of_file,
)
from oncoloom.operators import vcf
from oncoloom.operators.relational import (
    skew_safe_join,
    alias_columns,
    union_by_name,
    sum_by_key,
)
from oncoloom.operators.vcf_reports import header_flags
from oncoloom.schema import FILE_KEY, LINE_KEY

DIRECTORY_SAMPLE_KEY = ["dir_path", "sample_id"]


def deduplicate_file_notifications(notifications: DataFrame) -> DataFrame:
    """Deduplicate file notifications to one row per file."""
    return notifications.select(*FILE_KEY, "size_bytes").distinct()


def drop_late_files(notifications: DataFrame, grace_hours: int) -> DataFrame:
    """Drop notifications for files that arrived more than ``grace_hours`` after their manifest."""
    deadline = F.expr(f"arrived_at + INTERVAL {grace_hours:d} HOURS AS deadline")
    deadlines = (
        notifications.filter(is_manifest()).select("dir_path", deadline).distinct()
    )
    with_deadline = skew_safe_join(notifications, deadlines, ["dir_path"], "left")
    return with_deadline.filter("deadline IS NULL OR arrived_at <= deadline").drop(
        "deadline"
    )


def filter_directories_with_manifest(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows whose directory contains a manifest."""
    return skew_safe_join(
        df, files.filter(is_manifest()).select("dir_path"), ["dir_path"], "left_semi"
    )


def get_manifest_samples(manifest_rows: DataFrame) -> DataFrame:
    """Return the directory and cleaned sample id of each manifest row."""
    return manifest_rows.select(
        "dir_path", clean_identifier("sample_id").alias("sample_id")
    )


def summarize_directories(files: DataFrame) -> DataFrame:
    """Return each directory's file counts by type and whether it has a manifest."""
    is_vcf_file = is_vcf()
    is_manifest_file = is_manifest()
    size = F.col("size_bytes")
    return files.groupBy("dir_path", batch_of_directory()).agg(
        F.bool_or(is_manifest_file).alias("has_manifest"),
        F.count_if(is_vcf_file).alias("n_vcf_files"),
        F.count_if(is_vcf_file & (size == 0)).alias("n_empty"),
        F.count_distinct(F.when(is_vcf_file, sample_of_file())).alias("n_vcf_samples"),
        F.sum(F.when(is_vcf_file, size).otherwise(0)).alias("vcf_bytes"),
        F.count_if(~is_vcf_file & ~is_manifest_file).alias("n_other_files"),
    )


def refused_directories(
    requested_dirs: DataFrame, files: DataFrame, manifest_errors: DataFrame
) -> DataFrame:
    """Return the requested directories that cannot be ingested, each with its ``error``."""
    counts = alias_columns(n_files=F.lit(1), n_manifests=is_manifest().cast("int"))
    return (
        sum_by_key(["dir_path"], requested_dirs, files.select("dir_path", *counts))
        .filter("n_manifests = 0")
        .selectExpr(
            "dir_path", "if(n_files = 0, 'missing_or_empty', 'no_manifest') AS error"
        )
        .union(
            manifest_errors.selectExpr(
                "dir_path", "'manifest_unreadable: ' || read_error"
            )
        )
    )


def reconcile_deliveries(files: DataFrame, manifest_rows: DataFrame) -> DataFrame:
    """Return sample ids with a VCF file (valid or not) but no manifest row, or vice versa."""
    delivered = files.filter(is_vcf()).select("dir_path", sample_of_file())
    counts = sum_by_key(
        DIRECTORY_SAMPLE_KEY,
        delivered.withColumn("n_files", F.lit(1)),
        get_manifest_samples(manifest_rows).withColumn("n_rows", F.lit(1)),
    )
    return filter_directories_with_manifest(
        counts.filter("n_files = 0 OR n_rows = 0"), files
    ).selectExpr(
        *DIRECTORY_SAMPLE_KEY,
        "if(n_files = 0, 'no_file', 'no_manifest_row') AS problem",
        "n_files",
    )


def precheck_files(
    files: DataFrame, manifest_rows: DataFrame, manifest_errors: DataFrame
) -> DataFrame:
    """Return the VCF files with a ``sample_id`` and a ``refusal`` reason, null if accepted."""
    manifests = union_by_name(
        files.filter(is_manifest()).select("dir_path"), manifest_errors
    )
    manifests = manifests.groupBy("dir_path").agg(
        *alias_columns(has_manifest=F.lit(True), manifest_error=F.max("read_error"))
    )
    listed_samples = (
        get_manifest_samples(manifest_rows).distinct().withColumn("listed", F.lit(True))
    )
    vcf_files = files.filter(is_vcf()).select("*", sample_of_file())
    vcf_files = skew_safe_join(vcf_files, manifests, ["dir_path"], "left")
    vcf_files = skew_safe_join(vcf_files, listed_samples, DIRECTORY_SAMPLE_KEY, "left")
    rejection_reason = (
        F.when(F.isnull("has_manifest"), "no_manifest")
        .when(F.isnotnull("manifest_error"), "manifest_unreadable")
        .when(F.isnull("listed"), "unlisted")
    )
    return vcf_files.withColumn("refusal", rejection_reason).drop(
        "has_manifest", "listed"
    )


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Aggregate VCF lines, in one pass, into the validation summary needed before loading.

    Each invalid line and each ``read_error`` gets its own row. The remaining lines of a file
    are aggregated into one row, whose ``line_no`` and ``reason`` are null.
    """
    is_invalid = F.isnotnull("reason")
    invalid_line_no = F.when(is_invalid, F.col("line_no")).alias("line_no")
    return (
        vcf.classify_lines(
            lines.withColumn("line", F.expr("if(read_error IS NULL, line, '')"))
        )
        .groupBy(*FILE_KEY, "read_error", invalid_line_no, "reason", *vcf.fault_sizes())
        .agg(
            F.count_if(vcf.is_data_line() & ~is_invalid).alias("n_records"),
            *header_flags(),
        )
    )


def get_line_errors(line_summary: DataFrame) -> DataFrame:
    """Return the invalid lines from the output of ``summarize_lines``."""
    return line_summary.filter(F.isnotnull("reason")).select(
        *LINE_KEY, "reason", vcf.is_fatal().alias("fatal"), "n_expected", "n_found"
    )


def get_file_statuses(
    prechecked_files: DataFrame, line_summary: DataFrame
) -> DataFrame:
    """Return each prechecked file's ``status``, line counts, and whether its header is complete."""
    file_stats = line_summary.groupBy(*FILE_KEY).agg(
        F.sum("n_records").alias("n_records"),
        F.count("reason").alias("n_faults"),
        F.min("read_error").alias("read_error"),
        F.min(F.when(vcf.is_fatal(), F.struct("line_no", "reason"))).alias(
            "first_fatal"
        ),
        (F.bool_or("has_fileformat") & F.bool_or("has_column_header")).alias(
            "has_header"
        ),
    )
    status = F.expr(
        """CASE WHEN refusal IS NOT NULL THEN refusal WHEN read_error IS NOT NULL THEN 'unreadable'
                WHEN first_fatal IS NOT NULL THEN 'failed' ELSE 'loaded' END"""
    )
    first_fatal = F.when(status == "failed", F.col("first_fatal"))
    is_loaded = status == "loaded"
    return prechecked_files.join(file_stats, FILE_KEY, "left").select(
        *FILE_KEY,
        "size_bytes",
        "sample_id",
        *alias_columns(
            status=status,
            n_attempted=F.coalesce(F.when(is_loaded, F.col("n_records")), F.lit(0)),
            n_skipped_lines=F.coalesce(F.when(is_loaded, F.col("n_faults")), F.lit(0)),
            first_fatal_line=first_fatal["line_no"],
            fatal_reason=first_fatal["reason"],
            read_error=F.coalesce("read_error", "manifest_error"),
            has_header=F.coalesce("has_header", F.lit(False)),
        ),
    )
