"""Production load job: validate, quarantine, load and run data quality checks per delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from oncoloom.functions.numbers import is_fraction
from oncoloom.functions.paths import is_manifest
from oncoloom.jobs.ingest import (
    Delivery,
    Directories,
    IngestResult,
    inspect_directories,
)
from oncoloom.jobs.logbook import Logbook
from oncoloom.operators.relational import skew_safe_join, union_by_name, sum_by_key
from oncoloom.schema import FILE_KEY, LINE_KEY, build_schema
from oncoloom.sources.parquet import ParquetTable
from oncoloom.sources.store import CuratedStore
from oncoloom.workspace import materialize, run_concurrently

QUARANTINE_SCHEMA = build_schema(
    dir_path=StringType(),
    file_name=StringType(),
    reason=StringType(),
    line_no=LongType(),
    line=StringType(),
)

FAILURES_SCHEMA = build_schema(
    dir_path=StringType(), n_bad_purity=LongType(), n_bad_vaf=LongType()
)


def quarantine_table(store: CuratedStore) -> ParquetTable:
    """Return the table holding every line of each quarantined file and its rejection reason.

    Each file also has a sentinel row with ``line_no`` 0 and no text, so empty files are recorded.
    """
    return ParquetTable(
        store.spark, f"{store.path}/rejected", QUARANTINE_SCHEMA, LINE_KEY
    )


def _validate_delivery(delivery: Delivery) -> Delivery:
    """Return the delivery with its failed and headerless files marked as quarantined."""
    reason = F.expr("""CASE WHEN status = 'failed' THEN fatal_reason
                WHEN status = 'loaded' AND NOT has_header THEN 'invalid_header' END""")
    outcomes = delivery.outcomes.withColumn("reason", reason).withColumns(
        {
            "status": F.expr("if(reason IS NULL, status, 'quarantined')"),
            "n_attempted": F.expr("if(reason IS NULL, n_attempted, 0)"),
            "n_skipped_lines": F.expr("if(reason IS NULL, n_skipped_lines, 0)"),
        }
    )
    return replace(delivery, outcomes=outcomes)


def _write_quarantine(delivery: Delivery, store: CuratedStore) -> None:
    files = delivery.outcomes.filter("status = 'quarantined'")
    reasons = files.select(*FILE_KEY, "reason")
    lines = skew_safe_join(
        delivery.landing.read_vcfs(files, lambda df: df), reasons, FILE_KEY
    )
    quarantine_rows = union_by_name(reasons.withColumn("line_no", F.lit(0)), lines)
    quarantine_table(store).create().insert_absent(quarantine_rows)


def _count_new_and_invalid(
    new_rows: DataFrame, fraction_col: str, new_alias: str, invalid_alias: str
) -> DataFrame:
    return new_rows.groupBy("dir_path").agg(
        F.count("*").alias(new_alias),
        F.count_if(~is_fraction(fraction_col)).alias(invalid_alias),
    )


def _compute_validation_counts(
    delivery: Delivery, new_samples: DataFrame, new_calls: DataFrame
) -> DataFrame:
    quarantined = delivery.outcomes.filter("status = 'quarantined'")
    return sum_by_key(
        ["dir_path"],
        delivery.files.filter(is_manifest()).select("dir_path"),
        quarantined.selectExpr("dir_path", "1 AS n_quarantined"),
        _count_new_and_invalid(
            new_samples, "tumor_purity", "n_new_samples", "n_bad_purity"
        ),
        _count_new_and_invalid(new_calls, "vaf", "n_new_variants", "n_bad_vaf"),
    ).join(delivery.manifest_errors, "dir_path", "left_anti")


def _build_validation_results(counts: DataFrame, failures: DataFrame) -> DataFrame:
    recorded_failures = failures.select(
        "dir_path", F.struct("n_bad_purity", "n_bad_vaf").alias("recorded")
    )
    return counts.join(recorded_failures, "dir_path", "left").selectExpr(
        "dir_path",
        "n_quarantined",
        "n_new_samples",
        "n_new_variants",
        "greatest(n_bad_purity, recorded.n_bad_purity) AS n_bad_purity",
        "greatest(n_bad_vaf, recorded.n_bad_vaf) AS n_bad_vaf",
        "recorded IS NULL AS passed",
    )


def release(
    delivery: Delivery, store: CuratedStore, **extra_reports: DataFrame
) -> IngestResult:
    """Validate and load a delivery, reporting pass or fail per directory in ``verdicts``.

    A file with a fatal line or an incomplete header is copied to the quarantine table and its
    calls are not loaded. A directory fails if a row it added has a purity or allele fraction
    outside [0, 1]. Such rows stay loaded, so the directory also fails every later release. File
    outcomes and validation results are written to the store's logbook with ``extra_reports``.
    """
    delivery = _validate_delivery(delivery)
    failures_table = ParquetTable(
        store.spark, f"{store.path}/failed_checks", FAILURES_SCHEMA, ["dir_path"]
    )
    with store.loading() as load_time:
        # Materialize the new rows, since they cannot be traced to a source directory once stored.
        _, new_samples, new_calls = run_concurrently(
            store.spark,
            lambda: _write_quarantine(delivery, store),
            lambda: materialize(store.new_samples(delivery.samples())),
            lambda: materialize(delivery.new_calls(store)),
        )
        counts = materialize(
            _compute_validation_counts(delivery, new_samples, new_calls)
        )
        # Record failures first: once invalid rows are stored, a retry will not detect them as new.
        failures_table.create().insert_absent(
            counts.filter("n_bad_purity > 0 OR n_bad_vaf > 0")
        )
        store.add_samples(new_samples, load_time)
        store.add_calls(new_calls, load_time)

    logbook = Logbook(store)
    release_reports = {
        "files": delivery.file_log(),
        "verdicts": _build_validation_results(counts, failures_table.read()),
    }
    reports = logbook.record(load_time, **extra_reports | release_reports)
    return IngestResult(load_time, reports, succeeded=logbook.alert(reports) == 0)


def release_directories(
    store: CuratedStore,
    directories: Directories,
    root: str | None = None,
    loose_dates: bool = False,
) -> IngestResult:
    """Run ``release`` on filesystem batch directories, including the standard ingest reports."""
    delivery, rejected_dirs = inspect_directories(
        store.spark, directories, root, loose_dates
    )
    return release(
        delivery, store, refused_directories=rejected_dirs, **delivery.reports()
    )
