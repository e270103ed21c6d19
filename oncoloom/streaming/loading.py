"""Stream incoming data into the curated store.

A micro-batch replayed after a restart contains the same keys, and the store only inserts new
keys, so every row is written exactly once.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from oncoloom.functions.paths import is_manifest, is_vcf
from oncoloom.jobs.ingest import Delivery
from oncoloom.jobs.logbook import Logbook
from oncoloom.operators import manifests
from oncoloom.operators.deliveries import filter_directories_with_manifest
from oncoloom.operators.manifest_csv import parse_manifests
from oncoloom.operators.relational import (
    skew_safe_join,
    prefilter_by_keys,
    push_down_in_filter,
    union_by_name,
)
from oncoloom.schema import FILE_KEY, build_schema
from oncoloom.sources.landing import Landing
from oncoloom.sources.parquet import VersionedTable
from oncoloom.sources.store import CuratedStore
from oncoloom.workspace import materialize, run_concurrently

_LEDGER_SCHEMA = build_schema(
    dir_path=StringType(),
    file_name=StringType(),
    size_bytes=LongType(),
    status=StringType(),
)
# Statuses that may change on retry.
_RETRYABLE_STATUSES = ["no_manifest", "manifest_unreadable", "unreadable"]


def _get_pending_files(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return new files, retryable files that now have a manifest, and the manifests they need."""
    new_df = incoming_df.join(ledger_df, FILE_KEY, "left_anti")
    retryable_df = ledger_df.filter(F.col("status").isin(_RETRYABLE_STATUSES))
    pending_df = union_by_name(
        new_df,
        filter_directories_with_manifest(
            retryable_df, union_by_name(new_df, ledger_df)
        ),
    )
    manifests_df = ledger_df.filter(is_manifest()).join(
        pending_df, "dir_path", "left_semi"
    )
    return (
        union_by_name(pending_df, manifests_df)
        .groupBy(*FILE_KEY)
        .agg(F.max("size_bytes").alias("size_bytes"))
    )


def _get_delivery_statuses(delivery: Delivery) -> DataFrame:
    manifests_df = delivery.files.filter(is_manifest()).join(
        delivery.manifest_errors, "dir_path", "left"
    )
    status = F.expr("if(read_error IS NULL, 'loaded', 'unreadable')")
    return union_by_name(delivery.outcomes, manifests_df.withColumn("status", status))


def _build_reports(delivery: Delivery, ledger_df: DataFrame) -> dict[str, DataFrame]:
    """Build a micro-batch's reports. A manifest's issues are reported only on its first load."""
    reports = delivery.reports()
    reports["refused_directories"] = delivery.refused(delivery.manifest_errors)
    loaded_dirs_df = ledger_df.filter(
        is_manifest() & (F.col("status") == "loaded")
    ).select("dir_path")
    for name in ("unmatched_samples", "duplicate_keys", "unparsed_values"):
        reports[name] = skew_safe_join(
            reports[name], loaded_dirs_df, ["dir_path"], "left_anti"
        )
    return reports


def ingest_on_arrival(
    notifications_df: DataFrame,
    landing: Landing,
    store: CuratedStore,
    state_path: str,
    loose_dates: bool = False,
    itemize: bool = False,
) -> DataStreamWriter:
    """Ingest each file once notifications have arrived for both it and its directory's manifest.

    Notifications may be duplicated or out of order. A ledger table under ``state_path`` tracks
    each file's status, and unreadable files are retried on the next notification from their
    directory. Each micro-batch writes its ingestion reports to the store's logbook exactly once.
    See ``ingest_directories`` for the options.

    A stream-stream join could also match files to manifests, but would keep all files of a
    directory in a single task's state indefinitely.
    """
    store.create()
    ledger = VersionedTable(
        store.spark, f"{state_path}/ledger", _LEDGER_SCHEMA, FILE_KEY
    ).create()
    logbook = Logbook(store)
    stream_id = hashlib.sha256(state_path.encode()).hexdigest()[:12]

    def process_micro_batch(micro_batch_df: DataFrame, epoch_id: int) -> None:
        incoming_df = micro_batch_df.filter(is_manifest() | is_vcf())
        directories_df = incoming_df.select("dir_path").distinct()
        # Exclude ledger entries written by an interrupted attempt at this micro-batch.
        ledger_df = materialize(
            ledger.read(
                epoch_id,
                lambda df: prefilter_by_keys(
                    push_down_in_filter(df, directories_df), directories_df
                ),
            )
        )
        delivery = Delivery.inspect(_get_pending_files(incoming_df, ledger_df), landing)
        if loose_dates:
            delivery = delivery.with_loose_dates()
        _, file_log_df = delivery.load_and_report(store, itemize)
        reports = _build_reports(delivery, ledger_df) | {"files": file_log_df}
        load_id = f"stream-{stream_id}-{epoch_id:09d}"
        run_concurrently(
            micro_batch_df.sparkSession,
            lambda: logbook.alert(logbook.record(load_id, **reports)),
            lambda: ledger.update(_get_delivery_statuses(delivery), epoch_id),
        )

    writer = notifications_df.writeStream.foreachBatch(process_micro_batch)
    return writer.option("checkpointLocation", f"{state_path}/checkpoint")


def load_uploaded_manifests(
    uploads_df: DataFrame,
    store: CuratedStore,
    state_path: str,
    loose_dates: bool = False,
) -> DataStreamWriter:
    """Parse, clean and store manifests as they arrive, keeping the earliest upload per key."""
    store.create()

    def process_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_manifests(micro_batch_df)
        cleaned_df = manifests.clean_and_deduplicate(
            manifests.with_loose_dates(parsed_df) if loose_dates else parsed_df
        )
        incoming_df = skew_safe_join(
            cleaned_df, micro_batch_df.select("dir_path", "arrived_at"), ["dir_path"]
        )
        with store.loading() as load_time:
            store.add_samples(
                store.new_samples(incoming_df, ["arrived_at", "dir_path"]), load_time
            )

    writer = uploads_df.writeStream.foreachBatch(process_micro_batch)
    return writer.option("checkpointLocation", f"{state_path}/checkpoint")
