"""Queries that summarize delivered files and preview ingestion results."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.jobs.ingest import Delivery
from oncoloom.jobs.logbook import Logbook
from oncoloom.operators import deliveries
from oncoloom.sources.dataset import Dataset
from oncoloom.sources.store import CuratedStore, utc_now
from oncoloom.workspace import new_scratch_path


def batch_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the files in each landing directory and whether it has a manifest."""
    return deliveries.summarize_directories(
        deliveries.deduplicate_file_notifications(Dataset(spark, folder).landing_files)
    )


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find files with no manifest row and manifest samples with no file."""
    dataset = Dataset(spark, folder)
    return deliveries.reconcile_deliveries(
        deliveries.deduplicate_file_notifications(dataset.landing_files),
        dataset.manifest_rows,
    )


def ingest_file_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the outcome of every VCF file to an ingestion log, and return the log."""
    dataset = Dataset(spark, folder)
    delivery = Delivery.inspect(dataset.landing_files, dataset.landing)
    logbook = Logbook(CuratedStore(spark, new_scratch_path(spark, "store")))
    file_log = logbook.record(utc_now(), files=delivery.file_log())["files"]
    return file_log.drop("n_inserted", "fatal_reason", "read_error")


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples, files and calls an ingest would attempt, skip and insert per directory."""
    dataset = Dataset(spark, folder)
    return Delivery.inspect(dataset.landing_files, dataset.landing).preview(
        dataset.store
    )
