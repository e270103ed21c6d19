"""Queries that load a landing area snapshot into a working copy of the store."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.functions.paths import batch_of_directory
from oncoloom.jobs.ingest import Delivery
from oncoloom.jobs.release import release
from oncoloom.operators import deliveries, load_audit, manifests, vcf
from oncoloom.schema import CALL_KEY, LOAD_TIME_COLUMN
from oncoloom.sources.dataset import Dataset
from oncoloom.sources.store import TABLE_NAMES, CuratedStore, is_loaded_at
from oncoloom.workspace import materialize, run_concurrently

Offer = TypeVar("Offer")

GENE_CARRIERS_SQL = """
    SELECT sample_id, tissue, diagnosis, round(double(tumor_purity), 2) AS tumor_purity,
           consequence, hgvsp, round(double(calls.vaf), 4) AS vaf
    FROM variants AS calls JOIN samples USING (sample_id, batch_id)
    WHERE gene = :gene AND calls.filter = 'PASS'
    ORDER BY calls.vaf DESC NULLS LAST, sample_id, pos
"""


def _copy_store_and_prepare_load(
    dataset: Dataset,
    prepare_input: Callable[[], Offer],
    tables: tuple[str, ...] = TABLE_NAMES,
) -> tuple[CuratedStore, Offer]:
    """Copy the tables to a working store and prepare the load input concurrently."""
    store, load_input = run_concurrently(
        dataset.spark, lambda: dataset.working_store(*tables), prepare_input
    )
    return store, load_input


def _inspect_delivery(dataset: Dataset) -> Delivery:
    return Delivery.inspect(dataset.landing_files, dataset.landing)


def load_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Insert cleaned manifest rows not yet stored, and return the table with new rows flagged."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store("samples")
    with store.loading() as load_time:
        store.add_samples(
            store.new_samples(manifests.clean_and_deduplicate(dataset.manifest_rows)),
            load_time,
        )
    return (
        store.samples.read()
        .withColumn("is_new", is_loaded_at(load_time))
        .drop(LOAD_TIME_COLUMN)
    )


def load_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Insert decoded calls not yet stored, ignoring the manifests, and return the inserted rows."""
    dataset = Dataset(spark, folder)

    def decode_calls() -> tuple[DataFrame, DataFrame]:
        files = materialize(vcf.flag_failed_files(dataset.vcf_lines))
        return (
            vcf.transform_accepted_records(
                dataset.vcf_lines, vcf.decode, failed=files.filter("failed")
            ),
            files,
        )

    store, (incoming_calls, files) = _copy_store_and_prepare_load(
        dataset, decode_calls, tables=("variants",)
    )
    with store.loading() as load_time:
        store.add_calls(store.new_calls(incoming_calls, files), load_time)
    return store.variants.read().filter(is_loaded_at(load_time)).drop(LOAD_TIME_COLUMN)


def ingest_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest twice and report per table and batch whether loads are append-only and idempotent."""
    dataset = Dataset(spark, folder)
    store, delivery = _copy_store_and_prepare_load(
        dataset, lambda: _inspect_delivery(dataset)
    )

    def take_snapshot() -> DataFrame:
        tables = {name: table.read() for name, table in store.tables.items()}
        return materialize(load_audit.snapshot(tables))

    before = take_snapshot()
    delivery.load(store)
    after_first, rerun_delivery = run_concurrently(
        spark, take_snapshot, lambda: _inspect_delivery(dataset)
    )
    rerun_delivery.load(store)
    return load_audit.compare_snapshots(
        n_before=before, n_after_first=after_first, n_after_second=take_snapshot()
    )


def ingest_late_files(
    spark: SparkSession, folder: str, grace_hours: int = 24
) -> DataFrame:
    """Ingest the on-time files, then all files, and return the calls inserted by each load."""
    dataset = Dataset(spark, folder)
    on_time_files = deliveries.drop_late_files(dataset.landing_files, grace_hours)
    store, on_time_delivery = _copy_store_and_prepare_load(
        dataset, lambda: Delivery.inspect(on_time_files, dataset.landing)
    )
    first_load_time, full_delivery = run_concurrently(
        spark, lambda: on_time_delivery.load(store), lambda: _inspect_delivery(dataset)
    )
    second_load_time = full_delivery.load(store)
    load_no = F.when(is_loaded_at(first_load_time), 1).otherwise(2).alias("load_no")
    inserted_calls = store.variants.read().filter(
        is_loaded_at(first_load_time) | is_loaded_at(second_load_time)
    )
    return inserted_calls.select(*CALL_KEY, load_no, "qual", "filter", "vaf")


def ingest_concurrent_loads(
    spark: SparkSession,
    folder: str,
    first_until: str = "batch_2026_07",
    second_from: str = "batch_2026_02",
) -> DataFrame:
    """Ingest two overlapping batch ranges concurrently; count rows, keys and inserts per batch."""
    dataset = Dataset(spark, folder)
    batch = batch_of_directory()
    file_subsets = [
        dataset.landing_files.filter(predicate)
        for predicate in (batch < first_until, batch >= second_from)
    ]
    store, *pending_deliveries = run_concurrently(
        spark,
        lambda: dataset.working_store(*TABLE_NAMES),
        *[partial(Delivery.inspect, files, dataset.landing) for files in file_subsets],
    )
    first_load_time, second_load_time = run_concurrently(
        spark, *[partial(delivery.load, store) for delivery in pending_deliveries]
    )
    keyed_tables = {
        name: table.read().withColumn("key", F.struct(*table.key))
        for name, table in store.tables.items()
    }
    return load_audit.per_batch(
        keyed_tables,
        n_rows=F.count("*"),
        n_keys=F.count_distinct("key"),
        n_inserted=F.count_if(
            is_loaded_at(first_load_time) | is_loaded_at(second_load_time)
        ),
    )


def ingest_validated_release(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed files, load the rest, and return a pass/fail result per directory."""
    dataset = Dataset(spark, folder)
    store, delivery = _copy_store_and_prepare_load(
        dataset, lambda: _inspect_delivery(dataset)
    )
    return release(delivery, store).reports["verdicts"]


def ingest_then_gene_carriers(
    spark: SparkSession, folder: str, gene: str = "KRAS"
) -> DataFrame:
    """Ingest into an empty store, then query it with SQL for carriers of a variant in a gene."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store()
    _inspect_delivery(dataset).load(store)
    return store.sql(GENE_CARRIERS_SQL, {"gene": gene})
