"""The curated store, made up of the append-only ``samples`` and ``variants`` tables."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.functions.paths import batch_of_directory, sample_of_file
from oncoloom.operators.relational import (
    first_per_key,
    prefilter_by_keys,
    push_down_in_filter,
)
from oncoloom.schema import (
    CALL_KEY,
    LINE_KEY,
    LOAD_TIME_COLUMN,
    RUN_KEY,
    SAMPLES_SCHEMA,
    VARIANTS_SCHEMA,
)
from oncoloom.sources.folders import Folder
from oncoloom.sources.leases import sole_writer
from oncoloom.sources.parquet import TARGET_FILE_BYTES, ParquetTable
from oncoloom.workspace import materialize, run_concurrently

TABLE_NAMES = ("samples", "variants")

# Spark compares the first sort column cheaply and the rest only on ties. Sample IDs share a
# long prefix while positions rarely tie, so ``pos`` leads the sort and join key for calls.
_CALL_KEY_FOR_SORTING = ["pos", *(name for name in CALL_KEY if name != "pos")]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used in the store."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_loaded_at(load_time: datetime) -> Column:
    """Return a predicate matching rows inserted by the load with this timestamp."""
    return F.col(LOAD_TIME_COLUMN).eqNullSafe(timestamp_literal(load_time))


class CuratedStore:
    """The two curated tables under one root directory.

    Loads only insert new keys and never update rows, so they are idempotent and can be rerun
    after a failure or to pick up late-arriving files. A write lease serializes loads. A load that
    cannot acquire it within ``patience_seconds`` raises ``StoreBusyError``, and a crashed load
    blocks the next for at most two minutes.
    """

    def __init__(
        self, spark: SparkSession, path: str, patience_seconds: float = 900
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.patience_seconds = patience_seconds
        self.samples = ParquetTable(
            spark, f"{self.path}/samples.parquet", SAMPLES_SCHEMA, RUN_KEY
        )
        # Partitioning lets a load read only its own batches, and clustering lets gene queries skip
        # unrelated files and row groups. The other two clustering columns split up skewed genes.
        self.variants = ParquetTable(
            spark,
            f"{self.path}/variants.parquet",
            VARIANTS_SCHEMA,
            CALL_KEY,
            partition_by=["batch_id"],
            cluster_by=["gene", "pos", "sample_id"],
        )

    @property
    def tables(self) -> dict[str, ParquetTable]:
        """The tables, keyed by SQL view name."""
        return dict(zip(TABLE_NAMES, (self.samples, self.variants)))

    def create(self) -> "CuratedStore":
        """Create the root directory and both tables if they do not exist."""
        for table in self.tables.values():
            table.create()
        return self

    @contextmanager
    def loading(self) -> Iterator[datetime]:
        """Hold the write lease for the duration of the block and yield the load timestamp.

        Compute and append new rows in the same block, so no other writer can insert in between.
        """
        with sole_writer(
            Folder(self.spark, f"{self.path}/_writers"), self.patience_seconds
        ):
            self.create()
            yield utc_now()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
        """Compact small files left by repeated loads and return the number replaced per table."""
        with self.loading():
            jobs = [
                partial(table.compact, target_bytes) for table in self.tables.values()
            ]
            return dict(zip(self.tables, run_concurrently(self.spark, *jobs)))

    def copy_to(
        self,
        path: str,
        table_names: Collection[str] = TABLE_NAMES,
        cluster: bool = True,
    ) -> "CuratedStore":
        """Copy the given tables to a new store at an unused path, creating the others empty.

        With ``cluster=False``, rows keep their current layout, which avoids a shuffle.
        """
        target = CuratedStore(self.spark, path)

        def copy_table(name: str) -> None:
            df = (
                self.tables[name].read() if name in table_names else self.spark.range(0)
            )
            table = target.tables[name]
            (table if cluster else replace(table, cluster_by=())).create_from(df)

        run_concurrently(
            self.spark, *[partial(copy_table, name) for name in TABLE_NAMES]
        )
        return target

    def new_samples(
        self, incoming_df: DataFrame, order_by: Sequence[str] = ("dir_path",)
    ) -> DataFrame:
        """Return cleaned manifest rows with new keys, keeping the first per key by ``order_by``."""
        deduplicated_df = materialize(first_per_key(incoming_df, RUN_KEY, order_by))
        existing_df = prefilter_by_keys(
            self.samples.read(), deduplicated_df.select(*RUN_KEY)
        )
        return deduplicated_df.join(existing_df, RUN_KEY, "left_anti")

    def new_calls(self, incoming_df: DataFrame, files_df: DataFrame) -> DataFrame:
        """Return decoded calls with new keys, keeping the first line per key in path order.

        ``files_df`` is the materialized listing of the calls' source files. Existing keys are read
        only for their batches, and a small load shuffles only the keys of its own runs.
        """
        runs_df = files_df.select(sample_of_file(), batch_of_directory()).distinct()
        existing_df = prefilter_by_keys(
            push_down_in_filter(self.variants.read(), runs_df.select("batch_id")),
            runs_df,
        )
        deduplicated_df = first_per_key(incoming_df, _CALL_KEY_FOR_SORTING, LINE_KEY)
        return deduplicated_df.join(existing_df, _CALL_KEY_FOR_SORTING, "left_anti")

    def add_samples(self, samples_df: DataFrame, load_time: datetime) -> None:
        """Append the result of ``new_samples`` with its load timestamp."""
        self.samples.append(
            samples_df.withColumn(LOAD_TIME_COLUMN, timestamp_literal(load_time))
        )

    def add_calls(self, calls_df: DataFrame, load_time: datetime) -> None:
        """Append the result of ``new_calls`` with its load timestamp."""
        self.variants.append(
            calls_df.withColumn(LOAD_TIME_COLUMN, timestamp_literal(load_time))
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def list_tables(self) -> list[str]:
        """Return the store's table names as listed in the session catalog."""
        views_df = self.sql(f"SHOW VIEWS LIKE '{'|'.join(self.tables)}'").filter(
            "isTemporary"
        )
        return sorted(row.viewName for row in views_df.collect())

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query against ``samples`` and ``variants``; ``:name`` marks a parameter."""
        self.register_views()
        return self.spark.sql(query, args=dict(parameters or {}))
