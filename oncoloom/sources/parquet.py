"""Append-only Parquet tables. Existing files are never overwritten or deleted."""

import json
import math
import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from oncoloom.operators.relational import first_per_key, union_by_name
from oncoloom.sources.folders import Folder
from oncoloom.workspace import materialize, run_concurrently

TARGET_FILE_BYTES = 128 << 20
# Predicate pushdown skips whole row groups, so write several per file.
_ROW_GROUP_BYTES = 16 << 20
# Each compaction task sorts this many rows or this many bytes on disk, whichever is reached first.
SORT_ROWS = 250_000
_SORT_BYTES = 16 << 20
_MERGED = "_merged"
# Spark puts the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

# Spark reads an empty partition value back as null and treats two names as reserved.
# Reserved values are escaped with an extra trailing tilde in the partition directory name.
_RESERVED_NAME_PATTERN = r"(?:\A__HIVE_DEFAULT_PARTITION__|\._COPYING_)"
_ESCAPE_PARTITION_SQL = (
    rf"if({{0}} RLIKE r'{_RESERVED_NAME_PATTERN}~*\z', {{0}} || '~', {{0}})"
)
_UNESCAPE_PARTITION_SQL = rf"""if(endswith({{0}}, '~') AND {{0}} RLIKE r'{_RESERVED_NAME_PATTERN}~+\z',
                       left({{0}}, length({{0}}) - 1), coalesce({{0}}, ''))"""


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema and a non-null key.

    The schema is applied on read, so a nullable column can be added without rewriting data:
    older files return null for it. Partition columns must be strings and part of the key.
    Keys stay unique as long as there is a single writer, which ``CuratedStore`` enforces.

    With ``cluster_by``, each write is sorted by the partition and clustering columns. This costs
    a shuffle, but the file count then scales with data volume, and a filter on the first
    clustering column skips most files and row groups.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def create(self) -> "ParquetTable":
        """Create an empty table if its directory does not exist."""
        empty_df = self._conformed(self.spark.range(0))
        empty_df.write.mode("ignore").partitionBy(*self.partition_by).parquet(self.path)
        return self

    def create_from(self, df: DataFrame) -> None:
        """Create the table from ``df``. Fails if its directory already exists."""
        self._write(df, "errorifexists")

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later appends are not visible in the result."""
        return self._read()

    def read_with_files(self) -> DataFrame:
        """Read the table with a ``file`` struct holding the source file's ``id`` and ``bytes``."""
        size = F.col("_metadata.file_size").alias("bytes")
        return self._read(F.struct(self._file_id().alias("id"), size).alias("file"))

    def _file_id(self) -> Column:
        return F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 1
        )

    def _read(self, *extra_cols: Column) -> DataFrame:
        """Scan the table and its hidden compaction output, skipping files logged as replaced."""
        compaction_dir = Folder(self.spark, f"{self.path}/{_MERGED}")
        commits = [name for name in compaction_dir.modified() if name.endswith(".json")]
        replaced_ids = [
            file_id
            for name in commits
            for file_id in json.loads(compaction_dir.read(name))
        ]
        scans = []
        for path in [
            self.path,
            *(f"{compaction_dir.uri}/{name.removesuffix('.json')}" for name in commits),
        ]:
            df = self.spark.read.schema(self.schema).parquet(path)
            active_df = (
                df.filter(~self._file_id().isin(replaced_ids)) if replaced_ids else df
            )
            scans.append(active_df.select(*self.schema.names, *extra_cols))
        return self._respelled(union_by_name(*scans), _UNESCAPE_PARTITION_SQL)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking keys. Missing columns become null; extras are dropped."""
        self._write(df, "append")

    def insert_absent(self, df: DataFrame) -> None:
        """Idempotently insert rows whose key is not in the table. Expects one row per key."""
        existing_keys_df = self.read().select(*self.key)
        self.append(df.join(existing_keys_df, list(self.key), "left_anti"))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact partitions that have too many files and return the number of files replaced.

        Publishing the list of replaced files commits the compaction atomically, so a failure
        before that point has no effect on ``read``. Replaced files are not deleted.

        Rows are much larger in memory than on disk, so a large partition is sorted in ranges of
        about ``SORT_ROWS`` rows, and each write task only streams already sorted ranges.
        """
        df = self.read_with_files()
        file_stats_df = df.groupBy("file.id", "file.bytes").count()
        partitions = file_stats_df.groupBy(
            F.regexp_extract("id", r"\A(.*=.*)/", 1).alias("name")
        ).agg(
            F.collect_list("id").alias("ids"),
            F.ceil(F.sum("bytes") / target_bytes).alias("n_needed"),
            F.greatest(F.sum("count") / SORT_ROWS, F.sum("bytes") / _SORT_BYTES).alias(
                "n_sorts"
            ),
            F.count_distinct(F.regexp_extract("id", _WRITE_ID_PATTERN, 0)).alias(
                "n_writes"
            ),
        )
        partitions = partitions.filter(
            "size(ids) > n_needed AND (n_needed = 1 OR n_writes > 1)"
        ).collect()
        if not partitions:
            return 0

        commit_id = secrets.token_hex(16)
        replaced_ids = [
            file_id for partition in partitions for file_id in partition.ids
        ]
        path = f"{self.path}/{_MERGED}/{commit_id}"
        sort_cols = [*self.partition_by, *(self.cluster_by or self.key)]

        def read_partitions(*selected_partitions: Row) -> DataFrame:
            file_ids = [
                file_id
                for partition in selected_partitions
                for file_id in partition.ids
            ]
            return self._for_folders(df.filter(F.col("file.id").isin(file_ids)))

        def compact_small_partitions(small_partitions: list[Row]) -> None:
            compacted_df = read_partitions(*small_partitions).repartition(
                len(small_partitions), *self.partition_by
            )
            self._save(compacted_df.sortWithinPartitions(*sort_cols), path, "append")

        def compact_large_partition(partition: Row) -> None:
            # Write directly to the partition directory to avoid the sort ``partitionBy`` would add.
            partition_df = read_partitions(partition).drop(
                *(self.partition_by if partition.name else ())
            )
            range_cols = [
                column for column in sort_cols if column in partition_df.columns
            ]
            n_ranges = partition.n_needed * math.ceil(
                partition.n_sorts / partition.n_needed
            )
            sorted_df = partition_df.repartitionByRange(
                n_ranges, *range_cols
            ).sortWithinPartitions(*range_cols)
            compacted_df = materialize(sorted_df).coalesce(partition.n_needed)
            replace(self, partition_by=())._save(
                compacted_df, f"{path}/{unquote(partition.name)}", "append"
            )

        small_partitions, large_partitions = [], []
        for partition in sorted(partitions, key=lambda partition: -partition.n_sorts):
            (
                large_partitions
                if max(partition.n_needed, partition.n_sorts) > 1
                else small_partitions
            ).append(partition)
        if small_partitions:
            compact_small_partitions(small_partitions)
        if large_partitions:
            jobs = [
                partial(compact_large_partition, partition)
                for partition in large_partitions
            ]
            run_concurrently(
                self.spark, *jobs, at_most=self.spark.sparkContext.defaultParallelism
            )
        Folder(self.spark, f"{self.path}/{_MERGED}").publish(
            f"{commit_id}.json", json.dumps(replaced_ids)
        )
        return len(replaced_ids)

    def _for_folders(self, df: DataFrame) -> DataFrame:
        return self._respelled(self._conformed(df), _ESCAPE_PARTITION_SQL)

    def _write(self, df: DataFrame, mode: str) -> None:
        df = self._for_folders(df)
        if self.cluster_by:
            sort_cols = [*self.partition_by, *self.cluster_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        self._save(df, self.path, mode)

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        # With the default attempt ID, the job commit would also publish output from the completed
        # tasks of a previously killed job, duplicating their rows.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.mode(mode).partitionBy(*self.partition_by).parquet(path)

    def _respelled(self, df: DataFrame, template: str) -> DataFrame:
        return df.withColumns(
            {name: F.expr(template.format(name)) for name in self.partition_by}
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        missing_col_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
            if field.name not in df.columns
        ]
        return df.selectExpr("*", *missing_col_exprs).to(self.schema)


class VersionedTable:
    """A merge-on-read table that upserts rows by appending them with a higher version.

    Reads return the latest row per key, so it is safe to write a version twice, as happens when a
    stream replays a micro-batch after a restart. After ``max_writes`` updates, the latest rows are
    compacted into a new *generation* directory, which bounds the history a read must scan. Older
    generations are no longer read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_writes: int = 16,
    ) -> None:
        versioned_schema = StructType([*schema, StructField("version", LongType())])
        self._root = ParquetTable(spark, path, versioned_schema, [*key, "version"])
        self._folder = Folder(spark, path)
        self._key = key
        self._max_writes = max_writes

    def _newest(self, suffix: str) -> int:
        matches = (
            re.fullmatch(rf"(\d+){suffix}", name) for name in self._folder.modified()
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _generation(self, number: int | None = None) -> ParquetTable:
        """Return the given generation, defaulting to the latest complete one."""
        return replace(
            self._root, path=f"{self._root.path}/{number or self._newest('.complete')}"
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._key, [F.desc("version")])

    def create(self) -> "VersionedTable":
        """Create an empty table if it does not exist."""
        self._generation().create()
        return self

    def update(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of ``df`` at the given version."""
        generation = self._generation().create()
        history_df = generation.read()
        write_ids = {
            re.findall(_WRITE_ID_PATTERN, file)[-1] for file in history_df.inputFiles()
        }
        if len(write_ids) > self._max_writes:
            number = self._newest("") + 1
            generation = self._generation(number)
            snapshot_df = self._latest(history_df.filter(F.col("version") != version))
            replace(generation, cluster_by=self._key).create_from(snapshot_df)
            self._folder.write(f"{number}.complete")
        generation.append(df.withColumn("version", F.lit(version)))

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key, considering only versions below ``before`` if given.

        ``key_filter`` can exclude keys and is applied before deduplicating by version.
        """
        df = self._generation().read()
        if before is not None:
            df = df.filter(F.col("version") < before)
        return self._latest(key_filter(df) if key_filter else df).drop("version")
