"""Utilities for partitioning and sampling a corpus and for staging intermediate results."""

import math
import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoloom.operators.relational import skew_safe_join
from oncoloom.workspace import materialize_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def stage_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up upstream shuffle files.

    This limits a multi-step job's disk usage to that of its largest step, and losing an
    executor only requires rerunning its tasks from the current step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _CloudPickleWrapper:
    """Serializes a value with cloudpickle so that this package's classes are shipped with it."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudPickleWrapper(model))


def compute_num_partitions(df: DataFrame, weight: Column, partition_weight: int) -> int:
    """Return the partition count (at least 1) for a target ``partition_weight``. Scans ``df``."""
    return max(math.ceil((df.agg(F.sum(weight)).first()[0] or 0) / partition_weight), 1)


def compute_partitions_per_key(
    df: DataFrame, key_cols: Sequence[str], weight: Column, partition_weight: int
) -> DataFrame:
    """Return each key's partition count, ``n_parts``, for a target ``partition_weight``."""
    return df.groupBy(*key_cols).agg(
        F.ceil(F.sum(weight) / partition_weight).alias("n_parts")
    )


def add_salt(df: DataFrame, partition_counts: DataFrame, *id_cols: str) -> DataFrame:
    """Add a salt column ``part`` by hashing the key and ``id_cols`` modulo the key's ``n_parts``."""
    key_cols = [name for name in partition_counts.columns if name != "n_parts"]
    salt = F.pmod(F.xxhash64(*key_cols, *id_cols), F.col("n_parts"))
    return skew_safe_join(df, partition_counts, key_cols).withColumn("part", salt)


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per non-null label using a hash of ``doc_id``.

    Large classes are downsampled before the shuffle, so no task ranks far more rows than it keeps.
    """
    df = df.filter(F.col(label_col).isNotNull())
    fraction = F.lit(1.0)
    for value, count in (
        df.groupBy(label_col).count().filter(F.col("count") > max_rows).collect()
    ):
        fraction = F.when(F.col(label_col) == value, 1.1 * max_rows / count).otherwise(
            fraction
        )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(sample_key, *df.columns)
    )
    ranked = df.filter(sample_key < fraction).withColumn("_rank", rank)
    return ranked.filter(F.col("_rank") <= max_rows).drop("_rank")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_per_class`` documents per label.

    Null labels and ids are ignored, and (id, label) pairs are deduplicated. A document with several
    labels can be sampled for each. If an id has several texts, the lexicographic maximum is used.
    """
    unique_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).distinct()
    sampled_labels = F.broadcast(
        sample_per_class(unique_labels, "label", max_per_class)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
