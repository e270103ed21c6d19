"""Incrementally updated streaming aggregations for monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oncoloom.functions.calls import is_pass
from oncoloom.functions.paths import file_kind, is_vcf, sample_of_file
from oncoloom.operators.deliveries import DIRECTORY_SAMPLE_KEY, get_manifest_samples
from oncoloom.operators.relational import union_by_name
from oncoloom.schema import FILE_KEY
from oncoloom.sources.parquet import VersionedTable


class StreamingAggregate:
    """A streaming aggregate stored under ``path``. Each micro-batch upserts only changed rows."""

    def __init__(self, aggregate_df: DataFrame, key: Sequence[str], path: str) -> None:
        self._aggregate = aggregate_df
        self._checkpoint = f"{path}/checkpoint"
        self._table = VersionedTable(
            aggregate_df.sparkSession,
            f"{path}/summary",
            aggregate_df.schema.toNullable(),
            key,
        ).create()

    def job(self) -> DataStreamWriter:
        """Return the stream writer that upserts each micro-batch into the table."""
        writer = self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._table.update
        )
        return writer.option("checkpointLocation", self._checkpoint)

    def read(self) -> DataFrame:
        """Read the aggregate as of the latest micro-batch."""
        return self._table.read()


def gene_counts(calls: DataFrame, path: str) -> StreamingAggregate:
    """Aggregate PASS calls per gene: exact sample count, call count and mean allele fraction.

    Structured Streaming does not support distinct counts, and collecting a set of samples per gene
    would put a hot gene's entire cohort into one state row. Instead, deduplicate on gene and
    sample, which uses one state row per pair, and count the deduplicated rows.
    """
    pass_calls = calls.filter(is_pass())
    distinct_gene_samples = pass_calls.select("gene", "sample_id").dropDuplicates()
    # After the union, sample_id is set on deduplicated gene/sample rows and null on call rows.
    counts = (
        union_by_name(distinct_gene_samples, pass_calls.select("gene", "vaf"))
        .groupBy("gene")
        .agg(
            F.count("sample_id").alias("n_samples"),
            F.count_if(F.isnull("sample_id")).alias("n_variants"),
            F.avg("vaf").alias("mean_vaf"),
        )
    )
    return StreamingAggregate(counts, ["gene"], path)


def daily_arrivals(notifications: DataFrame, path: str) -> StreamingAggregate:
    """Count files and bytes per UTC day and file kind, ignoring duplicate notifications."""
    totals = (
        notifications.dropDuplicates(FILE_KEY)
        .groupBy(F.col("arrived_at").cast("date").alias("arrival_day"), file_kind())
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    return StreamingAggregate(totals, ["arrival_day", "kind"], path)


def sample_deliveries(
    manifest_rows: DataFrame, notifications: DataFrame, path: str
) -> StreamingAggregate:
    """Track, per directory and sample, whether a manifest lists it and when its first VCF arrived.

    Both streams feed a single aggregation, so arrival order and duplicates do not affect the result.
    """
    expected = get_manifest_samples(manifest_rows).withColumn("expected", F.lit(True))
    delivered = notifications.filter(is_vcf()).select(
        "dir_path", sample_of_file(), "arrived_at"
    )
    status = (
        union_by_name(expected, delivered)
        .filter("sample_id <> ''")
        .groupBy(*DIRECTORY_SAMPLE_KEY)
        .agg(
            (F.count("expected") > 0).alias("expected"),
            F.min("arrived_at").alias("delivered_at"),
        )
    )
    return StreamingAggregate(status, DIRECTORY_SAMPLE_KEY, path)


def completeness(deliveries: DataFrame) -> DataFrame:
    """Compute delivery progress and completion time per directory from ``sample_deliveries``."""
    return (
        deliveries.filter("expected")
        .groupBy("dir_path")
        .agg(
            F.count("*").alias("n_expected"),
            F.count("delivered_at").alias("n_delivered"),
            F.expr(
                "if(count(delivered_at) = count(*), max(delivered_at), NULL) AS completed_at"
            ),
        )
    )
