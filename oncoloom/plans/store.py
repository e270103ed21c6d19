"""Queries that expose the curated tables to external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoloom.jobs.export import export_variants
from oncoloom.sources.dataset import Dataset
from oncoloom.workspace import new_scratch_path

# Use UNION ALL because ROLLUP returns no grand total row for an empty table.
ROW_COUNTS_SQL = """
    SELECT '{table}' AS table_name, batch_id, count(*) AS n_rows FROM {table} GROUP BY batch_id
    UNION ALL
    SELECT '{table}', NULL, count(*) FROM {table}
"""


def store_sql_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-batch and total row counts for each table, using the store's SQL interface."""
    store = Dataset(spark, folder).store
    queries = [ROW_COUNTS_SQL.format(table=name) for name in store.list_tables()]
    return store.sql("UNION ALL".join(queries))


def variants_partitioned_export(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Export the calls partitioned by batch and chromosome, and return per-partition statistics."""
    variants = Dataset(spark, folder).variants
    export = export_variants(variants, destination or new_scratch_path(spark, "export"))
    return (
        export.read()
        .groupBy("batch_id", "chrom")
        .agg(
            F.count("*").alias("n_variants"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.min("pos").alias("min_pos"),
            F.max("pos").alias("max_pos"),
        )
    )
