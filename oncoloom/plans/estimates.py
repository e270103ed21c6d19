"""Approximate queries that accept a bounded error to greatly reduce shuffling."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.jobs.summaries import GeneSummaries
from oncoloom.operators import sketches
from oncoloom.sources.dataset import Dataset
from oncoloom.workspace import new_scratch_path


def approx_gene_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct specimen and mutation counts per gene from stored per-batch summaries."""
    summaries = GeneSummaries(spark, new_scratch_path(spark, "gene-summaries"))
    summaries.refresh(Dataset(spark, folder).variants)
    return summaries.cardinalities()


def approx_call_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of allele fraction, depth and quality for each batch."""
    return sketches.estimate_call_quantiles(Dataset(spark, folder).variants)


def approx_frequent_mutations(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequently called mutations, including hotspots and recurrent artefacts."""
    return sketches.estimate_frequent_mutations(
        Dataset(spark, folder).variants, min_share
    )
