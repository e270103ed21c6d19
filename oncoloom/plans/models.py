"""Queries that train a model on the curated tables and apply it to every row."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.models import call_filter, clones, purity, signatures, subtypes, tissue
from oncoloom.operators.profiles import substitution_spectrum
from oncoloom.sources.dataset import Dataset


def vaf_clone_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each tumour's allele fractions into a main clone and a subclone."""
    return clones.split_clones(Dataset(spark, folder).variants)


def tissue_of_origin_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each run's tissue of origin from its mutations, even if the manifest omits it."""
    dataset = Dataset(spark, folder)
    return tissue.predict_tissue(dataset.samples, dataset.variants)


def call_filter_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each call's PASS probability from its read evidence."""
    return call_filter.score_calls(Dataset(spark, folder).variants)


def purity_estimation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each run's tumour purity from its allele fractions."""
    dataset = Dataset(spark, folder)
    return purity.estimate_purity(dataset.samples, dataset.variants)


def mutation_signatures(
    spark: SparkSession, folder: str, n_signatures: int = 3
) -> DataFrame:
    """Fit the cohort's mutational signatures and each run's signature exposures."""
    dataset = Dataset(spark, folder)
    return signatures.fit_signatures(
        substitution_spectrum(dataset.variants), n_signatures
    )


def molecular_subtypes(
    spark: SparkSession, folder: str, n_subtypes: int = 8
) -> DataFrame:
    """Cluster tumours by the mutation status of commonly altered genes."""
    return subtypes.assign_subtypes(
        Dataset(spark, folder).variants, n_subtypes=n_subtypes
    )
