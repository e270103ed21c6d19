"""Data quality checks on the curated tables: values, referential integrity and sample identity."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.operators import diagnoses, identity, longitudinal, quality, similarity
from oncoloom.sources.dataset import Dataset


def fraction_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each batch's purities, allele fractions and frequencies are between 0 and 1."""
    dataset = Dataset(spark, folder)
    return quality.check_fraction_ranges(dataset.samples, dataset.variants)


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per batch and column, classifying coverage as unreported, partial or complete."""
    dataset = Dataset(spark, folder)
    return quality.field_coverage(dataset.samples, dataset.variants)


def dictionary_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored values that violate the data dictionary's allowed values and formats."""
    dataset = Dataset(spark, folder)
    return quality.find_dictionary_violations(dataset.samples, dataset.variants)


def store_link_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples without calls, and orphan calls whose sample is missing or in another batch."""
    dataset = Dataset(spark, folder)
    return quality.find_orphan_runs(dataset.samples, dataset.variants)


def read_support_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls whose allele fraction or depth is inconsistent with their read counts."""
    return quality.find_read_support_conflicts(Dataset(spark, folder).variants)


def batch_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report pass rate and depth trends across batches for each sequencing platform."""
    dataset = Dataset(spark, folder)
    return quality.batch_trend(dataset.samples, dataset.variants)


def caller_filter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare variant callers by filter status, quality and allele fraction, with subtotals."""
    return quality.caller_filter_summary(Dataset(spark, folder).variants)


def resequencing_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure call concordance between each resequenced specimen and its previous batch."""
    return longitudinal.resequencing_concordance(Dataset(spark, folder).variants)


def sample_identity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs with conflicting sex or IDs, which may indicate a sample mix-up."""
    return identity.find_identity_conflicts(Dataset(spark, folder).samples)


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs linked by specimen or patient ID to show every run affected by a mix-up."""
    return identity.build_identity_groups(Dataset(spark, folder).samples)


def similar_sample_pairs(
    spark: SparkSession, folder: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Find specimen pairs with similar mutations, suggesting swaps or duplicate registrations."""
    dataset = Dataset(spark, folder)
    return similarity.find_similar_runs(dataset.samples, dataset.variants, min_jaccard)


def diagnosis_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map spelling variants of free-text diagnoses to their canonical form."""
    return diagnoses.map_canonical_spellings(Dataset(spark, folder).samples)
