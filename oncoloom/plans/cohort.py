"""Analytical queries on the curated cohort."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.operators import (
    associations,
    cohort,
    genes,
    longitudinal,
    mutations,
    profiles,
)
from oncoloom.sources.dataset import Dataset


def gene_carriers(spark: SparkSession, folder: str, gene: str = "KRAS") -> DataFrame:
    """Return a gene's PASS calls with each run's tissue, diagnosis and purity, sorted by VAF."""
    dataset = Dataset(spark, folder)
    return cohort.gene_carriers(dataset.samples, dataset.variants, gene)


def gene_carriers_any_batch(
    spark: SparkSession, folder: str, gene: str = "KRAS"
) -> DataFrame:
    """Join a gene's PASS calls to the same specimen's records from any batch, sorted by VAF."""
    dataset = Dataset(spark, folder)
    return cohort.gene_carriers_any_batch(dataset.samples, dataset.variants, gene)


def gene_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return PASS call and mutated specimen counts and mean VAF per gene, most prevalent first."""
    return cohort.gene_variant_counts(Dataset(spark, folder).variants)


def high_impact_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return high-impact PASS calls from runs that passed QC, sorted by VAF."""
    dataset = Dataset(spark, folder)
    return cohort.high_impact_variants(dataset.samples, dataset.variants)


def top_mutated_genes(spark: SparkSession, folder: str, n_genes: int = 10) -> DataFrame:
    """Return the genes with the most calls, regardless of filter status."""
    return cohort.top_mutated_genes(Dataset(spark, folder).variants, n_genes)


def patients_with_gene_by_tissue(
    spark: SparkSession, folder: str, gene: str = "TP53"
) -> DataFrame:
    """Return the number and proportion of patients with a PASS call in a gene, per tissue."""
    dataset = Dataset(spark, folder)
    return cohort.carriers_by_tissue(dataset.samples, dataset.variants, gene)


def cohort_by_genotype(
    spark: SparkSession,
    folder: str,
    required_gene: str = "KRAS",
    excluded_gene: str = "TP53",
) -> DataFrame:
    """Select patients whose latest good run is altered in the required but not excluded gene."""
    dataset = Dataset(spark, folder)
    return cohort.select_by_genotype(
        dataset.samples, dataset.variants, required_gene, excluded_gene
    )


def top_genes_per_disease_group(
    spark: SparkSession, folder: str, n_genes: int = 10
) -> DataFrame:
    """Return the genes altered in the most QC-passing specimens of each disease group."""
    dataset = Dataset(spark, folder)
    return genes.top_genes_per_disease_group(dataset.samples, dataset.variants, n_genes)


def sample_gene_matrix(
    spark: SparkSession, folder: str, n_genes: int = 20
) -> DataFrame:
    """Build a long-format run-by-gene alteration matrix for the most frequently mutated genes."""
    dataset = Dataset(spark, folder)
    return genes.build_alteration_matrix(dataset.samples, dataset.variants, n_genes)


def gene_clonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mutation clonality per gene from reported or estimated cancer cell fractions."""
    dataset = Dataset(spark, folder)
    return genes.compute_clonality(dataset.samples, dataset.variants)


def gene_cooccurrence(
    spark: SparkSession, folder: str, min_share: float = 0.02
) -> DataFrame:
    """Measure co-occurrence and mutual exclusivity between commonly altered genes."""
    return associations.gene_cooccurrence(Dataset(spark, folder).variants, min_share)


def gene_tissue_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Test every gene-tissue pair for enrichment, with multiple testing correction."""
    dataset = Dataset(spark, folder)
    return associations.gene_tissue_enrichment(dataset.samples, dataset.variants)


def recurrent_mutations(
    spark: SparkSession, folder: str, min_patients: int = 3
) -> DataFrame:
    """Find mutations that recur across patients, including known and candidate hotspots."""
    dataset = Dataset(spark, folder)
    return mutations.recurrent_mutations(
        dataset.samples, dataset.variants, min_patients
    )


def likely_germline_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Find PASS calls whose high population frequency suggests they are germline."""
    return mutations.likely_germline_calls(Dataset(spark, folder).variants)


def clustered_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of closely spaced substitutions in each run."""
    return mutations.clustered_mutations(Dataset(spark, folder).variants)


def genome_mutation_density(
    spark: SparkSession, folder: str, bin_size: int = 1_000_000
) -> DataFrame:
    """Compute the cohort's PASS call density per genomic bin."""
    return mutations.genome_density(Dataset(spark, folder).variants, bin_size)


def sample_mutation_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's protein-altering mutation burden and rank it within its tissue."""
    dataset = Dataset(spark, folder)
    return profiles.mutation_burden(dataset.samples, dataset.variants)


def substitution_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Group each run's single-base substitutions into the six strand-independent classes."""
    return profiles.substitution_spectrum(Dataset(spark, folder).variants)


def patient_mutation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mutations gained, retained or lost at each of a patient's collection dates."""
    dataset = Dataset(spark, folder)
    return longitudinal.build_patient_timeline(dataset.samples, dataset.variants)
