"""Common cohort queries: variant carriers and the most frequently mutated genes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_protein_altering, is_pass, passed_qc
from oncoloom.functions.numbers import round_float32
from oncoloom.operators.relational import first_per_key, skew_safe_join
from oncoloom.schema import RUN_KEY


def _filter_pass_calls_in_gene(variants: DataFrame, gene: str) -> DataFrame:
    return variants.filter((F.col("gene") == gene) & is_pass())


def _vaf_sort_keys() -> list[Column | str]:
    """Return sort keys for descending VAF. Tie-breakers let equal VAFs span multiple partitions."""
    return [F.desc_nulls_last("vaf"), "sample_id", "pos"]


def gene_carriers(samples: DataFrame, variants: DataFrame, gene: str) -> DataFrame:
    """Return the PASS calls in a gene with the tissue, diagnosis and purity of their run."""
    calls = skew_safe_join(_filter_pass_calls_in_gene(variants, gene), samples, RUN_KEY)
    return calls.orderBy(*_vaf_sort_keys()).select(
        "sample_id",
        "tissue",
        "diagnosis",
        round_float32("tumor_purity", 2),
        "consequence",
        "hgvsp",
        round_float32("vaf", 4),
    )


def gene_carriers_any_batch(
    samples: DataFrame, variants: DataFrame, gene: str
) -> DataFrame:
    """Return the PASS calls in a gene, repeated for every batch that contains their sample."""
    sample_tissues = samples.select("sample_id", "tissue")
    calls = skew_safe_join(
        _filter_pass_calls_in_gene(variants, gene), sample_tissues, ["sample_id"]
    )
    return calls.orderBy(*_vaf_sort_keys()).select(
        "sample_id", "tissue", "hgvsp", "vaf"
    )


def high_impact_variants(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the high-impact PASS calls from runs that passed QC."""
    calls = variants.filter(is_pass() & (F.col("impact") == "HIGH"))
    calls = skew_safe_join(calls, samples.filter(passed_qc()), RUN_KEY)
    return calls.orderBy(*_vaf_sort_keys()).select(
        "sample_id",
        "tissue",
        "disease_group",
        "gene",
        "consequence",
        "hgvsp",
        round_float32("vaf", 4),
        "hotspot",
        "caller",
    )


def gene_variant_counts(variants: DataFrame) -> DataFrame:
    """Return the distinct sample count, call count and mean VAF of each gene's PASS calls."""
    return (
        variants.filter(is_pass())
        .groupBy("gene")
        .agg(
            F.count_distinct("sample_id").alias("n_samples"),
            F.count("*").alias("n_variants"),
            F.round(F.avg("vaf"), 4).alias("mean_vaf"),
        )
        .orderBy(F.desc("n_samples"), F.desc("n_variants"))
    )


def top_mutated_genes(variants: DataFrame, n_genes: int = 10) -> DataFrame:
    """Return the genes with the most calls, regardless of filter status."""
    counts = variants.groupBy("gene").agg(F.count("*").alias("n_variants"))
    return counts.orderBy(F.desc("n_variants"), F.asc_nulls_last("gene")).limit(n_genes)


def carriers_by_tissue(samples: DataFrame, variants: DataFrame, gene: str) -> DataFrame:
    """For each tissue, count all patients and those with a PASS call in the gene."""
    carrier_runs = (
        _filter_pass_calls_in_gene(variants, gene)
        .selectExpr(*RUN_KEY, "true AS carries")
        .distinct()
    )
    patients = (
        samples.join(carrier_runs, RUN_KEY, "left")
        .groupBy("tissue", "patient_id")
        .agg(F.bool_or("carries").alias("carries"))
    )
    return (
        patients.groupBy("tissue")
        .agg(
            F.count("patient_id").alias("n_patients"),
            F.count_if(F.expr("carries AND patient_id IS NOT NULL")).alias(
                "n_carriers"
            ),
        )
        .withColumn("carrier_share", F.try_divide("n_carriers", "n_patients"))
    )


def select_by_genotype(
    samples: DataFrame, variants: DataFrame, required_gene: str, excluded_gene: str
) -> DataFrame:
    """Select patients whose latest eligible run has ``required_gene`` but not ``excluded_gene`` altered.

    A run is eligible if it passed QC and has at least one call; without calls, its genotype is
    unknown.
    """
    alters_required_gene = is_protein_altering() & (F.col("gene") == required_gene)
    genotypes = variants.groupBy(*RUN_KEY).agg(
        F.count_if(alters_required_gene).alias("n_calls"),
        F.max(F.when(alters_required_gene, F.col("vaf"))).alias("max_vaf"),
        F.count_if(is_protein_altering() & (F.col("gene") == excluded_gene)).alias(
            "n_excluded"
        ),
    )
    eligible_runs = samples.filter(passed_qc() & F.isnotnull("patient_id")).join(
        genotypes, RUN_KEY
    )
    latest_first = [
        F.desc_nulls_last("collection_date"),
        F.desc("batch_id"),
        F.desc("sample_id"),
    ]
    return (
        first_per_key(eligible_runs, ["patient_id"], latest_first)
        .filter("n_calls > 0 AND n_excluded = 0")
        .select("patient_id", *RUN_KEY, "tissue", "n_calls", "max_vaf")
    )
