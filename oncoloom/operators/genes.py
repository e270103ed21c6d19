"""Gene-level views of a cohort: prevalence by disease, the alteration matrix, and clonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.functions.calls import (
    IMPACTS,
    has_gene,
    has_usable_purity,
    is_protein_altering,
    is_pass,
    passed_qc,
    severity_rank,
)
from oncoloom.functions.numbers import is_fraction
from oncoloom.operators.relational import skew_safe_join, alias_columns
from oncoloom.schema import RUN_KEY


def get_altered_genes(variants: DataFrame) -> DataFrame:
    """Return one row per run and gene with a protein-altering call."""
    return (
        variants.filter(is_protein_altering() & has_gene())
        .select(*RUN_KEY, "gene")
        .distinct()
    )


def get_most_frequent_genes(df: DataFrame, n_genes: int) -> Column:
    """Return an array literal of the top ``n_genes`` genes by row count, breaking ties by name."""
    top_genes = (
        df.groupBy("gene").count().orderBy(F.desc("count"), "gene").take(n_genes)
    )
    return F.lit([row.gene for row in top_genes]).cast("array<string>")


def top_genes_per_disease_group(
    samples: DataFrame, variants: DataFrame, n_genes: int = 10
) -> DataFrame:
    """Return the genes altered in the most QC-passing specimens of each disease group."""
    runs = samples.filter(passed_qc() & F.isnotnull("disease_group"))
    group_sizes = runs.groupBy("disease_group").agg(
        F.count_distinct("sample_id").alias("n_samples")
    )
    prevalence_window = Window.partitionBy("disease_group").orderBy(
        F.desc("n_mutated"), "gene"
    )
    top_genes = (
        skew_safe_join(
            variants.filter(is_protein_altering() & has_gene()), runs, RUN_KEY
        )
        .groupBy("disease_group", "gene")
        .agg(F.count_distinct("sample_id").alias("n_mutated"))
        .withColumn("gene_rank", F.row_number().over(prevalence_window))
        .filter(F.col("gene_rank") <= n_genes)
    )
    return top_genes.join(group_sizes, "disease_group").selectExpr(
        "disease_group",
        "gene",
        "gene_rank",
        "n_mutated",
        "n_samples",
        "n_mutated / n_samples AS prevalence",
    )


def build_alteration_matrix(
    samples: DataFrame, variants: DataFrame, n_genes: int = 20
) -> DataFrame:
    """Return each run's most severe PASS impact in each of the top genes by mutated specimens.

    An empty cell is ``NONE``, or ``NO_DATA`` if the run has no calls at all.
    """
    mutated_genes = (
        variants.filter(is_pass() & has_gene()).select("sample_id", "gene").distinct()
    )
    top_genes = get_most_frequent_genes(mutated_genes, n_genes)
    # Calls outside the matrix share rank 0, which only records that the run has data.
    gene_rank = F.coalesce(
        F.when(is_pass(), F.array_position(top_genes, F.col("gene"))), F.lit(0)
    )
    cell = F.struct(
        *alias_columns(
            n_calls=F.count("*"), worst=F.min(severity_rank(F.col("impact")))
        )
    )
    cells = (
        variants.withColumn("gene_rank", gene_rank.cast("int"))
        .groupBy(*RUN_KEY, "gene_rank")
        .agg(cell.alias("cell"))
    )
    cells_by_run = cells.groupBy(*RUN_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("gene_rank", "cell"))).alias("cells")
    )
    matrix = (
        samples.join(cells_by_run, RUN_KEY, "left")
        .select(*RUN_KEY, "cells", F.posexplode(top_genes).alias("position", "gene"))
        .withColumn("gene_rank", F.col("position") + 1)
        .withColumn("cell", F.try_element_at("cells", "gene_rank"))
    )
    state = (
        F.when(F.isnull("cells"), "NO_DATA")
        .when(F.isnull("cell"), "NONE")
        .otherwise(F.get(F.lit([*IMPACTS, "OTHER"]), "cell.worst"))
    )
    n_calls = F.coalesce("cell.n_calls", F.lit(0))
    return matrix.select(
        *RUN_KEY, "gene", "gene_rank", *alias_columns(n_calls=n_calls, state=state)
    )


def compute_clonality(
    samples: DataFrame, variants: DataFrame, min_clonal_ccf: float = 0.8
) -> DataFrame:
    """Return the mean cancer cell fraction (CCF) and clonal share of each gene's PASS calls.

    Where a batch did not report the CCF, it is estimated assuming a heterozygous mutation at a
    diploid site: ``2 * vaf / tumor_purity``, capped at 1.
    """
    purities = samples.filter(has_usable_purity()).select(*RUN_KEY, "tumor_purity")
    calls = skew_safe_join(
        variants.filter(is_pass() & has_gene()), purities, RUN_KEY, "left"
    )
    can_estimate = F.isnull("ccf") & is_fraction("vaf") & F.isnotnull("tumor_purity")
    reported_ccf = F.when(is_fraction("ccf"), F.col("ccf").cast("double"))
    estimated_ccf = F.when(
        can_estimate, F.expr("least(1D, 2 * double(vaf) / tumor_purity)")
    )
    ccf = F.coalesce(reported_ccf, estimated_ccf)
    return calls.groupBy("gene").agg(
        F.count("*").alias("n_calls"),
        F.count(reported_ccf).alias("n_reported"),
        F.count(estimated_ccf).alias("n_estimated"),
        F.avg(ccf).alias("mean_ccf"),
        F.avg((ccf >= min_clonal_ccf).cast("int")).alias("clonal_share"),
    )
