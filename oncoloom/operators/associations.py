"""Gene co-occurrence and gene-tissue enrichment.

Both results are dense tables with one row per pair, including pairs with a count of 0.
Their size scales with the number of genes and tissues, not the number of samples.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import has_gene, is_protein_altering
from oncoloom.functions.numbers import zero_if_null
from oncoloom.operators.relational import broadcast_if_small, skew_safe_join
from oncoloom.operators.statistics import chi_square, chi_square_p_value, with_q_values
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

_COLUMNS_PER_STRIPE = 256


def _build_table_cells(row_labels: DataFrame, column_labels: DataFrame) -> DataFrame:
    """Build the Cartesian product of row and column labels, one stripe of columns at a time."""
    n_stripes = column_labels.count() // _COLUMNS_PER_STRIPE + 1
    stripe_id = F.pmod(F.hash(*column_labels.columns), F.lit(n_stripes)).alias("stripe")
    stripes = column_labels.groupBy(stripe_id).agg(
        F.collect_list(F.struct("*")).alias("headings")
    )
    replicated_rows = row_labels.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)))
    )
    return replicated_rows.join(stripes, "stripe").select(
        *row_labels.columns, F.inline("headings")
    )


def _count_shared_samples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count gene pair co-occurrences in each batch of per-sample gene lists.

    The counts are ``X.T @ X`` for the batch's binary sample-by-gene matrix ``X``, so a
    hypermutated sample needs one matrix row rather than one row per gene pair.
    """
    for batch in batches:
        gene_lists = batch.column("genes")
        gene_names = pc.unique(gene_lists.flatten()).sort()
        matrix = np.zeros((len(gene_lists), len(gene_names)), dtype=np.float32)
        matrix[
            pc.list_parent_indices(gene_lists),
            pc.index_in(gene_lists.flatten(), gene_names),
        ] = 1
        for start in range(0, len(gene_names), _COLUMNS_PER_STRIPE):
            stripe = matrix[:, start : start + _COLUMNS_PER_STRIPE]
            pair_counts = np.triu(stripe.T @ matrix[:, start:], k=1)
            indices_a, indices_b = np.nonzero(pair_counts)
            yield pa.record_batch(
                {
                    "gene_a": gene_names.take(start + indices_a),
                    "gene_b": gene_names.take(start + indices_b),
                    "n_both": pair_counts[indices_a, indices_b].astype(np.int64),
                }
            )


def gene_cooccurrence(variants: DataFrame, min_frequency: float = 0.02) -> DataFrame:
    """Compute the 2x2 contingency table and odds ratio for each pair of frequently altered genes.

    A gene is included if it is altered in at least ``min_frequency`` of all samples. The odds
    ratio adds 0.5 to every cell (Haldane-Anscombe correction) to stay finite.
    """
    # Samples with no altered genes keep a null-gene row, so they count towards the cohort size.
    altered_gene = F.when(is_protein_altering(), F.col("gene")).alias("gene")
    sample_genes = materialize(variants.select("sample_id", altered_gene).distinct())
    n_cohort = sample_genes.select("sample_id").distinct().count()
    gene_counts = sample_genes.filter(has_gene()).groupBy("gene").count()
    frequent_genes = materialize(
        gene_counts.filter(F.try_divide("count", F.lit(n_cohort)) >= min_frequency)
    )

    pair_counts = (
        skew_safe_join(
            sample_genes,
            broadcast_if_small(frequent_genes.select("gene")),
            ["gene"],
            "left_semi",
        )
        .groupBy("sample_id")
        .agg(F.collect_list("gene").alias("genes"))
        .select("genes")
        .mapInArrow(
            _count_shared_samples, "gene_a string, gene_b string, n_both bigint"
        )
        .groupBy("gene_a", "gene_b")
        .agg(F.sum("n_both").alias("n_both"))
    )
    pairs = _build_table_cells(
        frequent_genes.toDF("gene_a", "n_a"), frequent_genes.toDF("gene_b", "n_b")
    )
    return (
        pairs.filter("gene_a < gene_b")
        .join(pair_counts, ["gene_a", "gene_b"], "left")
        .withColumns(zero_if_null("n_both"))
        .selectExpr(
            "gene_a",
            "gene_b",
            "n_both",
            "n_a - n_both AS n_a_only",
            "n_b - n_both AS n_b_only",
            f"{n_cohort} - n_a - n_b + n_both AS n_neither",
        )
        .withColumn(
            "odds_ratio",
            F.expr(
                "(n_both + .5D) * (n_neither + .5D) / ((n_a_only + .5D) * (n_b_only + .5D))"
            ),
        )
    )


def gene_tissue_enrichment(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Run a chi-square test for every pair of altered gene and tissue, with FDR correction.

    The cohort consists of runs with a non-null tissue and at least one call.
    """
    altered_gene = F.when(is_protein_altering(), F.col("gene"))
    # Set sizes are bounded by the number of genes in the genome, regardless of the call count.
    runs = variants.groupBy(*RUN_KEY).agg(F.collect_set(altered_gene).alias("genes"))
    cohort = samples.filter(F.isnotnull("tissue")).join(runs, RUN_KEY)
    # Append a null gene to each run to compute the per-tissue totals in the same aggregation.
    genes_and_total = F.explode(
        F.array_append("genes", F.lit(None).cast("string"))
    ).alias("gene")
    counts = materialize(
        cohort.select("tissue", genes_and_total).groupBy("tissue", "gene").count()
    )

    tissue_totals = counts.filter(~has_gene()).selectExpr("tissue", "count AS n_tissue")
    observed = counts.filter(has_gene()).withColumnRenamed("count", "n_altered")
    gene_totals = observed.groupBy("gene").agg(F.sum("n_altered").alias("n_gene"))
    test_results = (
        _build_table_cells(gene_totals, tissue_totals)
        .join(observed, ["tissue", "gene"], "left")
        .withColumns(zero_if_null("n_altered"))
        .withColumn("n_cohort", tissue_totals.agg(F.sum("n_tissue")).scalar())
        .select(
            "tissue",
            "gene",
            "n_altered",
            F.expr("n_tissue * (n_gene / n_cohort) AS n_expected"),
            chi_square("n_altered", "n_tissue", "n_gene", "n_cohort").alias(
                "chi_square"
            ),
        )
        .withColumn("p_value", chi_square_p_value("chi_square"))
    )
    return with_q_values(materialize(test_results))
