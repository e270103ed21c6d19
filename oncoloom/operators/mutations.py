"""Mutation-level views of a cohort: recurrence, germline origin, and genomic distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass, is_single_base
from oncoloom.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    drop_rare_keys,
)
from oncoloom.schema import CALL_KEY, MUTATION_KEY, RUN_KEY

# Cluster within regions of 2**20 bases first, to bound the size of each window partition.
_REGION_BITS = 20


def recurrent_mutations(
    samples: DataFrame, variants: DataFrame, min_patients: int = 3
) -> DataFrame:
    """Return the PASS mutations in at least ``min_patients`` patients, flagging known hotspots."""
    calls = drop_rare_keys(
        variants.filter(is_pass()), MUTATION_KEY, min_rows=min_patients
    )
    return (
        skew_safe_join(calls, samples.filter(F.isnotnull("patient_id")), RUN_KEY)
        .groupBy(*MUTATION_KEY)
        .agg(
            F.min("gene").alias("gene"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count("*").alias("n_calls"),
            F.count_distinct("tissue").alias("n_tissues"),
            (F.count_if("hotspot") > 0).alias("known_hotspot"),
        )
        .filter(F.col("n_patients") >= min_patients)
    )


def likely_germline_calls(
    variants: DataFrame, pop_af_threshold: float = 0.01
) -> DataFrame:
    """Return PASS calls above the population allele frequency threshold, with cohort counts."""
    candidates = variants.filter(is_pass() & (F.col("max_pop_af") > pop_af_threshold))
    candidate_keys = broadcast_if_small(candidates.select(*MUTATION_KEY).distinct())
    cohort_counts = (
        skew_safe_join(variants, candidate_keys, MUTATION_KEY, "left_semi")
        .groupBy(*MUTATION_KEY, "sample_id")
        .agg(F.bool_or(F.col("filter") == "germline_risk").alias("flagged"))
        .groupBy(*MUTATION_KEY)
        .agg(F.count("*").alias("n_samples"), F.count_if("flagged").alias("n_flagged"))
    )
    return skew_safe_join(candidates, cohort_counts, MUTATION_KEY).select(
        *CALL_KEY,
        "gene",
        "max_pop_af",
        "gnomad_af_popmax",
        "vaf",
        "n_samples",
        "n_flagged",
    )


def genome_density(variants: DataFrame, bin_size: int = 1_000_000) -> DataFrame:
    """Count PASS calls, specimens and positions per chromosome bin. Bins start at position 1."""
    bin_start = (F.col("pos") - (F.col("pos") - 1) % bin_size).alias("bin_start")
    bins = (
        variants.filter(is_pass() & (F.col("pos") >= 1))
        .groupBy("chrom", bin_start)
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.count_distinct("pos").alias("n_positions"),
        )
    )
    n_chrom_calls = F.sum("n_calls").over(Window.partitionBy("chrom"))
    return bins.withColumn("chrom_share", F.col("n_calls") / n_chrom_calls)


def _merge_close_spans(
    spans: DataFrame, partition_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge consecutive spans in each partition that are at most ``max_gap`` apart."""
    position_window = Window.partitionBy(*partition_cols).orderBy("start_pos")
    is_within_gap = (
        F.try_subtract("start_pos", F.lag("end_pos").over(position_window)) <= max_gap
    )
    return (
        spans.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("cluster", F.sum("opens").over(position_window))
        .groupBy(*partition_cols, "cluster")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def clustered_mutations(
    variants: DataFrame, max_gap: int = 1000, min_positions: int = 6
) -> DataFrame:
    """Find clusters of PASS substitutions per run, each within ``max_gap`` of the previous one.

    Positions are first clustered within each region. Only the clusters near a region boundary,
    at most two per region, are then merged across the whole chromosome.
    """
    chrom_keys = [*RUN_KEY, "chrom"]
    positions = (
        variants.filter(is_pass() & is_single_base())
        .select(*chrom_keys, "pos", F.shiftright("pos", _REGION_BITS).alias("region"))
        .distinct()
        .selectExpr(
            *chrom_keys,
            "region",
            "pos AS start_pos",
            "pos AS end_pos",
            "1 AS n_positions",
        )
    )
    region_size = 1 << _REGION_BITS
    is_interior = (F.pmod("start_pos", F.lit(region_size)) >= max_gap) & (
        F.pmod("end_pos", F.lit(region_size)) < region_size - max_gap
    )
    has_min_positions = F.col("n_positions") >= min_positions
    region_clusters = (
        _merge_close_spans(positions, [*chrom_keys, "region"], max_gap)
        .filter(has_min_positions | ~is_interior)
        .withColumn("region", F.when(is_interior, F.col("region")))
    )
    clusters = _merge_close_spans(region_clusters, [*chrom_keys, "region"], max_gap)
    return clusters.filter(has_min_positions).drop("region", "cluster")
