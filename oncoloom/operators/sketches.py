"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.operators.relational import alias_columns
from oncoloom.schema import MUTATION_KEY

# 2**14 registers give a standard error of 0.8% in about 8 KB.
_HLL_REGISTER_BITS = 14

QUANTILE_METRICS = ["vaf", "dp", "qual"]
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A frequent-items sketch tracking m items has a count error of at most this constant * n_rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
_N_MERGE_PARTITIONS = 256


def build_gene_sketches(variants: DataFrame) -> DataFrame:
    """Count PASS calls and build sample and mutation HyperLogLog sketches per batch and gene."""
    return (
        variants.filter(is_pass())
        .groupBy("gene", "batch_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.hll_sketch_agg(F.xxhash64("sample_id"), _HLL_REGISTER_BITS).alias(
                "samples"
            ),
            F.hll_sketch_agg(F.xxhash64(*MUTATION_KEY), _HLL_REGISTER_BITS).alias(
                "mutations"
            ),
        )
    )


def estimate_gene_cardinalities(sketches: DataFrame) -> DataFrame:
    """Merge ``build_gene_sketches`` output across batches to estimate distinct counts per gene."""
    return sketches.groupBy("gene").agg(
        F.sum("n_calls").alias("n_calls"),
        F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("approx_samples"),
        F.hll_sketch_estimate(F.hll_union_agg("mutations")).alias("approx_mutations"),
    )


def estimate_call_quantiles(
    variants: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate allele fraction, depth and quality quantiles per batch, ignoring null and NaN."""
    summaries = []
    for metric in QUANTILE_METRICS:
        value = F.expr(f"nanvl(double({metric}), NULL)")
        quantiles = F.percentile_approx(
            value, list(QUANTILES.values()), round(1 / rank_error)
        )
        summaries.append(
            F.struct(
                *alias_columns(
                    metric=F.lit(metric), n_values=F.count(value), quantiles=quantiles
                )
            )
        )
    quantile_exprs = [
        f"get(quantiles, {position}) AS {name}"
        for position, name in enumerate(QUANTILES)
    ]
    return (
        variants.groupBy("batch_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("batch_id", F.inline("summaries"))
        .filter("n_values > 0")
        .selectExpr("batch_id", "metric", "n_values", *quantile_exprs)
    )


def estimate_frequent_mutations(
    variants: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every mutation with at least ``min_share`` of all calls, and none below half that.

    Each task builds a frequent-items sketch sized for an error of at most ``min_share / 4``, and
    only sketches are shuffled. They are merged in two stages so no single task reads them all.
    """
    max_items_tracked = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = math.ceil(2 / min_share)
    mutations = variants.select(*MUTATION_KEY)
    items = mutations.select(
        F.to_json(F.struct("*")).alias("item"),
        (F.spark_partition_id() % _N_MERGE_PARTITIONS).alias("merger"),
    )
    partial_sketches = items.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n_calls"),
    )
    return (
        merged_sketch.selectExpr(
            "n_calls", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("n_calls") * (0.75 * min_share))
        .select(F.from_json("item", mutations.schema).alias("mutation"), "count")
        .selectExpr("mutation.*", "count AS approx_calls")
    )
