"""Cluster each tumour's variant allele fractions (VAFs) into a main clone and a subclone.

Clustering uses k-means with k=2. Each run is first aggregated to its distinct VAFs and their
counts. Nearly all runs then fit in a single row and are clustered with no further shuffle. The
rare runs with more distinct values stay distributed and need one aggregation per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.functions.numbers import is_fraction
from oncoloom.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    alias_columns,
)
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

MAX_VALUES_PER_ROW = 20_000


def _build_cluster_state(
    n_low: Column, low_sum: Column, previous_n_low: Column
) -> Column:
    """Build a run's k-means state from its low cluster. Requires ``n_calls`` and ``vaf_sum``."""
    return F.struct(
        *alias_columns(
            n_low=n_low,
            low_vaf=F.try_divide(low_sum, n_low),
            high_vaf=F.try_divide(F.col("vaf_sum") - low_sum, F.col("n_calls") - n_low),
            settled=n_low == previous_n_low,
        )
    )


def _midpoint(state: Column) -> Column:
    return (state["low_vaf"] + state["high_vaf"]) / 2


def _initialize_clusters(
    vaf_counts: DataFrame, min_calls: int, *extra_aggs: Column
) -> DataFrame:
    initial_state = "struct(0L AS n_low, min(vaf) AS low_vaf, max(vaf) AS high_vaf, false AS settled)"
    runs = vaf_counts.groupBy(*RUN_KEY).agg(
        *alias_columns(
            n_calls=F.sum("count"),
            vaf_sum=F.expr("sum(vaf * count)"),
            state=F.expr(initial_state),
        ),
        *extra_aggs,
    )
    return runs.filter(
        (F.col("n_calls") >= min_calls) & F.expr("state.low_vaf < state.high_vaf")
    )


def _run_kmeans_in_row(vaf_counts: DataFrame, min_calls: int) -> DataFrame:
    def update_clusters(state: Column, _: Column) -> Column:
        low_cluster = F.filter("values", lambda value: value["vaf"] <= _midpoint(state))
        next_state = F.aggregate(
            low_cluster,
            F.expr("struct(0L AS n, 0D AS total)"),
            lambda acc, value: F.struct(
                (acc["n"] + value["count"]).alias("n"),
                (acc["total"] + value["vaf"] * value["count"]).alias("total"),
            ),
            lambda acc: _build_cluster_state(acc["n"], acc["total"], state["n_low"]),
        )
        return F.when(state["settled"], state).otherwise(next_state)

    # The cluster boundary moves monotonically, so one iteration per value guarantees convergence.
    values_agg = F.collect_list(F.struct("vaf", "count")).alias("values")
    runs = _initialize_clusters(vaf_counts, min_calls, values_agg)
    return runs.withColumn(
        "state", F.aggregate("values", "state", update_clusters)
    ).drop("values")


def _run_kmeans_distributed(vaf_counts: DataFrame, min_calls: int) -> DataFrame:
    vaf_counts = materialize(vaf_counts)
    runs = materialize(_initialize_clusters(vaf_counts, min_calls))
    while not runs.filter("NOT state.settled").isEmpty():
        low_cluster = skew_safe_join(vaf_counts, runs, RUN_KEY).filter(
            F.col("vaf") <= _midpoint(F.col("state"))
        )
        next_state = _build_cluster_state(
            F.sum("count"), F.expr("sum(vaf * count)"), F.max("state.n_low")
        )
        per_run = low_cluster.groupBy(*RUN_KEY, "n_calls", "vaf_sum")
        runs = materialize(per_run.agg(next_state.alias("state")))
    return runs


def split_clones(
    variants: DataFrame,
    min_calls: int = 10,
    max_values_per_row: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Return the size and mean of the low and high VAF clusters of each run's PASS calls.

    Centroids start at the minimum and maximum VAF and are updated until no assignment changes.
    Runs with fewer than ``min_calls`` VAFs in [0, 1], or only one distinct VAF, are excluded.
    """
    vaf_counts = materialize(
        variants.filter(is_pass() & is_fraction("vaf"))
        .groupBy(*RUN_KEY, F.col("vaf").cast("double").alias("vaf"))
        .count()
    )
    run_sizes = vaf_counts.groupBy(*RUN_KEY).count()
    large_runs = broadcast_if_small(
        run_sizes.filter(F.col("count") > max_values_per_row).select(*RUN_KEY)
    )
    runs = _run_kmeans_in_row(
        skew_safe_join(vaf_counts, large_runs, RUN_KEY, "left_anti"), min_calls
    )
    if not large_runs.isEmpty():
        large_run_vafs = skew_safe_join(vaf_counts, large_runs, RUN_KEY, "left_semi")
        runs = runs.unionByName(_run_kmeans_distributed(large_run_vafs, min_calls))
    n_high = "n_calls - state.n_low AS n_high"
    return runs.selectExpr(
        *RUN_KEY, "state.n_low", n_high, "state.low_vaf", "state.high_vaf"
    )
