"""Run-level profiles: tumour mutation burden and substitution spectrum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_protein_altering, is_pass, is_single_base
from oncoloom.operators.relational import skew_safe_join
from oncoloom.operators.statistics import with_median_and_percentile
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

# The six single-base substitution classes, named from the strand whose reference base is C or T.
SUBSTITUTION_CLASSES = ["c_a", "c_g", "c_t", "t_a", "t_c", "t_g"]


def substitution_class() -> Column:
    """Return one of ``SUBSTITUTION_CLASSES`` for a single-base substitution, otherwise null."""
    substitution = F.concat_ws("_", "ref", "alt")
    forward_strand = F.translate(substitution, "ACGT", "acgt")
    reverse_strand = F.translate(substitution, "ACGT", "tgca")
    return F.when(
        is_single_base() & (F.col("ref") != F.col("alt")),
        F.when(F.col("ref").isin("C", "T"), forward_strand).otherwise(reverse_strand),
    )


def substitution_spectrum(variants: DataFrame) -> DataFrame:
    """Return each run's PASS substitution counts by class and its transition/transversion ratio."""
    substitutions = variants.filter(is_pass()).select(
        *RUN_KEY, substitution_class().alias("change")
    )
    class_counts = [
        F.expr(f"count_if(change = '{name}') AS {name}")
        for name in SUBSTITUTION_CLASSES
    ]
    return (
        substitutions.groupBy(*RUN_KEY)
        .agg(*class_counts, F.count("change").alias("n_substitutions"))
        .filter("n_substitutions > 0")
        .withColumn("ti_tv", F.expr("try_divide(c_t + t_c, c_a + c_g + t_a + t_g)"))
    )


def mutation_burden(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return each run's protein-altering call count, with its tissue median and percentile.

    A run with no calls is excluded because its burden is unknown rather than 0.
    """
    call_counts = variants.groupBy(*RUN_KEY).agg(
        F.count_if(is_pass()).alias("n_pass"),
        F.count_if(is_pass() & F.col("hotspot")).alias("n_hotspot"),
        F.count_if(is_protein_altering()).alias("burden"),
    )
    runs = materialize(samples.select(*RUN_KEY, "tissue").join(call_counts, RUN_KEY))
    histogram = runs.groupBy("tissue", "burden").count()
    tissue_stats = with_median_and_percentile(
        histogram, ["tissue"], "burden", "count"
    ).selectExpr(
        "tissue", "burden", "median AS tissue_median", "percentile AS tissue_percentile"
    )
    return skew_safe_join(runs, tissue_stats, ["tissue", "burden"])
