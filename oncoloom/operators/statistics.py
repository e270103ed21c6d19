"""Exact order statistics and significance tests that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.operators.relational import skew_safe_join

SMALLEST_P_VALUE = 1e-300

# P-values are ranked within equal-width log-scale buckets (bands), at most about 22,000 of them.
_BANDS_PER_LOG_UNIT = 32


def with_median_and_percentile(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the exact group ``median`` and the value's ``percentile`` to each histogram row.

    The histogram has one row per group and distinct value, so the window processes distinct
    values rather than raw rows. Null values are ignored. ``percentile`` is the fraction of the
    group at or below the value.
    """
    group_window = Window.partitionBy(*group_cols)
    weight_sum = F.sum(F.when(F.isnotnull(value_col), F.col(weight_col)))
    cumulative = histogram.withColumns(
        {
            "_n_up_to": weight_sum.over(group_window.orderBy(value_col)),
            "_n": weight_sum.over(group_window),
        }
    )
    lower = F.min(F.expr(f"if(2 * _n_up_to >= _n, double({value_col}), NULL)")).over(
        group_window
    )
    upper = F.min(F.expr(f"if(2 * _n_up_to > _n, double({value_col}), NULL)")).over(
        group_window
    )
    return cumulative.withColumns(
        {"median": (lower + upper) / 2, "percentile": F.try_divide("_n_up_to", "_n")}
    ).drop("_n_up_to", "_n")


def chi_square(n_both: str, n_first: str, n_second: str, n_total: str) -> Column:
    """Compute Pearson's chi-square for a 2x2 contingency table from one cell and the marginals.

    The result is 0 if any marginal total is 0.
    """
    both, first, second, total = (
        F.col(name).cast("double") for name in (n_both, n_first, n_second, n_total)
    )
    marginal_product = first * (total - first) * second * (total - second)
    statistic = F.try_divide(
        total * F.pow(both * total - first * second, 2), marginal_product
    )
    return F.coalesce(statistic, F.lit(0.0))


def chi_square_p_value(statistic_col: str) -> Column:
    """Return the upper-tail p-value for one degree of freedom, floored at ``SMALLEST_P_VALUE``."""
    # Spark SQL has no error function, but Spark ships with Commons Math.
    erfc = F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc")
    p_value = F.java_method(*erfc, F.sqrt(F.col(statistic_col) / 2)).cast("double")
    return F.greatest(p_value, F.lit(SMALLEST_P_VALUE))


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value``, which must be positive.

    The method needs a global rank and running minimum. Both are computed within p-value bands
    and then corrected with per-band aggregates, so only those aggregates go to a single partition.
    ``tests`` is scanned several times and should be materialized.
    """
    band_window = Window.partitionBy("band")
    lower_bands_window = Window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_bands_window = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    band = F.floor(F.ln("p_value") * _BANDS_PER_LOG_UNIT).alias("band")
    p_value_counts = tests.groupBy(band, "p_value").agg(F.count("*").alias("n_tied"))
    offsets = p_value_counts.groupBy("band").agg(F.sum("n_tied").alias("n_in_band"))
    offsets = offsets.select(
        "band",
        F.coalesce(F.sum("n_in_band").over(lower_bands_window), F.lit(0)).alias(
            "n_before"
        ),
        F.sum("n_in_band").over(Window.partitionBy()).alias("n_tests"),
    )
    rank = F.col("n_before") + F.sum("n_tied").over(band_window.orderBy("p_value"))
    scaled = p_value_counts.join(F.broadcast(offsets), "band").select(
        "band", "p_value", (F.col("p_value") * F.col("n_tests") / rank).alias("scaled")
    )
    upper_bounds = scaled.groupBy("band").agg(F.min("scaled").alias("lowest"))
    upper_bounds = upper_bounds.select(
        "band", F.min("lowest").over(higher_bands_window).alias("ceiling")
    )
    running_min = F.min("scaled").over(band_window.orderBy(F.desc("p_value")))
    adjusted = scaled.join(F.broadcast(upper_bounds), "band").select(
        "p_value", F.least(running_min, "ceiling", F.lit(1.0)).alias("q_value")
    )
    return skew_safe_join(tests, adjusted, ["p_value"])
