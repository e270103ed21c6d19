"""Data quality checks and trends for the curated tables. Each scans a table once for all metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.functions.calls import IMPACTS, is_pass, passed_qc
from oncoloom.functions.codes import PLATFORMS
from oncoloom.functions.text import whole
from oncoloom.operators.relational import (
    skew_safe_join,
    alias_columns,
    union_by_name,
    sum_by_key,
)
from oncoloom.operators.statistics import with_median_and_percentile
from oncoloom.schema import CALL_KEY, RUN_KEY, SAMPLE_ATTRIBUTES, VARIANT_ATTRIBUTES

SAMPLE_FRACTIONS = ["tumor_purity"]
VARIANT_FRACTIONS = ["vaf", "ccf", "max_pop_af", "gnomad_af_popmax"]

# A data dictionary constraint: a list of allowed values, or a regex the whole value must match.
AllowedValues = list[str] | str
BATCH_NAME_PATTERN = "batch_[0-9]{4}_[0-9]{2}"
SAMPLE_DICTIONARY: dict[str, AllowedValues] = {
    "batch_id": BATCH_NAME_PATTERN,
    "sex_reported": ["F", "M"],
    "sex_inferred": ["F", "M"],
    "sequencing_platform": list(PLATFORMS),
    "qc_status": ["PASS", "FAIL"],
}
VARIANT_DICTIONARY: dict[str, AllowedValues] = {
    "batch_id": BATCH_NAME_PATTERN,
    "chrom": [f"chr{name}" for name in (*range(1, 23), "X", "Y")],
    "filter": ["PASS", "weak_evidence", "low_depth", "germline_risk"],
    "caller": ["mutect2", "strelka2", "mutect2_strelka2"],
    "impact": IMPACTS,
    "exon": "[0-9]+/[0-9]+",
    "gt": ["0/1", "1/1"],
}


def _profile_columns(table: DataFrame, columns: list[str], **metrics: str) -> DataFrame:
    """Compute metrics per batch and column. Each is a SQL aggregate with ``{0}`` for the column."""

    def build_profile_sql(column: str) -> str:
        quoted = f"`{column}`"
        agg_exprs = [
            f"{template.format(quoted)} AS {name}" for name, template in metrics.items()
        ]
        return f"struct('{column}' AS column_name, {', '.join(agg_exprs)})"

    profiles = F.array(
        *[F.expr(build_profile_sql(column)) for column in columns]
    ).alias("profiles")
    return (
        table.groupBy("batch_id").agg(profiles).select("batch_id", F.inline("profiles"))
    )


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def check_fraction_ranges(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Count values outside [0, 1] per batch and fraction column. NaN counts as above 1."""
    metrics = {
        "n_values": "count({0})",
        "n_below": "count_if({0} < 0)",
        "n_above": "count_if({0} > 1)",
    }
    return union_by_name(
        _profile_columns(samples, SAMPLE_FRACTIONS, **metrics),
        _profile_columns(variants, VARIANT_FRACTIONS, **metrics),
    ).selectExpr("column_name", "batch_id", *metrics, "n_below + n_above = 0 AS passed")


def field_coverage(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Count nulls per batch and column, distinguishing unreported from partially null fields."""
    metrics = {"n_rows": "count(*)", "n_null": "count(*) - count({0})"}
    coverage = F.expr(
        "CASE n_null WHEN n_rows THEN 'not_reported' WHEN 0 THEN 'complete' ELSE 'partial' END"
    )
    return union_by_name(
        _with_table_name(
            "samples", _profile_columns(samples, SAMPLE_ATTRIBUTES, **metrics)
        ),
        _with_table_name(
            "variants", _profile_columns(variants, VARIANT_ATTRIBUTES, **metrics)
        ),
    ).withColumn("coverage", coverage)


def _count_violations(
    table: DataFrame, constraints: dict[str, AllowedValues]
) -> DataFrame:
    def get_invalid_value(name: str, allowed: AllowedValues) -> Column:
        value = F.col(name)
        is_valid = (
            value.rlike(whole(allowed))
            if isinstance(allowed, str)
            else value.isin(allowed)
        )
        return F.when(~is_valid, value).alias(name)

    return (
        table.select(
            *[get_invalid_value(name, allowed) for name, allowed in constraints.items()]
        )
        .unpivot([], list(constraints), "column_name", "bad_value")
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"))
    )


def find_dictionary_violations(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the values that violate the data dictionary, with their row counts."""
    return union_by_name(
        _with_table_name("samples", _count_violations(samples, SAMPLE_DICTIONARY)),
        _with_table_name("variants", _count_violations(variants, VARIANT_DICTIONARY)),
    )


def compute_run_totals(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute per-table row counts, PASS count and total depth for each run in either table."""
    call_metrics = alias_columns(
        n_variants=F.lit(1), n_pass=is_pass().cast("int"), sum_dp=F.col("dp")
    )
    return sum_by_key(
        RUN_KEY,
        samples.selectExpr(*RUN_KEY, "1 AS n_sample_rows"),
        variants.select(*RUN_KEY, *call_metrics),
    )


def find_orphan_runs(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the runs present in only one table, which an inner join would drop."""
    unmatched = compute_run_totals(samples, variants).filter(
        "n_sample_rows = 0 OR n_variants = 0"
    )
    known_samples = samples.selectExpr("sample_id", "true AS is_known").distinct()
    problem_sql = """CASE WHEN n_variants = 0 THEN 'no_calls'
                      WHEN is_known THEN 'other_batch'
                      ELSE 'unknown_sample' END AS problem"""
    return skew_safe_join(unmatched, known_samples, ["sample_id"], "left").selectExpr(
        *RUN_KEY, problem_sql, "n_variants", "n_pass"
    )


def find_read_support_conflicts(
    variants: DataFrame, vaf_tolerance: float = 0.05
) -> DataFrame:
    """Return the calls whose allele fraction or depth is inconsistent with their read counts."""
    n_reads = F.col("ad_ref").cast("bigint") + F.col("ad_alt")
    read_vaf = F.try_divide("ad_alt", n_reads)
    checks = alias_columns(
        read_vaf=read_vaf,
        vaf_conflict=F.coalesce(
            F.abs(F.col("vaf") - read_vaf) > vaf_tolerance, F.lit(False)
        ),
        depth_conflict=F.coalesce(F.col("dp") < n_reads, F.lit(False)),
    )
    return (
        variants.filter("ad_ref >= 0 AND ad_alt >= 0 AND (ad_ref > 0 OR ad_alt > 0)")
        .select(*CALL_KEY, "vaf", "dp", *checks)
        .filter("vaf_conflict OR depth_conflict")
    )


def batch_trend(samples: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute run and call pass rates and the exact median depth per platform and batch."""
    group_cols = ["sequencing_platform", "batch_id"]
    run_counts = samples.groupBy(*group_cols).agg(
        F.count("*").alias("n_runs"), F.count_if(passed_qc()).alias("n_good_runs")
    )
    depth_histogram = (
        skew_safe_join(variants, samples, RUN_KEY)
        .groupBy(*group_cols, "dp")
        .agg(F.count("*").alias("n_calls"), F.count_if(is_pass()).alias("n_pass"))
    )
    batch_metrics = (
        union_by_name(
            run_counts,
            with_median_and_percentile(depth_histogram, group_cols, "dp", "n_calls"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_runs) AS n_runs"),
            F.expr("sum(n_good_runs) / sum(n_runs) AS qc_pass_share"),
            F.expr("coalesce(sum(n_calls), 0) AS n_calls"),
            F.expr("sum(n_pass) / sum(n_calls) AS call_pass_share"),
            F.expr("max(median) AS median_dp"),
        )
    )
    platform_window = Window.partitionBy("sequencing_platform").orderBy("batch_id")
    previous_median = F.lag("median_dp").over(platform_window)
    return batch_metrics.withColumn(
        "median_dp_change", F.col("median_dp") - previous_median
    )


def caller_filter_summary(variants: DataFrame) -> DataFrame:
    """Compute call counts, sample counts and means by caller and filter, with all subtotals.

    Calls are pre-aggregated per sample because the cube expands each input row into four.
    """
    sample_totals = variants.groupBy("caller", "filter", "sample_id").agg(
        *alias_columns(
            n_calls=F.count("*"),
            qual_sum=F.sum("qual"),
            n_quals=F.count("qual"),
            vaf_sum=F.sum("vaf"),
            n_vafs=F.count("vaf"),
        )
    )
    metrics = {
        "n_calls": F.sum("n_calls"),
        "n_samples": F.count_distinct("sample_id"),
        "mean_qual": F.try_divide(F.sum("qual_sum"), F.sum("n_quals")),
        "mean_vaf": F.try_divide(F.sum("vaf_sum"), F.sum("n_vafs")),
    }
    grouping_levels = F.lit(["caller_filter", "caller", "filter", "all"])
    return (
        sample_totals.cube("caller", "filter")
        .agg(
            *alias_columns(
                level=F.get(grouping_levels, F.grouping_id().cast("int")), **metrics
            )
        )
        .select("level", "caller", "filter", *metrics)
    )
