"""Data quality reports on raw VCF files: headers, fields, duplicate calls, units and controls."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.functions.numbers import is_finite, parse_number
from oncoloom.functions.paths import batch_of_directory, is_vcf, sample_of_file
from oncoloom.functions.text import null_to_empty
from oncoloom.functions.vcf import info_keys
from oncoloom.operators import vcf
from oncoloom.operators.evaluation import with_pushdown_barrier
from oncoloom.operators.relational import (
    skew_safe_join,
    alias_columns,
    union_by_name,
    sum_by_key,
    drop_rare_keys,
)
from oncoloom.schema import CALL_KEY, FILE_KEY, LINE_KEY, MUTATION_KEY
from oncoloom.workspace import materialize

# Prefixes of the two required header lines.
FORMAT_LINE = "##fileformat=VCFv4"
COLUMN_HEADER = "#CHROM"

_DECLARATION_PATTERN = r"\A##(INFO|FORMAT)=<ID=([^,>]*)"
_DECLARED_TYPE_PATTERN = ",Type=([^,>]*)"


def header_flags() -> list[Column]:
    """Return aggregate expressions that check a group of lines for each required header line."""
    line = F.col("line")
    return alias_columns(
        has_fileformat=F.bool_or(line.startswith(FORMAT_LINE)),
        has_column_header=F.bool_or(line.startswith(COLUMN_HEADER)),
    )


def validate_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Check that each listed VCF file is valid UTF-8 and has both required header lines."""
    header_checks = (
        lines.filter(~vcf.is_data_line() | vcf.is_undecodable())
        .groupBy(*FILE_KEY)
        .agg(F.bool_and(~vcf.is_undecodable()).alias("readable"), *header_flags())
    )
    vcf_files = files.filter(is_vcf()).select(*FILE_KEY).distinct()
    return (
        vcf_files.join(header_checks, FILE_KEY, "left")
        .fillna({"readable": True, "has_fileformat": False, "has_column_header": False})
        .withColumn(
            "valid", F.expr("readable AND has_fileformat AND has_column_header")
        )
    )


def find_duplicate_calls(lines: DataFrame) -> DataFrame:
    """Return duplicate calls with their version counts and the line that deduplication keeps."""

    def extract_keys_and_hash(records: DataFrame) -> DataFrame:
        calls = vcf.decode(records, CALL_KEY, keep=[*LINE_KEY, "line"])
        return calls.withColumn("version", F.unhex(F.md5("line"))).drop("line")

    calls = vcf.transform_accepted_records(lines, extract_keys_and_hash)
    call_stats = (
        drop_rare_keys(calls, CALL_KEY, min_rows=2)
        .groupBy(*CALL_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(*FILE_KEY).alias("n_files"),
            F.count_distinct("version").alias("n_versions"),
            F.min(F.struct(*LINE_KEY)).alias("winner"),
        )
    )
    return call_stats.filter("n_lines > 1").select("*", "winner.*").drop("winner")


def _declared_fields(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.filter(
        line.startswith("##") & line.rlike(_DECLARATION_PATTERN)
    ).select(
        *FILE_KEY,
        *alias_columns(
            section=F.regexp_extract(line, _DECLARATION_PATTERN, 1),
            field=F.regexp_extract(line, _DECLARATION_PATTERN, 2),
            type=F.regexp_extract(line, _DECLARED_TYPE_PATTERN, 1),
        ),
    )


def _used_fields(records: DataFrame) -> DataFrame:
    # Most records in a file share the same keys, so deduplicate the key lists before exploding.
    key_lists = records.select(
        *FILE_KEY, info_keys("info").alias("INFO"), F.col("format_keys").alias("FORMAT")
    ).distinct()
    by_section = key_lists.unpivot(FILE_KEY, ["INFO", "FORMAT"], "section", "fields")
    return by_section.select(*FILE_KEY, "section", F.explode("fields").alias("field"))


def build_field_registry(lines: DataFrame) -> DataFrame:
    """Count the files that declare and use each INFO/FORMAT field per batch, and list its types."""
    registry_key = ["batch_id", "section", "field"]
    declarations = _declared_fields(lines)
    usage_per_file = (
        union_by_name(declarations, vcf.transform_accepted_records(lines, _used_fields))
        .filter("field NOT IN ('', '.')")
        .groupBy(*FILE_KEY, "section", "field")
        .agg(
            *alias_columns(
                declares=F.bool_or(F.isnotnull("type")),
                uses=F.bool_or(F.isnull("type")),
            )
        )
    )
    counts = usage_per_file.groupBy(batch_of_directory(), "section", "field").agg(
        F.count_if("declares").alias("n_declaring"),
        F.count_if("uses").alias("n_using"),
        F.count_if(F.expr("uses AND NOT declares")).alias("n_undeclared"),
    )
    types = (
        declarations.filter("type <> ''")
        .groupBy(batch_of_directory(), "section", "field")
        .agg(F.array_join(F.sort_array(F.collect_set("type")), ",").alias("types"))
    )
    return counts.join(types, registry_key, "left").withColumn(
        "types", null_to_empty("types")
    )


def vaf_unit_audit(records: DataFrame) -> DataFrame:
    """Infer each file's VAF unit by majority vote and count the incorrectly decoded values.

    The decoder only divides values above 1 by 100, so 0.8% is read as the fraction 0.8.
    The stored value is still in range, so the error can only be detected at the file level.
    """
    vaf_values = with_pushdown_barrier(
        records, vaf=parse_number(vcf.get_format_value("VAF"))
    )
    counts = (
        vaf_values.filter(is_finite("vaf"))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(F.expr("vaf > 1")).alias("n_above_one"),
            F.count_if(F.expr("vaf > 0 AND vaf <= 1")).alias("n_up_to_one"),
        )
    )
    is_percent = F.expr("2 * n_above_one > n_values")
    return counts.withColumns(
        {
            "unit": F.when(is_percent, "percent").otherwise("fraction"),
            "n_misread": F.when(is_percent, F.col("n_up_to_one")).otherwise(
                F.col("n_above_one")
            ),
        }
    ).drop("n_up_to_one")


def _pass_mutations(records: DataFrame) -> DataFrame:
    calls = vcf.decode(records, [*MUTATION_KEY, "filter"], keep=FILE_KEY)
    return calls.filter(is_pass()).drop("filter").distinct()


def control_concordance(
    files: DataFrame, lines: DataFrame, control_id: str, min_share: float = 0.25
) -> DataFrame:
    """Compare each listed file of a control sample with the consensus of its other files.

    Labs sequence the control in every batch. Among the other files with PASS calls, a consensus
    mutation must PASS in at least ``min_share`` of them, and in at least two if two exist. This
    leave-one-out comparison keeps a file from validating itself or distorting the consensus.

    ``status`` is ``failed`` (a line has a fatal error), ``no_calls`` (no PASS calls),
    ``no_consensus``, ``contaminated`` (most mutations are outside the consensus), ``weak``
    (``recall`` below one third) or otherwise ``concordant``.
    """
    is_control = sample_of_file() == control_id
    control_files = materialize(
        files.filter(is_vcf() & is_control).select(*FILE_KEY).distinct()
    )
    lines = lines.filter(is_control)
    failed_files = materialize(vcf.flag_failed_files(lines).filter("failed"))
    pass_calls = vcf.transform_accepted_records(lines, _pass_mutations, failed_files)
    pass_calls = materialize(
        skew_safe_join(pass_calls, control_files, FILE_KEY, "left_semi")
    )

    n_other_files = pass_calls.select(*FILE_KEY).distinct().count() - 1
    min_support = max(math.ceil(min_share * n_other_files), min(n_other_files, 2), 1)
    support_counts = pass_calls.groupBy(*MUTATION_KEY).agg(
        F.count("*").alias("n_votes")
    )
    common_mutations = materialize(
        support_counts.filter(F.col("n_votes") >= min_support)
    )
    call_flags = skew_safe_join(
        pass_calls, common_mutations, MUTATION_KEY, "left"
    ).selectExpr(
        *FILE_KEY,
        "1 AS n_calls",
        "int(n_votes IS NOT NULL) AS n_common",
        f"int(n_votes > {min_support}) AS n_found",
    )
    status = """CASE WHEN failed THEN 'failed' WHEN n_calls = 0 THEN 'no_calls'
                     WHEN recall IS NULL THEN 'no_consensus'
                     WHEN n_extra > n_found THEN 'contaminated'
                     WHEN n_missed > 2 * n_found THEN 'weak' ELSE 'concordant' END AS status"""
    return (
        sum_by_key(FILE_KEY, control_files, call_flags)
        .join(failed_files, FILE_KEY, "left")
        .withColumn("n_missed", common_mutations.count() - F.col("n_common"))
        .withColumn("n_extra", F.expr("n_calls - n_found"))
        .withColumn("recall", F.expr("try_divide(n_found, n_found + n_missed)"))
        .selectExpr(*FILE_KEY, "n_found", "n_missed", "n_extra", "recall", status)
    )
