"""Validate and parse VCF text.

The input has one row per line: ``dir_path``, ``file_name``, ``line_no`` and ``line``. Lines are
validated and parsed within their input partition. Only the names of failed files are shuffled,
so even a large file is processed in parallel across all partitions that hold its lines.

Expressions that take no arguments are cached, because building them takes hundreds of JVM calls.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions import vcf
from oncoloom.functions.calls import severity_rank
from oncoloom.functions.numbers import as_fraction, parse_integer, parse_number
from oncoloom.functions.paths import batch_of_directory, sample_of_file
from oncoloom.operators import relational
from oncoloom.operators.evaluation import with_pushdown_barrier, add_codegen_barrier
from oncoloom.operators.relational import skew_safe_join, alias_columns
from oncoloom.schema import FILE_KEY, LINE_KEY, MUTATION_KEY, VARIANT_FIELDS
from oncoloom.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# The columns of a single-sample VCF record, in order.
COLUMNS = [
    "CHROM",
    "POS",
    "ID",
    "REF",
    "ALT",
    "QUAL",
    "FILTER",
    "INFO",
    "FORMAT",
    "SAMPLE",
]

# Errors that reject the whole file. Other errors reject only the affected line.
FATAL_REASONS = ["encoding", "bare_csq", "bad_pos"]

ANNOTATION_FIELDS = [
    *["caller", "max_pop_af", "hotspot", "ccf", "gnomad_af_popmax"],
    *vcf.CONSEQUENCE_FIELDS,
]
GENOTYPE_FIELDS = ["gt", "ad_ref", "ad_alt", "dp", "vaf"]
_FREQUENCY_FIELDS = ["max_pop_af", "ccf", "gnomad_af_popmax"]


@cache
def is_data_line() -> Column:
    """Check whether the line is neither empty nor a header, regardless of its position."""
    line = F.col("line")
    return (line != "") & ~line.startswith("#")


@cache
def is_undecodable() -> Column:
    """Check whether the line contained invalid UTF-8 bytes."""
    return F.col("line").contains("\N{REPLACEMENT CHARACTER}")


@cache
def is_fatal() -> Column:
    """Check whether a classified line causes its file to be rejected; null for a valid line."""
    return F.col("reason").isin(FATAL_REASONS)


def cell(name: str) -> Column:
    """Return the raw value of one of the ``COLUMNS`` of a classified line."""
    return F.get("cells", COLUMNS.index(name))


def get_format_value(key: str) -> Column:
    """Return a valid record's raw value for a FORMAT key, or null if the key is missing."""
    return vcf.format_value("format_keys", "format_values", key)


def _entry(key: str) -> Column:
    return vcf.info_entry(F.col("info"), F.lit(key))


@cache
def _rejection_reason() -> Column:
    return (
        F.when(is_undecodable(), "encoding")
        .when(~is_data_line(), None)
        .when(F.size("cells") != len(COLUMNS), "column_count")
        .when(vcf.last_entry_is_flag(cell("INFO"), "CSQ"), "bare_csq")
        .when(
            vcf.count_format_fields(cell("FORMAT"))
            != vcf.count_format_fields(cell("SAMPLE")),
            "format_length",
        )
        .when(parse_integer(cell("POS"), "bigint").isNull(), "bad_pos")
    )


@cache
def fault_sizes() -> list[Column]:
    """Return ``n_expected`` and ``n_found`` for a classified line with a field count mismatch."""

    def count_fields(n_columns: Column | int, column_name: str) -> Column:
        n_fields = vcf.count_format_fields(cell(column_name))
        reason = F.col("reason")
        return F.when(reason == "column_count", n_columns).when(
            reason == "format_length", n_fields
        )

    return alias_columns(
        n_expected=count_fields(len(COLUMNS), "FORMAT"),
        n_found=count_fields(F.size("cells"), "SAMPLE"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line and add ``reason``: its first error, or null. Supports streaming input."""
    return with_pushdown_barrier(
        with_pushdown_barrier(lines, cells=F.split("line", "\t")),
        reason=_rejection_reason(),
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Classify lines and return those that fail validation."""
    return classify_lines(lines.filter(is_data_line() | is_undecodable())).filter(
        "reason IS NOT NULL"
    )


@cache
def _field_lookup_columns() -> dict[str, Column]:
    return {
        "info": vcf.index_info(cell("INFO")),
        "format_keys": vcf.split_fields_reversed(cell("FORMAT")),
        "format_values": vcf.split_fields_reversed(cell("SAMPLE")),
    }


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Classify data lines and return the valid ones, even if their file has a fatal error."""
    valid_lines = classify_lines(lines.filter(is_data_line())).filter("reason IS NULL")
    return add_codegen_barrier(valid_lines.drop("reason")).withColumns(
        _field_lookup_columns()
    )


def flag_failed_files(lines: DataFrame) -> DataFrame:
    """Return one row per non-empty file, with ``failed`` set if any line has a fatal error."""
    failed = F.bool_or(is_fatal().eqNullSafe(True)).alias("failed")
    return classify_lines(lines).groupBy(*FILE_KEY).agg(failed)


def transform_excluding_files(
    lines: DataFrame, excluded_files: DataFrame, transform: Transform
) -> DataFrame:
    """Apply ``transform``, which must preserve ``FILE_KEY``, to lines not in ``excluded_files``.

    The anti join runs before the transform if the file names can be broadcast. Otherwise it runs
    afterwards, so that only the transform's output is shuffled and never the raw text.
    """
    excluded_files = materialize(excluded_files.select(*FILE_KEY))
    if relational.is_small(excluded_files):
        return transform(
            skew_safe_join(lines, F.broadcast(excluded_files), FILE_KEY, "left_anti")
        )
    return skew_safe_join(
        add_codegen_barrier(transform(lines)), excluded_files, FILE_KEY, "left_anti"
    )


def transform_accepted_records(
    lines: DataFrame, transform: Transform, failed: DataFrame | None = None
) -> DataFrame:
    """Apply ``transform`` to the valid records of files with no fatal errors.

    Unless the ``failed`` files are given, the lines are scanned eagerly to find them, and again
    when the result is evaluated. That is cheaper than shuffling by file or caching a parsed copy.
    """
    if failed is None:
        failed = (
            get_invalid_lines(lines).filter(is_fatal()).select(*FILE_KEY).distinct()
        )
    return transform_excluding_files(
        lines, failed, lambda df: transform(get_valid_records(df))
    )


@cache
def _split_compound_values() -> dict[str, Column]:
    """Return expressions that split the CSQ and AD values into their subfields."""
    return {
        "consequence_pieces": vcf.split_consequence(vcf.entry_value(_entry("CSQ"))),
        "depths": F.split(get_format_value("AD"), ",", 2),
    }


@cache
def _extract_raw_fields() -> dict[str, Column]:
    """Map each field name to the expression that extracts its raw value from a record."""
    raw_fields = {
        "sample_id": sample_of_file(),
        "batch_id": batch_of_directory(),
        "chrom": cell("CHROM"),
        "pos": cell("POS"),
        "vcf_id": cell("ID"),
        "ref": cell("REF"),
        "alt": cell("ALT"),
        "qual": cell("QUAL"),
        "filter": cell("FILTER"),
        "caller": _entry("CALLER"),
        "max_pop_af": _entry("MAX_POP_AF"),
        "hotspot": _entry("HOTSPOT"),
        "ccf": _entry("CCF"),
        "gnomad_af_popmax": _entry("GNOMAD_AF_POPMAX"),
        **vcf.consequence_fields("consequence_pieces"),
        "gt": get_format_value("GT"),
        "ad_ref": F.get("depths", 0),
        "ad_alt": F.get("depths", 1),
        "dp": get_format_value("DP"),
        "vaf": get_format_value("VAF"),
    }
    return dict(zip(raw_fields, alias_columns(**raw_fields)))


@cache
def _extract_info_values() -> dict[str, Column]:
    return {
        name: vcf.entry_value(F.col(name)) for name in ("caller", *_FREQUENCY_FIELDS)
    }


@cache
def _parse_field_values() -> dict[str, Column]:
    """Return expressions that parse raw fields into typed values. Unlisted fields are unchanged."""
    return {
        "pos": parse_integer("pos", "bigint"),
        "vcf_id": F.nullif("vcf_id", F.lit(".")),
        "qual": parse_number("qual").cast("float"),
        "hotspot": vcf.entry_is_set(F.col("hotspot")),
        **{name: parse_number(name).cast("float") for name in _FREQUENCY_FIELDS},
        "ad_ref": parse_integer("ad_ref"),
        "ad_alt": parse_integer("ad_alt"),
        "dp": parse_integer("dp"),
        "vaf": as_fraction(parse_number("vaf")).cast("float"),
    }


@cache
def _nullify_partial_allele_depths() -> dict[str, Column]:
    has_both_depths = F.isnotnull("ad_ref") & F.isnotnull("ad_alt")
    return {name: F.when(has_both_depths, F.col(name)) for name in ("ad_ref", "ad_alt")}


def decode(
    records: DataFrame,
    fields: Sequence[str] = VARIANT_FIELDS,
    keep: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Parse valid records, returning the ``keep`` columns followed by the typed ``fields``.

    Request only the fields you need: any dropped afterwards will already have been extracted.
    """
    raw_fields = [_extract_raw_fields()[name] for name in fields]
    df = add_codegen_barrier(
        records.withColumns(_split_compound_values()).select(*keep, *raw_fields)
    )
    for field_exprs in (
        _extract_info_values(),
        _parse_field_values(),
        _nullify_partial_allele_depths(),
    ):
        df = df.withColumns(
            {name: expr for name, expr in field_exprs.items() if name in fields}
        )
    return df


def report_rejected_lines(lines: DataFrame) -> DataFrame:
    """Report each invalid line's location, rejection reason and whether it is fatal to its file."""
    fatal = is_fatal().alias("fatal")
    return get_invalid_lines(lines).select(*LINE_KEY, "reason", fatal, *fault_sizes())


def info_entries(records: DataFrame) -> DataFrame:
    """Explode INFO into one row per record and key, including keys outside the curated schema."""
    entry = vcf.info_entry(F.col("info"), F.col("info_key"))
    return records.withColumn("info_key", F.explode(vcf.info_keys("info"))).select(
        *LINE_KEY,
        "info_key",
        *alias_columns(
            info_value=vcf.entry_value(entry), is_flag=vcf.entry_is_flag(entry)
        ),
    )


def all_consequences(records: DataFrame) -> DataFrame:
    """Explode CSQ into one row per entry, flagging each record's most severe (first on ties)."""

    def rank_annotation(annotation: Column) -> Column:
        impact = vcf.consequence_fields(vcf.split_consequence(annotation))["impact"]
        return F.when(annotation != "", severity_rank(impact))

    annotations = F.split(vcf.entry_value(_entry("CSQ")), ",")
    # Skip ranking in the common single-entry case, where that entry is the most severe.
    ranks = F.when(
        F.size("annotations") > 1, F.transform("annotations", rank_annotation)
    )
    entries = with_pushdown_barrier(
        with_pushdown_barrier(records, annotations=annotations), ranks=ranks
    ).select(
        *LINE_KEY,
        F.expr("coalesce(array_position(ranks, array_min(ranks)), 1) AS worst_no"),
        F.posexplode("annotations").alias("position", "annotation"),
    )
    entries = entries.filter("annotation <> ''").withColumns(
        {
            "entry_no": F.col("position") + 1,
            "pieces": vcf.split_consequence("annotation"),
        }
    )
    return entries.select(
        *LINE_KEY,
        "entry_no",
        *alias_columns(
            **vcf.consequence_fields("pieces"),
            most_severe=F.expr("entry_no = worst_no"),
        ),
    )


def split_alleles(records: DataFrame) -> DataFrame:
    """Explode ALT into one row per allele, numbered from 1, with its allelic depths.

    The depths are null unless AD has one value for the reference allele and one per ALT allele.
    """
    sites = records.select(
        *LINE_KEY,
        *alias_columns(
            chrom=cell("CHROM"),
            pos=parse_integer(cell("POS"), "bigint"),
            ref=cell("REF"),
            alleles=F.split(cell("ALT"), ","),
            depths=F.split(get_format_value("AD"), ","),
        ),
    )
    depths = F.when(F.size("depths") == F.size("alleles") + 1, F.col("depths"))
    allele_no = F.col("position") + 1
    return sites.select("*", F.posexplode("alleles").alias("position", "alt")).select(
        *LINE_KEY,
        *alias_columns(allele_no=allele_no, n_alleles=F.size("alleles")),
        *MUTATION_KEY,
        parse_integer(F.get(depths, 0)).alias("ad_ref"),
        parse_integer(F.get(depths, allele_no)).alias("ad_alt"),
    )
