"""Clean and deduplicate manifest rows, and report values that could not be parsed.

Input rows have ``dir_path``, ``row_no`` and the manifest's raw values.
"""

from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.functions import codes, dates
from oncoloom.functions.paths import batch_of_directory
from oncoloom.functions.text import is_blank, null_to_empty, lookup_value
from oncoloom.operators.evaluation import with_pushdown_barrier, add_codegen_barrier
from oncoloom.operators.relational import first_per_key, skew_safe_join, alias_columns
from oncoloom.schema import ROW_KEY, RUN_KEY, SAMPLE_FIELDS

MANIFEST_KEY = ["dir_path", *RUN_KEY]

_TYPED_FIELDS = ["collection_date", "tumor_purity"]
_PARSED_FIELDS = [*_TYPED_FIELDS, "sex_reported", "sex_inferred"]
_MONTHS_IN_PERIOD = {"month": 1, "quarter": 3, "year": 12}


@cache
def _cleaning_rules() -> dict[str, Column]:
    rules = {
        "sample_id": codes.clean_identifier("sample_id"),
        "batch_id": codes.clean_identifier("batch_id"),
        "patient_id": codes.clean_free_text("patient_id"),
        "collection_date": dates.parse_date("collection_date"),
        "tissue": F.lower(codes.clean_free_text("tissue")),
        "diagnosis": codes.clean_free_text("diagnosis"),
        "disease_group": codes.clean_free_text("disease_group"),
        "tumor_purity": codes.parse_purity("tumor_purity"),
        "sex_reported": codes.normalize_sex("sex_reported"),
        "sex_inferred": codes.normalize_sex("sex_inferred"),
        "sequencing_platform": codes.normalize_platform("sequencing_platform"),
        "qc_status": F.upper(codes.clean_free_text("qc_status")),
        "notes": codes.clean_free_text("notes"),
        "library_prep": codes.clean_free_text("library_prep"),
    }
    return dict(zip(rules, alias_columns(**rules)))


def _get_cleaned_columns(fields: list[str]) -> list[Column]:
    return [_cleaning_rules()[name] for name in fields]


def _clean_and_score_rows(df: DataFrame) -> DataFrame:
    """Clean every row and add ``completeness`` and ``was_percent``, used to rank duplicates."""
    was_percent = null_to_empty("tumor_purity").contains("%").alias("was_percent")
    completeness_expr = " + ".join(
        f"if(string({name}) <> '', 1, 0)" for name in SAMPLE_FIELDS
    )
    cleaned = add_codegen_barrier(
        df.select(*ROW_KEY, *_get_cleaned_columns(SAMPLE_FIELDS), was_percent)
    )
    return cleaned.withColumn("completeness", F.expr(completeness_expr))


def _deduplication_order() -> list[Column]:
    """Return the sort order: most complete first, then non-percentage purity, then earliest row."""
    return [-F.col("completeness"), F.col("was_percent"), F.col("row_no")]


def clean_and_deduplicate(df: DataFrame) -> DataFrame:
    """Clean all fields and keep the top-ranked row per manifest, sample and batch (no merging)."""
    deduplicated = first_per_key(
        _clean_and_score_rows(df), MANIFEST_KEY, _deduplication_order()
    )
    return deduplicated.drop("was_percent", "completeness")


def get_distinct_keys(df: DataFrame) -> DataFrame:
    """Return the same keys as ``clean_and_deduplicate``, without cleaning the other fields."""
    return df.select("dir_path", *_get_cleaned_columns(RUN_KEY)).distinct()


def clean_text_and_codes(df: DataFrame) -> DataFrame:
    """Normalize the ids, free text and coded fields of every row."""
    text_fields = [name for name in SAMPLE_FIELDS if name not in _TYPED_FIELDS]
    return df.select(*ROW_KEY, *_get_cleaned_columns(text_fields))


def parse_field(df: DataFrame, field: str) -> DataFrame:
    """Parse one field of every row and add a ``status``: ``blank``, ``parsed`` or ``unparsed``."""
    parsed = df.select(
        *ROW_KEY, is_blank(field).alias("blank"), *_get_cleaned_columns([field])
    )
    status = (
        F.when(F.col("blank"), "blank")
        .when(F.isnull(field), "unparsed")
        .otherwise("parsed")
    )
    return parsed.select(*ROW_KEY, field, status.alias("status"))


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the rows with duplicate keys within a manifest, flagging the one that is kept."""
    cleaned_keys = {f"_{name}": _cleaning_rules()[name] for name in RUN_KEY}
    keyed = df.withColumns(cleaned_keys)
    join_keys = ["dir_path", *cleaned_keys]
    duplicates = (
        keyed.groupBy(*join_keys).count().filter("count > 1").select(*join_keys)
    )
    # Duplicate keys are rare, so filter to their rows before cleaning every field.
    scored = _clean_and_score_rows(
        skew_safe_join(keyed, duplicates, join_keys, "left_semi")
    )
    groups = scored.groupBy(*MANIFEST_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min_by("row_no", F.struct(*_deduplication_order())).alias("kept_row_no"),
    )
    return skew_safe_join(scored, groups.filter("n_rows > 1"), MANIFEST_KEY).selectExpr(
        *ROW_KEY,
        *RUN_KEY,
        "n_rows",
        "completeness",
        "was_percent",
        "row_no = kept_row_no AS kept",
    )


def unparsed_values(df: DataFrame) -> DataFrame:
    """Return the raw values of non-blank dates, purities and sex codes that parse to null."""
    raw_values = F.struct(*_PARSED_FIELDS).alias("typed")
    unparsed_exprs = [
        f"if({name} IS NULL, typed.{name}, NULL) AS {name}" for name in _PARSED_FIELDS
    ]
    return (
        add_codegen_barrier(
            df.select(*ROW_KEY, raw_values, *_get_cleaned_columns(_PARSED_FIELDS))
        )
        .selectExpr(*ROW_KEY, *unparsed_exprs)
        .unpivot(ROW_KEY, _PARSED_FIELDS, "field", "raw_value")
        .filter(~is_blank("raw_value"))
    )


def recover_dates(df: DataFrame) -> DataFrame:
    """Propose a date for each non-blank collection date that matches no accepted format.

    The value is parsed as a period from ``collection_date`` to ``latest_date``, with a
    ``precision`` of day, month, quarter or year. Values that are not valid dates, such as
    ``tbd`` or ``31/02/2026``, are returned with ``recovered`` set to false.
    """
    raw_dates = df.select(*ROW_KEY, "collection_date").filter(
        ~is_blank("collection_date")
    )
    raw_dates = with_pushdown_barrier(
        raw_dates, exact=_cleaning_rules()["collection_date"]
    ).filter("exact IS NULL")
    raw_dates = add_codegen_barrier(
        raw_dates.withColumn("text", dates.normalize_date_text("collection_date"))
    )
    formats = dates.LENIENT_DATE_FORMATS
    precision = F.coalesce(
        *[
            F.when(dates.matches_date_format(F.col("text"), formats[p]), p)
            for p in formats
        ]
    )
    n_months = lookup_value(F.col("precision"), _MONTHS_IN_PERIOD)
    return (
        raw_dates.withColumn(
            "start", dates.parse_date("text", list(chain(*formats.values())))
        )
        .withColumn("precision", F.when(F.isnotnull("start"), precision))
        .select(
            *ROW_KEY,
            F.col("collection_date").alias("raw_value"),
            F.col("start").alias("collection_date"),
            F.coalesce(F.add_months("start", n_months) - 1, "start").alias(
                "latest_date"
            ),
            "precision",
            F.isnotnull("start").alias("recovered"),
        )
    )


def with_loose_dates(df: DataFrame) -> DataFrame:
    """Rewrite collection dates that match a lenient day-precision format as ISO dates.

    Cleaning then accepts formats such as two-digit years and times. Partial dates are unchanged.
    """
    normalized = add_codegen_barrier(
        df.withColumn("tokens", dates.normalize_date_text("collection_date"))
    )
    iso_date = dates.parse_date("tokens", dates.LENIENT_DATE_FORMATS["day"]).cast(
        "string"
    )
    rewritten = normalized.withColumn(
        "collection_date", F.coalesce(iso_date, "collection_date")
    )
    return add_codegen_barrier(rewritten.drop("tokens"))


def find_batch_mismatches(df: DataFrame) -> DataFrame:
    """Return the samples with no manifest row whose batch id matches their directory.

    Their calls are stored under the directory's batch id, so they will not join to the sample.
    """
    keys = get_distinct_keys(df).withColumn("directory_batch_id", batch_of_directory())
    matched = keys.filter("batch_id = directory_batch_id").select(
        "dir_path", "sample_id"
    )
    return skew_safe_join(keys, matched, matched.columns, "left_anti")
