"""Detect corrections in re-delivered data. The store is insert-only, so they need manual action."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.relational import skew_safe_join
from oncoloom.schema import (
    CALL_KEY,
    LINE_KEY,
    RUN_KEY,
    SAMPLE_ATTRIBUTES,
    VARIANT_ATTRIBUTES,
)

_CHANGE_TYPE_SQL = """CASE WHEN stored.`{0}` <=> `{0}` THEN NULL
                  WHEN stored.`{0}` IS NULL THEN 'filled'
                  WHEN `{0}` IS NULL THEN 'cleared'
                  ELSE 'changed' END"""


def _diff_fields(
    incoming: DataFrame,
    existing: DataFrame,
    join_keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per incoming ``field`` that differs from the store, with its ``change``."""
    stored = existing.select(*join_keys, F.struct(*fields).alias("stored"))
    stack_args = ", ".join(
        f"'{name}', {_CHANGE_TYPE_SQL.format(name)}" for name in fields
    )
    return (
        skew_safe_join(incoming, stored, join_keys)
        .filter(~F.struct(*fields).eqNullSafe(F.col("stored")))
        .selectExpr("*", f"stack({len(fields)}, {stack_args}) AS (field, change)")
        .filter(F.isnotnull("change"))
    )


def sample_corrections(cleaned: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the cleaned manifest fields filled, cleared or changed relative to stored samples."""
    differences = _diff_fields(cleaned, samples, RUN_KEY, SAMPLE_ATTRIBUTES)
    return differences.select("dir_path", *RUN_KEY, "field", "change")


def call_corrections(decoded: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the decoded VCF fields filled, cleared or changed relative to stored variants."""
    differences = _diff_fields(decoded, variants, CALL_KEY, VARIANT_ATTRIBUTES)
    return differences.select(*LINE_KEY, *CALL_KEY, "field", "change")
