"""Strict numeric parsers that return null on invalid input, and helpers for fractions.

A plain cast is too lenient for lab data: it accepts ``0.4f`` and ``0x1p3`` as numbers.
Each parser therefore extracts the text that matches its pattern before casting.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.functions.text import OPTIONAL_PADDING_PATTERN, empty_to_null, whole

_INTEGER_PATTERN = r"([+-]?[0-9]++)"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
# A sign on NaN is meaningless and would fail the cast, so it is left out of the capture group.
_NUMBER = rf"(?i)(?:[+-](?=nan))?([+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?|nan))"


def _extract_literal(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(
        text, whole(OPTIONAL_PADDING_PATTERN + pattern + OPTIONAL_PADDING_PATTERN), 1
    )


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign; return null on invalid input or overflow."""
    return empty_to_null(_extract_literal(text, _INTEGER_PATTERN)).try_cast(data_type)


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation, ``nan`` or ``inf`` as a double; null if invalid."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: nearly all values are digits with at most one decimal point and can skip the regex.
    is_plain = F.btrim(text, F.lit(string.digits)).isin("", ".") & (text != ".")
    literal = F.when(is_plain, text).otherwise(_extract_literal(text, _NUMBER))
    return empty_to_null(literal).try_cast("double")


def as_fraction(value: Column, is_percent: Column | bool = False) -> Column:
    """Convert to a fraction, dividing by 100 if ``is_percent`` is true or the value exceeds 1.

    The unit is inferred per value, so 0.8% without a percent flag stays 0.8. Nothing is clamped.
    """
    return value / F.when((value > 1) | is_percent, 100.0).otherwise(1.0)


def is_fraction(name: str) -> Column:
    """Return whether the column is in [0, 1]; false for NaN and null for null."""
    return F.col(name).between(0, 1)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither infinite nor NaN; null for null."""
    return F.abs(value) < float("inf")


def round_float32(name: str, scale: int) -> Column:
    """Round a float32 column from its exact value, with ties away from zero, keeping its name."""
    return F.round(F.col(name).cast("double"), scale).alias(name)


def zero_if_null(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills null counts with 0, e.g. after an outer join."""
    return {name: F.coalesce(name, F.lit(0)) for name in names}
