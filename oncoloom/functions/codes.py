"""Normalize coded manifest fields to their canonical values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.functions.numbers import as_fraction, parse_number
from oncoloom.functions.text import empty_to_null, null_to_empty, strip, lookup_value

# Maps lowercase input values to the stored sex code.
SEX_CODES = {"f": "F", "female": "F", "m": "M", "male": "M"}
# Canonical sequencing platform names; matching ignores case, spaces and hyphens.
PLATFORMS = ("NovaSeq 6000", "NovaSeq X")


def clean_identifier(column: Column | str) -> Column:
    """Strip a key column and replace null with ``''`` so that equality joins are null-safe."""
    return null_to_empty(strip(column))


def clean_free_text(column: Column | str) -> Column:
    """Strip a text column and convert empty strings to null."""
    return empty_to_null(strip(column))


def normalize_sex(column: Column | str) -> Column:
    """Normalize sex to ``F`` or ``M``; return null if unrecognized."""
    return lookup_value(F.lower(strip(column)), SEX_CODES)


def normalize_platform(column: Column | str) -> Column:
    """Normalize known platform names; other names are only stripped, and blanks become ``''``."""
    name = clean_identifier(column)
    canonical_names = {
        platform.lower().replace(" ", ""): platform for platform in PLATFORMS
    }
    return F.coalesce(
        lookup_value(F.translate(F.lower(name), " -", ""), canonical_names), name
    )


def parse_purity(column: Column | str) -> Column:
    """Parse tumour purity (``0.45``, ``45%`` or ``45``) as a fraction; return null if invalid."""
    text = strip(column)
    number = parse_number(F.regexp_replace(text, r"%\z", ""))
    return as_fraction(number, is_percent=text.endswith("%")).cast("float")
