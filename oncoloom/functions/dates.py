"""Parse manually entered dates in multiple formats.

Formats are regular expressions rather than ``to_date`` patterns, whose leniency depends on session
settings. The first matching format identifies the year, month and day tokens, and a single cast
then validates the date. In a format, ``{Y}`` is a four-digit year and ``{YY}`` a two-digit year,
``{M}`` and ``{D}`` have one or two digits, ``{Month}`` is an English month name and ``{Quarter}``
is Q1 to Q4.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.functions.text import collapse_whitespace, lookup_value, whole

MONTHS = (
    "january february march april may june july august september october november december"
).split()
MONTH_NAME = "(?i:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"

# Accepted formats in priority order: month-first applies only if day-first does not match.
EXACT_DATE_FORMATS = (
    "{Y}-{M}-{D}",
    "{Y}/{M}/{D}",
    "{D}/{M}/{Y}",
    "{M}/{D}/{Y}",
    "{D}-{M}-{Y}",
    "{M}-{D}-{Y}",
    r"{D}\.{M}\.{Y}",
    "{Month} {D},? {Y}",
    "{D} {Month} {Y}",
    "{D}-{Month}-{Y}",
)

# Formats for the output of ``normalize_date_text``, grouped by date precision.
LENIENT_DATE_FORMATS = {
    "day": (
        "{Y} {M} {D}",
        "{D} {M} {Y}",
        "{M} {D} {Y}",
        "{D} {Month} {Y}",
        "{Month} {D} {Y}",
        "{Y} {Month} {D}",
        "{D} {M} {YY}",
        "{M} {D} {YY}",
        "{D} {Month} {YY}",
        "{Month} {D} {YY}",
    ),
    "month": ("{Month} {Y}", "{Y} {Month}", "{M} {Y}", "{Y} {M}"),
    "quarter": ("{Quarter} {Y}", "{Y} {Quarter}"),
    "year": ("(?=19|20){Y}",),
}

_YEAR_PATTERNS = {"Y": r"(?!0000)\d{4}", "YY": r"\d{2}"}
_MONTH_PATTERNS = {
    "M": "(?:0?[1-9]|1[0-2])",
    "Month": MONTH_NAME,
    "Quarter": "[Qq][1-4]",
}
_DAY_PATTERNS = {"D": r"\d{1,2}"}

_MONTH_NUMBERS = {name[:3]: str(number) for number, name in enumerate(MONTHS, start=1)}
_MONTH_NUMBERS |= {"q1": "1", "q2": "4", "q3": "7", "q4": "10"}

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_CENTURY_PIVOT = "69"

# Text that can be removed without changing the date: a weekday, a time of day, an ordinal suffix,
# "of", and the last letter of "Sept".
_NOISE_PATTERNS = (
    r"\A(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[.,]* ",
    r"(?:,? (?:at )?|(?<=\d)T)\d{1,2}:\d{2}[\d:.]*(?: ?[ap]m)?(?: ?(?:z|utc|[+-][\d:]+))?\z",
    r"(?<=\d)(?:st|nd|rd|th)\b",
    r" of\b",
    r"(?<=sep)t(?![a-z])",
)
_TOKEN_BOUNDARY = r"[-/.,' ]++|(?<=\d)(?=[A-Za-z])|(?<=[A-Za-z]{3})(?=\d)"


def matches_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return whether the text fully matches any of the date formats."""
    return text.rlike(
        whole(
            "|".join(formats).format(
                **_YEAR_PATTERNS, **_MONTH_PATTERNS, **_DAY_PATTERNS
            )
        )
    )


def _token_positions(fmt: str) -> Column:
    """Return the indices of a format's year, month and day tokens, with -1 for a missing part."""
    tokens = re.findall(r"{(\w+)}", fmt)
    positions = [
        next(
            (position for position, token in enumerate(tokens) if token in patterns), -1
        )
        for patterns in (_YEAR_PATTERNS, _MONTH_PATTERNS, _DAY_PATTERNS)
    ]
    return F.expr(f"array{tuple(positions)}")


def parse_date(
    column: Column | str, formats: Sequence[str] = EXACT_DATE_FORMATS
) -> Column:
    """Parse a date using the first fully matching format; return null if unmatched or invalid.

    A missing month or day defaults to 1, never to the current date, so results are deterministic.
    """
    text = collapse_whitespace(column)
    tokens = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0)
    positions = F.coalesce(
        *[
            F.when(matches_date_format(text, [fmt]), _token_positions(fmt))
            for fmt in formats
        ]
    )
    year, month, day = (F.get(tokens, F.get(positions, part)) for part in range(3))
    if any("{YY}" in fmt for fmt in formats):
        century = (
            F.when(F.length(year) > 2, "")
            .when(year >= _CENTURY_PIVOT, "19")
            .otherwise("20")
        )
        year = F.concat(century, year)
    month = F.coalesce(
        lookup_value(F.lower(F.left(month, F.lit(3))), _MONTH_NUMBERS), month
    )
    default, dash = F.lit("1"), F.lit("-")
    iso_date = F.concat(
        year, dash, F.coalesce(month, default), dash, F.coalesce(day, default)
    )
    return iso_date.try_cast("date")


def normalize_date_text(column: Column | str) -> Column:
    """Remove weekdays, times and ordinal suffixes, and separate date tokens with single spaces."""
    text = F.regexp_replace(
        collapse_whitespace(column), "(?i)" + "|".join(_NOISE_PATTERNS), ""
    )
    text = F.regexp_replace(text, whole(r"(\d{4})(\d{2})(\d{2})"), "$1 $2 $3")
    return F.trim(F.regexp_replace(text, _TOKEN_BOUNDARY, " "))
