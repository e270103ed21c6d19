"""Whitespace and regex helpers for manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters stripped from both ends of a value: whitespace and the ASCII separators.
PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# The same two sets, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}"
PADDING_CLASS = SPACE_CLASS + r"\x1c-\x1f"

OPTIONAL_PADDING_PATTERN = f"[{PADDING_CLASS}]*+"


def strip(text: Column | str) -> Column:
    """Remove padding from both ends. ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(PADDING))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only padding."""
    return null_to_empty(strip(text)) == ""


def collapse_whitespace(text: Column | str) -> Column:
    """Strip the text and replace each run of whitespace with a single space."""
    return F.regexp_replace(strip(text), f"[{SPACE_CLASS}]+", " ")


def whole(pattern: str) -> str:
    """Anchor a pattern at both ends. ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def lookup_value(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up the key in a small static map of simple literals; return null if not found."""
    entries = ", ".join(f"{map_key!r}, {value!r}" for map_key, value in mapping.items())
    return F.try_element_at(F.expr(f"map({entries})"), key)
