"""Expressions that parse the INFO, CSQ and FORMAT columns of a VCF record.

For duplicate keys, the last occurrence is used. That rules out ``str_to_map`` and
``map_from_arrays``, which raise on duplicate keys, while higher-order functions would disable
codegen for the decoder. Entries are therefore looked up in reverse order instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.functions.text import (
    OPTIONAL_PADDING_PATTERN,
    PADDING_CLASS,
    empty_to_null,
)

# The pipe-separated fields of a consequence annotation, in order. Older files end at "exon".
CONSEQUENCE_FIELDS = [
    "gene",
    "consequence",
    "impact",
    "hgvsc",
    "hgvsp",
    "exon",
    "mane_select",
]

# Matching word characters first is only an optimization: it is much faster than the full class.
_KEY_PATTERN = rf"\w*+(?:{OPTIONAL_PADDING_PATTERN}[^;={PADDING_CLASS}]++)*+"
# Matches a semicolon, any blank entries, and the next key with its trailing padding.
_ENTRY_START_PATTERN = (
    f";[;{PADDING_CLASS}]*+({_KEY_PATTERN}){OPTIONAL_PADDING_PATTERN}"
)


def index_info(info: Column) -> Column:
    """Split INFO into an array for key lookups, with entries in reverse order.

    Each entry yields two elements: the text after the key, then the stripped key prefixed with
    ``;``. VCF columns cannot contain tabs, so a tab is a safe delimiter.
    """
    # The trailing semicolon gives every record one blank last entry, which the slice drops.
    delimited = F.regexp_replace(
        F.concat(F.lit(";"), info, F.lit(";")), _ENTRY_START_PATTERN, "\t;$1\t"
    )
    return F.slice(F.reverse(F.split(delimited, "\t")), 3, 2**30)


def info_keys(info_index: Column | str) -> Column:
    """Return the distinct keys of an indexed INFO column."""
    keys = F.regexp_extract_all(F.array_join(info_index, "\t"), F.lit(r";([^\t]*+)"), 1)
    return F.array_distinct(keys)


def info_entry(info_index: Column, key: Column) -> Column:
    """Look up a key's last occurrence: ``=value``, ``''`` for a flag, or null if absent."""
    return F.get(
        info_index,
        F.array_position(info_index, F.concat(F.lit(";"), key)).cast("int") - 2,
    )


def entry_is_flag(entry: Column) -> Column:
    """Return whether the entry is a flag (a key without ``=``)."""
    return entry == ""


def last_entry_is_flag(info: Column, key: str) -> Column:
    """Return whether the last occurrence of a key in a raw INFO column is a flag."""
    key_pattern = f"{OPTIONAL_PADDING_PATTERN}{key}{OPTIONAL_PADDING_PATTERN}"
    last_flag_pattern = (
        rf"(?s)(?:\A|;){key_pattern}(?![^;])(?!.*;{key_pattern}(?![^;=]))"
    )
    ends_with_value = F.substring_index(info, ";", -1).startswith(f"{key}=")
    # Predicates are ordered cheapest first; the first three rule out nearly every record.
    may_be_flag = info.contains(key) & ~ends_with_value & info.rlike(f"{key}(?!=)")
    return may_be_flag & info.rlike(last_flag_pattern)


def entry_value(entry: Column) -> Column:
    """Return the raw text after ``=``, or null for a flag or an absent key."""
    return F.when(entry != "", F.substr(entry, F.lit(2)))


def entry_is_set(entry: Column) -> Column:
    """Return whether the entry is a flag or has a non-empty value, including ``0``; never null."""
    return F.coalesce(entry != "=", F.lit(False))


def split_consequence(annotation: Column | str) -> Column:
    """Split a consequence annotation into its pipe-separated fields."""
    return F.split(annotation, r"\|")


def consequence_fields(fields: Column | str) -> dict[str, Column]:
    """Return the fields of a split annotation by name; missing or empty fields are null."""
    return {
        name: empty_to_null(F.get(fields, position))
        for position, name in enumerate(CONSEQUENCE_FIELDS)
    }


def count_format_fields(column: Column) -> Column:
    """Count the colon-separated fields in the FORMAT or sample column, including empty ones."""
    return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(":"))) + 1


def split_fields_reversed(column: Column) -> Column:
    """Split the FORMAT or sample column on colons and return the fields in reverse order."""
    return F.reverse(F.split(column, ":"))


def format_value(keys: Column | str, values: Column | str, key: str) -> Column:
    """Look up the sample's value for a FORMAT key in the reversed field arrays; null if absent."""
    return F.get(values, F.array_position(keys, key).cast("int") - 1)
