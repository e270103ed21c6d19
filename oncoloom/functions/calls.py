"""Predicates on stored variant calls and samples, shared across queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoloom.functions.text import lookup_value

PASS = "PASS"
# Impact tiers, most severe first.
IMPACTS = ["HIGH", "MODERATE", "LOW", "MODIFIER"]
BASES = ["A", "C", "G", "T"]


def is_pass() -> Column:
    """Return whether the call passed the variant caller's filters."""
    return F.col("filter") == PASS


def is_protein_altering() -> Column:
    """Return whether the call is PASS and is predicted to alter the protein."""
    return is_pass() & F.col("impact").isin("HIGH", "MODERATE")


def is_single_base() -> Column:
    """Return whether both alleles are a single unambiguous base."""
    return F.col("ref").isin(BASES) & F.col("alt").isin(BASES)


def has_gene() -> Column:
    """Return whether the call is annotated with a gene."""
    return F.isnotnull("gene")


def passed_qc() -> Column:
    """Return whether the sample passed QC; an unknown status does not count as a pass."""
    return F.col("qc_status") == PASS


def has_usable_purity() -> Column:
    """Return whether the sample's tumour purity is in the valid range (0, 1]."""
    purity = F.col("tumor_purity")
    return (purity > 0) & (purity <= 1)


def severity_rank(impact: Column) -> Column:
    """Rank an impact tier from 0 (most severe); unknown or null tiers get ``len(IMPACTS)``."""
    ranks = {tier: rank for rank, tier in enumerate(IMPACTS)}
    return F.coalesce(lookup_value(impact, ranks), F.lit(len(IMPACTS)))
