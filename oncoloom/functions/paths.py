"""Derive metadata for landing area files from the ``dir_path`` and ``file_name`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File naming convention that labs must follow (case-sensitive).
MANIFEST_NAME = "sample_manifest.csv"
VCF_SUFFIX = ".somatic.vcf"


def is_manifest() -> Column:
    """Return whether the file is its directory's manifest."""
    return F.col("file_name") == MANIFEST_NAME


def is_vcf() -> Column:
    """Return whether the file is a sample's somatic VCF."""
    return F.col("file_name").endswith(VCF_SUFFIX)


def file_kind() -> Column:
    """Classify the file as ``manifest``, ``vcf`` or ``other``."""
    return (
        F.when(is_manifest(), "manifest")
        .when(is_vcf(), "vcf")
        .otherwise("other")
        .alias("kind")
    )


def sample_of_file() -> Column:
    """Extract ``sample_id`` from the file name, up to the first dot."""
    return F.substring_index("file_name", ".", 1).alias("sample_id")


def batch_of_directory() -> Column:
    """Extract ``batch_id`` from the last segment of the directory path."""
    return F.substring_index("dir_path", "/", -1).alias("batch_id")
