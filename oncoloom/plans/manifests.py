"""Queries on the raw manifests delivered by labs."""

from pyspark.sql import DataFrame, SparkSession

from oncoloom.operators import corrections, manifest_csv, manifests
from oncoloom.sources.dataset import Dataset


def manifest_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and deduplicate all manifests, keeping the top-ranked row per sample and batch."""
    return manifests.clean_and_deduplicate(Dataset(spark, folder).manifest_rows)


def manifest_text_and_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the IDs, free text and coded fields of every manifest row."""
    return manifests.clean_text_and_codes(Dataset(spark, folder).manifest_rows)


def manifest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse collection dates in mixed formats, assuming day-first when ambiguous."""
    return manifests.parse_field(
        Dataset(spark, folder).manifest_rows, "collection_date"
    )


def manifest_freeform_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest parsed values for collection dates that match no supported format."""
    return manifests.recover_dates(Dataset(spark, folder).manifest_rows)


def manifest_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Parse tumour purity as a fraction, accepting either fractions or percentages."""
    return manifests.parse_field(Dataset(spark, folder).manifest_rows, "tumor_purity")


def manifest_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rows with duplicate keys within a manifest and flag the one deduplication keeps."""
    return manifests.duplicate_keys(Dataset(spark, folder).manifest_rows)


def manifest_unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-empty dates, purities and sex codes that failed to parse."""
    return manifests.unparsed_values(Dataset(spark, folder).manifest_rows)


def manifest_ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find re-delivered fields that differ from the stored values but that a load would ignore."""
    dataset = Dataset(spark, folder)
    return corrections.sample_corrections(
        manifests.clean_and_deduplicate(dataset.manifest_rows), dataset.samples
    )


def manifest_batch_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples whose batch ID differs from their directory's, so joins drop their calls."""
    return manifests.find_batch_mismatches(Dataset(spark, folder).manifest_rows)


def manifest_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded manifests with missing, duplicate or unexpected header columns."""
    return manifest_csv.header_drift(Dataset(spark, folder).manifest_uploads)
