"""Queries on the raw VCF files delivered by labs, whether or not a manifest lists them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oncoloom.operators import corrections, vcf, vcf_reports
from oncoloom.sources.dataset import Dataset


def _transform_vcf_records(
    spark: SparkSession, folder: str, transform: vcf.Transform
) -> DataFrame:
    return vcf.transform_accepted_records(Dataset(spark, folder).vcf_lines, transform)


def vcf_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode VCFs into typed variant rows, skipping malformed lines and files with fatal errors."""
    return _transform_vcf_records(spark, folder, vcf.decode)


def vcf_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the caller, population frequencies, hotspot flag and consequence of each record."""
    return _transform_vcf_records(
        spark, folder, partial(vcf.decode, fields=vcf.ANNOTATION_FIELDS)
    )


def vcf_genotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's genotype, read depths and VAF, regardless of field order."""
    return _transform_vcf_records(
        spark, folder, partial(vcf.decode, fields=vcf.GENOTYPE_FIELDS)
    )


def vcf_info_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the INFO column into key-value rows, including keys that the store drops."""
    return _transform_vcf_records(spark, folder, vcf.info_entries)


def vcf_all_consequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per consequence annotation, flagging the most severe for each record."""
    return _transform_vcf_records(spark, folder, vcf.all_consequences)


def vcf_split_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Split records into one row per alternate allele, with the read depths that decoding drops."""
    return _transform_vcf_records(spark, folder, vcf.split_alleles)


def vcf_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed line with its rejection reason and whether it fails the whole file."""
    return vcf.report_rejected_lines(Dataset(spark, folder).vcf_lines)


def vcf_duplicate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate calls, identical or conflicting, and the line that deduplication keeps."""
    return vcf_reports.find_duplicate_calls(Dataset(spark, folder).vcf_lines)


def vcf_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file is readable and has a fileformat line and a column header."""
    dataset = Dataset(spark, folder)
    return vcf_reports.validate_headers(dataset.landing_files, dataset.vcf_lines)


def vcf_field_registry(spark: SparkSession, folder: str) -> DataFrame:
    """List the INFO and FORMAT fields that each batch declares and uses, to detect schema drift."""
    return vcf_reports.build_field_registry(Dataset(spark, folder).vcf_lines)


def vcf_vaf_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's VAF unit (fraction or percent) and count the incorrectly decoded values."""
    return _transform_vcf_records(spark, folder, vcf_reports.vaf_unit_audit)


def vcf_ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find re-delivered call fields that differ from stored values but that a load would ignore."""
    decoded_calls = _transform_vcf_records(spark, folder, vcf.decode)
    return corrections.call_corrections(decoded_calls, Dataset(spark, folder).variants)


def vcf_control_concordance(
    spark: SparkSession, folder: str, control_id: str = "S-00000000"
) -> DataFrame:
    """Compare each file of the control sample with the consensus of its other files."""
    dataset = Dataset(spark, folder)
    return vcf_reports.control_concordance(
        dataset.landing_files, dataset.vcf_lines, control_id
    )
