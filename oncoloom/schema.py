"""Fixed schemas and keys for the landing area and the curated store.

A *run* is one sequencing of a specimen, a *mutation* is a change at one genomic position,
and a *call* is one mutation observed in one run. ``docs/data_dictionary.md`` explains each column.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RUN_KEY = ["sample_id", "batch_id"]
MUTATION_KEY = ["chrom", "pos", "ref", "alt"]
CALL_KEY = [*RUN_KEY, *MUTATION_KEY]

FILE_KEY = ["dir_path", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]
ROW_KEY = ["dir_path", "row_no"]

LOAD_TIME_COLUMN = "ingested_at"

SAMPLES_SCHEMA = build_schema(
    sample_id=StringType(),
    batch_id=StringType(),
    patient_id=StringType(),
    collection_date=DateType(),
    tissue=StringType(),
    diagnosis=StringType(),
    disease_group=StringType(),
    tumor_purity=FloatType(),
    sex_reported=StringType(),
    sex_inferred=StringType(),
    sequencing_platform=StringType(),
    qc_status=StringType(),
    notes=StringType(),
    library_prep=StringType(),
    ingested_at=TimestampNTZType(),
)

VARIANTS_SCHEMA = build_schema(
    sample_id=StringType(),
    batch_id=StringType(),
    chrom=StringType(),
    pos=LongType(),
    vcf_id=StringType(),
    ref=StringType(),
    alt=StringType(),
    qual=FloatType(),
    filter=StringType(),
    caller=StringType(),
    max_pop_af=FloatType(),
    hotspot=BooleanType(),
    ccf=FloatType(),
    gnomad_af_popmax=FloatType(),
    gene=StringType(),
    consequence=StringType(),
    impact=StringType(),
    hgvsc=StringType(),
    hgvsp=StringType(),
    exon=StringType(),
    mane_select=StringType(),
    gt=StringType(),
    ad_ref=IntegerType(),
    ad_alt=IntegerType(),
    dp=IntegerType(),
    vaf=FloatType(),
    ingested_at=TimestampNTZType(),
)

SAMPLE_FIELDS = [name for name in SAMPLES_SCHEMA.names if name != LOAD_TIME_COLUMN]
SAMPLE_ATTRIBUTES = [name for name in SAMPLE_FIELDS if name not in RUN_KEY]
VARIANT_FIELDS = [name for name in VARIANTS_SCHEMA.names if name != LOAD_TIME_COLUMN]
VARIANT_ATTRIBUTES = [name for name in VARIANT_FIELDS if name not in CALL_KEY]

# Columns that labs began to report later. They are null in the rows of earlier batches.
ADDED_SAMPLE_COLUMNS = ["library_prep"]
ADDED_VARIANT_COLUMNS = ["ccf", "gnomad_af_popmax", "mane_select"]

# Manifest columns, in the order labs usually provide them.
REQUIRED_MANIFEST_COLUMNS = [
    "sample_id",
    "patient_id",
    "batch_id",
    "collection_date",
    "tissue",
    "diagnosis",
    "disease_group",
    "tumor_purity",
    "sex_reported",
    "sex_inferred",
    "sequencing_platform",
    "qc_status",
    "notes",
]
MANIFEST_COLUMNS = [*REQUIRED_MANIFEST_COLUMNS, "library_prep"]

LANDING_FILES_SCHEMA = build_schema(
    dir_path=StringType(),
    file_name=StringType(),
    size_bytes=LongType(),
    arrived_at=TimestampNTZType(),
)
MANIFEST_ROWS_SCHEMA = build_schema(
    dir_path=StringType(),
    row_no=LongType(),
    **dict.fromkeys(MANIFEST_COLUMNS, StringType())
)
MANIFEST_UPLOADS_SCHEMA = build_schema(
    dir_path=StringType(), arrived_at=TimestampNTZType(), csv_text=StringType()
)
VCF_LINES_SCHEMA = build_schema(
    dir_path=StringType(), file_name=StringType(), line_no=LongType(), line=StringType()
)
