"""A folder of Parquet tables holding a curated store and an optional landing area snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oncoloom import schema
from oncoloom.sources.landing import LandingTables
from oncoloom.sources.store import CuratedStore
from oncoloom.workspace import new_scratch_path


@dataclass(frozen=True)
class Dataset:
    """Read-only access to ``<folder>/<table>.parquet``, using each table's fixed schema."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def store(self) -> CuratedStore:
        """The curated store backed by this folder."""
        return CuratedStore(self.spark, str(self.folder))

    @property
    def samples(self) -> DataFrame:
        """The curated samples table, with one row per run."""
        return self.store.samples.read()

    @property
    def variants(self) -> DataFrame:
        """The curated variants table, with one row per call."""
        return self.store.variants.read()

    @property
    def landing_files(self) -> DataFrame:
        """File arrival notifications, at least one per file in the landing area."""
        return self._read("landing_files", schema.LANDING_FILES_SCHEMA)

    @property
    def manifest_rows(self) -> DataFrame:
        """Manifest rows from the landing area, with raw string values."""
        return self._read("manifest_rows", schema.MANIFEST_ROWS_SCHEMA)

    @property
    def manifest_uploads(self) -> DataFrame:
        """Manifests uploaded ahead of their data files, as raw CSV text."""
        return self._read("manifest_uploads", schema.MANIFEST_UPLOADS_SCHEMA)

    @property
    def vcf_lines(self) -> DataFrame:
        """The raw lines of every VCF file in the landing area."""
        return self._read("vcf_lines", schema.VCF_LINES_SCHEMA)

    @property
    def landing(self) -> LandingTables:
        """The manifest rows and VCF lines of the landing area snapshot."""
        return LandingTables(self.manifest_rows, self.vcf_lines)

    def working_store(self, *table_names: str) -> CuratedStore:
        """Create a store in the shared scratch directory with a copy of the named tables.

        Use it to dry-run loads without modifying the dataset.
        """
        return self.store.copy_to(
            new_scratch_path(self.spark, "store"), table_names, cluster=False
        )
