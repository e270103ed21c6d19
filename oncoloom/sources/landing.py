"""Read landing data from files on storage or from tables that capture their contents."""

from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.functions.paths import (
    batch_of_directory,
    is_manifest,
    is_vcf,
    sample_of_file,
)
from oncoloom.operators import relational
from oncoloom.operators.deliveries import summarize_lines
from oncoloom.operators.manifest_csv import parse_manifests
from oncoloom.operators.relational import (
    skew_safe_join,
    push_down_in_filter,
    bloom_filter_by_keys,
)
from oncoloom.operators.vcf import Transform, is_data_line, transform_excluding_files
from oncoloom.schema import FILE_KEY, LINE_KEY
from oncoloom.sources.files import (
    BLOCK_BYTES,
    Sizes,
    list_files,
    read_lines,
    read_texts,
)
from oncoloom.workspace import materialize, materialize_as_table


class Manifests(NamedTuple):
    """Manifest ``rows`` with raw values, and ``errors`` with a ``read_error`` per ``dir_path``."""

    rows: DataFrame
    errors: DataFrame


class Landing(Protocol):
    """Reads the files listed in a DataFrame of ``dir_path``, ``file_name`` and ``size_bytes``.

    The listing may be evaluated more than once, so it should be materialized.
    """

    def prepared_for(self, files_df: DataFrame) -> "Landing":
        """Return a reader for any subset of these files, with their statistics precomputed."""

    def read_manifests(self, files_df: DataFrame) -> Manifests:
        """Return the materialized manifest records and any read errors."""

    def inspect_vcfs(self, files_df: DataFrame) -> DataFrame:
        """Summarize the files with ``deliveries.summarize_lines``, including read errors."""

    def read_vcfs(self, files_df: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the numbered lines of the files. A read error fails the job."""


@dataclass(frozen=True)
class LandingFolder:
    """A read-only landing area backed by files on storage that every executor can access."""

    root: str | None = None
    block_bytes: int = BLOCK_BYTES
    sizes: Sizes | None = None

    def list_files(self, directories_df: DataFrame) -> DataFrame:
        """Return a snapshot of the files directly under each ``dir_path``."""
        return materialize_as_table(list_files(directories_df, self.root))

    def prepared_for(self, files_df: DataFrame) -> "LandingFolder":
        """Return a copy with the size statistics used to split reads across tasks."""
        return replace(self, sizes=Sizes.of(files_df))

    def _texts(self, files_df: DataFrame, report_errors: bool = False) -> DataFrame:
        texts_df = read_texts(
            files_df, self.sizes or Sizes.of(files_df), self.root, report_errors
        )
        return texts_df.withColumnRenamed("text", "csv_text")

    def _lines(self, files_df: DataFrame, report_errors: bool = False) -> DataFrame:
        sizes = self.sizes or Sizes.of(files_df)
        return read_lines(files_df, sizes, self.root, report_errors, self.block_bytes)

    def read_manifests(self, files_df: DataFrame) -> Manifests:
        """Read the manifests, parsing each file with its own header."""
        texts_df = materialize(self._texts(files_df, report_errors=True))
        errors_df = texts_df.filter("read_error IS NOT NULL").select(
            "dir_path", "read_error"
        )
        return Manifests(materialize(parse_manifests(texts_df)), errors_df)

    def inspect_vcfs(self, files_df: DataFrame) -> DataFrame:
        """Return line counts, validation errors and read errors for the files."""
        return summarize_lines(self._lines(files_df, report_errors=True))

    def read_vcfs(self, files_df: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the lines of the listed files, without opening any others."""
        return transform(self._lines(files_df))

    def scan_manifests(self, directories_df: DataFrame) -> DataFrame:
        """Read all manifests in the directories into one DataFrame, keeping values as strings."""
        return parse_manifests(
            self._texts(self.list_files(directories_df).filter(is_manifest()))
        )

    def scan_data_lines(self, directories_df: DataFrame) -> DataFrame:
        """Read the numbered data lines of all VCFs in the directories, with their run keys."""
        lines_df = self._lines(self.list_files(directories_df).filter(is_vcf()))
        without_bom = F.regexp_replace("line", r"\A\x{FEFF}", "")
        line = F.when(F.col("line_no") == 1, without_bom).otherwise(F.col("line"))
        n_columns = (F.regexp_count("line", F.lit("\t")) + 1).alias("n_columns")
        return (
            lines_df.withColumn("line", line)
            .filter(is_data_line())
            .select(
                *LINE_KEY, sample_of_file(), batch_of_directory(), n_columns, "line"
            )
        )


def _with_null_read_error(df: DataFrame) -> DataFrame:
    return df.withColumn("read_error", F.lit(None).cast("string"))


@dataclass(frozen=True)
class LandingTables:
    """A landing area backed by a table of manifest records and a table of VCF lines."""

    manifest_rows: DataFrame
    vcf_lines: DataFrame
    files_are_few: bool = False

    def prepared_for(self, files_df: DataFrame) -> "LandingTables":
        """Return a copy with VCF lines filtered to the files' directories, if there are few."""
        lines_df = push_down_in_filter(self.vcf_lines, files_df.select("dir_path"))
        return LandingTables(
            self.manifest_rows,
            lines_df,
            relational.is_small(files_df.select(*FILE_KEY)),
        )

    def read_manifests(self, files_df: DataFrame) -> Manifests:
        """Return the captured records for the listed manifests."""
        directories_df = files_df.select("dir_path")
        records_df = skew_safe_join(
            self.manifest_rows, directories_df, ["dir_path"], "left_semi"
        )
        return Manifests(
            materialize(records_df), _with_null_read_error(directories_df.limit(0))
        )

    def inspect_vcfs(self, files_df: DataFrame) -> DataFrame:
        """Return line counts and validation errors for the files."""
        return self.read_vcfs(
            files_df, lambda df: summarize_lines(_with_null_read_error(df))
        )

    def read_vcfs(self, files_df: DataFrame, transform: Transform) -> DataFrame:
        """Apply ``transform`` to the captured lines of the files, without shuffling the lines.

        If the listing is too large to broadcast, a Bloom filter drops most other files and false
        positives are excluded by file key. This avoids transforming the whole table for a subset.
        """
        keys_df = files_df.select(*FILE_KEY)
        if self.files_are_few or relational.is_small(keys_df):
            return transform(
                self.vcf_lines.join(F.broadcast(keys_df), FILE_KEY, "left_semi")
            )
        lines_df = bloom_filter_by_keys(self.vcf_lines, keys_df)
        false_positives_df = skew_safe_join(
            lines_df.select(*FILE_KEY).distinct(), keys_df, FILE_KEY, "left_anti"
        )
        return transform_excluding_files(lines_df, false_positives_df, transform)
