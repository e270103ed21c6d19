"""Build small tables and landing directories from synthetic test data."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oncoloom import schema

SCHEMAS = {
    "landing_files": schema.LANDING_FILES_SCHEMA,
    "manifest_rows": schema.MANIFEST_ROWS_SCHEMA,
    "manifest_uploads": schema.MANIFEST_UPLOADS_SCHEMA,
    "vcf_lines": schema.VCF_LINES_SCHEMA,
    "samples": schema.SAMPLES_SCHEMA,
    "variants": schema.VARIANTS_SCHEMA,
}
VCF_HEADER = [
    "##fileformat=VCFv4.2",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS",
]


def _to_arrow_table(table_schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of the named table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


def write_dataset(dataset_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(dataset_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(dataset_dir)


def read_table(dataset_dir: str, table: str) -> list[dict]:
    """Read all rows of a dataset table as dicts."""
    return pq.read_table(Path(dataset_dir) / f"{table}.parquet").to_pylist()


def sample(sample_id: str = "S1", batch_id: str = "b1", **fields) -> dict:
    """Build a ``samples`` row for one sequencing run."""
    return {"sample_id": sample_id, "batch_id": batch_id, **fields}


def call(sample_id: str = "S1", pos: int = 1, **fields) -> dict:
    """Build a ``variants`` row, defaulting to a PASS call."""
    defaults = {
        "batch_id": "b1",
        "chrom": "chr1",
        "ref": "C",
        "alt": "T",
        "filter": "PASS",
    }
    return {"sample_id": sample_id, "pos": pos, **defaults, **fields}


def manifest(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a ``manifest_rows`` DataFrame for one manifest, with rows numbered from 1."""
    numbered = [
        {"dir_path": "lab/b1", "row_no": n, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_df(spark, "manifest_rows", numbered)


def record(**columns) -> str:
    """Build a VCF data line from valid defaults and the given column overrides."""
    defaults = {
        "chrom": "chr1",
        "pos": 1,
        "id": ".",
        "ref": "C",
        "alt": "T",
        "qual": 50,
    }
    defaults |= {"filter": "PASS", "info": ".", "format": "GT", "values": "0/1"}
    return "\t".join(map(str, (defaults | columns).values()))


def make_vcf_line_rows(
    lines: Iterable[str], file_name="S1.somatic.vcf", dir_path="lab/b1"
) -> list[dict]:
    """Build the ``vcf_lines`` rows for one file."""
    file_key = {"dir_path": dir_path, "file_name": file_name}
    return [
        {**file_key, "line_no": n, "line": line}
        for n, line in enumerate(lines, start=1)
    ]


def write_delivery(
    directory: Path, manifest_text: str | None = None, **vcfs: Iterable[str]
) -> str:
    """Write an optional manifest and one VCF file per sample, with a header and the given lines."""
    directory.mkdir(parents=True, exist_ok=True)
    if manifest_text is not None:
        (directory / "sample_manifest.csv").write_text(manifest_text, encoding="utf-8")
    for sample_id, lines in vcfs.items():
        text = "".join(f"{line}\n" for line in (*VCF_HEADER, *lines))
        (directory / f"{sample_id}.somatic.vcf").write_text(text, encoding="utf-8")
    return str(directory)
