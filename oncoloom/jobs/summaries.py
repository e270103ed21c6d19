"""Persist per-batch sketches for incremental updates without rescanning earlier batches."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType

from oncoloom.operators import sketches
from oncoloom.schema import build_schema
from oncoloom.sources.parquet import VersionedTable

_SKETCH_SCHEMA = build_schema(
    gene=StringType(),
    batch_id=StringType(),
    n_calls=LongType(),
    samples=BinaryType(),
    mutations=BinaryType(),
)


class GeneSummaries:
    """A table with one bounded-size summary per batch and gene."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SKETCH_SCHEMA, ["gene", "batch_id"])

    def refresh(self, variants: DataFrame) -> None:
        """Upsert summaries for the batches in ``variants``. Each batch must be complete."""
        self._table.update(
            sketches.build_gene_sketches(variants), version=time.time_ns()
        )

    def cardinalities(self) -> DataFrame:
        """Return PASS call counts and estimated distinct specimens and mutations per gene."""
        return sketches.estimate_gene_cardinalities(self._table.read())
