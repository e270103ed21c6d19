"""Route malformed VCF lines from a stream to a dead-letter table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from oncoloom.functions.paths import batch_of_directory
from oncoloom.operators.vcf import get_invalid_lines
from oncoloom.schema import FILE_KEY, VCF_LINES_SCHEMA

DEAD_LETTERS_SCHEMA = StructType(
    [*VCF_LINES_SCHEMA, StructField("reason", StringType())]
)


@dataclass(frozen=True)
class DeadLetterTable:
    """A dead-letter table and its streaming checkpoint, stored under one directory."""

    spark: SparkSession
    path: str

    def job(self, lines_df: DataFrame) -> DataStreamWriter:
        """Write each invalid line exactly once. Validation is per line, so the job is stateless."""
        return (
            get_invalid_lines(lines_df)
            .select(*DEAD_LETTERS_SCHEMA.names)
            .writeStream.format("parquet")
            .options(
                path=f"{self.path}/lines", checkpointLocation=f"{self.path}/checkpoint"
            )
        )

    def read(self) -> DataFrame:
        """Return the invalid lines written so far, with their location, text and failure reason."""
        return self.spark.read.schema(DEAD_LETTERS_SCHEMA).parquet(f"{self.path}/lines")

    def summary(self) -> DataFrame:
        """Count invalid lines and affected files by batch and reason."""
        return (
            self.read()
            .groupBy(batch_of_directory(), "reason")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_distinct(*FILE_KEY).alias("n_files"),
            )
        )
