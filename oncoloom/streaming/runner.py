"""Helpers for reading a directory as a stream and running queries with the AvailableNow trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def watch_folder(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read Parquet files under ``path`` recursively as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all new input since the last run, then stop. Suitable for scheduled jobs."""
    writer.trigger(availableNow=True).start().awaitTermination()
