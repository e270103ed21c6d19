"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block owner part n_parts start end text_hash repeat_id repeat_hash fields removed_spans "
    "n_words n_removed n_bytes kept label score lang_pred spans matches class_id n_links node "
    "digest pool length offset n_tokens severity toxic _rank count"
).split()


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, defaulting to ``doc_id`` and ``text``."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add an ``extra`` column, plus columns whose names collide with those used by operators."""
    names = [
        name for name in ["extra", *CONFLICTING_COLUMN_NAMES] if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, duplicates, extreme IDs, and multibyte or long text."""
    shared_text = make_random_text(1, 60)
    long_text = make_random_text(2, 40_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "one"),
        (None, None),
        (None, shared_text),
        (5, shared_text),
        (5, shared_text),
        (5, make_random_text(3, 30) + " " + shared_text),
        (6, f"  {shared_text}\n\n{make_random_text(4, 20)}\t{shared_text} "),
        (6, make_random_text(5, 40)),
        (7, long_text),
        (8, "new start " + long_text[7:100_000] + " changed " + long_text[100_050:]),
        (9, "é漢字🙂 x " * 40),
        (10, "\x00" * 70 + "é漢字🙂 x " * 20),
        (11, "a" * 3000),
        (12, "b" + "a" * 60 + "\x00" * 55),
        (-(2**63), make_random_text(6, 20)),
        (2**63 - 1, make_random_text(6, 20)),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
