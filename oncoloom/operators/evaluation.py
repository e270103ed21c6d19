"""Optimizer barriers that control where expensive expressions run, without changing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.relational import alias_columns


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a predicate below a projection by inlining the projected expressions, once
    per reference. It cannot inline generator output, so a single-row generator blocks this.
    """
    packed = df.withColumn("_once", F.array(F.struct(*alias_columns(**columns))))
    return packed.selectExpr("*", "inline_outer(_once)").drop("_once")


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make upstream and downstream operators compile into separate generated methods.

    The JVM does not JIT-compile methods over 8,000 bytes, which more than doubles the runtime of
    a wide parsing step. The barrier also blocks predicate pushdown and column pruning.
    """
    return df.selectExpr("inline(array(struct(*)))")
