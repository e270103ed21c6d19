"""Normalize misspelled free-text diagnoses to a canonical spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.functions.text import collapse_whitespace
from oncoloom.operators.graphs import find_forest_roots
from oncoloom.operators.relational import skew_safe_join, alias_columns
from oncoloom.workspace import materialize


def _hash_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Return a 128-bit hash for each way to substitute or insert one wildcard in a spelling.

    Two distinct spellings are at edit distance 1 if and only if they share a pattern, so
    neighbours are found by grouping instead of pairwise comparison. A pattern's hash is the XOR
    of its (position, character) hashes, indexed from the start before the wildcard and from the
    end after it. Cumulative XORs compute all of them in time linear in the spelling's length.
    """
    # Append a tab, which no spelling contains, as a sentinel for the end-of-string position.
    chars = spellings.selectExpr(
        "rank", "length(spelling) AS size", "spelling"
    ).selectExpr(
        "rank", "size", "posexplode(split(spelling || chr(9), '')) AS (place, letter)"
    )
    full_window = Window.partitionBy("rank")
    running_window = full_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    substitution_hashes, insertion_hashes = [], []
    for half in ("high", "low"):
        forward_hash = F.xxhash64(F.lit(half), "place", "letter")
        backward_hash = F.xxhash64(F.lit(half), F.expr("place - size - 1"), "letter")
        prefix_hash = (
            F.bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
        )
        suffix_hash = (
            F.bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(backward_hash).over(running_window))
        )
        substitution_hashes.append(prefix_hash.bitwiseXOR(suffix_hash).alias(half))
        insertion_hashes.append(
            prefix_hash.bitwiseXOR(suffix_hash).bitwiseXOR(backward_hash).alias(half)
        )
    hashed = chars.withColumn(
        "patterns", F.array(F.struct(*substitution_hashes), F.struct(*insertion_hashes))
    )
    return hashed.select("rank", F.explode("patterns").alias("pattern"))


def _find_parent_spellings(spellings: DataFrame) -> DataFrame:
    """Map each spelling's rank (``node``) to its lowest neighbour rank (``parent``), if lower."""
    patterns = _hash_wildcard_patterns(spellings)
    pattern_stats = patterns.groupBy("pattern").agg(
        *alias_columns(leader=F.min("rank"), n=F.count("*"))
    )
    return (
        skew_safe_join(patterns, pattern_stats.filter("n > 1"), ["pattern"])
        .filter("leader < rank")
        .groupBy(F.col("rank").alias("node"))
        .agg(F.min("leader").alias("parent"))
    )


def map_canonical_spellings(samples: DataFrame) -> DataFrame:
    """Map each spelling to a ``canonical`` one by following single edits to more frequent ones.

    Case and extra whitespace are ignored. Frequency ties are broken in lexicographic order.
    """
    raw_counts = samples.groupBy("diagnosis").count()
    spellings = materialize(
        raw_counts.groupBy(collapse_whitespace(F.lower("diagnosis")).alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
        .filter("spelling <> ''")
        .orderBy(F.desc("n_rows"), "spelling")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    roots = find_forest_roots(_find_parent_spellings(spellings)).withColumnRenamed(
        "node", "rank"
    )
    mapped = spellings.join(roots, "rank", "left").selectExpr(
        "spelling",
        "n_rows",
        "coalesce(root, rank) AS root",
        "coalesce(depth, 0) AS n_steps",
    )
    groups = mapped.groupBy("root").agg(
        F.expr("max(if(n_steps = 0, spelling, NULL)) AS canonical"),
        F.sum("n_rows").alias("group_rows"),
    )
    with_canonical = skew_safe_join(mapped, groups, ["root"])
    return with_canonical.select(
        "spelling", "n_rows", "canonical", "n_steps", "group_rows"
    )
