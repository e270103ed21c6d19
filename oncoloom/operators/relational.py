"""Join and aggregation helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASHED_ROW = 64
_FILTER_WORDS = 1 << 19

MAX_PRUNING_VALUES = 100
TILE_ROWS = 256


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark plans this as a window group limit before and after the shuffle, so each task shuffles
    at most one row per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def skew_safe_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup ``table`` using null-safe equality.

    Null keys match each other. The null-safe condition also gives the join its own shuffles,
    which adaptive query execution (AQE) needs to split a hot key across tasks: it skips joins
    that share their partitioning with an upstream or downstream aggregate.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    joined = df.join(table.withColumnsRenamed(key_aliases), F.expr(join_condition), how)
    return joined.drop(*key_aliases.values())


def is_small(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a key table is small enough to broadcast. This scans the table."""
    row_bytes = F.octet_length(F.concat_ws("", *table.columns)) + _BYTES_PER_HASHED_ROW
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a key table and add a broadcast hint if it fits within the size limit.

    AQE would also choose a broadcast join, but only after shuffling the large side. Above the
    limit, the table is returned without a hint and the join shuffles.
    """
    table = materialize(table)
    return F.broadcast(table) if is_small(table, limit_bytes) else table


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a fixed-size broadcast Bloom filter of the keys, without shuffling it.

    Key column types must match on both sides. All matching rows are kept, along with false
    positives (about 3% at three million keys), so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return (
        df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
        if is_small(bloom_filter)
        else df
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large table by key, without shuffling it, before a join with a smaller one.

    Uses a broadcast semi join, falling back to the approximate ``bloom_filter_by_keys`` if there
    are too many keys to broadcast. ``keys_df`` is scanned twice.
    """
    if is_small(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return bloom_filter_by_keys(df, keys_df)


def push_down_in_filter(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Prune the scan of ``df`` with an IN predicate built from the single-column ``values_df``.

    A join must still follow: above ``MAX_PRUNING_VALUES`` values, ``df`` is returned unfiltered.
    """
    values = [value for (value,) in values_df.distinct().take(MAX_PRUNING_VALUES + 1)]
    if len(values) > MAX_PRUNING_VALUES:
        return df
    return df.filter(F.col(values_df.columns[0]).isin(values))


def drop_rare_keys(df: DataFrame, key: Sequence[str], min_rows: int) -> DataFrame:
    """Drop nearly all rows whose key occurs fewer than ``min_rows`` times, keeping all others.

    This shrinks the input to an expensive aggregation when few keys repeat. The first pass
    shuffles only key hashes, so a collision can retain a rare key and the caller must recount.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    frequent_hashes = (
        hashed.groupBy("_hash")
        .count()
        .filter(F.col("count") >= min_rows)
        .select("_hash")
    )
    return skew_safe_join(
        hashed, broadcast_if_small(frequent_hashes), ["_hash"], "left_semi"
    ).drop("_hash")


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys with high fan-out.

    AQE detects skew from input size, so it misses output growth. Each key's left rows are salted
    into buckets (tiles) of about ``tile_rows`` rows and its right rows are replicated to every
    tile, spreading the key's output across tasks. Both sides are scanned twice.
    """
    tile_counts = left.groupBy(*key).agg(
        F.ceil(F.count("*") / tile_rows).alias("_n_tiles")
    )
    left_salt = F.pmod(F.xxhash64(*left.columns), F.col("_n_tiles"))
    right_salts = F.explode(F.expr("sequence(0, _n_tiles - 1)"))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            skew_safe_join(df, tile_counts, key)
            .withColumn("_tile", salt)
            .drop("_n_tiles")
        )
        return salted.repartition(n_partitions, *key, "_tile")

    return (
        add_salt(left, left_salt)
        .join(add_salt(right, right_salts), [*key, "_tile"])
        .drop("_tile")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns by key across DataFrames, defaulting to 0 where there are no values.

    This is equivalent to a full outer join of per-key counts, in a single pre-aggregated shuffle.
    """
    combined = union_by_name(*dfs)
    sum_exprs = [
        f"coalesce(sum(`{name}`), 0) AS `{name}`"
        for name in combined.columns
        if name not in key
    ]
    return combined.groupBy(*key).agg(*map(F.expr, sum_exprs))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]
