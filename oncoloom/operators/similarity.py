"""Exact set similarity join to find runs of different samples that share most of their mutations.

Runs with identical mutation sets are first deduplicated into one *profile*. Candidates come from
prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):
if two sets must share ``t`` mutations, they still share ``k`` after each drops its ``t - k`` with
the highest cohort frequency. Hotspots and artefacts therefore generate no candidates.

A single shared mutation is weak evidence in a large cohort, where every mutation recurs by chance,
so mutations are hashed into ``k - 1`` bins. By the pigeonhole principle, two of ``k`` shared
mutations fall into the same bin, and only profiles sharing such a *token pair* (the ``couple``
column) become candidates. Each bin holds only a few of a profile's mutations, so the number of
token pairs per mutation stays small regardless of profile size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoloom.functions.calls import is_pass
from oncoloom.operators.relational import (
    skew_safe_join,
    alias_columns,
    union_by_name,
    tiled_join,
)
from oncoloom.schema import MUTATION_KEY, RUN_KEY
from oncoloom.workspace import materialize

_SHARED_MUTATIONS_PER_BIN = 4
# Subtracted before rounding up, so that floating-point error never makes a bound too strict.
_EPSILON = 1e-9

_TOKEN_PAIRS_SQL = """flatten(transform(tokens, (token, i) ->
                  transform(slice(tokens, 1, i), earlier -> xxhash64(level, earlier, token))))"""


def _fingerprint_runs(calls: DataFrame, min_mutations: int) -> DataFrame:
    """Compute each run's ``size`` and ``profile``, a 128-bit fingerprint of its mutation set."""
    hash_parts = {
        salt: F.bit_xor(F.xxhash64(F.lit(salt), *MUTATION_KEY))
        for salt in ("high", "low")
    }
    profile = F.struct(*alias_columns(**hash_parts))
    runs = calls.groupBy(*RUN_KEY).agg(
        *alias_columns(size=F.count("*"), profile=profile)
    )
    return runs.filter(F.col("size") >= min_mutations)


def _get_shared_mutations(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each profile's mutations that occur in multiple runs, with their ``frequency``."""
    frequencies = calls.groupBy(*MUTATION_KEY).agg(F.count("*").alias("frequency"))
    recurrent_calls = skew_safe_join(
        calls, frequencies.filter("frequency > 1"), MUTATION_KEY
    )
    representatives = runs.groupBy("profile", "size").agg(
        F.min(F.struct(*RUN_KEY)).alias("run")
    )
    return skew_safe_join(
        recurrent_calls, representatives.select("profile", "size", "run.*"), RUN_KEY
    ).drop(*RUN_KEY)


def _min_overlap(fraction: float) -> Column:
    return F.ceil(F.col("size") * fraction - _EPSILON)


def _rank_tokens(shared_mutations: DataFrame, min_jaccard: float) -> DataFrame:
    """Hash mutations into tokens and rank them by frequency within each profile.

    ``n_as_common`` counts the profile's mutations that are at least as frequent as the token.
    """
    profile_window = Window.partitionBy("profile")
    ranks = (
        shared_mutations.groupBy("profile", "size", "frequency")
        .count()
        .withColumn(
            "n_as_common",
            F.sum("count").over(profile_window.orderBy(F.desc("frequency"))),
        )
        .withColumn("n_shared", F.sum("count").over(profile_window))
        .filter(F.col("n_shared") >= _min_overlap(min_jaccard))
        .select("profile", "frequency", "n_as_common")
    )
    tokens = shared_mutations.select(
        "profile", "size", "frequency", F.xxhash64(*MUTATION_KEY).alias("token")
    )
    return skew_safe_join(tokens, ranks, ["profile", "frequency"])


def _size_class(size: Column) -> Column:
    """Return the size class of a set: ``floor(log2(size))``."""
    return F.length(F.bin(size)) - 1


def _generate_token_pairs(
    tokens: DataFrame, size_class: Column, min_overlap: Column, min_jaccard: float
) -> DataFrame:
    """Generate each profile's token pairs for matches sharing at least ``min_overlap`` mutations.

    Both profiles in a match must use the same bins, so the smaller one's size class determines them.
    """
    n_bins = F.ceil(F.pow(2, "level") * min_jaccard / _SHARED_MUTATIONS_PER_BIN)
    return (
        tokens.withColumn("level", size_class)
        .filter(F.col("n_as_common") > min_overlap - (n_bins + 1))
        .groupBy("profile", "size", "level", F.pmod("token", n_bins))
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .selectExpr("profile", "size", f"explode({_TOKEN_PAIRS_SQL}) AS couple")
    )


def _owners(runs: DataFrame) -> DataFrame:
    """Map each profile to an ``owner``: its sample if it has only one, else the profile itself."""
    owner_sql = "if(min(sample_id) = max(sample_id), 'specimen ' || min(sample_id), string(profile))"
    return runs.groupBy("profile").agg(F.expr(owner_sql).alias("owner"))


def _find_candidate_pairs(
    smaller_token_pairs: DataFrame, larger_token_pairs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find pairs of profiles that share a token pair and have different owners.

    Each profile is joined first to the other owners of its token pairs and then to their
    profiles, so runs of the same sample are never paired with each other.
    """
    token_pairs = union_by_name(
        smaller_token_pairs.withColumn("is_smaller", F.lit(True)), larger_token_pairs
    )
    token_pairs = materialize(skew_safe_join(token_pairs, _owners(runs), ["profile"]))
    multi_owner_flags = token_pairs.groupBy("couple").agg(
        F.expr("min(owner) < max(owner) AS contested")
    )
    token_pairs = materialize(
        skew_safe_join(
            token_pairs, multi_owner_flags.filter("contested"), ["couple"], "left_semi"
        )
    )
    smaller = token_pairs.filter("is_smaller").selectExpr(
        "couple", "owner AS owner_x", "profile AS profile_x", "size AS size_x"
    )
    larger = token_pairs.filter("is_smaller IS NULL").selectExpr(
        "couple", "owner", "profile AS profile_y", "size AS size_y"
    )
    owner_matches = tiled_join(
        smaller, larger.select("couple", "owner").distinct(), ["couple"]
    )
    return tiled_join(
        materialize(owner_matches.filter("owner <> owner_x")),
        larger,
        ["couple", "owner"],
    )


def _candidates(
    shared_mutations: DataFrame, runs: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate candidate profile pairs, smaller profile first, with no false negatives."""
    tokens = materialize(_rank_tokens(shared_mutations, min_jaccard))
    size_class = _size_class(F.col("size"))
    # A Jaccard index of j means sharing j of the larger set and 2j / (1 + j) of the smaller.
    overlap_with_larger = _min_overlap(2 * min_jaccard / (1 + min_jaccard))
    overlap_with_smaller = _min_overlap(min_jaccard)
    smaller_size_classes = F.explode(
        F.sequence(_size_class(overlap_with_smaller), size_class)
    )
    smaller_token_pairs = _generate_token_pairs(
        tokens, size_class, overlap_with_larger, min_jaccard
    )
    larger_token_pairs = _generate_token_pairs(
        tokens, smaller_size_classes, overlap_with_smaller, min_jaccard
    )
    return (
        _find_candidate_pairs(smaller_token_pairs, larger_token_pairs, runs)
        .filter("size_x < size_y OR (size_x = size_y AND profile_x < profile_y)")
        .filter(F.col("size_x") / F.col("size_y") >= min_jaccard)
        .select("profile_x", "size_x", "profile_y", "size_y")
        .distinct()
    )


def _verify_candidate_pairs(
    shared_mutations: DataFrame, candidates: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard index is at least ``min_jaccard``."""

    def select_mutations(profile_col: str) -> DataFrame:
        return shared_mutations.select(
            F.col("profile").alias(profile_col), *MUTATION_KEY
        )

    candidate_mutations = tiled_join(
        candidates, select_mutations("profile_x"), ["profile_x"]
    )
    return (
        candidate_mutations.join(
            select_mutations("profile_y"), ["profile_y", *MUTATION_KEY], "left_semi"
        )
        .groupBy("profile_x", "profile_y", "size_x", "size_y")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("jaccard", F.expr("n_shared / (size_x + size_y - n_shared)"))
        .filter(F.col("jaccard") >= min_jaccard)
        .drop("size_x", "size_y")
    )


def _find_duplicate_profiles(runs: DataFrame) -> DataFrame:
    """Return a self-match with Jaccard index 1 for each profile shared by multiple runs."""
    duplicates = runs.groupBy("profile", "size").count().filter("count > 1")
    return duplicates.selectExpr(
        "profile AS profile_x",
        "profile AS profile_y",
        "size AS n_shared",
        "1D AS jaccard",
    )


def find_similar_runs(
    samples: DataFrame,
    variants: DataFrame,
    min_jaccard: float = 0.5,
    min_mutations: int = 10,
) -> DataFrame:
    """Find all pairs of runs of different samples whose PASS mutation sets meet ``min_jaccard``.

    Runs with fewer than ``min_mutations`` provide too little evidence and are excluded.
    ``same_patient`` is null where either run has no recorded patient.
    """
    calls = variants.filter(is_pass()).select(*RUN_KEY, *MUTATION_KEY)
    patients = samples.select(*RUN_KEY, "patient_id")
    runs = materialize(
        _fingerprint_runs(calls, min_mutations).join(patients, RUN_KEY, "left")
    )
    shared_mutations = materialize(_get_shared_mutations(calls, runs))
    candidates = materialize(_candidates(shared_mutations, runs, min_jaccard))
    matches = union_by_name(
        _verify_candidate_pairs(shared_mutations, candidates, min_jaccard),
        _find_duplicate_profiles(runs),
    )

    def select_runs(side: str) -> DataFrame:
        run = F.struct(*RUN_KEY, "patient_id")
        return runs.select(F.col("profile").alias(f"profile_{side}"), run.alias(side))

    left_run_matches = materialize(
        skew_safe_join(select_runs("x"), matches, ["profile_x"])
    )
    return (
        tiled_join(left_run_matches, select_runs("y"), ["profile_y"])
        .filter(
            "if(profile_x = profile_y, x.sample_id < y.sample_id, x.sample_id <> y.sample_id)"
        )
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "n_shared", "jaccard")
        .selectExpr(
            "a.sample_id AS sample_a",
            "a.batch_id AS batch_a",
            "b.sample_id AS sample_b",
            "b.batch_id AS batch_b",
            "n_shared",
            "jaccard",
            "a.patient_id = b.patient_id AS same_patient",
        )
    )
