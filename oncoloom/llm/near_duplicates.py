"""Detect near duplicates with a MinHash LSH self-join on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into one *node*, so they add no comparisons.
2. Nodes are shuffled by band hash, and those that share a bucket become candidates.
3. Candidates are partitioned into *tiles* of bounded size, keyed by the minimum node hash in their
   buckets (``home``), and replicated to other tiles that share a bucket with them. A text is thus
   sent once per tile rather than once per band or pair, and a skewed bucket spans many tasks.
4. Each task compares a tile's *resident* nodes with each other and with a bounded batch of
   replicas, using full n-gram sets. It emits link counts and a spanning forest instead of pairs.
5. The connected components of those forests are the clusters.

Replication would be quadratic for a very large group of *distinct* near duplicates. When counting
links, each text in such a group is therefore first compared with the group's centroid. Jaccard
distance satisfies the triangle inequality, so nodes within half the maximum distance (the *core*)
are all linked to each other and need no replication within the core. When only the clusters are
needed, tiles are first connected through one representative per bucket, and nodes are then
replicated only between components that are still disconnected.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.llm.distribution import compute_partitions_per_key, add_salt, stage_table
from oncoloom.llm.minhash import (
    Banding,
    find_consensus_shingles,
    hash_shingles,
    pairwise_jaccard,
    jaccard_to_reference,
)
from oncoloom.llm.texts import Texts, map_texts
from oncoloom.operators.graphs import connected_components
from oncoloom.operators.relational import (
    first_per_key,
    skew_safe_join,
    alias_columns,
    union_by_name,
)

_LINKS_SCHEMA = "node binary, root binary, n_links long"
_CENTROIDS_SCHEMA = "home long, centre binary"
_CORE_FLAGS_SCHEMA = "node binary, size int, home long, core boolean"


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity self-join.

    Texts are linked if the similarity of their ``width``-word shingle sets is at least
    ``threshold``. Words are split on ASCII whitespace and compared exactly. A pair at or above the
    threshold is found with probability at least ``recall``, and there are no false positives. A
    tile holds about ``tile_bytes`` of text or ``tile_texts`` texts, whichever is reached first.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    tile_bytes: int = 2 << 20
    tile_texts: int = 512


class _TileAssignment(NamedTuple):
    """Result of candidate generation and tiling.

    ``rows`` maps documents to nodes, ``nodes`` holds the non-blank nodes, and ``seated`` holds the
    candidate nodes with their assigned tiles.
    """

    rows: DataFrame
    nodes: DataFrame
    seated: DataFrame


def _node_id() -> Column:
    return F.unhex(F.md5("text"))


def _join_representative_rows(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach one representative ``row`` to each node.

    The join key includes the document id to avoid skew from heavily duplicated texts.
    """
    join_key = F.struct(
        *alias_columns(node=_node_id(), first_id=F.col("doc_id").cast("long"))
    )
    rows = first_per_key(
        docs.select(*alias_columns(key=join_key, row=F.struct("*"))), ["key"], ["key"]
    )
    return rows.join(nodes.withColumn("key", F.struct("node", "first_id")), "key")


def _compute_sketches(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    banding = Banding.for_recall(join.threshold, join.recall)
    bands = map_texts(
        lambda texts: banding.band_hashes(*hash_shingles(texts, join.width)),
        "array<long>",
        F.col("text"),
    )
    size = F.greatest(F.octet_length("text"), F.lit(join.tile_bytes // join.tile_texts))
    return docs.select(
        "doc_id", _node_id().alias("node"), size.alias("size"), bands.alias("bands")
    )


def _candidates(sketches: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node.

    ``bands`` lists the shared buckets, and ``home`` is the minimum node hash across them.
    """
    members = sketches.select("node", "size", F.explode("bands").alias("band"))
    node_hash = F.xxhash64("node")
    buckets = members.groupBy("band").agg(
        F.min(node_hash).alias("home"), F.max(node_hash).alias("last")
    )
    collisions = skew_safe_join(
        members, buckets.filter("home < last").drop("last"), ["band"]
    )
    return collisions.groupBy("node", "size").agg(
        F.min("home").alias("home"), F.collect_set("band").alias("bands")
    )


def _assign_tiles(
    nodes: DataFrame, group_cols: list[str], join: JaccardJoin
) -> DataFrame:
    """Salt each group into ``n_parts`` tiles, hashing the group and ``part`` into ``own_tile``."""
    tile_counts = compute_partitions_per_key(
        nodes, group_cols, F.col("size"), join.tile_bytes
    )
    return add_salt(nodes, tile_counts, "node").withColumn(
        "own_tile", F.xxhash64(*group_cols, "part")
    )


def _build_tile_assignment(docs: DataFrame, join: JaccardJoin) -> _TileAssignment:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stage_table(_compute_sketches(docs, join))
    nodes = sketches.filter(F.size("bands") > 0).groupBy("node")
    nodes = stage_table(
        nodes.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )

    candidates = stage_table(_candidates(sketches))
    seated = _join_representative_rows(
        docs, _assign_tiles(candidates, ["home"], join).join(nodes, "node")
    ).select(
        *["node", "size", "bands", "home", "own_tile", "copies", "row.text"],
        *alias_columns(crowded=F.col("n_parts") > 1, in_first_tile=F.col("part") == 0),
    )
    return _TileAssignment(
        sketches.select("doc_id", "node"), nodes, stage_table(seated)
    )


def _compute_centroid(join: JaccardJoin, tile: pa.Table) -> pa.Table:
    centroid = find_consensus_shingles(Texts.of(tile["text"]), join.width)
    return pa.table({"home": tile["home"][:1], "centre": [centroid.tobytes()]})


def _flag_core_nodes(
    join: JaccardJoin, tile: pa.Table, centroids: pa.Table
) -> pa.Table:
    """Flag nodes within half the maximum distance of the centroid, or none if it is missing."""
    centroid = np.frombuffer(b"".join(centroids["centre"].to_pylist()), np.uint64)
    similarity = jaccard_to_reference(centroid, Texts.of(tile["text"]), join.width)
    in_core = pa.array(2 * similarity > 1 + join.threshold)
    return tile.select(["node", "size", "home"]).append_column("core", in_core)


def _assign_core_tiles(seated: DataFrame, join: JaccardJoin) -> DataFrame:
    """Flag the ``core`` nodes of each multi-tile ``home`` group and move them to dedicated tiles.

    The centroid is the consensus shingle set of the group's first tile. A poor centroid affects
    performance but not correctness.
    """
    skewed_nodes = seated.filter("crowded")
    first_tiles = (
        skewed_nodes.filter("in_first_tile").select("home", "text").groupBy("home")
    )
    centroids = first_tiles.applyInArrow(
        lambda tile: _compute_centroid(join, tile), _CENTROIDS_SCHEMA
    )
    centroids = skew_safe_join(
        skewed_nodes.selectExpr("home", "own_tile AS tile").distinct(),
        centroids,
        ["home"],
    )
    core_flags = (
        skewed_nodes.select("node", "size", "home", "own_tile", "text")
        .groupBy("own_tile")
        .cogroup(centroids.select("tile", "centre").groupBy("tile"))
        .applyInArrow(
            lambda tile, centroid: _flag_core_nodes(join, tile, centroid),
            _CORE_FLAGS_SCHEMA,
        )
    )
    assignments = _assign_tiles(stage_table(core_flags), ["home", "core"], join).select(
        "node", "core", "own_tile"
    )
    reassigned = stage_table(skewed_nodes.drop("own_tile").join(assignments, "node"))
    return union_by_name(
        reassigned, seated.filter("NOT crowded").withColumn("core", F.lit(False))
    )


def _build_core_links(seated: DataFrame) -> DataFrame:
    """Count each core node's links to the other tiles of its core, without comparing texts."""
    core_nodes = seated.filter("core").select("node", "copies", "home", "own_tile")
    tile_sizes = core_nodes.groupBy("home", "own_tile").agg(
        F.sum("copies").alias("n_here")
    )
    cores = core_nodes.groupBy("home").agg(
        *alias_columns(root=F.min("node"), n_rows=F.sum("copies"))
    )
    joined = skew_safe_join(
        core_nodes.drop("home"),
        skew_safe_join(tile_sizes, cores, ["home"]),
        ["own_tile"],
    )
    return stage_table(joined.selectExpr("node", "root", "n_rows - n_here AS n_links"))


def _route_to_higher_rank_tiles(seated: DataFrame, rank: Column) -> DataFrame:
    """Route each node to every ``tile`` where a higher-ranked node shares a bucket with it.

    Routes are computed once per bucket and rank, which avoids a cross join between a bucket's
    equally ranked nodes and its tiles.
    """
    node_bands = seated.withColumn("standing", rank).withColumn(
        "band", F.explode("bands")
    )
    bucket_tiles = node_bands.groupBy("band", F.col("own_tile").alias("tile"))
    bucket_tiles = bucket_tiles.agg(F.max("standing").alias("highest"))
    routes = skew_safe_join(
        bucket_tiles, node_bands.select("band", "standing").distinct(), ["band"]
    )
    return skew_safe_join(
        node_bands, routes.filter("standing < highest"), ["band", "standing"]
    )


def _route_bucket_representatives(seated: DataFrame) -> DataFrame:
    """Route each bucket's minimum node to every ``tile`` that holds a member of the bucket."""
    node_bands = seated.withColumn("band", F.explode("bands"))
    representatives = node_bands.groupBy("band").agg(
        F.expr("min(struct(node, size, own_tile)) AS lowest")
    )
    bucket_tiles = node_bands.selectExpr("band", "own_tile AS tile").distinct()
    return skew_safe_join(
        bucket_tiles, representatives.select("band", "lowest.*"), ["band"]
    )


def _find_local_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum index in each node's component, given edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        edge_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify_candidates(join: JaccardJoin, batch: pa.Table) -> pa.Table:
    """Return the linked row count and spanning forest root of each linked node in the batch."""
    batch = batch.sort_by([("resident", "descending"), ("node", "ascending")])
    n_residents = batch["resident"].to_numpy().sum()
    is_match = (
        pairwise_jaccard(Texts.of(batch["text"]), n_residents, join.width)
        >= join.threshold
    )
    if batch["part"][0].as_py() > 0:
        # Residents appear in every batch of a tile, so count their pairs only in the first.
        is_match[:, :n_residents] = False
    left, right = np.nonzero(np.triu(is_match, 1))
    copies = batch["copies"].to_numpy()
    n_links = np.bincount(np.r_[left, right], copies[np.r_[right, left]], len(batch))
    roots = batch["node"].take(_find_local_components(left, right, len(batch)))
    links = pa.table(
        {"node": batch["node"], "root": roots, "n_links": n_links.astype(np.int64)}
    )
    return links.filter(n_links > 0)


def _links(seated: DataFrame, visits: DataFrame, join: JaccardJoin) -> DataFrame:
    """Find links within each tile, and between the tile and the nodes ``visits`` routes to it."""
    visits = stage_table(
        visits.filter("tile <> own_tile").select("node", "size", "tile").distinct()
    )
    batch_counts = compute_partitions_per_key(
        visits, ["tile"], F.col("size"), join.tile_bytes
    )
    salted_routes = add_salt(visits, batch_counts, "node").select(
        "node", "tile", "part"
    )
    replicas = skew_safe_join(
        salted_routes, seated.select("node", "copies", "text"), ["node"]
    )
    residents = seated.selectExpr("node", "copies", "text", "own_tile AS tile")
    all_salts = F.expr("explode(sequence(0, coalesce(n_parts, 1) - 1))")
    residents = skew_safe_join(residents, batch_counts, ["tile"], "left").withColumn(
        "part", all_salts
    )
    candidates = union_by_name(
        residents.drop("n_parts").withColumn("resident", F.lit(True)),
        replicas.withColumn("resident", F.lit(False)),
    )
    links = candidates.groupBy("tile", "part").applyInArrow(
        lambda batch: _verify_candidates(join, batch), _LINKS_SCHEMA
    )
    return stage_table(links)


def _count_links(seated: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` rows that count each link once per endpoint."""
    seated = _assign_core_tiles(seated, join)
    routes = _route_to_higher_rank_tiles(
        seated, F.expr("struct(core, if(core, home, own_tile) AS place)")
    )
    return union_by_name(_links(seated, routes, join), _build_core_links(seated))


def _find_spanning_links(seated: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return (``node``, ``root``) links that span each component of the similarity graph."""
    initial_links = _links(seated, _route_bucket_representatives(seated), join).select(
        "node", "root"
    )
    clustered = _with_component(seated.drop("text"), initial_links)
    component_sizes = clustered.groupBy("component").agg(F.count("*").alias("n_nodes"))
    routes = _route_to_higher_rank_tiles(
        skew_safe_join(clustered, component_sizes, ["component"]),
        F.struct("n_nodes", "component"),
    )
    return union_by_name(
        initial_links, _links(seated, routes, join).select("node", "root")
    )


def _with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    joined = nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its minimum
    ``doc_id``. ``n_links`` counts the other rows that meet the similarity threshold, including
    exact duplicates.

    Null or blank texts are never linked. A text shorter than a shingle is linked only to texts
    with the same words. Repeated rows count as exact duplicates. ``class_id`` is null only if
    every id in the cluster is null. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    doc_nodes, nodes, seated = _build_tile_assignment(docs, join)
    links = _count_links(seated, join)
    nodes = _with_component(nodes, links)
    clusters = nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = skew_safe_join(
        nodes.join(degrees, "node", "left"), clusters, ["component"]
    )
    return skew_safe_join(doc_nodes, node_stats, ["node"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one full row with the minimum id per cluster (see ``cluster_near_duplicates``)."""
    _, nodes, seated = _build_tile_assignment(docs, join)
    clusters = _with_component(nodes, _find_spanning_links(seated, join)).groupBy(
        "component"
    )
    representatives = clusters.agg(
        F.expr("min(struct(first_id IS NULL, first_id, node)) AS keeper")
    )
    representatives = stage_table(
        representatives.select("keeper.node", "keeper.first_id")
    )
    has_words = F.col("text").rlike(r"[^ \x09-\x0D]").eqNullSafe(True)
    return (
        _join_representative_rows(docs, representatives)
        .select("row.*")
        .union(docs.filter(~has_words))
    )
