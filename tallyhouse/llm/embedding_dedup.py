"""Near-duplicate embedding detection using range search on a robust-pruned proximity graph.

1. Identical vectors are deduplicated into one node, and nodes are split into overlapping shards.
2. A graph is built per shard, and each node's adjacency lists are merged across its shards.
3. Every node searches the merged graph within each of its shards, starting from the medoids.
   Candidates are verified in double precision. A pair is counted only in its first common shard.
4. Recall is audited against brute force. If it is too low, the search is retried with more overlap
   and a wider beam.

A shard that stays oversized because of one huge cluster of near-duplicates is tiled. Its core (the
vectors within half the threshold angle of the centroid) is fully connected by the triangle
inequality, so those links are counted without being compared. Pairs are never materialized as
rows: a task returns a link count and one edge for each of its nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import Batches, sizes_to_offsets
from tallyhouse.llm.cluster_shards import build_overlapping_shards, to_unit_vectors
from tallyhouse.llm.proximity_graph import (
    build_graph,
    find_medoid,
    to_padded_matrix,
    range_search,
)
from tallyhouse.llm.tiles import with_parts, with_tiles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import drops_spent_stages, materialize, get_shuffle_partitions

_MAX_ATTEMPTS = 3
_ROUNDING_TOLERANCE = 1e-5


class GraphSettings(NamedTuple):
    """Search tuning parameters. They trade runtime for recall and never affect precision.

    Centroids are fitted on about ``sample_size`` vectors per split, and every vector is indexed.
    Recall is measured on about ``audit_size`` hash-sampled vectors, each compared with all rows.
    """

    shard_size: int = 1024
    sample_size: int = 4096
    overlap: float = 1.0
    degree: int = 16
    beam: int = 24
    audit_size: int = 1000
    min_recall: float = 0.9


@drops_spent_stages
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings | None = None,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept, audited_recall) for every input row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity
    is at least ``threshold``. ``n_links`` is the number of other rows found to be linked to a row,
    ``component_id`` is the smallest vec_id in its connected component, and the row with that id is
    ``kept``. ``audited_recall``, the same on all rows, is the recall on the audited links between
    distinct vectors. If the third and widest search is still below ``min_recall``, its result is
    returned with the measured recall.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite element. A row with a null id has no component and is not kept.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other and
    are all returned. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    settings = settings or GraphSettings()
    hashed_df = _with_vector_digest(embeddings)
    nodes = materialize(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "shard", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    ground_truth = materialize(
        _count_exact_links(nodes, threshold, settings.audit_size)
    )
    for _ in range(_MAX_ATTEMPTS):
        links = materialize(_find_links(nodes, threshold, settings))
        counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
        found, expected = (
            ground_truth.join(counts, "digest", "left")
            .agg(F.sum("links"), F.sum("due"))
            .first()
        )
        recall = (found or 0) / expected if expected else 1.0
        if recall >= settings.min_recall:
            break
        settings = settings._replace(
            overlap=2 * settings.overlap, beam=2 * settings.beam
        )

    roots = connected_components(links, "node", "root")
    enriched_nodes = nodes.join(counts, "digest", "left").join(roots, "node", "left")
    linked = enriched_nodes.selectExpr(
        "digest",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, node) AS first",
    ).filter("n_links > 0")
    ids = hashed_df.select("vec_id", "digest")
    component_id = F.coalesce("first", "vec_id")
    return lookup_join(
        ids, materialize(linked), ["digest"], "left", spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _with_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector, shard, digest), with a null digest for invalid rows."""
    vector, label = F.col("embedding"), F.col("label")
    is_valid = (
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), label, vector)), 16, "0")
        for salt in (0, 1)
    )
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64(label, F.size(vector)).alias("shard"),
        F.when(is_valid, F.unhex(F.concat(*hashes))).alias("digest"),
    )


def _find_links(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return (digest, node, root, links): partial link counts and edges to connected nodes."""
    shard_size = settings.shard_size
    members = build_overlapping_shards(
        nodes, threshold, shard_size, settings.sample_size, settings.overlap
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    is_core = (F.col("closeness") >= half_angle_cosine) & ~F.col("shared")
    shard_stats = members.groupBy("shard").agg(
        F.count("*").alias("size"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_rows"),
        F.min(F.when(is_core, F.col("node"))).alias("root"),
    )
    cores = materialize(
        shard_stats.filter((F.col("size") > shard_size) & F.col("root").isNotNull())
    )
    flagged_df = lookup_join(
        members, cores, ["shard"], "left", spread_by="digest"
    ).withColumn("settled", is_core & F.col("root").isNotNull())
    core_links = flagged_df.filter("settled").selectExpr(
        "digest", "node", "root", "core_rows - copies AS links"
    )
    projected_df = flagged_df.select(
        "shard", "digest", "node", "copies", "vector", "settled"
    )
    parts_df = with_parts(projected_df, "shard", F.lit(1), shard_size)
    graph = materialize(_build_merged_graph(parts_df, settings))
    tile_links = _search_tiles(
        with_tiles(parts_df.join(graph, "digest")), threshold, settings.beam
    )
    return tile_links.unionByName(core_links)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group over all shuffle partitions. Groups are small but slow, so coalescing would hurt."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _build_merged_graph(parts_df: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return (digest, neighbors, shards), merging each node's edges across its shards."""

    def build_adjacency(part: pa.Table) -> pa.Table:
        part = part.sort_by("digest")
        vectors = to_unit_vectors(part["vector"]).astype(np.float32)
        graph = build_graph(vectors, settings.degree, settings.beam)
        offsets = sizes_to_offsets((graph >= 0).sum(axis=1)).astype(np.int32)
        neighbors = pa.ListArray.from_arrays(
            offsets, part["node"].to_numpy()[graph[graph >= 0]]
        )
        return part.select(["digest", "shard"]).append_column("neighbors", neighbors)

    grouped = _repartition_and_group(
        parts_df.select("shard", "part", "digest", "node", "vector"), "shard", "part"
    )
    adjacency = grouped.applyInArrow(
        build_adjacency, "digest binary, shard long, neighbors array<long>"
    )
    return adjacency.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbors")))).alias(
            "neighbors"
        ),
        F.collect_set("shard").alias("shards"),
    )


def _search_tiles(tiled_df: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("node", "ascending"), ("digest", "ascending")]
        ).combine_chunks()
        vectors = to_unit_vectors(tile["vector"])
        part_ids = tile["part"].to_numpy()
        indices_by_part = [
            np.flatnonzero(part_ids == part_id) for part_id in np.unique(part_ids)
        ]
        medoids = [
            indices[find_medoid(vectors[indices])] for indices in indices_by_part
        ]
        # Relax the threshold so the search can traverse vectors that fall just below it.
        relaxed_threshold = 2 * threshold - 1 - _ROUNDING_TOLERANCE
        candidates = range_search(
            vectors.astype(np.float32),
            _tile_subgraph(tile),
            medoids,
            beam_width,
            relaxed_threshold,
        )
        verified = _verify_pairs(vectors, candidates, threshold)
        link_mask = verified & ~_shares_earlier_shard(tile)
        if not tile["diagonal"][0].as_py():
            link_mask &= part_ids[:, None] != part_ids
        link_counts = link_mask @ tile["copies"].to_numpy()
        result = tile.select(["digest", "node"]).append_column(
            "root", tile["node"].take(_component_roots(link_mask))
        )
        return result.append_column("links", [link_counts]).filter(link_counts > 0)

    schema = "digest binary, node long, root long, links long"
    return _repartition_and_group(tiled_df, "shard", "tile").applyInArrow(
        search_tile, schema
    )


def _tile_subgraph(tile: pa.Table) -> np.ndarray:
    """Return the merged graph's edges that have both endpoints in the tile, as row indices."""
    targets = (
        pc.index_in(pc.list_flatten(tile["neighbors"]), tile["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = pc.list_parent_indices(tile["neighbors"]).to_numpy()
    return to_padded_matrix(sources[targets >= 0], targets[targets >= 0], len(tile))


def _verify_pairs(
    vectors: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a symmetric mask of the pairs found in either direction that meet the threshold."""
    pairs = np.triu(candidates | candidates.T, 1)
    rows = np.flatnonzero(pairs.any(axis=1))
    columns = np.flatnonzero(pairs.any(axis=0))
    pairs[np.ix_(rows, columns)] &= vectors[rows] @ vectors[columns].T >= threshold
    return pairs | pairs.T


def _shares_earlier_shard(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share a shard with a smaller id."""
    shards = pc.list_flatten(tile["shards"]).to_numpy()
    is_earlier = shards < tile["shard"][0].as_py()
    shard_ids, columns = np.unique(shards[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(shard_ids)), np.float32)
    membership[
        pc.list_parent_indices(tile["shards"]).to_numpy()[is_earlier], columns
    ] = 1
    return membership @ membership.T > 0


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _count_exact_links(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Return (digest, due): each sampled node's brute-force link count, excluding its copies."""
    is_sampled = F.pmod(F.xxhash64("digest"), F.lit(max(nodes.count(), 1))) < audit_size
    sample_df = nodes.filter(is_sampled).select("digest", "shard", "vector")
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample_df.toArrow())

    def count_links(batches: Batches) -> Iterator[pa.RecordBatch]:
        sample = broadcast_sample.value
        sample_shards = sample["shard"].to_numpy()
        counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in np.intersect1d(shards, sample_shards):
                rows = batch.filter(shards == shard)
                query_idx = np.flatnonzero(sample_shards == shard)
                queries = to_unit_vectors(sample["vector"].take(query_idx))
                link_mask = queries @ to_unit_vectors(rows["vector"]).T >= threshold
                self_idx = (
                    pc.index_in(rows["digest"], sample["digest"])
                    .fill_null(-1)
                    .to_numpy()
                )
                counts[query_idx] += (
                    link_mask & (query_idx[:, None] != self_idx)
                ) @ rows["copies"].to_numpy()
        yield from pa.table({"digest": sample["digest"], "due": counts}).filter(
            counts > 0
        ).to_batches()

    partial_counts = nodes.mapInArrow(count_links, "digest binary, due long")
    return partial_counts.groupBy("digest").agg(F.sum("due").alias("due"))
