"""Split vectors into overlapping, bounded-size shards using hierarchical k-means.

Each vector is assigned to its nearest centroid, and replicated to the next nearest if a match could
lie across the cluster boundary. Large near-duplicate clusters are never split: their centroids are
flagged as ``tight``, and their shards contain exactly the vectors within a fixed radius. These
shards stop shrinking and are left for the caller to tile, while the others are split further.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

_MAX_CENTROIDS = 64
_CENTROIDS_PER_FULL_SHARD = 3
_MAX_SHARDS_PER_SPLIT = 3
_KMEANS_ITERATIONS = 6
_ASSIGNMENT_CHUNK_SIZE = 1024

# Stop splitting a shard that retains more than this fraction of its parent's rows.
_STALLED_SPLIT_RATIO = 0.95

# The intrinsic dimensionality of embeddings rarely exceeds this, regardless of vector size.
_EFFECTIVE_DIMENSIONS = 64


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to L2-normalized float64 rows."""
    matrix = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_overlapping_shards(
    nodes: DataFrame,
    threshold: float,
    shard_size: int,
    sample_size: int,
    overlap: float,
) -> DataFrame:
    """Assign nodes to overlapping shards, returning one row per (node, shard) pair.

    ``nodes`` must have a ``digest``, a ``vector`` and an initial ``shard``. Centroids are fitted
    on about ``sample_size`` vectors per shard. ``overlap`` is the width of the overlap region, in
    standard deviations of the cross-boundary displacement to a match at similarity ``threshold``.
    Adds ``closeness`` (cosine similarity to the shard's centroid) and ``shared`` (whether the node
    also belongs to other shards).
    """
    pending = nodes.withColumns(
        {
            "closeness": F.lit(-1.0),
            "shared": F.lit(False),
            "size": F.lit(None).cast("long"),
        }
    )
    finished = []
    while True:
        shard_sizes = pending.groupBy("shard").agg(
            F.count("*").alias("size"), F.max("size").alias("parent")
        )
        is_shrinking = F.col("parent").isNull() | (
            F.col("size") <= F.col("parent") * _STALLED_SPLIT_RATIO
        )
        shards_to_split = materialize(
            shard_sizes.filter((F.col("size") > shard_size) & is_shrinking).drop(
                "parent"
            )
        )
        pending = pending.drop("size")
        if shards_to_split.isEmpty():
            return reduce(DataFrame.unionByName, finished, pending)
        finished.append(
            lookup_join(
                pending, shards_to_split, ["shard"], "left_anti", spread_by="digest"
            )
        )
        members = lookup_join(pending, shards_to_split, ["shard"], spread_by="digest")
        centroids = materialize(
            _fit_centroids(members, threshold, shard_size, sample_size).distinct()
        )
        pending = materialize(_assign_to_shards(members, centroids, threshold, overlap))


def _fit_centroids(
    members: DataFrame, threshold: float, shard_size: int, sample_size: int
) -> DataFrame:
    """Fit centroids as (shard, size, centroid, tight), with at least one non-tight per shard."""

    def fit_shard(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("digest")
        vectors = to_unit_vectors(sample["vector"])
        target_clusters = math.ceil(
            _CENTROIDS_PER_FULL_SHARD * sample["size"][0].as_py() / shard_size
        )
        centroids = _kmeans(vectors, min(target_clusters, _MAX_CENTROIDS), threshold)
        is_similar = centroids @ vectors.T >= threshold
        is_tight = is_similar.sum(axis=1) > len(vectors) / min(
            target_clusters, _MAX_CENTROIDS
        )
        centroids[is_tight] = _normalize_rows(is_similar[is_tight] @ vectors)
        if is_tight.all():
            centroids = np.vstack([centroids, -centroids[0]])
            is_tight = np.append(is_tight, False)
        shard_metadata = sample.select(["shard", "size"]).take([0] * len(is_tight))
        return shard_metadata.append_column(
            "centroid", [list(centroids)]
        ).append_column("tight", [is_tight])

    sampled = members.filter(
        F.pmod(F.xxhash64("digest", "shard"), F.col("size")) < sample_size
    )
    by_shard = sampled.select("shard", "size", "digest", "vector").groupBy("shard")
    schema = "shard long, size long, centroid array<double>, tight boolean"
    return by_shard.applyInArrow(fit_shard, schema)


def _kmeans(vectors: np.ndarray, max_clusters: int, threshold: float) -> np.ndarray:
    """Run spherical k-means, merging centroids within twice the threshold angle."""
    centroids = vectors[:max_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        too_close = np.tril(centroids @ centroids.T >= 2 * threshold**2 - 1, -1)
        centroids = centroids[~too_close.any(axis=1)]
        assignments = (vectors @ centroids.T).argmax(axis=1)
        centroids = _normalize_rows(
            (assignments == np.unique(assignments)[:, None]) @ vectors
        )
    return centroids


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _compute_memberships(
    similarities: np.ndarray,
    centroids: np.ndarray,
    is_tight: np.ndarray,
    threshold: float,
    overlap: float,
) -> np.ndarray:
    """Compute a boolean vector-by-centroid membership matrix from cosine similarities.

    A tight cluster includes every vector within twice the threshold angle of its centroid. A vector
    within one threshold angle has all its matches in that cluster, so it needs no other shard.
    """
    memberships = is_tight & (similarities >= 2 * threshold**2 - 1)
    rows = np.flatnonzero(~(is_tight & (similarities >= threshold)).any(axis=1))[
        :, None
    ]
    non_tight = np.flatnonzero(~is_tight)
    nearest = non_tight[
        np.argsort(-similarities[rows, non_tight], kind="stable")[
            :, :_MAX_SHARDS_PER_SPLIT
        ]
    ]
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest[:, :1], nearest
    ]
    displacement_std = math.sqrt(
        (2 - 2 * threshold) / min(centroids.shape[1], _EFFECTIVE_DIMENSIONS)
    )
    similarity_gaps = similarities[rows, nearest[:, :1]] - similarities[rows, nearest]
    memberships[rows, nearest] = (
        similarity_gaps <= overlap * displacement_std * centroid_distances
    )
    return memberships


def _assign_to_shards(
    members: DataFrame, centroids: DataFrame, threshold: float, overlap: float
) -> DataFrame:
    """Assign members to child shards, replicating the centroids to each bounded-size chunk."""

    def assign_chunk(chunk: pa.Table, centroid_table: pa.Table) -> pa.Table:
        chunk = chunk.drop_columns("chunk")
        if not len(chunk) or not len(centroid_table):
            return chunk
        centroid_table = centroid_table.sort_by("child")
        centroid_matrix = np.array(centroid_table["centroid"].to_pylist())
        similarities = to_unit_vectors(chunk["vector"]) @ centroid_matrix.T
        memberships = _compute_memberships(
            similarities,
            centroid_matrix,
            centroid_table["tight"].to_numpy(),
            threshold,
            overlap,
        )
        row_indices, centroid_indices = np.nonzero(memberships)
        updates = {
            "shard": centroid_table["child"].take(centroid_indices),
            "closeness": similarities[row_indices, centroid_indices],
            "shared": (chunk["shared"].to_numpy() | (memberships.sum(axis=1) > 1))[
                row_indices
            ],
        }
        expanded = chunk.take(row_indices)
        return pa.table(
            {name: updates.get(name, expanded[name]) for name in expanded.column_names}
        )

    num_chunks = F.ceil(F.col("size") / _ASSIGNMENT_CHUNK_SIZE)
    chunked = members.withColumn("chunk", F.pmod(F.xxhash64("digest"), num_chunks))
    replicated = centroids.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    replicated = replicated.withColumn(
        "child", F.xxhash64("shard", "centroid", "tight")
    )
    cogrouped = chunked.groupBy("shard", "chunk").cogroup(
        replicated.groupBy("shard", "chunk")
    )
    return cogrouped.applyInArrow(assign_chunk, members.schema)
