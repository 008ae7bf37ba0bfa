from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.cluster_shards import build_overlapping_shards
from tallyhouse.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from tallyhouse.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from tallyhouse.llm.queries import near_duplicate_embeddings
from tallyhouse.sources.frames import to_struct_type
from tests.llm.support import stored, with_conflicting_columns
from tests.support.compare import rows

_SCHEMA = "vec_id long, embedding array<float>, label int"
_RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(num_singletons, clusters, seed=0):
    """Generate random unit vectors, plus a cluster of near-duplicates for each (size, noise)."""
    rng = np.random.default_rng(seed)
    parts = [l2_normalize(rng.normal(size=(num_singletons, 32)))]
    for size, noise in clusters:
        noise_scale = rng.uniform(0.3, 1, (size, 1)) * noise
        parts.append(
            l2_normalize(rng.normal(size=32))
            + noise_scale * l2_normalize(rng.normal(size=(size, 32)))
        )
    return rng.permutation(np.vstack(parts)).astype(np.float32)


def brute_force(vectors, labels):
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    previous = None
    while not np.array_equal(components, previous):
        previous = components
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    return adjacency.sum(axis=1) - 1, components


def run_dedup(spark, vectors, labels, settings=None):
    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result = near_duplicate_vectors(
        to_struct_type(spark, records, _SCHEMA), settings=settings
    )
    return [np.array(column) for column in zip(*rows(result), strict=True)][1:]


def test_robust_prune_drops_candidate_dominated_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.15, -0.3])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        vectors, np.array([0]), np.array([[3, 2, -1, 1]]), degree=3
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_reaches_nearly_all_vectors():
    vectors = make_clustered_vectors(1000, [])
    graph = build_graph(vectors, 16, 24)
    nodes = np.arange(1000)
    nearest, _ = greedy_search(vectors, graph, nodes, find_medoid(vectors), 24)
    assert (nearest[:, 0] == nodes).mean() > 0.95


def test_high_recall_and_no_false_positives_across_many_shards(spark):
    vectors = make_clustered_vectors(
        1500, [(2, 0.2)] * 300 + [(6, 0.2)] * 60 + [(40, 0.2)] * 3
    )
    labels = np.zeros(len(vectors), int)
    links, components, is_kept, estimated_recall = run_dedup(
        spark, vectors, labels, GraphSettings(shard_size=80)
    )
    expected_links, expected_components = brute_force(vectors, labels)
    assert (links <= expected_links).all() and links.sum() % 2 == 0
    assert links.sum() >= 0.97 * expected_links.sum()
    assert estimated_recall[0] == pytest.approx(
        links.sum() / expected_links.sum(), abs=0.02
    )
    assert (expected_components[components] == expected_components).all()
    assert (is_kept == (components == np.arange(len(vectors)))).all()


def test_cluster_much_larger_than_shard_matches_brute_force(spark):
    vectors = make_clustered_vectors(300, [(500, 0.13)])
    vectors = np.vstack([vectors, vectors[:50]])
    labels = np.zeros(len(vectors), int)
    links, components, _, _ = run_dedup(
        spark, vectors, labels, GraphSettings(shard_size=100)
    )
    expected_links, expected_components = brute_force(vectors, labels)
    assert links.tolist() == expected_links.tolist()
    assert components.tolist() == expected_components.tolist()


def test_dominant_cluster_shard_excludes_unrelated_vectors(spark):
    vectors = make_clustered_vectors(150, [(4000, 0.05)])
    nodes = to_struct_type(
        spark, enumerate(vectors.tolist()), "digest long, vector array<float>"
    )
    shards = build_overlapping_shards(
        nodes.selectExpr("*", "0L AS shard"), 0.98, 50, 500, overlap=1
    )
    *other_sizes, largest_size = rows(shards.groupBy("shard").count(), "count")
    assert largest_size == (4000,) and max(other_sizes) <= (50,)


def test_low_estimated_recall_widens_search(spark):
    vectors = make_clustered_vectors(0, [(2, 0.2)] * 300)
    labels = np.zeros(len(vectors), int)
    settings = GraphSettings(shard_size=150, overlap=0.2, min_recall=0)
    baseline_recall = run_dedup(spark, vectors, labels, settings)[3][0]
    assert (
        run_dedup(
            spark,
            vectors,
            labels,
            settings._replace(min_recall=baseline_recall + 0.001),
        )[3][0]
        > baseline_recall
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        (1, [3.0, 4.0], 7),
        (1, [3.0, 4.0], 7),
        (2, [3e30, 4e30], 7),
        (3, [3.0, 4.0], 8),
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0, 0.0], 7),
        (7, [4.0, 3.0], 7),
        *((10 + n, vector, 7) for n, vector in enumerate(invalid_vectors * 2)),
        (None, [3.0, 4.0], 7),
    ]
    result = near_duplicate_vectors(
        with_conflicting_columns(to_struct_type(spark, records, _SCHEMA))
    )
    assert rows(result, *_RESULT_COLUMNS) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        *((n, 0, n, True) for n in (*range(3, 8), *range(10, 22))),
        (None, 0, None, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_vectors(to_struct_type(spark, [], _SCHEMA))) == []


def test_query_matches_brute_force(spark, small_election):
    records = sorted(
        stored(small_election, "embeddings", "vec_id", "embedding", "label")
    )
    ids, vectors, labels = map(np.array, zip(*records, strict=True))
    expected_links, components = brute_force(vectors, labels)
    expected = list(
        zip(ids, expected_links, ids[components], ids == ids[components], strict=True)
    )
    assert (
        rows(near_duplicate_embeddings(spark, small_election), *_RESULT_COLUMNS)
        == expected
    )
