"""Build and search a flat proximity graph over one shard of unit vectors.

See Subramanya et al., "DiskANN" (2019), for robust pruning, and Manohar et al., "ParlayANN" (2024),
for batch insertion. A graph is a matrix with one row of neighbours per vector, padded with -1.
Searches are vectorized, so all queries in a batch advance in lockstep.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.buffers import run_start_mask, concat_ranges, find_runs

# An edge is pruned if an already selected neighbour is closer to its target by this factor.
_ALPHA = 1.2
_MAX_BATCH_SIZE = 256
_GATHER_CHUNK_SIZE = 1 << 18


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector nearest to the mean."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the graph by inserting vectors in batches of doubling size, starting from the medoid.

    Each new vector searches the current graph and links to a pruned set of the results. Those
    neighbours get a reverse edge and are pruned again if they then exceed ``degree``.
    """
    entry_point = find_medoid(vectors)
    order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), entry_point)
    )
    graph = np.full((len(vectors), degree), -1)
    num_inserted = 0
    while num_inserted < len(order):
        batch = order[
            num_inserted : num_inserted + min(num_inserted + 1, _MAX_BATCH_SIZE)
        ]
        num_inserted += len(batch)
        candidates, _ = greedy_search(vectors, graph, batch, entry_point, beam_width)
        graph[batch] = robust_prune(vectors, batch, candidates, degree)

        rows, slots = np.nonzero(graph[batch] >= 0)
        targets, target_indices = np.unique(
            graph[batch[rows], slots], return_inverse=True
        )
        neighbours = np.hstack(
            [
                graph[targets],
                to_padded_matrix(target_indices, batch[rows], len(targets)),
            ]
        )
        neighbours = -np.sort(-neighbours, axis=1)
        exceeds_degree = neighbours[:, degree] >= 0
        graph[targets] = neighbours[:, :degree]
        graph[targets[exceeds_degree]] = robust_prune(
            vectors, targets[exceeds_degree], neighbours[exceeds_degree], degree
        )
    return graph


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune the candidates it occludes."""
    similarities = _cosine_similarities(vectors, nodes, candidates)
    nearest = np.argsort(-similarities, axis=1)[:, : 2 * degree]
    candidates = np.take_along_axis(candidates, nearest, axis=1)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = 1 - np.take_along_axis(similarities, nearest, axis=1)
    neighbours = np.full((len(nodes), degree), -1)
    for chunk in _chunk_slices(len(nodes), candidates.shape[1] * vectors.shape[1]):
        points = vectors[candidates[chunk]]
        occludes = (
            _ALPHA**2 * (1 - points @ points.transpose(0, 2, 1))
            <= distances[chunk, None, :]
        )
        eligible = candidates[chunk] >= 0
        rows = np.arange(len(points))
        for slot in range(degree):
            selected = eligible.argmax(axis=1)
            neighbours[chunk, slot] = np.where(
                eligible[rows, selected], candidates[chunk][rows, selected], -1
            )
            eligible &= ~occludes[rows, selected]
            eligible[rows, selected] = False
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest ``beam_width`` nodes found per query and their cosine similarities."""
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    beam = np.full((len(queries), beam_width), -1)
    similarities = np.full(beam.shape, -np.inf, vectors.dtype)
    unexpanded = np.zeros(beam.shape, bool)
    active = np.arange(len(queries))
    candidates = np.full((len(queries), 1), entry_point)
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], -1, candidates)
        visited[active[:, None], candidates] = True
        merged = np.hstack(
            [
                similarities[active],
                _cosine_similarities(vectors, queries[active], candidates),
            ]
        )
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-merged, axis=1)[:, :beam_width],
        )
        beam[active] = np.hstack([beam[active], candidates])[top_k]
        unexpanded[active] = np.hstack([unexpanded[active], candidates >= 0])[top_k]
        similarities[active] = merged[top_k]

        active = active[unexpanded[active].any(axis=1)]
        nearest = unexpanded[active].argmax(axis=1)
        unexpanded[active, nearest] = False
        candidates = graph[beam[active, nearest]]
    return beam, similarities


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    medoids: list[int],
    beam_width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a square boolean matrix of the in-range matches found for each vector.

    A greedy search from each medoid finds the initial matches. Starting from these and the vector's
    own node, the search follows the edges of every in-range node until no new matches are found,
    so the number of results is unbounded.
    """
    nodes = np.arange(len(vectors))
    matches = np.eye(len(vectors), dtype=bool)
    for entry_point in medoids:
        nearest, similarities = greedy_search(
            vectors, graph, nodes, entry_point, beam_width
        )
        matches |= _to_adjacency_matrix(
            np.where(similarities >= min_similarity, nearest, -1)
        )
    adjacency = _to_adjacency_matrix(graph)
    adjacency = (adjacency | adjacency.T).astype(np.float32)
    active = np.flatnonzero(matches.sum(axis=1) > 1)
    while len(active):
        frontier = (matches[active].astype(np.float32) @ adjacency > 0) & ~matches[
            active
        ]
        columns = np.flatnonzero(frontier.any(axis=0))
        frontier[:, columns] &= vectors[active] @ vectors[columns].T >= min_similarity
        matches[active] |= frontier
        active = active[frontier.any(axis=1)]
    return matches


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Group values by row index into a matrix of ``num_rows`` rows, padded with -1."""
    order = np.argsort(rows, kind="stable")
    _, sizes = find_runs(run_start_mask(rows[order]))
    matrix = np.full((num_rows, sizes.max(initial=1)), -1)
    matrix[rows[order], concat_ranges(np.zeros_like(sizes), sizes)] = values[order]
    return matrix


def _to_adjacency_matrix(neighbours: np.ndarray) -> np.ndarray:
    adjacency = np.zeros((len(neighbours), len(neighbours) + 1), bool)
    adjacency[np.arange(len(neighbours))[:, None], neighbours] = True
    return adjacency[:, :-1]


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each node to its candidates, with -inf for padding."""
    similarities = np.full(candidates.shape, -np.inf, vectors.dtype)
    rows, slots = np.nonzero(candidates >= 0)
    for chunk in _chunk_slices(len(rows), vectors.shape[1]):
        indices = rows[chunk], slots[chunk]
        similarities[indices] = np.einsum(
            "ij,ij->i", vectors[nodes[indices[0]]], vectors[candidates[indices]]
        )
    return similarities


def _chunk_slices(num_rows: int, values_per_row: int) -> list[slice]:
    step = _GATHER_CHUNK_SIZE // values_per_row + 1
    return [slice(start, start + step) for start in range(0, num_rows, step)]
