"""Deep-shallow suffix sorting to a fixed depth, vectorized across buckets.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort orders the suffixes by their leading bytes. Groups that are still tied are likely
to share a much longer prefix, so blind tries sort them without rescanning that prefix for every
comparison. Both phases process all groups together, one level per array operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.buffers import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

_SHALLOW_DEPTH = 24
_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 1 << 12


class SuffixArray(NamedTuple):
    """Suffix positions in sorted order, with a mask of the suffixes that equal their predecessor."""

    positions: np.ndarray
    tied: np.ndarray


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``positions`` by their first ``depth`` bytes, per bucket."""
    padded = np.pad(data, (0, _KEY_BYTES))
    shallow_depth = min(_SHALLOW_DEPTH, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    suffix_array = SuffixArray(positions.copy(), np.ones(len(positions), bool))
    suffix_array.tied[sizes_to_offsets(bucket_sizes[bucket_sizes > 0])[:-1]] = False
    rng = np.random.default_rng(0)
    if shallow_depth:
        _multikey_quicksort(padded, suffix_array, shallow_depth, rng)
    _blind_trie_sort(padded, suffix_array, shallow_depth, depth, rng)
    return suffix_array


def _find_tied_groups(suffix_array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    ranks, sizes = find_runs(~suffix_array.tied)
    return ranks[sizes > 1], sizes[sizes > 1]


def _multikey_quicksort(
    data: np.ndarray,
    suffix_array: SuffixArray,
    shallow_depth: int,
    rng: np.random.Generator,
) -> None:
    """Sort each group by three-way partitioning, advancing the equal partition to the next key."""
    keys_by_offset = np.ndarray(
        len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,)
    ).astype(np.uint64)
    ranks, sizes = _find_tied_groups(suffix_array)
    depths = np.zeros_like(sizes)
    # A cursor is a suffix's position plus the current depth of its group.
    cursors = suffix_array.positions[concat_ranges(ranks, sizes)]
    while len(sizes):
        starts = sizes_to_offsets(sizes)[:-1]
        keys = keys_by_offset[cursors]
        pivots = np.repeat(
            keys[starts + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        cursors = np.concatenate(
            [
                cursors.compress(is_less),
                cursors.compress(~(is_less | is_greater)) + _KEY_BYTES,
                cursors.compress(is_greater),
            ]
        )
        num_less = np.add.reduceat(is_less, starts)
        num_greater = np.add.reduceat(is_greater, starts)
        ranks = np.concatenate([ranks, ranks + num_less, ranks + sizes - num_greater])
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])
        sizes = np.concatenate([num_less, sizes - num_less - num_greater, num_greater])

        is_active_group = (sizes > 1) & (depths < shallow_depth)
        is_active_suffix = np.repeat(is_active_group, sizes)
        finished_groups = np.flatnonzero(~is_active_group & (sizes > 0))
        active_groups = np.flatnonzero(is_active_group)
        finished_positions = cursors.compress(~is_active_suffix) - np.repeat(
            depths[finished_groups], sizes[finished_groups]
        )
        suffix_array.positions[
            concat_ranges(ranks[finished_groups], sizes[finished_groups])
        ] = finished_positions
        suffix_array.tied[ranks[finished_groups]] = False
        cursors = cursors.compress(is_active_suffix)
        ranks = ranks[active_groups]
        sizes = sizes[active_groups]
        depths = depths[active_groups]


def _blind_trie_sort(
    data: np.ndarray,
    suffix_array: SuffixArray,
    shallow_depth: int,
    depth: int,
    rng: np.random.Generator,
) -> None:
    """Sort each group by building its blind trie path by path and ordering leaves left to right.

    A blind trie stores only the depth of each node and the byte on each edge. One comparison with
    a leaf gives the node and edge at which a suffix diverges from that leaf's path. Suffixes that
    diverge along the same edge form a subtrie, which gets its own path in the next iteration.
    """
    ranks, sizes = _find_tied_groups(suffix_array)
    while len(sizes):
        indices = concat_ranges(ranks, sizes)
        positions = suffix_array.positions[indices]
        leaf_ranks = ranks + (rng.random(len(sizes)) * sizes).astype(int)
        leaf_positions = np.repeat(suffix_array.positions[leaf_ranks], sizes)
        node_depths = _common_prefix_length(
            data, positions, leaf_positions, shallow_depth, depth
        )
        edge_bytes = data[positions + node_depths] * (node_depths < depth)
        # Nodes sort by ascending depth left of the path, and by descending depth right of it.
        node_order = np.where(
            edge_bytes > data[leaf_positions + node_depths],
            2 * depth - node_depths,
            node_depths,
        )
        edge_keys = (
            np.repeat(ranks, sizes) * (2 * depth + 1) + node_order
        ) * 256 + edge_bytes

        order = np.argsort(edge_keys, kind="stable")
        is_group_start = run_start_mask(edge_keys[order])
        suffix_array.positions[indices] = positions[order]
        suffix_array.tied[indices] = ~is_group_start
        starts, sizes = find_runs(is_group_start)
        is_subtrie = (sizes > 1) & (node_depths[order[starts]] < depth)
        ranks = indices[starts[is_subtrie]]
        sizes = sizes[is_subtrie]


def _common_prefix_length(
    data: np.ndarray,
    positions: np.ndarray,
    leaf_positions: np.ndarray,
    known_length: int,
    depth: int,
) -> np.ndarray:
    """Return the longest common prefix length of each suffix and its leaf, capped at ``depth``.

    The first ``known_length`` bytes are assumed to match.
    """
    tails = sliding_window_view(data[known_length:], depth - known_length)
    lengths = np.full(len(positions), depth)
    pending = np.flatnonzero(positions != leaf_positions)
    for start in range(0, len(pending), _COMPARISON_BATCH_SIZE):
        rows = pending[start : start + _COMPARISON_BATCH_SIZE]
        mismatches = tails[positions[rows]] != tails[leaf_positions[rows]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[rows] = np.where(
            mismatches[np.arange(len(rows)), first_mismatch],
            known_length + first_mismatch,
            depth,
        )
    return lengths
