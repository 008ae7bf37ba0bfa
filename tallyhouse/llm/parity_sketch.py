"""Parity sketches of shingle sets, computed over batches of texts.

Each shingle flips one bit of a sketch. Shared shingles cancel out, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. By the pigeonhole principle, if
that size is at most k and the sketches are split into more than k blocks, at most k blocks differ.

A shingle's bit position is its 64-bit hash, which makes sketches too wide for blocks to collide by
chance in any corpus. Sketches are never materialized at full width: each block is represented by
the XOR of its hashes, and Hamming distances use folded sketches, which give a lower bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.buffers import (
    run_start_mask,
    to_flat_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

_BAND_GROWTH = Fraction(3, 2)
_MIN_BLOCKS = 16
_FOLDED_BITS_PER_SHINGLE = 4

# Using more than the required k + 1 blocks lets a text drop those dominated by boilerplate.
_BLOCK_SURPLUS = 1.5


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for a batch of texts, concatenated and sorted within each text."""

    hashes: np.ndarray
    sizes: np.ndarray


class BlockKeys(NamedTuple):
    """Join keys, the row index of each key, and the number of keys each row can safely drop."""

    keys: np.ndarray
    rows: np.ndarray
    spare: np.ndarray


def shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of word shingles in a text."""
    words = text.lower().split()
    return set(
        zip(
            *(words[shift:] for shift in range(min(shingle_size, len(words)))),
            strict=False,
        )
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build the hashed shingle set of each text. ``texts`` must not contain nulls."""
    word_hashes, word_counts = _hash_words(*to_flat_bytes(pc.ascii_lower(texts)))
    # Zero-pad each text so that one with too few words still yields a single short shingle.
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(
            window_hashes ^ padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(counts)), counts)
    distinct = run_start_mask(hashes) | run_start_mask(rows)
    return ShingleSets(
        hashes[distinct], np.bincount(rows[distinct], minlength=len(counts))
    )


def generate_block_keys(sets: ShingleSets, threshold: Fraction) -> Iterator[BlockKeys]:
    """Yield join keys for each set's size band, then for the next band if it may contain matches.

    Two sets that meet the threshold share a key in the larger set's band. This still holds if each
    set drops its last ``spare`` keys under any global key ordering.
    """
    bounds = _band_bounds(threshold)
    band = np.searchsorted(bounds, sets.sizes, side="right")
    max_match_size = sets.sizes * threshold.denominator // threshold.numerator
    max_distance = max_match_size - sets.sizes
    all_rows = np.repeat(np.arange(len(band)), sets.sizes)
    for upper_bound, in_band in (
        (bounds[band], sets.sizes > 0),
        (bounds[band + 1], max_match_size >= bounds[band]),
    ):
        block_counts = (
            _BLOCK_SURPLUS * float(1 / threshold - 1) * upper_bound + _MIN_BLOCKS
        ).astype(np.uint64)
        band_mask = in_band[all_rows]
        hashes = sets.hashes[band_mask]
        rows = all_rows[band_mask]
        starts = np.flatnonzero(
            run_start_mask((hashes >> 32) * block_counts[rows] >> 32)
            | run_start_mask(rows)
        )
        spare = np.bincount(rows[starts], minlength=len(band)) - max_distance - 1
        # Empty blocks would match most texts, so they are not used as keys. If two similar sets
        # match only on empty blocks, both are sparse and fall back to joining on a shared shingle.
        is_sparse = spare[rows] < 0
        keys = np.concatenate(
            [np.bitwise_xor.reduceat(hashes, starts), ~hashes[is_sparse]]
        )
        rows = np.concatenate([rows[starts], rows[is_sparse]])
        banded_keys = mix64(keys + upper_bound[rows].astype(np.uint64))
        yield BlockKeys(banded_keys.view(np.int64), rows, np.maximum(spare, 0))


def merge_linked_labels(
    texts: list[bytes],
    sets: ShingleSets,
    labels: np.ndarray,
    shingle_size: int,
    threshold: Fraction,
) -> np.ndarray:
    """Return the minimum label in each text's connected component.

    Texts are connected if they share a label or their exact Jaccard similarity meets the threshold.
    Already connected pairs are skipped, so n near-duplicates need about n comparisons.
    """
    sketches = _build_folded_sketches(sets)
    sizes = sets.sizes
    labels = labels.copy()
    numerator = threshold.numerator
    denominator = threshold.denominator
    get_shingles = cache(lambda row: shingles(texts[row], shingle_size))
    for row in range(len(labels) - 1):
        others = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        distance = np.bitwise_count(sketches[others] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = distance * (denominator + numerator) <= (
            sizes[others] + sizes[row]
        ) * (denominator - numerator)
        for other in others[is_candidate].tolist():
            if labels[other] == labels[row]:
                continue
            overlap = len(get_shingles(row) & get_shingles(other))
            if (
                overlap * denominator
                >= (len(get_shingles(row)) + len(get_shingles(other)) - overlap)
                * numerator
            ):
                min_label, max_label = sorted((labels[row], labels[other]))
                labels[labels == max_label] = min_label
    return labels


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks and return the hashes and the word count per text."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    excess_bytes = np.maximum(chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        8 * excess_bytes
    ).astype(np.uint64)
    chunk_hashes = mix64(
        mix64(chunks) + (chunk_offsets + excess_bytes).astype(np.uint64)
    )
    hashes = np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _band_bounds(threshold: Fraction) -> np.ndarray:
    """Return size band boundaries such that matching sets are at most one band apart."""
    growth = max(_BAND_GROWTH, 1 / threshold)
    bounds = [1, ceil(growth)]
    while bounds[-2] < 1 << 31:
        bounds.append(ceil(bounds[-1] * growth))
    return np.array(bounds)


def _build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    width = int(sets.sizes.max()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets.sizes) * width, np.uint64)
    sketch_offsets = np.repeat(np.arange(0, len(sketches), width), sets.sizes)
    word_indices = sketch_offsets + ((sets.hashes >> 6) % width).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.hashes & 63))
    return sketches.reshape(-1, width)
