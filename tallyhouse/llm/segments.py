"""Split texts into segments so that identical byte windows get the same key.

A window's key is its minimizer: the smallest hash among its n-grams. Adjacent windows usually
share a minimizer, so each run of them is shuffled as one segment instead of one row per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.buffers import (
    run_start_mask,
    to_flat_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_BITS = 24

# Split periodic text after this many periods, so that its segments are short and identical.
_MAX_RECURRENCES = 32


class Segments(NamedTuple):
    """Runs of windows that share a key. ``recurs`` flags those whose minimizer occurs repeatedly."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    texts: pa.Array, width: int, ngram_size: int
) -> Iterator[Segments]:
    """Yield segments such that each window of ``width`` bytes belongs to exactly one of them.

    Segment boundaries depend only on the text. Long texts are processed in chunks of bounded size.
    """
    data, offsets = to_flat_bytes(texts)
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    chunk_counts = -(-window_counts // _WINDOW_BATCH_SIZE)
    rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    offsets_in_text = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _WINDOW_BATCH_SIZE
    )
    starts = offsets[rows] + offsets_in_text
    sizes = np.minimum(window_counts[rows] - offsets_in_text, _WINDOW_BATCH_SIZE)

    for first_chunk, num_chunks in zip(
        *find_runs(run_start_mask(starts // _WINDOW_BATCH_SIZE)), strict=True
    ):
        batch = slice(first_chunk, first_chunk + num_chunks)
        base_offset = starts[first_chunk]
        window_starts = concat_ranges(starts[batch] - base_offset, sizes[batch])
        hashes = _hash_ngrams(
            data[base_offset : base_offset + window_starts[-1] + width], ngram_size
        )
        minimizer_positions = _sliding_argmin(hashes, width - ngram_size + 1)[
            window_starts
        ]
        keys = hashes[minimizer_positions]
        chunk_starts = sizes_to_offsets(sizes[batch])[:-1]
        is_start = run_start_mask(keys) | (ngram_size == width)
        is_start[chunk_starts] = True
        change_points = np.flatnonzero(is_start | run_start_mask(minimizer_positions))
        _, changes_per_run = find_runs(is_start[change_points])
        is_start[change_points] = (
            concat_ranges(np.zeros_like(changes_per_run), changes_per_run)
            % _MAX_RECURRENCES
            == 0
        )
        run_starts, run_lengths = find_runs(is_start)
        segment_rows = rows[batch][
            np.searchsorted(chunk_starts, run_starts, side="right") - 1
        ]
        recurs = (
            minimizer_positions[run_starts]
            != minimizer_positions[run_starts + run_lengths - 1]
        )
        segment_starts = base_offset + window_starts[run_starts] - offsets[segment_rows]
        yield Segments(
            segment_rows,
            segment_starts,
            run_lengths,
            mix64(keys[run_starts]).view(np.int64),
            recurs,
        )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a span from 1 to ``length``, at most doubling it each time."""
    span = 1
    while span < length:
        step = min(span, length - span)
        span += step
        yield step


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(ngram_size):
        combined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of ``window_size`` hashes."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        packed = np.minimum(packed[:-step], packed[step:])
    return (packed & position_mask).view(np.int64)
