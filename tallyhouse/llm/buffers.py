"""Working on Arrow batches inside a task, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets that separate them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``flat_bytes``: a string or binary array over the same memory."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size in bytes of each of some texts without nulls."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first always does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs whose first elements are marked in ``begins``."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def balanced_slices(sizes: np.ndarray, target: int) -> list[slice]:
    """Cut items into slices of about ``target`` in total, exceeding it by one item at most."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // target)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def rebatch_by_bytes(
    batches: Batches, column: str, target: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``target`` bytes."""
    for batch in batches:
        for rows in balanced_slices(byte_lengths(batch[column]), target):
            yield batch[rows]


def rebatch_preserving_groups(
    batches: Batches, key: str, column: str, target: int
) -> Iterator[pa.RecordBatch]:
    """``balanced_batches`` for rows sorted by ``key``, never cutting between equal keys."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([*unfinished, batch])
        starts, sizes = find_runs(run_start_mask(batch[key].to_numpy()))
        bounds = sizes_to_offsets(sizes)
        group_bytes = np.add.reduceat(byte_lengths(batch[column]), starts)
        for groups in balanced_slices(group_bytes[:-1], target):
            yield batch[bounds[groups.start] : bounds[groups.stop]]
        unfinished = [batch[starts[-1] :]]
    yield from unfinished
