"""Find rare duplicates in a very large collection of 64-bit keys.

Keys are shuffled in packed arrays, which is much cheaper than one row per key. Each task resolves
duplicates in its own input map-side and emits a single marker per duplicate key, so even a hot key
present in every document reaches its bucket only once per mapper.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.buffers import (
    Batches,
    run_start_mask,
    from_flat_bytes,
    to_flat_bytes,
    find_runs,
    rebatch_preserving_groups,
)
from tallyhouse.llm.corpus import estimate_input_bytes
from tallyhouse.session import get_shuffle_partitions

Records = tuple[np.ndarray, np.ndarray]

_BUCKETS_PER_PARTITION = 8
_INPUT_BYTES_PER_BUCKET = 1 << 22
_MAX_BUCKETS = 1 << 30
_BUFFERED_RECORDS = 1 << 19
_SETTLED_PER_PACK = 1 << 14

# Owner IDs are odd, so an even sentinel can mark a key as a known duplicate.
_DUPLICATE_MARKER = 0


def find_duplicate_keys(
    df: DataFrame,
    extract_records: Callable[[Batches], Iterable[Records]],
    within_owner: bool,
) -> DataFrame:
    """Return (key, owner) at least once for every record with a duplicate key.

    ``extract_records`` converts a task's rows to int64 arrays of keys and owner IDs. Owner IDs must
    be odd. Unless ``within_owner`` is set, only keys shared by different owners are duplicates.
    Packing depends on row order, which must be stable across retries, as it is for a stored table.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # A task loads one bucket at a time, so scale the count with input size regardless of config.
    required_buckets = min(
        estimate_input_bytes(df) // _INPUT_BYTES_PER_BUCKET, _MAX_BUCKETS
    )
    num_buckets = max(required_buckets, num_partitions * _BUCKETS_PER_PARTITION)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for buffered in _buffer_records(extract_records(batches)):
            (keys, owners), (duplicate_keys, duplicate_owners) = _deduplicate_records(
                *buffered, within_owner
            )
            yield _pack_records(
                ((keys >> 32) + (1 << 31)) * num_buckets >> 32, keys, owners
            )
            # Known duplicates need no co-location by key, so spread them across negative buckets.
            pack_ids = np.arange(len(duplicate_keys)) // _SETTLED_PER_PACK + (
                keys.sum() & 0xFFFFFFFF
            )
            yield _pack_records(-1 - pack_ids, duplicate_keys, duplicate_owners)

    def reduce_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_preserving_groups(
            batches, "bucket", "keys", _BUFFERED_RECORDS
        ):
            first_unresolved = np.searchsorted(batch["bucket"].to_numpy(), 0)
            _, duplicates = _deduplicate_records(
                *_unpack_records(batch[first_unresolved:]), within_owner
            )
            for keys, owners in (_unpack_records(batch[:first_unresolved]), duplicates):
                has_owner = owners != _DUPLICATE_MARKER
                yield pa.record_batch(
                    {"key": keys[has_owner], "owner": owners[has_owner]}
                )

    packed_df = df.mapInArrow(map_partition, "bucket long, keys binary, owners binary")
    shuffled_df = packed_df.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return shuffled_df.mapInArrow(reduce_partition, "key long, owner long")


def _buffer_records(records: Iterable[Records]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for keys, owners in records:
        buffer.append(np.stack([keys, owners]))
        count += len(keys)
        if count >= _BUFFERED_RECORDS:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _deduplicate_records(
    keys: np.ndarray, owners: np.ndarray, within_owner: bool
) -> tuple[Records, Records]:
    """Return one record per key, sorted by key, and the distinct records with duplicate keys.

    In the first result, duplicate keys have ``_DUPLICATE_MARKER`` as their owner.
    """
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts, sizes = find_runs(run_start_mask(keys))
    is_duplicate = sizes > 1
    if not within_owner:
        is_duplicate = np.logical_or.reduceat(
            owners != np.repeat(owners[starts], sizes), starts
        )
    deduplicated = keys[starts], np.where(
        is_duplicate, _DUPLICATE_MARKER, owners[starts]
    )
    dup_indices = np.flatnonzero(np.repeat(is_duplicate, sizes))
    dup_indices = dup_indices[np.lexsort((owners[dup_indices], keys[dup_indices]))]
    dup_indices = dup_indices[
        run_start_mask(keys[dup_indices]) | run_start_mask(owners[dup_indices])
    ]
    return deduplicated, (keys[dup_indices], owners[dup_indices])


def _pack_records(
    buckets: np.ndarray, keys: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(buckets)) * keys.itemsize
    packed = [
        from_flat_bytes(values, offsets, pa.binary()) for values in (keys, owners)
    ]
    return pa.record_batch([buckets[starts], *packed], ["bucket", "keys", "owners"])


def _unpack_records(batch: pa.RecordBatch) -> Records:
    keys, owners = (
        to_flat_bytes(batch[name])[0].view(np.int64) for name in ("keys", "owners")
    )
    return keys, owners
