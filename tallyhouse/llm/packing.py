"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task packs its documents in a streaming fashion, so there is no shuffle and memory is bounded.
See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Because partitions are packed independently, the last few sequences of each remain partially filled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import (
    Batches,
    rebatch_by_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.corpus import limit_arrow_batches, text_or_empty
from tallyhouse.llm.vocabularies import (
    FragmentCache,
    JsonVocabulary,
    broadcast_vocabulary,
)

_BATCH_BYTES = 6 << 20
_SEQUENCE_BITS_PER_TASK = 36

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class OpenBins:
    """A pool of at most ``limit`` open bins, indexed by free space.

    Bit f of ``_spaces`` is set while an open bin has exactly f free slots. The best fit for an item
    is the lowest set bit at or above its size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return the bin ID and the item's offset in it."""
        if self._spaces >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            if self._open == self._limit and size < self._capacity:
                self._take_fullest(0)
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if free_space > size:
            self._by_space[free_space - size].append(bin_id)
            self._spaces |= 1 << (free_space - size)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        eligible_bits = self._spaces >> min_space
        free_space = min_space + (eligible_bits & -eligible_bits).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    vocabulary: str | os.PathLike,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    Each document is encoded with the ``tokenizers`` file ``vocabulary`` and terminated with
    ``end_id``. Only documents that exceed the capacity are split: the first piece holds the
    remainder and the rest are full. The output columns are ``doc_id``, ``piece`` (zero-based),
    ``start`` (within the document), ``length``, ``sequence_id``, ``offset`` (within the sequence,
    contiguous from 0) and ``ids`` (little-endian uint32). Within a batch, pieces are packed in
    descending order of length.

    Placement depends on the row order within each partition, including for pieces of equal length.
    That order is stable across retries if ``docs`` is a stored table; write shuffled rows to
    storage before packing them.

    Null or empty text is encoded as just ``end_id``. Document IDs may be null, and duplicate rows
    are packed separately. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("packing needs room for a token and at least one open bin")
    limit_arrow_batches(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = JsonVocabulary(vocab_broadcast.value)
        bins = OpenBins(capacity, open_bins)
        encode_cached = FragmentCache(encoder.ids, pa.list_(pa.uint32()))
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            fragments, fragment_offsets = encoder.split(batch["text"])
            ids, token_counts = _assemble_token_ids(
                encode_cached(fragments), fragment_offsets, end_id
            )
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(order), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "sequence_id": base_sequence_id + placements[:, 0],
                    "offset": placements[:, 1],
                    "ids": from_flat_bytes(
                        ids, sizes_to_offsets(lengths) * ids.itemsize, pa.binary()
                    ),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences: sequence_id, length, ids, per-piece doc_ids and offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped_df = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assemble_token_ids(
    encoded: pa.ListArray, fragment_offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token IDs with ``end_id`` after each document, and per-document counts."""
    token_offsets = encoded.offsets.to_numpy()[fragment_offsets].astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], end_id)
    return ids.astype("<u4", copy=False), np.diff(token_offsets) + 1
