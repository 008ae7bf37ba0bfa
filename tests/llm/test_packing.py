from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import OpenBins, assemble_sequences, pack_documents
from tallyhouse.llm.queries import BYTE_VOCABULARY, packed_pieces
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_token_boundary_texts,
    documents,
    get_executed_plan,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_VOCABULARY)))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_lengths(pieces_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bin_placement_matches_reference_best_fit(limit):
    rng = random.Random(limit)
    bins, free_spaces = OpenBins(100, limit), []
    for size in (rng.randint(1, 100) for _ in range(3000)):
        space = min((space for space in free_spaces if space >= size), default=100)
        if space < 100:
            free_spaces.remove(space)
        elif len(free_spaces) == limit and size < 100:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - size] * (space > size)
        assert bins.place(size)[1] == 100 - space


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    placements = [bins.place(size) for size in (6, 8, 7, 2, 4)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6)]


def test_packing_preserves_document_token_ids(spark):
    capacity_boundary_texts = [" a" * count for count in (14, 15, 16, 31, 32)]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_token_boundary_texts(300),
        *capacity_boundary_texts,
        random_text(random.Random(1), 20_000),
    ]
    docs = [*enumerate(texts), (None, "no id"), (4, "one")]
    docs_df = with_conflicting_columns(documents(spark, docs))
    pieces_df = pack_documents(
        docs_df, resolve_vocabulary_path(BYTE_VOCABULARY), 2, capacity=16, open_bins=4
    )
    actual = rows(pieces_df, "doc_id", "piece", "start", "length", "ids")
    assert Counter(actual) == Counter(expected_pieces(docs, 16))
    assert max(sequence_lengths(pieces_df).values()) == 16
    assert "Exchange" not in get_executed_plan(pieces_df)

    expected_sequences = defaultdict(bytes)
    for sequence_id, _, ids in rows(pieces_df, "sequence_id", "offset", "ids"):
        expected_sequences[sequence_id] += ids
    assert (
        dict(rows(assemble_sequences(pieces_df), "sequence_id", "ids"))
        == expected_sequences
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            pack_documents(
                documents(spark, []), resolve_vocabulary_path(BYTE_VOCABULARY), 2
            )
        )
        == []
    )


def test_query_packs_every_document_with_high_utilization(spark, medium_election):
    pieces_df = packed_pieces(spark, medium_election)
    expected = expected_pieces(
        stored(medium_election, "documents", "doc_id", "text"), 1024
    )
    actual = rows(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    lengths = sequence_lengths(pieces_df).values()
    assert max(lengths) == 1024
    assert sum(lengths) > 0.98 * 1024 * len(lengths)
