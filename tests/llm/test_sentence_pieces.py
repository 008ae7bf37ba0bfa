from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.queries import PIECE_MODEL, sentence_piece_ids
from tallyhouse.llm.sentence_pieces import Segmenter, decode_pieces, encode_pieces
from tallyhouse.llm.vocabularies import resolve_vocabulary_path
from tallyhouse.sources.frames import to_struct_type
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_token_boundary_texts,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


@pytest.fixture(scope="module")
def model():
    return resolve_vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def test_unigram_segmentation_maximizes_total_score():
    rng = random.Random(1)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(30)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    unknown_score = min(scores.values()) - 10

    @cache
    def compute_best_score(text):
        candidates = [
            (piece, score) for piece, score in scores.items() if text.startswith(piece)
        ]
        if text and text[0] not in scores:
            candidates.append((text[0], unknown_score))
        return max(
            (
                score + compute_best_score(text[len(piece) :])
                for piece, score in candidates
            ),
            default=0,
        )

    segmenter = Segmenter(scores, by_merging=False)
    for text in (
        "".join(rng.choices("aaabbbcc?", k=rng.randint(0, 30))) for _ in range(500)
    ):
        segmentation = segmenter.split(text)
        assert "".join(segmentation) == text
        assert sum(
            scores.get(piece, unknown_score) for piece in segmentation
        ) == pytest.approx(compute_best_score(text))


def test_bpe_segmentation_uses_merge_rank_instead_of_total_score():
    scores = {"bc": 0, "ab": -1, "cd": -2, "a": -9, "b": -9, "c": -9, "d": -9}
    assert Segmenter(scores, by_merging=True).split("abcd") == ["a", "bc", "d"]
    assert Segmenter(scores, by_merging=False).split("abcd") == ["ab", "cd"]


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model, library):
    rng = random.Random(2)
    vocab_samples = [
        library.decode(rng.choices(range(259, 32_000), k=40)) for _ in range(500)
    ]
    runs = [character * n + "x" for character in " -." for n in range(1, 40)]
    long_text = random_text(rng, 8000)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_token_boundary_texts(300),
        *vocab_samples,
        *runs,
        long_text,
        long_text.replace(" ", ""),
    ]
    docs = [*enumerate(texts), (None, "no id"), (4, "one")]
    decoded_df = decode_pieces(
        encode_pieces(with_conflicting_columns(documents(spark, docs)), model), model
    )
    decoded_rows = rows(decoded_df, "doc_id", "ids", "text")
    actual = Counter((doc_id, tuple(ids), text) for doc_id, ids, text in decoded_rows)
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    assert actual == Counter(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected_ids
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    id_pool = [0, 1, 2, 35, 198, 172, 229, 133, 243, 162, 259, 261, 262, 28705]
    id_arrays = [rng.choices(id_pool, k=rng.randint(0, 8)) for _ in range(600)]
    input_rows = [*enumerate(id_arrays), (600, None), (601, [261, None, -1, 32_000])]
    decoded_df = decode_pieces(
        to_struct_type(spark, input_rows, "doc_id long, ids array<int>"), model
    )
    expected = map(library.decode, [*id_arrays, [], [261, 0, 0, 0]])
    assert rows(decoded_df, "doc_id", "text") == list(enumerate(expected))


def test_verify_flags_round_trip_failures(spark, model):
    docs_df = documents(spark, [(1, " a  b\n"), (2, "a▁b"), (3, None)])
    actual = rows(encode_pieces(docs_df, model, verify=True), "doc_id", "round_trip")
    assert actual == [(1, True), (2, False), (3, True)]


def test_empty_input_returns_no_rows(spark, model):
    assert rows(decode_pieces(encode_pieces(documents(spark, []), model), model)) == []


def test_query_matches_sentencepiece_and_every_text_round_trips(
    spark, library, small_election
):
    assert rows(sentence_piece_ids(spark, small_election)) == [
        (doc_id, len(library.encode(text)), library.encode(text), True)
        for doc_id, text in sorted(
            stored(small_election, "documents", "doc_id", "text")
        )
    ]
