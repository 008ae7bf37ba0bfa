from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.language_id import (
    sum_ngram_vectors,
    fit_prototypes,
    letter_bits,
    predict_languages,
)
from tallyhouse.llm.queries import document_languages
from tallyhouse.sources.frames import to_struct_type
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows

_LABELLED_SCHEMA = "text string, lang string"
_ALPHABETS = {"xx": "abcdefg", "yy": "defghij", "zz": "абвгдеж"}


def reference_profile(text, dimensions):
    letters_only = "".join(
        character if character.isalpha() else " " for character in text.lower()
    )
    normalized = f" {' '.join(letters_only.split())} "
    bits = letter_bits(np.array([ord(letter) for letter in normalized]), dimensions)
    vectors = 1 - 2 * np.unpackbits(bits, axis=1).astype(int)
    rotated = [np.roll(vectors, 8 * position, axis=1) for position in range(3)]
    return (rotated[0][:-2] * rotated[1][1:-1] * rotated[2][2:]).sum(axis=0)


@pytest.fixture(scope="module")
def prototypes(spark):
    rng = random.Random(1)
    training_rows = [
        (random_text(rng, 300, letters), lang) for lang, letters in _ALPHABETS.items()
    ] * 2
    invalid_rows = [(None, "none"), ("123", "digits"), ("unlabelled words", None)]
    return fit_prototypes(
        with_conflicting_columns(
            to_struct_type(spark, training_rows + invalid_rows, _LABELLED_SCHEMA)
        )
    )


def test_profile_is_sum_of_trigram_vectors():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(random.Random(2), 100_000)
    ]
    profiles = sum_ngram_vectors(pa.array(texts), np.arange(len(texts)), 64)
    assert profiles.tolist() == [reference_profile(text, 64).tolist() for text in texts]


def test_handles_edge_case_rows(spark, prototypes):
    rng = random.Random(3)
    mixed_language_text = (
        f"{random_text(rng, 2000, 'abcdefg')} {random_text(rng, 60_000, 'абвгдеж')}"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 🙂 ²!"),
        (4, mixed_language_text),
        (5, "ABC CAB"),
        (5, "ABC CAB"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*docs, (None, random_text(rng, 20, "hij"))])
    )
    predictions_df = predict_languages(docs_df, prototypes)
    assert prototypes.languages == ["xx", "yy", "zz"]
    predicted_langs = [lang for _, lang in rows(predictions_df, "doc_id", "lang_pred")]
    assert predicted_langs == ["und", "und", "und", "zz", "xx", "xx", "yy"]
    for lang, score in rows(predictions_df, "lang_pred", "score"):
        assert score == 0 if lang == "und" else 0 < score <= 1


def test_breaks_ties_alphabetically(spark):
    identical_prototypes = fit_prototypes(
        to_struct_type(spark, [("same", "b"), ("same", "a")], _LABELLED_SCHEMA)
    )
    predictions_df = predict_languages(
        documents(spark, [(1, "same")]), identical_prototypes
    )
    assert rows(predictions_df, "lang_pred", "score") == [("a", 1.0)]


def test_fit_and_predict_handle_empty_input(spark, prototypes):
    empty_prototypes = fit_prototypes(to_struct_type(spark, [], _LABELLED_SCHEMA))
    assert rows(predict_languages(documents(spark, [(1, "a")]), empty_prototypes)) == [
        (1, "a", "und", 0.0)
    ]
    assert rows(predict_languages(documents(spark, []), prototypes)) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_election):
    true_langs = dict(stored(medium_election, "documents", "doc_id", "lang"))
    actual = rows(document_languages(spark, medium_election))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_langs)
    ]
    assert [row[:2] for row in actual] == expected_split
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, is_held_out, lang, _ in actual
                if is_held_out
            ]
        )
        > 0.97
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    doc_ids = range(40)
    langs = [
        "held" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "seen" for doc_id in doc_ids
    ]
    table = pa.table({"doc_id": doc_ids, "text": langs, "lang": langs})
    pq.write_table(table, tmp_path / "documents.parquet")
    assert set(rows(document_languages(spark, tmp_path), "lang_pred")) == {("seen",)}
