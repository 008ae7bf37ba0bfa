"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1 values. An n-gram vector is the element-wise
product (binding) of its letter vectors, each rotated by its position. A profile is the sum
(bundling) of a text's n-gram vectors, and a prototype is the same sum over a language. The
predicted language is that of the nearest prototype by cosine similarity. See Joshi, Halseth and
Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import Batches, balanced_slices, byte_lengths, mix64
from tallyhouse.llm.corpus import (
    limit_arrow_batches,
    restore_original_columns,
    pack_original_columns,
)

UNDETERMINED = "und"

# Three 21-bit code points fit in one 64-bit integer.
_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SPACE = ord(" ")

_BATCH_BYTES = 1 << 18
_MIN_BYTES_PER_TEXT = 1 << 10
_NGRAM_BATCH_SIZE = 256


class Prototypes(NamedTuple):
    """Language names in ascending order, with a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> Prototypes:
    """Fit one prototype per ``lang`` from all of its ``text``.

    Rows with a null in either column, or with no letters, are ignored. Each task emits one vector
    per language, regardless of the number of documents. More than ``max_languages`` distinct
    values of ``lang`` raise a ValueError, which bounds the model size.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("the dimensions must be a positive multiple of 64")
    limit_arrow_batches(docs.sparkSession)

    def sum_by_language(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for rows in _batch_slices(batch["text"]):
                encoded = batch["lang"][rows].dictionary_encode()
                profiles = sum_ngram_vectors(
                    batch["text"][rows], encoded.indices.to_numpy(), dimensions
                )
                for language, profile in zip(
                    encoded.dictionary.to_pylist(), profiles, strict=True
                ):
                    sums[language] += profile.astype(np.int64)
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "profile": [total]})

    training_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = training_df.mapInArrow(
        sum_by_language, "lang string, profile array<long>"
    )
    dimension_sums = (
        partial_sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    sorted_sums = F.sort_array(
        F.collect_list(F.struct("pos", F.col("sum(col)").alias("total")))
    )
    totals = (
        dimension_sums.groupBy("lang")
        .agg(sorted_sums["total"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(totals) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    vectors = np.array([total for _, total in totals], float).reshape(-1, dimensions)
    return Prototypes([language for language, _ in totals], _l2_normalize(vectors))


def predict_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing existing columns with those names.

    Predictions use the full text and no other column. The score is the cosine similarity to the
    nearest prototype, clipped at 0; ties go to the first language by name. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Null ids and duplicate rows are allowed, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(prototypes))

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, vectors = broadcast_model.value
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for rows in _batch_slices(texts) if languages else ():
            profiles = sum_ngram_vectors(
                texts[rows], np.arange(rows.stop - rows.start), vectors.shape[1]
            )
            similarities = _l2_normalize(profiles) @ vectors.T
            best_matches = np.array(languages, object)[
                similarities.round(12).argmax(axis=1)
            ]
            predictions[rows] = np.where(
                profiles.any(axis=1), best_matches, UNDETERMINED
            )
            scores[rows] = similarities.max(axis=1).clip(0, 1).round(12)
        fields = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    scored_df = pack_original_columns(docs).withColumn("nearest", predict_batch("text"))
    return restore_original_columns(
        scored_df, {name: F.col("nearest")[name] for name in ("lang_pred", "score")}
    )


def sum_ngram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the n-gram vectors of each group of texts. Group ids are zero-based.

    Each distinct n-gram is encoded once and weighted by its number of occurrences.
    """
    ngrams, row_ids = _extract_ngrams(texts)
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(ngrams), 2 * _BATCH_BYTES):
        batch_slice = slice(start, start + 2 * _BATCH_BYTES)
        encoded = pa.array(ngrams[batch_slice]).dictionary_encode()
        bits = _encode_ngrams(encoded.dictionary.to_numpy(), dimensions)
        flat_idx = (
            encoded.indices.to_numpy().astype(np.int64) * len(profiles)
            + group_ids[row_ids[batch_slice]]
        )
        counts = np.zeros((len(bits), len(profiles)), np.float32)
        np.add.at(counts.reshape(-1), flat_idx, np.float32(1))
        bit_counts = np.zeros(profiles.shape, np.float32)
        for chunk_start in range(0, len(bits), _NGRAM_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _NGRAM_BATCH_SIZE)
            bit_counts += counts[chunk].T @ np.unpackbits(bits[chunk], axis=1).astype(
                np.float32
            )
        profiles += counts.sum(axis=0)[:, None] - 2 * bit_counts
    return profiles


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed vector for each code point, where a set bit represents -1."""
    word_idx = np.arange(dimensions // 64, dtype=np.uint64)
    return mix64((code_points.astype(np.uint64)[:, None] << 32) + word_idx).view(
        np.uint8
    )


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode n-grams as bit-packed vectors, for which element-wise multiplication is XOR."""
    bits = np.zeros((len(ngrams), dimensions // 8), np.uint8)
    for position in range(_NGRAM_SIZE):
        code_points = (ngrams >> (position * _LETTER_BITS)) & ((1 << _LETTER_BITS) - 1)
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        bits ^= np.roll(letter_bits(unique_code_points, dimensions), position, axis=1)[
            inverse
        ]
    return bits


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased n-grams and their row indices. Runs of non-letters become one space."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<U1")
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_letter = np.strings.isalpha(characters)
    keep_mask = np.ones(len(characters), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE)[keep_mask].astype(
        np.int64
    )
    row_ids = row_ids[keep_mask]
    count = max(0, len(code_points) - _NGRAM_SIZE + 1)
    ngrams = sum(
        code_points[i : i + count] << (i * _LETTER_BITS) for i in range(_NGRAM_SIZE)
    )
    within_text = row_ids[:count] == row_ids[len(row_ids) - count :]
    return ngrams[within_text], row_ids[:count][within_text]


def _batch_slices(texts: pa.Array) -> list[slice]:
    return balanced_slices(
        np.maximum(byte_lengths(texts), _MIN_BYTES_PER_TEXT), _BATCH_BYTES
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
