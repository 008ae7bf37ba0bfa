from __future__ import annotations

import random

import pytest

from tallyhouse.llm.copy_weights import FULL_WEIGHT, compute_duplicate_weight
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    apply_random_edits,
    random_text,
    random_sentences,
)
from tests.support.compare import rows


def compute_weights(spark, texts, max_share):
    docs = documents(spark, enumerate(texts))
    weighted_docs = docs.select(
        "doc_id", compute_duplicate_weight(docs, max_share).alias("weight")
    )
    assert_built_in_only(weighted_docs)
    return [weight / FULL_WEIGHT for _, weight in rows(weighted_docs)]


@pytest.mark.parametrize("edits, most", [(0, 0.051), (2, 0.075)])
def test_downweights_duplicates_to_about_max_share_and_ignores_shared_footer(
    spark, edits, most
):
    rng = random.Random(1)
    vocabulary = random_text(rng, 500).split()
    duplicated_text = random_sentences(rng, vocabulary, 20)
    footer = random_sentences(rng, vocabulary, 1)
    texts = [f"{random_sentences(rng, vocabulary, 19)}\n{footer}" for _ in range(400)]
    weights = compute_weights(
        spark,
        texts + [apply_random_edits(rng, duplicated_text, edits) for _ in range(200)],
        0.05,
    )
    assert set(weights[:400]) == {1}
    assert min(weights) > 0
    assert 0.045 <= sum(weights[400:]) / len(weights) <= most


def test_total_duplicate_weight_is_at_least_one_document(spark):
    assert compute_weights(spark, ["short"] * 4 + ["other"], 0.01) == [0.25] * 4 + [1]


@pytest.mark.parametrize("texts", [[], [None, "", None], EDGE_CASE_TEXTS])
def test_unique_and_empty_texts_keep_full_weight(spark, texts):
    assert compute_weights(spark, texts, 0.01) == [1] * len(texts)
