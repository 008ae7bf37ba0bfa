from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.quality import assess_quality, fit_log_ratios
from tallyhouse.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    apply_random_edits,
    random_text,
    random_sentences,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na\r\n \n<b> #*$%&| a",
        *(random_text(rng, n_words) for n_words in (49, 50)),
        *(f"{passage} {random_text(rng, n_words)} {passage}" for n_words in (49, 50)),
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP", k=150_000)),
    ]
    docs = [*enumerate(texts), (None, passage), (3, passage), (3, passage)]
    docs_df = with_conflicting_columns(documents(spark, docs))
    quality_df = assess_quality(docs_df, [0.0])
    expected = Counter(
        (doc_id, *reference_metrics(text), "clash") for doc_id, text in docs
    )
    assert Counter(rows(quality_df, "doc_id", *_METRIC_COLUMNS, "words")) == expected
    assert all(
        is_kept != base_failed
        for is_kept, base_failed in rows(quality_df, "kept", "base_failed")
    )


def test_rejects_out_of_distribution_text_regardless_of_length(spark):
    rng = random.Random(2)
    good_vocab = random_text(rng, 40).split()
    bad_vocab = random_text(rng, 40).split()
    texts = [" ".join(rng.choices(good_vocab, k=200)) for _ in range(60)]
    texts += [
        " ".join(rng.choices(bad_vocab, k=n_words)) for n_words in (60, 200, 2000) * 2
    ]
    docs_df = documents(spark, enumerate(texts))
    trusted_df = documents(
        spark, [(None, None), (999, None), *((i % 30, None) for i in range(60))]
    )
    quality_df = assess_quality(
        docs_df, fit_log_ratios(with_conflicting_columns(docs_df), trusted_df)
    )
    assert rows(quality_df, "doc_id", "kept") == [
        (doc_id, doc_id < 60) for doc_id in range(66)
    ]


@pytest.mark.parametrize("length, edits", [(20, 0), (20, 3), (5, 0)])
def test_heavily_duplicated_high_quality_text_does_not_affect_filtering(
    spark, length, edits
):
    rng = random.Random(4)
    good_vocab = random_text(rng, 1500).split()
    bad_vocab = random_text(rng, 40).split()
    duplicate_text = random_sentences(rng, good_vocab, length)
    texts = [random_sentences(rng, bad_vocab, 20) for _ in range(40)]
    texts += [random_sentences(rng, good_vocab, 20) for _ in range(760)]
    texts += [apply_random_edits(rng, duplicate_text, edits) for _ in range(400)]
    docs_df = documents(spark, enumerate(texts))
    quality_df = assess_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id BETWEEN 40 AND 600"))
    )
    assert rows(quality_df, "doc_id", "kept") == [
        (doc_id, doc_id >= 40) for doc_id in range(1200)
    ]


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, random_text(random.Random(3), 64)), (2, None)])
    quality_df = assess_quality(docs_df, [-0.5] * 4, min_score=-0.5)
    assert rows(quality_df, "doc_id", "score", "kept") == [
        (1, -0.5, True),
        (2, 0.0, False),
    ]


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    assert set(
        fit_log_ratios(documents(spark, enumerate(EDGE_CASE_TEXTS)), empty_df)
    ) == {0.0}
    assert rows(assess_quality(empty_df, fit_log_ratios(empty_df, empty_df))) == []


def test_predictions_match_held_out_labels(spark, medium_election):
    docs_df = spark.read.parquet(str(medium_election / "documents.parquet"))
    labels_df = spark.read.parquet(str(medium_election / "labels.parquet"))
    log_ratios = fit_log_ratios(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    predictions_df = assess_quality(docs_df, log_ratios).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        rows(
            predictions_df.filter("doc_id % 2 = 1 AND NOT base_failed"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[0, False] >= 5
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
    )


@pytest.mark.parametrize("folder", ["small_election", "medium_election"])
def test_query_computes_metrics_for_every_document_with_built_in_expressions(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = document_quality(spark, data_dir)
    docs = sorted(stored(data_dir, "documents", "doc_id", "text"))
    assert rows(result_df, "doc_id", *_METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in docs
    ]
    assert_built_in_only(result_df)
