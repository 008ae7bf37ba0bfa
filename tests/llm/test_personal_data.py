"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import (
    fit_calibration,
    fit_trees,
    logistic,
    margin_sql,
    predict_margins,
)
from tallyhouse.llm.personal_data import default_span_model, find_personal_data
from tallyhouse.llm.queries import personal_data_spans
from tallyhouse.llm.span_examples import generate_synthetic_examples
from tallyhouse.sources.frames import to_struct_type
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import rows


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def redacted(spark, model, texts):
    pii_df = find_personal_data(documents(spark, enumerate(texts)), model)
    return [text for _, text in rows(pii_df, "doc_id", "redacted")]


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    features = np.random.default_rng(0).integers(0, 10, (2000, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features[:1500], labels[:1500], count=10, depth=3)
    scores = predict_margins(trees, features[1500:])
    assert ((scores > 0) == labels[1500:]).all()
    features_df = to_struct_type(
        spark, enumerate(features[1500:].tolist()), "n long, x array<int>"
    )
    sql_scores = rows(
        features_df.select("n", F.expr(margin_sql(trees, "x")).alias("score"))
    )
    assert [score for _, score in sql_scores] == pytest.approx(scores.tolist())


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < logistic(0.5 * scores - 1)
    assert fit_calibration(scores, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"..  --@+()_é🙂\nab0019",
        "255",
        "256",
        "x.y",
        "a@b.c",
        "1.2.3.4",
        "+1 555 010 0199",
    ]
    fragments += ["4111 1111 1111 1111", "0000000", "00000000000000000255"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "a@b.c_d@e.f+g@h.i",
        "00000000000000@a.b",
        "+00000000000000",
    ]
    pii_df = find_personal_data(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    for doc_id, spans, redacted_text in rows(pii_df, "doc_id", "spans", "redacted"):
        detections = [(span["kind"], span["start"], span["end"]) for span in spans]
        rule_based_spans = [
            detection
            for detection, span in zip(detections, spans, strict=True)
            if span["certain"]
        ]
        assert rule_based_spans == reference_spans(texts[doc_id])
        redacted_offsets = {
            i for _, start, end in detections for i in range(start, end)
        }
        remaining_text = "".join(
            c for i, c in enumerate(texts[doc_id] or "") if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", redacted_text) == remaining_text


def test_ambiguous_spans_are_classified_by_format_and_context(spark, model):
    expected_redactions = {
        "Please call (202) 555-0143 today.": "Please call [PHONE] today.",
        "mobile 2025550143 after six": "mobile [PHONE] after six",
        "Their SSN is 000-12-3456, it says.": "Their SSN is [SSN], it says.",
        "Kim was born on 1984-03-17 in town.": "Kim was born on [BIRTHDATE] in town.",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567" é': 'token = "[SECRET]" é',
        "kim [at] example [dot] org wrote": "[EMAIL] wrote",
        "both 4111111111111111 5555555555554444 here": "both [CARD] [CARD] here",
        "🙂 kim@example.org, +1 (202) 555-0143": "🙂 [EMAIL], [PHONE]",
    }
    non_pii_texts = [
        "order 2025550143 has shipped",
        "It was published 1984-03-17 at 12:30:45 in version 2.0.",
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567 fixes it",
    ]
    assert redacted(spark, model, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_are_high_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=99).withColumnRenamed(
        "spans", "known"
    )
    predictions_df = find_personal_data(examples_df, model).selectExpr(
        "size(known) > 0", "size(spans) > 0"
    )
    y_true, y_pred = np.array(rows(predictions_df)).T
    assert (y_true & y_pred).sum() > 0.95 * max(y_true.sum(), y_pred.sum())


def test_scans_long_runs_and_many_spans_without_truncation(spark, model):
    runs = [unit * 150_000 for unit in ("1 ", "a", "a.", "1.", "7")]
    texts = [
        *(f"{run} ! a@b.c" for run in runs),
        "é a@b.c " * 20_000,
        "a@" + "b." * 50_000 + "c",
    ]
    *long_run_results, many_spans_result, long_domain_result = redacted(
        spark, model, texts
    )
    assert all(text.endswith(" ! [EMAIL]") for text in long_run_results)
    assert (many_spans_result, long_domain_result) == ("é [EMAIL] " * 20_000, "[EMAIL]")


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model):
    docs_df = documents(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, None)])
    actual = rows(find_personal_data(docs_df, model), "doc_id", "redacted")
    assert actual == [(1, "[EMAIL]"), (1, "[EMAIL]"), (None, "")]
    assert rows(find_personal_data(documents(spark, []), model)) == []


def test_query_reports_rule_based_spans_with_built_in_expressions(
    spark, medium_election
):
    result_df = personal_data_spans(spark, medium_election)
    texts = dict(stored(medium_election, "documents", "doc_id", "text"))
    actual = rows(result_df)
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, checksum, spans in actual:
        expected_spans = reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in _FORMATS
        ]
        assert (
            checksum == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert spans.count("secret") == texts[doc_id].lower().count('token = "')
    assert_built_in_only(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
