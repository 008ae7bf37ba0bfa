"""Detect and redact personal data (PII) using only built-in Spark expressions.

Strict format matches are always accepted. In addition, permissive patterns generate overlapping
candidate spans (see ``span_candidates``), which are scored by boosted trees on format and context
and filtered by thresholds calibrated on held-out examples. Detection is per row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import (
    Tree,
    fit_calibration,
    fit_trees,
    logistic,
    margin_sql,
    predict_margins,
)
from tallyhouse.llm.corpus import (
    with_columns_evaluated_once,
    let,
    restore_original_columns,
    pack_original_columns,
    text_or_empty,
)
from tallyhouse.llm.span_candidates import (
    CANDIDATE_PATTERNS,
    KINDS,
    find_candidate_spans,
    find_certain_spans,
    running,
)
from tallyhouse.llm.span_examples import generate_synthetic_examples

_HOLDOUT_MODULUS = 3

# Thresholds are never below 0.5, and a threshold above 1.0 rejects every candidate.
_NEUTRAL_PROBABILITY = 0.5
_UNREACHABLE_THRESHOLD = 2.0

_UTF32_BOM = b"\x00\x00\xfe\xff"


class SpanModel(NamedTuple):
    """Boosted trees, their linear calibration, and a probability threshold for each span kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.97,
    max_candidates: int = 50_000,
    num_trees: int = 30,
    depth: int = 5,
) -> SpanModel:
    """Train a candidate span classifier from ``text`` and its ground-truth ``spans``.

    A candidate is positive if it overlaps a ground-truth (kind, start, end) span of the same kind.
    At most ``max_candidates`` are sampled by hash. Candidates from a third of the texts are held
    out to calibrate the probabilities and to find each kind's lowest threshold that meets
    ``precision``. A kind with no held-out candidates is never selected.
    """
    texts_df = examples.select(text_or_empty(), "spans")
    candidates_df = texts_df.select("*", F.inline(find_candidate_spans(F.col("text"))))
    is_positive = F.exists(
        "spans",
        lambda true_span: (true_span["kind"] == F.col("kind"))
        & (true_span["start"] < F.col("end"))
        & (true_span["end"] > F.col("start")),
    )
    labelled_df = candidates_df.select(
        F.xxhash64("text").alias("draw"),
        "kind",
        "features",
        is_positive.eqNullSafe(True).alias("right"),
    )
    sample = labelled_df.orderBy(*labelled_df.columns).take(max_candidates)
    if not sample:
        raise ValueError("the examples hold no candidate span to learn from")
    text_hashes, kinds, features, labels = map(np.array, zip(*sample, strict=True))
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0

    trees = fit_trees(features[~is_holdout], labels[~is_holdout], num_trees, depth)
    scores, kinds, labels = (
        predict_margins(trees, features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_calibration(scores, labels)
    probabilities = logistic(slope * scores + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in CANDIDATE_PATTERNS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on ``generate_synthetic_examples``. Annotated real text gives better results."""
    return fit_span_model(generate_synthetic_examples(spark))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` and ``redacted`` to ``docs``, replacing existing columns with those names.

    Each span is (kind, start, end, certain, probability), with offsets in code points and an
    exclusive end. Spans are sorted by start, then in ``KINDS`` order. Certain (strict format) spans
    are always retained, even if they overlap. A predicted span is dropped if another span contains
    it; for identical ranges, the one with the higher probability is retained. ``redacted`` is the
    text with each run of overlapping spans replaced by a placeholder such as ``[EMAIL]``.

    Null text is treated as empty and has no spans. Each row is scanned independently and in full,
    so null IDs and duplicate rows are allowed. Empty input returns no rows.
    """
    text = F.col("text")
    df = with_columns_evaluated_once(
        pack_original_columns(docs),
        certain=find_certain_spans(text),
        candidates=find_candidate_spans(text),
    )
    log_odds = (
        f"{model.slope!r}D * ({margin_sql(model.trees, 'x')}) + {model.intercept!r}D"
    )
    probabilities = F.expr(
        f"transform(candidates.features, x -> 1 / (1 + exp(-({log_odds}))))"
    )
    thresholds = F.create_map(
        *(F.lit(item) for pair in model.thresholds.items() for item in pair)
    )
    predicted_spans = F.filter(
        F.zip_with(
            "candidates",
            probabilities,
            lambda span, probability: _build_span(span, False, probability),
        ),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    all_spans = F.concat(
        F.transform("certain", lambda span: _build_span(span, True, F.lit(1.0))),
        predicted_spans,
    )
    sorted_spans = _sort_spans(
        all_spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    df = with_columns_evaluated_once(df, spans=sorted_spans).select(
        "original", "text", "spans"
    )
    df = with_columns_evaluated_once(
        df, reached=running(F.col("spans.end"), F.greatest)
    )

    retained_spans = F.filter(
        "spans",
        lambda span, index: span["certain"]
        | (span["end"] > _preceding_spans_end(index)),
    )
    output_spans = _sort_spans(
        retained_spans,
        lambda span: [span["start"], F.array_position(F.lit(KINDS), span["kind"])],
    )
    return restore_original_columns(
        df, {"spans": output_spans, "redacted": _redact_text()}
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest probability threshold that meets the target precision."""
    for threshold in (
        _NEUTRAL_PROBABILITY,
        *np.unique(probabilities[probabilities > _NEUTRAL_PROBABILITY]),
    ):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


def _build_span(span: Column, certain: bool, probability: Column) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(
        *fields, F.lit(certain).alias("certain"), probability.alias("probability")
    )


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = F.transform(
        spans, lambda span: F.struct(*sort_keys(span), span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def _preceding_spans_end(index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return F.coalesce(F.get("reached", index - 1), F.lit(0))


def _redact_text() -> Column:
    """Replace spans with placeholders, slicing fixed-width UTF-32 to avoid a scan per slice."""

    def build_redacted_text(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = slice_text(_preceding_spans_end(index), span["start"])
            return F.when(
                span["start"] >= _preceding_spans_end(index),
                F.concat(prefix, placeholder),
            )

        suffix = slice_text(_preceding_spans_end(F.size("spans")), F.length("text"))
        return F.concat(F.array_join(F.transform("spans", redact_span), ""), suffix)

    has_no_spans = F.size("spans") == 0
    return F.when(has_no_spans, F.col("text")).otherwise(
        let(F.encode("text", "UTF-32"), build_redacted_text)
    )
