"""Unsupervised record linkage based on Fellegi and Sunter (1969).

Each field of a record pair is assigned an agreement level. Level frequencies among non-matches
(u-probabilities) are estimated from random pairs. Level frequencies among matches (m-probabilities)
and the number of matches are learnt by expectation-maximisation. Both steps need only the pair
count for each agreement pattern, and there are at most 4**fields patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIFFERENT, CLOSE, EQUAL, MISSING = range(4)
LEVEL_NAMES = ["different", "close", "equal", "missing"]

# Prior for matching pairs, as pseudo-counts per agreement level.
# Twenty pairs are enough that a few non-matches sharing an id cannot outweigh the prior.
_MATCH_PRIOR = np.array([1.0, 2.0, 17.0])
_NON_MATCH_PRIOR = np.array([1.0, 0.01, 0.001])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def agreement_level(left: Column, right: Column, is_close: Column) -> Column:
    """Return the agreement level of two values. A null is not evidence for or against a match."""
    return (
        F.when(left.isNull() | right.isNull(), MISSING)
        .when(left == right, EQUAL)
        .when(is_close, CLOSE)
        .otherwise(DIFFERENT)
    )


def fit_match_log_odds(
    candidates: DataFrame,
    non_matches: DataFrame,
    fields: Sequence[str],
    num_records: int,
) -> Column:
    """Fit the model and return the log-odds that a pair in ``candidates`` is a match.

    Both DataFrames have one ``agreement_level`` column per field. Of all possible pairs among
    ``num_records`` records, those not in ``candidates`` are assumed to be non-matches.
    """
    patterns, pair_counts = _count_agreement_patterns(candidates, fields)
    non_match_patterns, non_match_counts = _count_agreement_patterns(
        non_matches, fields
    )
    u_probs = _level_probabilities(
        non_match_patterns, non_match_counts, _NON_MATCH_PRIOR
    )
    total_pairs = num_records * (num_records - 1) / 2

    match_probs = np.full(len(pair_counts), 0.5)
    for _ in range(_MAX_ITERATIONS):
        match_counts = pair_counts * match_probs
        match_weights = np.log(
            _level_probabilities(patterns, match_counts, _MATCH_PRIOR) / u_probs
        )
        prior = np.log(
            (match_counts.sum() + 0.5) / (total_pairs - match_counts.sum() + 0.5)
        )
        log_odds = prior + np.einsum("pfl,fl->p", patterns, match_weights)
        previous_probs = match_probs
        match_probs = np.exp(-np.logaddexp(0, -log_odds))
        if np.abs(match_probs - previous_probs).max(initial=0) < _TOLERANCE:
            break

    weight_cols = [
        F.lit([*level_weights, 0.0])[F.col(field)]
        for field, level_weights in zip(fields, match_weights.tolist(), strict=True)
    ]
    return sum(weight_cols, F.lit(float(prior)))


def _count_agreement_patterns(
    pairs: DataFrame, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot (field, level) patterns and their pair counts. Missing fields are all zero."""
    rows = sorted(pairs.groupBy(*fields).count().collect())
    table = np.array(rows, dtype=np.int64).reshape(len(rows), len(fields) + 1)
    return np.eye(len(LEVEL_NAMES))[table[:, :-1], :MISSING], table[:, -1]


def _level_probabilities(
    patterns: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    level_counts = np.einsum("pfl,p->fl", patterns, counts) + prior
    return level_counts / level_counts.sum(axis=1, keepdims=True)
