"""Estimate the effect of voter attributes on the choice between the two main parties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import (
    FEMALE,
    MALE,
    REPUBLICAN,
    VOTING_AGE,
    age,
    is_two_party_vote,
)
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location

_MAX_AGE = 90
_CENTRE_AGE, _YEARS_PER_UNIT = 50, 10

_NEWTON_STEPS = 200
_TOLERANCE = 1e-10


def party_choice_effects(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the odds ratios of a Republican vote for age, gender and state.

    The terms are ``age`` (in decades, centred at 50), ``female``, and one intercept per state,
    whose ratio is the baseline odds for a 50-year-old man there. Spark aggregates the votes by
    state, age and gender. These counts are sufficient statistics for the model and leave at most
    146 rows to fit per state with electors.
    """
    voters = (
        read_ballots(spark, source)
        .filter(is_two_party_vote() & F.col("gender").isin(MALE, FEMALE))
        .withColumn("age", age())
    )
    is_age_in_range = F.col("age").between(VOTING_AGE, _MAX_AGE)
    group_counts = (
        voters.groupBy("state", "age", "gender")
        .agg(
            F.count_if(is_age_in_range).alias("votes"),
            F.count_if(F.col("party") == REPUBLICAN).alias("republican"),
        )
        .filter("votes > 0")
        .join(read_electors(spark, source), "state", "left_semi")
        .toArrow()
    )

    states, state_indices = np.unique(
        group_counts["state"].to_numpy(), return_inverse=True
    )
    design = np.column_stack(
        [
            (group_counts["age"].to_numpy() - _CENTRE_AGE) / _YEARS_PER_UNIT,
            group_counts["gender"].to_numpy() == FEMALE,
            np.eye(len(states))[state_indices],
        ]
    )
    republican_votes = group_counts["republican"].to_numpy()
    votes = group_counts["votes"].to_numpy()
    coefficients = _fit_ridge_logistic(design, republican_votes, votes)
    terms = ["age", "female", *(f"state={state}" for state in states)]
    effects = (
        zip(terms, np.exp(coefficients).tolist(), strict=True) if len(states) else []
    )
    return to_struct_type(spark, effects, "term string, odds_ratio double")


def _fit_ridge_logistic(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Minimize total log loss plus half the coefficients' squared L2 norm using Newton's method."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (trials * probability - successes) + coefficients
        hessian = (design.T * (trials * probability * (1 - probability))) @ design
        step = np.linalg.solve(hessian + np.eye(len(coefficients)), gradient)
        # Cap the change in any log-odds at 1 per step to avoid overshooting on imbalanced data.
        coefficients -= step / np.abs(design @ step).max(initial=1.0)
        if np.abs(step).max() < _TOLERANCE:
            break
    return coefficients
