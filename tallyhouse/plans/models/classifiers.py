"""Ballot-level classifiers for party choice and rejection risk.

Every fifth vote_id is held out. The models are trained on the rest and score the holdout set,
so the returned probabilities can be evaluated out of sample against the returned labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import (
    FEMALE,
    MALE,
    REJECTED,
    REPUBLICAN,
    VOTING_AGE,
    age,
    has_known_validity,
    has_well_formed_id,
    is_two_party_vote,
)
from tallyhouse.functions.dates import parse_date_strict
from tallyhouse.operators.classification import fit_and_score
from tallyhouse.session import drops_spent_stages
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_HOLD_OUT_EVERY = 5
_MAX_PLAUSIBLE_AGE = 110


@drops_spent_stages
def party_choice_model(spark: SparkSession, source: Location) -> DataFrame:
    """Predict the probability that a held-out two-party vote is Republican.

    Uses voter and location features.
    """
    votes = read_ballots(spark, source).filter(is_two_party_vote())
    state, gender = F.col("state"), F.col("gender")
    global_features = [
        _birth_decade(),
        F.when(gender.isin(MALE, FEMALE), gender),
        _is_early_vote(),
    ]
    group_features = [[state], [state, F.col("city")], [state, _birth_prefix()]]
    return _score_held_out(
        votes, F.col("party") == REPUBLICAN, global_features, group_features
    )


@drops_spent_stages
def invalid_vote_model(spark: SparkSession, source: Location) -> DataFrame:
    """Predict the probability that a held-out ballot is rejected, to prioritize checks by risk.

    The features are the voter's age, an invalid id or birth date, early postal voting, and the
    polling place's tendency to reject ballots.
    """
    ballots = (
        read_ballots(spark, source)
        .filter(has_known_validity())
        .withColumn("age", age())
    )
    has_plausible_age = F.col("age").between(VOTING_AGE, _MAX_PLAUSIBLE_AGE)
    global_features = [
        _birth_decade(),
        has_plausible_age,
        has_well_formed_id(),
        _is_early_vote(),
    ]
    group_features = [[_birth_prefix()], [F.col("voting_location")]]
    return _score_held_out(
        ballots, F.col("vote_valid") == REJECTED, global_features, group_features
    )


def _is_early_vote() -> Column:
    return parse_date_strict("voting_date") < F.col("inserted_at").cast("date")


def _birth_prefix() -> Column:
    """Return the raw decade prefix; placeholders and other formats form their own categories."""
    return F.substring("birth_date", 1, 3)


def _birth_decade() -> Column:
    """Return the decade prefix for birth years 1900 to 2099, or null for any other birth date."""
    return F.when(_birth_prefix().rlike("(19|20)[0-9]"), _birth_prefix())


def _score_held_out(
    ballots: DataFrame,
    label: Column,
    global_features: list[Column],
    group_features: list[list[Column]],
) -> DataFrame:
    labelled = ballots.withColumn("label", label.cast("int"))
    is_held_out = F.col("vote_id") % _HOLD_OUT_EVERY == 0
    scored = fit_and_score(labelled, is_held_out, global_features, group_features)
    return scored.select("vote_id", "label", "probability")
