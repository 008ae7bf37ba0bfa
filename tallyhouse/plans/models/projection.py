"""Projection of each state's final two-party share from early returns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import REPUBLICAN, is_two_party_vote
from tallyhouse.functions.dates import (
    POLLS_CLOSE_HOUR,
    POLLS_OPEN_HOUR,
    timestamp_ntz_literal,
    period_number,
    parse_timestamp_strict,
)
from tallyhouse.operators.swing import VOTE_VARIANCE, clamp_share, project_shares
from tallyhouse.sources.inputs import read_ballots, read_electors, read_weights
from tallyhouse.sources.store import Location

MORNING_CUTOFF = "2025-10-14 09:00:00"

_BURST_LENGTH = timedelta(minutes=10)

# Deviations of more than this many standard errors are treated as significant.
_BURST_Z_THRESHOLD = 3


def early_projection(
    spark: SparkSession, source: Location, cutoff: str = MORNING_CUTOFF
) -> DataFrame:
    """Project each state's final Republican two-party share from the votes stored before a cutoff.

    The observed share is used for the elapsed part of the polling day. For the remainder, it is
    shrunk toward historical results and the national trend, more strongly for small samples, and
    one-sided bursts are assumed not to recur. The difference between the projected and early share
    is capped at the margin of error. ``final_share`` is included for comparison only.
    """
    votes = read_ballots(spark, source).filter(is_two_party_vote())
    early_returns = (
        _compute_early_returns(votes, timestamp_ntz_literal(cutoff))
        .join(read_electors(spark, source), "state", "left_semi")
        .withColumn("as_of", timestamp_ntz_literal(cutoff))
    )
    weights = read_weights(spark, source)
    early_share = F.coalesce("early_share", "expected_share")
    adjustment = (F.col("projected_share") - early_share) * _remaining_day_fraction(
        timestamp_ntz_literal(cutoff)
    )
    margin_of_error = _BURST_Z_THRESHOLD * F.sqrt(
        F.try_divide(F.lit(VOTE_VARIANCE), "early_votes")
    )
    return project_shares(early_returns, weights).select(
        "state",
        "early_votes",
        early_share.alias("early_share"),
        (
            early_share
            + F.least(F.greatest(adjustment, -margin_of_error), margin_of_error)
        ).alias("projected_share"),
        "final_share",
    )


def _compute_early_returns(votes: DataFrame, cutoff: Column) -> DataFrame:
    """Compute each state's shares and early non-burst ``republican`` and ``democrat`` counts."""
    is_early = F.col("inserted_at") < cutoff
    slot_counts = votes.groupBy(
        "state",
        F.when(is_early, F.xxhash64("voting_location")).alias("place"),
        F.when(
            is_early,
            period_number(parse_timestamp_strict("voting_time"), _BURST_LENGTH),
        ).alias("slot"),
    ).agg(
        F.count("*").alias("votes"),
        F.count_if(F.col("party") == REPUBLICAN).alias("ones"),
    )
    is_early_slot = F.col("place").isNotNull()
    is_early_non_burst = is_early_slot & ~F.col("is_burst")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    by_state = slot_counts.withColumn("is_burst", _is_burst()).groupBy("state")
    return by_state.agg(
        sum_if("votes", is_early_slot).alias("early_votes"),
        F.try_divide(
            sum_if("ones", is_early_slot), sum_if("votes", is_early_slot)
        ).alias("early_share"),
        sum_if("ones", is_early_non_burst).alias("republican"),
        (
            sum_if("votes", is_early_non_burst) - sum_if("ones", is_early_non_burst)
        ).alias("democrat"),
        (F.sum("ones") / F.sum("votes")).alias("final_share"),
    )


def _is_burst() -> Column:
    """Check whether a slot's share differs significantly from its polling place's other slots.

    The other slots are weighted equally so a burst spanning two slots cannot dominate the baseline.
    """
    location_window = Window.partitionBy("state", "place")
    votes = F.col("votes")
    republican_votes = F.col("ones")
    share = republican_votes / votes
    baseline = (F.sum(share).over(location_window) - share + 1) / (
        F.count("*").over(location_window) + 1
    )
    return F.abs(republican_votes - votes * baseline) > _BURST_Z_THRESHOLD * F.sqrt(
        votes * baseline * (1 - baseline)
    )


def _remaining_day_fraction(timestamp: Column) -> Column:
    hours_left = POLLS_CLOSE_HOUR - F.hour(timestamp) - F.minute(timestamp) / 60
    return clamp_share(hours_left / (POLLS_CLOSE_HOUR - POLLS_OPEN_HOUR))
