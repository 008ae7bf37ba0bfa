"""Vote aggregation and winner selection.

Only ``count_valid_votes`` reads ballots. It uses map-side aggregation, so each task shuffles one
row per area and party regardless of skew. The other functions operate on the resulting tally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.shares import top_ranked_party, percentage


def count_valid_votes(
    ballots: DataFrame, area: Sequence[str] = ("state",)
) -> DataFrame:
    """Count valid ``votes`` per area and party. Null areas and parties form their own groups."""
    return (
        ballots.filter(is_valid())
        .groupBy(*area, "party")
        .agg(F.count("*").alias("votes"))
    )


def roll_up_tally(tally: DataFrame, area: Sequence[str]) -> DataFrame:
    """Roll up a tally to coarser areas, or to national totals if ``area`` is empty."""
    return tally.groupBy(*area, "party").agg(F.sum("votes").alias("votes"))


def with_shares(tally: DataFrame, area: Sequence[str] = ("state",)) -> DataFrame:
    """Add the area's ``total_votes`` and the party's ``percentage`` of them."""
    totals = tally.withColumn(
        "total_votes", F.sum("votes").over(Window.partitionBy(*area))
    )
    return totals.withColumn("percentage", percentage("votes", "total_votes"))


def winners(tally: DataFrame, area: Sequence[str] = ("state",)) -> DataFrame:
    """Return each area's winning ``party`` with ``votes``, ``total_votes`` and ``percentage``."""
    area_winners = tally.groupBy(*area).agg(
        top_ranked_party().alias("party"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
    return area_winners.withColumn("percentage", percentage("votes", "total_votes"))


def get_state_winners(tally: DataFrame) -> DataFrame:
    """Return each state's result for publication, excluding votes with a null state."""
    return winners(tally.filter(F.col("state").isNotNull()))


def leading_party(party_totals: DataFrame, score_col: str) -> Column:
    """Return the highest-scoring party as a scalar subquery, given one row per party."""
    return party_totals.agg(top_ranked_party(score_col)).scalar()
