"""Rules for allocating electors from a vote tally.

These joins run on aggregated tallies, never on raw ballots. They have no join hints, so Spark
broadcasts the electors table only after checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.shares import top_ranked_party, party_rank_key
from tallyhouse.operators.tally import leading_party, roll_up_tally


def winner_takes_all(
    results: DataFrame, electors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each party's ``states_won``, their ``electors`` and its own ``votes`` in them.

    ``results`` has one winner per state within each ``group_cols`` group. States that award no
    electors are excluded.
    """
    return (
        results.join(electors, "state")
        .groupBy(*group_cols, "party")
        .agg(
            F.count("*").alias("states_won"),
            F.sum("electors").alias("electors"),
            F.sum("votes").alias("votes"),
        )
    )


def elector_totals(results: DataFrame, electors: DataFrame) -> DataFrame:
    """Return winner-takes-all totals in the published schema: (final_party, electors)."""
    totals = winner_takes_all(results, electors)
    return totals.select(F.col("party").alias("final_party"), "electors")


def award_with_tie_rule(tally: DataFrame, electors: DataFrame) -> DataFrame:
    """Award each state in ``electors`` to its winner, or to the nationwide winner on a tie.

    The nationwide winner is computed over all states, including those missing from ``electors``,
    and need not be one of the tied parties. ``tally`` is read twice.
    """
    nationwide_winner = leading_party(roll_up_tally(tally, []), "votes")
    state_leaders = (
        tally.withColumn("max_votes", F.max("votes").over(Window.partitionBy("state")))
        .filter(F.col("votes") == F.col("max_votes"))
        .groupBy("state", "max_votes")
        .agg(F.count("*").alias("winners"), top_ranked_party().alias("party"))
    )
    final_party = F.when(F.col("winners") == 1, F.col("party")).otherwise(
        nationwide_winner
    )
    return state_leaders.join(electors, "state").select(
        "state", "electors", "max_votes", "winners", final_party.alias("final_party")
    )


def allocate_by_largest_remainder(tally: DataFrame, electors: DataFrame) -> DataFrame:
    """Allocate each state's electors in proportion to votes, using the largest remainder method.

    Quotas are kept as integer quotient and remainder, so equal fractions tie exactly.
    """
    state_window = Window.partitionBy("state")
    numerator = F.col("votes").cast("decimal(19,0)") * F.col("electors").cast(
        "decimal(18,0)"
    )
    quotas = (
        tally.join(electors.filter(F.col("electors") > 0), "state")
        .withColumn("total_votes", F.sum("votes").over(state_window))
        .withColumns(
            {
                "whole": F.call_function("div", numerator, F.col("total_votes")),
                "remainder": numerator % F.col("total_votes"),
            }
        )
    )
    unallocated = F.col("electors") - F.sum("whole").over(state_window)
    rank = F.row_number().over(
        state_window.orderBy(F.desc("remainder"), party_rank_key())
    )
    allocated = F.col("whole") + (rank <= unallocated).cast("long")
    return quotas.select("state", "party", "votes", allocated.alias("electors"))
