"""National results: elector totals and the popular vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.shares import percentage
from tallyhouse.operators.electors import (
    award_with_tie_rule,
    elector_totals,
    winner_takes_all,
)
from tallyhouse.operators.tally import (
    count_valid_votes,
    leading_party,
    get_state_winners,
)
from tallyhouse.plans.count.states import state_results
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots, read_electors, read_result
from tallyhouse.sources.outbox import (
    DEFAULT_CHANNEL,
    read_latest_announcement,
    queue_announcement,
)
from tallyhouse.sources.store import Location, Store, open_store

# Static announcement text that goes before and after the per-party lines.
LETTER_OPENING = "Dear recipient, \n\nWe are pleased to share with you the final election results:\n\n"
LETTER_CLOSING = (
    "\n\nWe would like to express our gratitude for your patience and interest in our democratic"
    " process. For more detailed results, please visit our official website."
    "\n\nBest regards,\n[Election Committee]"
)


def electoral_tally(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Publish winner-takes-all elector totals per party and queue the announcement.

    Overwrites ``election_results`` and ``election_results_out`` and appends to ``outbox``.
    """
    store = open_store(spark, output)
    state_results(spark, source, store)
    totals = publish_elector_totals(read_electors(spark, source), store)
    announce_totals(store, channel)
    return totals


def result_message(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Run the electoral tally and return the body of the queued announcement."""
    store = open_store(spark, output)
    electoral_tally(spark, source, store, channel)
    return read_latest_announcement(store, channel).select("body")


def publish_elector_totals(electors: DataFrame, store: Store) -> DataFrame:
    """Overwrite ``election_results_out`` with totals from the stored ``election_results``."""
    results = read_result(store, "election_results")
    return store.overwrite("election_results_out", elector_totals(results, electors))


def announce_totals(store: Store, channel: str = DEFAULT_CHANNEL) -> None:
    """Queue the announcement using the stored totals, so it matches the published results."""
    totals = read_result(store, "election_results_out")
    queue_announcement(store, totals, LETTER_OPENING, LETTER_CLOSING, channel)


@drops_spent_stages
def state_elector_awards(spark: SparkSession, source: Location) -> DataFrame:
    """Return the party awarded each state's electors, with ties going to the national winner.

    ``winners`` is greater than 1 for states decided by the tie-break rule.
    """
    tally = materialize(count_valid_votes(read_ballots(spark, source)))
    return award_with_tie_rule(tally, read_electors(spark, source))


@drops_spent_stages
def electoral_tally_full(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Publish elector totals per party, awarding tied states to the national winner.

    Overwrites ``election_results_full``, which can coexist with the winner-takes-all totals.
    """
    awards = state_elector_awards(spark, source)
    totals = awards.groupBy("final_party").agg(F.sum("electors").alias("electors"))
    return open_store(spark, output).overwrite("election_results_full", totals)


def popular_vote(spark: SparkSession, source: Location) -> DataFrame:
    """Sum each party's votes in the states it won and flag the leading party.

    Excludes states without electors and votes for a state's losing parties. Use
    ``popular_vote_full`` to count all valid votes.
    """
    results = get_state_winners(count_valid_votes(read_ballots(spark, source)))
    totals = winner_takes_all(results, read_electors(spark, source))
    is_winner = F.col("party").eqNullSafe(leading_party(totals, "votes"))
    return totals.select(
        "party",
        "states_won",
        F.col("votes").alias("total_votes"),
        is_winner.alias("is_winner"),
    )


def popular_vote_full(spark: SparkSession, source: Location) -> DataFrame:
    """Return each party's national valid vote count and share, and flag the winner."""
    totals = count_valid_votes(read_ballots(spark, source), area=[])
    return totals.select(
        "party",
        F.col("votes").alias("total_votes"),
        percentage("votes", totals.agg(F.sum("votes")).scalar()).alias("percentage"),
        F.col("party").eqNullSafe(leading_party(totals, "votes")).alias("is_winner"),
    )
