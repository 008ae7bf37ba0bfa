"""Generate synthetic votes for rehearsing the count without real personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.swing import with_expected_share
from tallyhouse.operators.tally import count_valid_votes
from tallyhouse.sources.generator import generate_votes
from tallyhouse.sources.inputs import read_ballots, read_electors, read_weights
from tallyhouse.sources.store import Location, open_separate_output


def rehearsal_votes(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    per_state: int | None = None,
    voting_date: str = "2025-10-14",
    seed: int = 0,
    even_odds: bool = False,
    append: bool = False,
) -> DataFrame:
    """Write a table of synthetic votes for every state with electors, and return its tally.

    By default each state gets as many ballots as it has in the stored votes, reproducing the real
    data volume and skew. Set ``per_state`` for a fixed count, which needs no stored votes. Parties
    are sampled from the state's historical distribution, or uniformly if ``even_odds`` is set or
    the state has no history. With ``append``, the votes are appended to the output table under new
    ids, which provides incremental input for a live job.
    """
    store = open_separate_output(spark, source, output)
    states = read_electors(spark, source).select("state")
    if per_state is None:
        turnout = (
            read_ballots(spark, source)
            .groupBy("state")
            .agg(F.count("*").alias("ballots"))
        )
        states = states.join(turnout, "state")
    else:
        states = states.withColumn("ballots", F.lit(per_state).cast("long"))
    weights = read_weights(spark, source)
    states = with_expected_share(states, weights.limit(0) if even_odds else weights)
    if append:
        stored_votes = store.read_or_empty("votes", "vote_id bigint")
        max_id = stored_votes.agg(F.max("vote_id")).first()[0] or 0
        store.append("votes", generate_votes(states, voting_date, seed, max_id))
    else:
        store.overwrite("votes", generate_votes(states, voting_date, seed))
    return count_valid_votes(read_ballots(spark, store))
