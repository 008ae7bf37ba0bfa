"""Forecast each party's win probability while ballots are still being counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import DEMOCRAT, REPUBLICAN
from tallyhouse.functions.draws import normal
from tallyhouse.functions.shares import party_rank_key
from tallyhouse.operators.progress import (
    aggregate_cumulative_by_hour,
    count_votes_by_hour,
)
from tallyhouse.operators.swing import VOTE_VARIANCE, clamp_share, project_shares
from tallyhouse.session import drops_spent_stages, materialize, get_shuffle_partitions
from tallyhouse.sources.inputs import read_ballots, read_electors, read_weights
from tallyhouse.sources.store import Location

# Late-counted ballots, especially postal ones, can lean differently from those counted so far.
# Early returns cannot reveal this drift, so the forecast includes it as a fixed standard deviation.
_LATE_DRIFT = 0.04


@drops_spent_stages
def win_probabilities(
    spark: SparkSession, source: Location, scenarios: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate each party's probability of an electoral majority after every hour of the count.

    The number of uncounted ballots per state is assumed known, but not their votes. Each Monte
    Carlo scenario splits them by the state's projected share, plus error terms shared by all states
    and a state-specific one. A minor party is extrapolated at its current rate. Once all ballots
    are counted, the probabilities are 0 or 1. A party has a row if it wins a state in any scenario.
    """
    electors = read_electors(spark, source)
    returns = _compute_hourly_returns(read_ballots(spark, source), electors)
    weights = read_weights(spark, source)
    projections = materialize(project_shares(returns, weights))

    # Partition by hour so its scenarios are generated and aggregated without another shuffle.
    simulations = projections.repartition(
        get_shuffle_partitions(spark), "as_of"
    ).withColumn("scenario", F.explode(F.sequence(F.lit(1), F.lit(scenarios))))
    outcomes = (
        simulations.withColumn("late_share", _simulate_late_share(seed))
        .withColumns(_final_counts())
        .groupBy("as_of", "ballots_out", "scenario", _state_winner().alias("party"))
        .agg(F.sum(F.when(_max_vote_count() > 0, F.col("electors"))).alias("won"))
        .filter(F.col("won").isNotNull())
        .withColumn("all_electors", electors.agg(F.sum("electors")).scalar())
    )
    return outcomes.groupBy("as_of", "party", "ballots_out").agg(
        (F.sum("won") / scenarios).alias("expected_electors"),
        (F.count_if(2 * F.col("won") > F.col("all_electors")) / scenarios).alias(
            "win_probability"
        ),
    )


def _compute_hourly_returns(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Compute cumulative votes per hour and state.

    ``to_come`` is the expected number of remaining two-party votes.
    """
    party = F.col("party")

    def sum_party_votes(name: str) -> Column:
        return F.sum(F.when(party == name, F.col("new_votes")).otherwise(0))

    aggregations = {
        "counted": F.sum("new_ballots"),
        "republican": sum_party_votes(REPUBLICAN),
        "democrat": sum_party_votes(DEMOCRAT),
        "outsider": F.min(
            F.when(party.isin(REPUBLICAN, DEMOCRAT), None).otherwise(party_rank_key())
        ),
    }
    hour_window = Window.partitionBy("as_of")
    state_window = Window.partitionBy("state")
    two_party_votes = F.sum(F.col("republican") + F.col("democrat")).over(hour_window)
    two_party_rate = (two_party_votes + 1) / (F.sum("counted").over(hour_window) + 1)
    return (
        aggregate_cumulative_by_hour(
            count_votes_by_hour(ballots), electors, aggregations
        )
        .withColumn("uncounted", F.max("counted").over(state_window) - F.col("counted"))
        .withColumn("ballots_out", F.sum("uncounted").over(hour_window))
        .withColumn("to_come", F.col("uncounted") * two_party_rate)
    )


def _simulate_late_share(seed: int) -> Column:
    """Sample the Republican share of a state's remaining two-party votes for one scenario."""
    state_stddev = F.sqrt(
        F.col("own_variance") + VOTE_VARIANCE / F.greatest("to_come", F.lit(1.0))
    )
    return clamp_share(
        F.col("projected_share")
        + F.col("shared_error") * normal(f"{seed}:swing", "scenario")
        + _LATE_DRIFT * normal(f"{seed}:drift", "scenario")
        + state_stddev * normal(f"{seed}:state", "scenario", "state")
    )


def _final_counts() -> dict[str, Column]:
    """Return a scenario's final vote counts for both main parties and the leading minor party."""
    remaining = F.col("to_come")
    share = F.col("late_share")
    uncounted = F.col("uncounted")
    other_votes = -F.col("outsider.deficit")
    other_gain = F.least(
        other_votes / F.greatest("counted", F.lit(1)) * uncounted, uncounted - remaining
    )
    return {
        "republican": F.col("republican") + remaining * share,
        "democrat": F.col("democrat") + remaining * (1 - share),
        "other": other_votes + other_gain,
    }


def _max_vote_count() -> Column:
    return F.greatest("republican", "democrat", "other")


def _state_winner() -> Column:
    """Return the party with the most votes, breaking ties by ascending name with nulls last."""
    party_names = {
        "republican": F.lit(REPUBLICAN),
        "democrat": F.lit(DEMOCRAT),
        "other": F.col("outsider.party"),
    }
    return F.least(
        *[
            F.when(F.col(column) == _max_vote_count(), name)
            for column, name in party_names.items()
        ]
    )
