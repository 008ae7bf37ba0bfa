"""Sample sizes for a risk-limiting audit of each state's reported winner.

Implements a ballot-polling audit based on Lindeman, Stark and Yates, "BRAVO" (EVT/WOTE 2012).
Ballots are sampled in order of their public hash (``ticket``) until the stopping condition is met.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.draws import TICKET_BITS, audit_ticket, ticket_number
from tallyhouse.functions.shares import party_rank_key
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.operators.running import (
    has_skewed_group,
    running_max,
    total,
    with_running_aggregates,
)
from tallyhouse.operators.tally import count_valid_votes
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location

_STATE_PARTY_KEY = ["state", "party"]


@drops_spent_stages
def risk_limiting_audit(
    spark: SparkSession, source: Location, seed: str = "42", risk_limit: float = 0.05
) -> DataFrame:
    """Compute the smallest audit sample that would confirm each state's reported winner.

    If the paper ballots match the records, checking the ``ballots_to_check`` lowest tickets (those
    ``audit_sample`` selects for the same seed) bounds the probability of confirming a wrong winner
    by ``risk_limit``. ``risk`` is the worst-case probability across opponents. If no sample is
    sufficient, as in a tie, the state is flagged for a ``full_recount`` with zero risk.

    A ticket with n leading zero bits is in every sample with a fraction of at least 1 / 2**n. One
    aggregation by leading zero count therefore finds a sufficient sample, and only its ballots are
    sorted to find the earliest stopping point. Risk is not monotonic, so every prefix is tested.
    """
    if not 0 < risk_limit < 1:
        raise ValueError("the risk limit must lie between 0 and 1")
    hashed_ballots = read_ballots(spark, source).withColumn(
        "ticket", audit_ticket(seed)
    )
    leading_zeros = TICKET_BITS - F.length(F.bin(ticket_number("ticket")))
    ballots = hashed_ballots.withColumn("zero_bits", leading_zeros)
    tally = count_valid_votes(ballots, ["state", "zero_bits"])
    tally = materialize(tally.join(read_electors(spark, source), "state", "left_semi"))
    threshold = -math.log(risk_limit)
    contests = materialize(
        _with_sufficient_sample(_compute_log_likelihood_ratios(tally), tally, threshold)
    )

    valid_ballots = ballots.filter(is_valid()).select(
        "vote_id", *_STATE_PARTY_KEY, "ticket", "zero_bits"
    )
    eligible = lookup_join(
        valid_ballots, contests.filter("least_gain > 0"), _STATE_PARTY_KEY
    )
    is_skewed = has_skewed_group(
        contests.filter("is_winner AND least_gain > 0"), "sufficient"
    )
    test_results = materialize(
        _run_sequential_test(
            eligible.filter("zero_bits >= halvings"), threshold, is_skewed
        )
    )
    stopping_points = (
        test_results.filter("is_enough")
        .groupBy("state")
        .agg(F.min("draw").alias("last_draw"))
    )
    sample = lookup_join(test_results, materialize(stopping_points), ["state"]).filter(
        "draw <= last_draw"
    )

    sample_counts = sample.groupBy(*_STATE_PARTY_KEY).agg(F.count("*").alias("drawn"))
    party_counts = join_null_safe(
        contests, sample_counts, _STATE_PARTY_KEY, "left"
    ).fillna({"drawn": 0})
    sample_size = F.col("size")
    valid_votes = F.col("valid_votes")
    is_recount = (sample_size == 0) | (sample_size == valid_votes)
    return _compute_sample_evidence(party_counts, ["state"]).select(
        "state",
        "winner",
        "valid_votes",
        F.when(is_recount, valid_votes)
        .otherwise(sample_size)
        .alias("ballots_to_check"),
        F.when(is_recount, 0.0).otherwise(F.exp(-F.col("evidence"))).alias("risk"),
        is_recount.alias("full_recount"),
    )


def _compute_log_likelihood_ratios(tally: DataFrame) -> DataFrame:
    """Compute, per opponent, the evidence ``gain`` per winner vote and ``loss`` per opponent vote.

    Evidence is a sample's log-likelihood ratio under the reported result versus a tie. The winner's
    own row represents an opponent with zero votes, so unopposed winners are audited too.
    """
    state_window = Window.partitionBy("state")
    party_totals = tally.groupBy(*_STATE_PARTY_KEY).agg(F.sum("votes").alias("votes"))
    ranked = party_totals.withColumn(
        "top", F.min_by(F.struct("party", "votes"), party_rank_key()).over(state_window)
    )
    is_winner = F.col("party").eqNullSafe(F.col("top.party"))
    votes_if_tied = (
        F.col("top.votes") + F.when(is_winner, 0).otherwise(F.col("votes"))
    ) / 2
    return ranked.select(
        *_STATE_PARTY_KEY,
        "votes",
        F.col("top.party").alias("winner"),
        is_winner.alias("is_winner"),
        F.log(F.col("top.votes") / votes_if_tied).alias("gain"),
        F.when(is_winner, 0.0)
        .otherwise(-F.log(F.col("votes") / votes_if_tied))
        .alias("loss"),
    ).withColumn("least_gain", F.min("gain").over(state_window))


def _with_sufficient_sample(
    contests: DataFrame, tally: DataFrame, threshold: float
) -> DataFrame:
    """Add each state's smallest power-of-two sampling fraction that reaches ``threshold``.

    The fraction is ``1 / 2**halvings``, or 1 if none qualifies; ``sufficient`` is the sample size.
    """
    halvings = F.sequence(
        F.lit(0), F.max("zero_bits").over(Window.partitionBy("state"))
    )
    sampled_votes = F.when(
        F.col("zero_bits") >= F.col("halvings"), F.col("votes")
    ).otherwise(0)
    samples = (
        tally.withColumn("halvings", halvings)
        .withColumn("halvings", F.explode("halvings"))
        .groupBy(*_STATE_PARTY_KEY, "halvings")
        .agg(F.sum(sampled_votes).alias("drawn"))
    )
    scored = _compute_sample_evidence(
        join_null_safe(samples, contests, _STATE_PARTY_KEY, "inner"),
        ["state", "halvings"],
    )
    sufficient_samples = scored.filter(
        (F.col("evidence") >= threshold) | (F.col("halvings") == 0)
    )
    smallest_samples = sufficient_samples.groupBy("state").agg(
        F.max("halvings").alias("halvings"), F.min("size").alias("sufficient")
    )
    return contests.join(smallest_samples, "state")


def _compute_sample_evidence(
    party_counts: DataFrame, sample_keys: list[str]
) -> DataFrame:
    """Compute each sample's ``size`` and its minimum ``evidence`` across opponents."""
    winner_votes = F.max(F.when(F.col("is_winner"), F.col("drawn"))).over(
        Window.partitionBy(*sample_keys)
    )
    evidence = F.col("for_winner") * F.col("gain") - F.col("drawn") * F.col("loss")
    return (
        party_counts.withColumn("for_winner", winner_votes)
        .groupBy(*sample_keys, "winner")
        .agg(
            F.sum("votes").alias("valid_votes"),
            F.sum("drawn").alias("size"),
            F.min(evidence).alias("evidence"),
        )
    )


def _run_sequential_test(
    ballots: DataFrame, threshold: float, is_skewed: bool
) -> DataFrame:
    """Return each ballot's ``draw`` number and whether the audit can stop there (``is_enough``).

    Each vote for an opponent raises the number of votes the winner needs against that opponent. A
    running maximum of these requirements therefore covers any number of opponents at once.
    """
    one, is_winner = F.lit(1), F.col("is_winner")
    with_party_counts = with_running_aggregates(
        ballots, _STATE_PARTY_KEY, ["ticket"], {"own": total(one)}, is_skewed
    )
    running_aggs = {
        "earlier": total(one),
        "won": total(is_winner.cast("int")),
        "bar": running_max(
            (threshold + (F.col("own") + 1) * F.col("loss")) / F.col("gain")
        ),
    }
    required_votes = F.greatest("bar", threshold / F.col("least_gain"))
    return with_running_aggregates(
        with_party_counts, ["state"], ["ticket"], running_aggs, is_skewed
    ).select(
        "vote_id",
        *_STATE_PARTY_KEY,
        (F.col("earlier") + 1).alias("draw"),
        (is_winner & (F.col("won") + 1 >= required_votes)).alias("is_enough"),
    )
