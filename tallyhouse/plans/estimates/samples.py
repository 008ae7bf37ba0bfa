"""Stratified samples of the valid ballots in each state with electors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.draws import TICKET_BITS, audit_ticket, ticket_number, uniform
from tallyhouse.operators.sampling import sample_bottom_k_per_stratum
from tallyhouse.session import drops_spent_stages
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location

_MARGIN_AT_95_PERCENT = 196


@drops_spent_stages
def audit_sample(
    spark: SparkSession, source: Location, seed: str = "42", per_state: int = 60
) -> DataFrame:
    """Select a manual audit sample that any observer can reproduce from the public seed.

    A ballot's ticket is the SHA-256 digest of ``SEED:VOTE_ID``, and each state's lowest tickets
    are selected. ``weight`` is the state's valid vote count divided by its sample size.
    """
    quantile = ticket_number("ticket") / 2.0**TICKET_BITS
    sample = _draw_sample(spark, source, audit_ticket(seed), quantile, per_state)
    weight = (F.col("population") / F.col("sample_size")).alias("weight")
    return sample.select("vote_id", "state", "party", "ticket", "draw_number", weight)


@drops_spent_stages
def quick_count(
    spark: SparkSession, source: Location, seed: str = "42", per_state: int = 1000
) -> DataFrame:
    """Estimate each state's party shares from a simple random sample of its valid ballots.

    ``margin`` is the 95% margin of error in percentage points. The finite population correction
    shrinks it to zero as the sample approaches the whole state. Sampling is deterministic per seed.
    """
    sort_key = F.struct(
        uniform(f"quick count:{seed}", "vote_id").alias("draw"), "vote_id"
    )
    sample = _draw_sample(spark, source, sort_key, F.col("ticket.draw"), per_state)
    counts = sample.groupBy("state", "party", "sample_size", "population").agg(
        F.count("*").alias("sampled_votes")
    )
    sample_size = F.col("sample_size")
    share = F.col("sampled_votes") / sample_size
    std_error = F.sqrt(
        share * (1 - share) / sample_size * (1 - sample_size / F.col("population"))
    )
    estimates = {"percentage": 100 * share, "margin": _MARGIN_AT_95_PERCENT * std_error}
    return counts.withColumns(estimates).drop("population")


def _draw_sample(
    spark: SparkSession,
    source: Location,
    sort_key: Column,
    quantile: Column,
    sample_size: int,
) -> DataFrame:
    votes = (
        read_ballots(spark, source)
        .filter(is_valid())
        .select("vote_id", "state", "party")
    )
    populations = votes.groupBy("state").agg(F.count("*").alias("population"))
    states = populations.join(read_electors(spark, source), "state", "left_semi")
    sample = sample_bottom_k_per_stratum(
        votes.withColumn("ticket", sort_key),
        states,
        "state",
        "ticket",
        quantile,
        sample_size,
    )
    return sample.withColumn("sample_size", F.least("population", F.lit(sample_size)))
