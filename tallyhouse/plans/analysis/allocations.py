"""Elector allocation alternatives to a single winner-takes-all count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.shares import party_rank_key
from tallyhouse.operators.electors import allocate_by_largest_remainder
from tallyhouse.operators.tally import count_valid_votes
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location

_ELECTION_KEY = ("election_type", "election_year")


def proportional_electors(spark: SparkSession, source: Location) -> DataFrame:
    """Allocate each state's electors to parties in proportion to their votes."""
    return allocate_by_largest_remainder(
        count_valid_votes(read_ballots(spark, source)), read_electors(spark, source)
    )


def results_by_election(spark: SparkSession, source: Location) -> DataFrame:
    """Return votes, states won and electors per election and party."""
    contest_keys = [*_ELECTION_KEY, "state"]
    tally = count_valid_votes(read_ballots(spark, source), contest_keys)
    rank = F.row_number().over(
        Window.partitionBy(*contest_keys).orderBy(party_rank_key())
    )
    ranked = tally.withColumn("place", rank).join(
        read_electors(spark, source), "state", "left"
    )
    electors_won = F.when(F.col("place") == 1, F.col("electors"))
    return ranked.groupBy(*_ELECTION_KEY, "party").agg(
        F.sum("votes").alias("votes"),
        F.count(electors_won).alias("states_won"),
        F.coalesce(F.sum(electors_won), F.lit(0)).alias("electors"),
    )
