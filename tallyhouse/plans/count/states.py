"""State-level election results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.tally import count_valid_votes, get_state_winners, with_shares
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location, Store, open_store


def state_results(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Publish each state's winning party and its share of the valid votes.

    Overwrites ``election_results``, the upstream table for the elector totals and the map.
    """
    tally = count_valid_votes(read_ballots(spark, source))
    return publish_state_results(tally, open_store(spark, output))


def publish_state_results(tally: DataFrame, store: Store) -> DataFrame:
    """Overwrite ``election_results`` with the tally's state winners and return the stored table."""
    return store.overwrite("election_results", get_state_winners(tally))


def party_shares_by_state(spark: SparkSession, source: Location) -> DataFrame:
    """Return each party's valid vote count, share and rank per state.

    Tied parties get the same rank. Votes with a null state are included so the totals reconcile.
    """
    shares = with_shares(count_valid_votes(read_ballots(spark, source)))
    rank_window = Window.partitionBy("state").orderBy(F.desc("votes"))
    return shares.withColumn("place", F.rank().over(rank_window))
