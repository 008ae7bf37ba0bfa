"""Compute the margin between the top two parties in each state, without ranking the states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.shares import percentage, party_rank_key
from tallyhouse.operators.tally import count_valid_votes
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location


def unranked_margins(spark: SparkSession, source: Location) -> DataFrame:
    """Return each state's winner, runner-up and margin as a percentage of its valid votes."""
    tally = count_valid_votes(
        read_ballots(spark, source).filter(F.col("state").isNotNull())
    )
    state_window = Window.partitionBy("state")
    rank_window = state_window.orderBy(party_rank_key())
    ranked_df = tally.select(
        "state",
        F.col("party").alias("winner"),
        F.col("votes").alias("winner_votes"),
        F.lead("party").over(rank_window).alias("runner_up"),
        F.lead("votes", default=0).over(rank_window).alias("runner_up_votes"),
        F.sum("votes").over(state_window).alias("total_votes"),
        F.row_number().over(rank_window).alias("place"),
    )
    margin = percentage(F.col("winner_votes") - F.col("runner_up_votes"), "total_votes")
    return (
        ranked_df.filter("place = 1")
        .drop("place")
        .withColumn("margin_percentage", margin)
    )
