"""Hourly turnout and cumulative electoral results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.dates import (
    HOUR,
    period_number,
    period_start,
    parse_timestamp_strict,
)
from tallyhouse.functions.shares import percentage, party_rank_key
from tallyhouse.operators.progress import (
    aggregate_cumulative_by_hour,
    count_votes_by_hour,
)
from tallyhouse.session import drops_spent_stages
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location


def hourly_turnout(spark: SparkSession, source: Location) -> DataFrame:
    """Count ballots per state and clock hour, with cumulative totals and percentages.

    Ballots without a state or a parseable voting time are excluded.
    """
    ballots = read_ballots(spark, source).filter(F.col("state").isNotNull())
    # Count non-null hours instead of filtering on them so each timestamp is parsed only once.
    hourly_counts = (
        ballots.withColumn(
            "hour", period_number(parse_timestamp_strict("voting_time"), HOUR)
        )
        .groupBy("state", "hour")
        .agg(
            F.count("hour").alias("ballots"),
            F.count_if(is_valid()).alias("valid_votes"),
        )
        .filter("ballots > 0")
    )
    state_window = Window.partitionBy("state")
    running_total = F.sum("ballots").over(state_window.orderBy("hour"))
    return hourly_counts.select(
        "state",
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "ballots",
        "valid_votes",
        running_total.alias("cumulative_ballots"),
        percentage(running_total, F.sum("ballots").over(state_window)).alias(
            "cumulative_percentage"
        ),
    )


@drops_spent_stages
def electoral_timeline(spark: SparkSession, source: Location) -> DataFrame:
    """Count the states each party led, and their electors, at the end of every hour.

    Cumulative counts never decrease, so a state's leader is the party with the running maximum.
    """
    hourly_counts = count_votes_by_hour(read_ballots(spark, source))
    state_leaders = aggregate_cumulative_by_hour(
        hourly_counts, read_electors(spark, source), {"leader": F.min(party_rank_key())}
    )
    return (
        state_leaders.filter(F.col("leader.deficit") < 0)
        .groupBy("as_of", "leader.party")
        .agg(F.count("*").alias("states_led"), F.sum("electors").alias("electors"))
    )
