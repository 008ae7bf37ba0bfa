"""Snapshots of the vote count at the end of each hour in which ballots were inserted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.dates import HOUR, period_number, period_start
from tallyhouse.session import materialize


def count_votes_by_hour(ballots: DataFrame) -> DataFrame:
    """Count ``new_ballots`` and valid ``new_votes`` by state, party and hour ending ``as_of``."""
    hour = period_number(F.col("inserted_at"), HOUR).alias("hour")
    hourly_counts = ballots.groupBy("state", "party", hour).agg(
        F.count("*").alias("new_ballots"), F.count_if(is_valid()).alias("new_votes")
    )
    as_of = period_start(F.col("hour") + 1, HOUR)
    return materialize(hourly_counts.withColumn("as_of", as_of).drop("hour"))


def aggregate_cumulative_by_hour(
    hourly_counts: DataFrame, electors: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative aggregates of ``hourly_counts`` for each state in ``electors``.

    Aggregates may also reference ``votes``, a party's running total. Every state gets a row for
    every hour, even if it received no ballots. The size of this grid depends on the number of
    hours and states, not on the number of ballots.
    """
    running_votes = F.sum("new_votes").over(
        Window.partitionBy("state", "party").orderBy("as_of")
    )
    running_totals = hourly_counts.join(electors, "state").withColumn(
        "votes", running_votes
    )
    hours = hourly_counts.agg(F.collect_set("as_of")).scalar()
    state_hour_grid = electors.withColumn("hours", hours).select(
        "state", "electors", F.explode("hours").alias("as_of")
    )
    cumulative_window = Window.partitionBy("state").orderBy("as_of")
    return (
        running_totals.unionByName(state_hour_grid, allowMissingColumns=True)
        .fillna(0, ["new_ballots", "new_votes", "votes"])
        .withColumns(
            {name: agg.over(cumulative_window) for name, agg in aggregates.items()}
        )
        .filter(F.col("new_ballots") == 0)
        .select("as_of", "state", "electors", *aggregates)
    )
