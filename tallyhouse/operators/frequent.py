"""Find duplicate keys in data where most keys are unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def prefilter_frequent_groups(
    ballots: DataFrame, keys: Sequence[str], at_least: int
) -> DataFrame:
    """Prefilter ballots to groups of ``at_least`` rows or more, allowing rare false positives.

    Groups are counted by a 64-bit hash, which avoids shuffling the wide rows of small groups.
    A hash collision can retain an entire small group but never drops a frequent one.
    """
    hashed_df = ballots.withColumn("_group", F.xxhash64(*keys))
    frequent_df = (
        hashed_df.groupBy("_group")
        .count()
        .filter(F.col("count") >= at_least)
        .select("_group")
    )
    return lookup_join(
        hashed_df, materialize(frequent_df), ["_group"], "left_semi"
    ).drop("_group")


def shared_keys(ballots: DataFrame, key: str, first: str) -> DataFrame:
    """Materialize the non-null keys shared by multiple ballots, each with its minimum vote_id."""
    grouped = ballots.filter(F.col(key).isNotNull()).groupBy(key)
    id_ranges = grouped.agg(
        F.min("vote_id").alias(first), F.max("vote_id").alias("_last")
    )
    return materialize(id_ranges.filter(F.col(first) < F.col("_last")).drop("_last"))
