"""Fuzzy matching of voters by birth date and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date_strict
from tallyhouse.functions.text import is_not_blank
from tallyhouse.operators.edits import join_one_edit_apart, with_blocking_keys
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.session import get_hot_key_rows, materialize, get_shuffle_partitions

# Small enough for a task to sort the ballots' blocking keys in memory.
_BALLOTS_PER_TASK = 200_000
_MAX_PAIRWISE_BLOCK_SIZE = 100


def has_name_and_birth_date() -> Column:
    """Return whether a ballot has a first name, a last name and a valid birth date."""
    return (
        is_not_blank("first_name")
        & is_not_blank("last_name")
        & parse_date_strict("birth_date").isNotNull()
    )


def find_name_match_candidates(ballots: DataFrame, person_id: Column) -> DataFrame:
    """Return ballots that may match another person on birth date and, within one edit, ``name``.

    This prefilter keeps every pair within edit distance 1 and drops nearly all other rows before
    the more expensive comparison, even for common first or last names. ``person_id`` is a numeric
    identifier that distinguishes people. The result may contain duplicate ballots.

    Ballots are shuffled once, by birth date. Skewed dates with too many ballots for one task,
    such as placeholder values, are distributed by name blocking key instead.
    """
    spark = ballots.sparkSession
    date_counts = materialize(ballots.groupBy("birth_date").count())
    ballot_count = date_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(spark), ballot_count // _BALLOTS_PER_TASK
    )
    skew_threshold = min(get_hot_key_rows(spark), ballot_count // num_partitions)
    skewed_dates = date_counts.filter(F.col("count") > skew_threshold).select(
        "birth_date"
    )
    if skewed_dates.isEmpty():
        return _find_candidates_by_birth_date(ballots, person_id, num_partitions)
    # Only a few dates per partition can exceed the threshold, so they are safe to broadcast.
    regular_ballots, skewed_ballots = (
        join_null_safe(ballots, F.broadcast(skewed_dates), ["birth_date"], how)
        for how in ("left_anti", "left_semi")
    )
    return _find_candidates_by_birth_date(
        regular_ballots, person_id, num_partitions
    ).unionByName(
        _find_candidates_by_blocking_key(materialize(skewed_ballots), person_id)
    )


def _find_candidates_by_birth_date(
    ballots: DataFrame, person_id: Column, num_partitions: int
) -> DataFrame:
    """Partition by birth date and compare names that share a blocking key.

    Blocking key collisions increase with the number of people per date, so blocking alone would
    retain most of a large table. Blocks too large for pairwise comparison are returned unfiltered.
    """
    partitioned = ballots.repartition(num_partitions, "birth_date").withColumn(
        "_identity", person_id
    )
    block_window = Window.partitionBy("_block", "birth_date")
    candidates = (
        with_blocking_keys(partitioned, "name", "_block", on=["birth_date"])
        .select(
            "*",
            (
                F.min("_identity").over(block_window)
                < F.max("_identity").over(block_window)
            ).alias("_is_shared"),
            (F.count("*").over(block_window) > _MAX_PAIRWISE_BLOCK_SIZE).alias(
                "_is_large"
            ),
        )
        .filter("_is_shared")
    )
    block_members = F.collect_list(
        F.when(~F.col("_is_large"), F.struct("_identity", "name"))
    ).over(block_window)

    def is_fuzzy_match(other: Column) -> Column:
        is_within_one_edit = F.levenshtein(other["name"], "name", 1) >= 0
        return (other["_identity"] != F.col("_identity")) & is_within_one_edit

    with_members = candidates.withColumn("_others", block_members)
    return with_members.filter(
        F.col("_is_large") | F.exists("_others", is_fuzzy_match)
    ).select(*ballots.columns)


def _find_candidates_by_blocking_key(
    ballots: DataFrame, person_id: Column
) -> DataFrame:
    """Return ballots that share a birth date and two thirds of ``name`` with another person."""
    blocked = with_blocking_keys(ballots, "name", "_block", on=["birth_date"])
    shared_blocks = (
        blocked.select("_block", person_id.alias("identity"))
        .groupBy("_block")
        .agg((F.min("identity") < F.max("identity")).alias("is_shared"))
        .filter("is_shared")
        .select("_block")
    )
    return lookup_join(
        blocked, materialize(shared_blocks), ["_block"], "left_semi"
    ).drop("_block")


def find_similar_name_pairs(distinct_names: DataFrame) -> DataFrame:
    """Return one (birth_date, name_a, name_b) row per pair of names one edit apart.

    ``distinct_names`` must contain distinct (birth_date, name) rows.
    """
    left, right = (
        distinct_names.select("birth_date", F.col("name").alias(alias))
        for alias in ("name_a", "name_b")
    )
    pairs = join_one_edit_apart(left, "name_a", right, "name_b", ["birth_date"])
    return pairs.filter(F.col("name_a") < F.col("name_b"))
