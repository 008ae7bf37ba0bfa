"""Detect voter ids and addresses with more ballots than expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import has_well_formed_id, is_valid, encode_voter_id
from tallyhouse.functions.text import normalize_text, normalize_or_null, is_not_blank
from tallyhouse.operators.frequent import prefilter_frequent_groups
from tallyhouse.session import drops_spent_stages
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_ADDRESS_COLUMNS = ("state", "city", "street")


@drops_spent_stages
def repeat_voters(spark: SparkSession, source: Location) -> DataFrame:
    """List the well-formed voter ids that appear on two or more ballots.

    A single voting time and location suggests a document was loaded twice; multiple times,
    locations or states suggest repeat voting.
    """
    ballots_with_id = read_ballots(spark, source).filter(has_well_formed_id())
    by_voter = prefilter_frequent_groups(
        ballots_with_id, ["voter_id"], at_least=2
    ).groupBy("voter_id")
    return by_voter.agg(
        F.count("*").alias("ballots"),
        F.count_if(is_valid()).alias("valid_votes"),
        F.count_distinct("voting_time").alias("voting_times"),
        F.count_distinct("voting_location").alias("locations"),
        F.count_distinct("state").alias("states"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    ).filter("ballots >= 2")


def one_vote_per_voter_tally(spark: SparkSession, source: Location) -> DataFrame:
    """Recount using only each voter's first valid vote, and report the duplicates removed.

    Votes without a well-formed id cannot be traced to a voter and are all kept.
    """
    votes = read_ballots(spark, source).filter(is_valid())
    all_votes = votes.select(
        "state",
        "party",
        F.lit(1).alias("votes"),
        F.when(has_well_formed_id(), 0).otherwise(1).alias("kept_votes"),
    )
    first_votes = (
        votes.filter(has_well_formed_id())
        .groupBy(encode_voter_id())
        .agg(F.min(F.struct("inserted_at", "vote_id", "state", "party")).alias("first"))
        .select(
            "first.state",
            "first.party",
            F.lit(0).alias("votes"),
            F.lit(1).alias("kept_votes"),
        )
    )
    tally = (
        all_votes.unionByName(first_votes)
        .groupBy("state", "party")
        .agg(F.sum("votes").alias("votes"), F.sum("kept_votes").alias("kept_votes"))
    )
    return tally.withColumn("removed_votes", F.col("votes") - F.col("kept_votes"))


@drops_spent_stages
def crowded_addresses(
    spark: SparkSession, source: Location, min_voters: int = 10
) -> DataFrame:
    """List the home addresses from which at least ``min_voters`` distinct voters cast ballots.

    Addresses are trimmed and compared case-insensitively. Many last names suggest a residence hall
    or a false address rather than a large family.
    """
    ballots = read_ballots(spark, source)
    for column in _ADDRESS_COLUMNS:
        ballots = ballots.filter(is_not_blank(column))
    normalized = ballots.withColumns(
        {column: normalize_text(column) for column in _ADDRESS_COLUMNS}
    )
    by_address = prefilter_frequent_groups(
        normalized, _ADDRESS_COLUMNS, at_least=min_voters
    ).groupBy(*_ADDRESS_COLUMNS)
    return by_address.agg(
        F.count_distinct(encode_voter_id()).alias("voters"),
        F.count("*").alias("ballots"),
        F.count_distinct(normalize_or_null("last_name")).alias("last_names"),
    ).filter(F.col("voters") >= min_voters)
