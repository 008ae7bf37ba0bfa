"""Reconcile ballots against the voter roll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid, encode_voter_id
from tallyhouse.functions.shares import percentage
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots, read_input
from tallyhouse.sources.store import Location, open_store

UNCONFIRMED_VOTES = "unconfirmed_votes"

_AREA_COLUMNS = ["state", "voting_location"]


@drops_spent_stages
def check_against_roll(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Flag valid votes that have no matching active registration for review.

    A registration matches a vote if the well-formed voter id, state and birth date are identical.
    ``finding`` is the first failed check: bad_id, unregistered, inactive, other_state or
    other_birth_date. Overwrites ``unconfirmed_votes``. All votes are joined to the roll once; only
    the few unmatched votes need further joins to determine the reason.
    """
    join_keys = ["voter", "state", "birth_date"]
    roll = _read_registrations(spark, source).filter("voter IS NOT NULL")
    active_keys = materialize(
        roll.filter(_is_active()).select(*join_keys).dropna().distinct()
    )
    votes = (
        read_ballots(spark, source)
        .filter(is_valid())
        .withColumn("voter", encode_voter_id())
    )
    votes = votes.select("vote_id", "voter_id", *join_keys)
    unmatched_votes = materialize(
        lookup_join(votes, active_keys, join_keys, "left_anti")
    )

    unmatched_voters = unmatched_votes.select("voter").dropna().distinct()
    registrations = sparse_join(
        roll, materialize(unmatched_voters), ["voter"], "left_semi", "registration_id"
    )
    status_by_state = materialize(
        registrations.groupBy("voter", "state").agg(
            F.bool_or(_is_active()).alias("is_active_there")
        )
    )
    status_by_voter = status_by_state.groupBy("voter").agg(
        F.bool_or("is_active_there").alias("is_active")
    )
    with_status = lookup_join(unmatched_votes, status_by_voter, ["voter"], "left")
    with_status = lookup_join(
        with_status, status_by_state.dropna(), ["voter", "state"], "left"
    )
    finding = (
        F.when(F.col("voter").isNull(), "bad_id")
        .when(F.col("is_active").isNull(), "unregistered")
        .when(~F.col("is_active"), "inactive")
        .when(F.col("is_active_there"), "other_birth_date")
        .otherwise("other_state")
    )
    findings = with_status.select(
        "vote_id", "voter_id", "state", finding.alias("finding")
    )
    return open_store(spark, output).overwrite(UNCONFIRMED_VOTES, findings)


@drops_spent_stages
def turnout_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Compute turnout among active registrations: nationwide, by state and by polling place.

    A registration counts as having voted if any ballot, valid or not, has its well-formed voter id.
    Areas come from the voter roll, so postal voters count towards their assigned polling place.
    """
    voter_ids = (
        read_ballots(spark, source)
        .select(encode_voter_id().alias("voter"))
        .dropna()
        .distinct()
    )
    voters = materialize(voter_ids.withColumn("has_voted", F.lit(True)))
    active_registrations = _read_registrations(spark, source).filter(_is_active())
    location_counts = (
        lookup_join(
            active_registrations, voters, ["voter"], "left", spread_by="registration_id"
        )
        .groupBy(*_AREA_COLUMNS)
        .agg(F.count("*").alias("registered"), F.count("has_voted").alias("voted"))
    )
    level = F.lit(["place", "state", "nation"])[F.bit_count(F.grouping_id())]
    area_counts = location_counts.rollup(*_AREA_COLUMNS).agg(
        level.alias("area_level"),
        *(F.sum(name).alias(name) for name in ("registered", "voted")),
    )
    turnout = percentage("voted", "registered").alias("turnout_percentage")
    return area_counts.select(
        "area_level", *_AREA_COLUMNS, "registered", "voted", turnout
    )


def _read_registrations(spark: SparkSession, source: Location) -> DataFrame:
    return read_input(spark, source, "voter_roll").withColumn(
        "voter", encode_voter_id()
    )


def _is_active() -> Column:
    return F.col("status").eqNullSafe("active")
