"""Streaming alerts for voter ids that vote more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import (
    has_well_formed_id,
    is_valid,
    decode_voter_id,
    encode_voter_id,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.store import Location
from tallyhouse.streaming.live import (
    LARGE_STATE_SETTINGS,
    LiveJob,
    foreach_batch_writer,
    batch_time,
)

REPEAT_VOTE_ALERTS = "repeat_vote_alerts"

_BALLOT_STRUCT = "struct<inserted_at: timestamp_ntz, vote_id: bigint, state: string, seen_at: timestamp>"
_ALERT_COLUMNS = (
    "vote_id",
    "voter_id",
    "first_vote_id",
    "seconds_later",
    "other_state",
)
_ALERT_SCHEMA = f"""
    vote_id bigint, voter_id string, first_vote_id bigint, seconds_later bigint,
    other_state boolean, ballot {_BALLOT_STRUCT}, first {_BALLOT_STRUCT}
"""


def stream_repeat_vote_alerts(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag every valid ballot that is not the first for its voter id, as votes arrive.

    The state store holds one fixed-size entry per voter id, so a batch looks up only its own
    voters and never rescans earlier ballots. After each batch ``repeat_vote_alerts`` holds one row
    per flagged ballot. If a voter's earliest ballot arrives late, the previous first ballot is
    flagged and the voter's alerts are corrected. The table is bucketed by voter, and each batch
    reads and rewrites only the buckets of its repeat voters.
    """
    job = LiveJob(spark, "stream_repeat_vote_alerts", source, output, every)
    alerts = job.keyed_table(job.output, REPEAT_VOTE_ALERTS, _ALERT_SCHEMA, "voter_id")
    ballot = F.struct("inserted_at", "vote_id", "state", batch_time().alias("seen_at"))
    ballots = (
        job.ballots("voter_id", "inserted_at", "vote_id", "state", "vote_valid")
        .filter(is_valid() & has_well_formed_id())
        .select(encode_voter_id().alias("voter"), ballot.alias("ballot"))
    )
    voter_stats = ballots.groupBy("voter").agg(
        F.count("*").alias("ballots"),
        F.min("ballot").alias("first"),
        F.min_by("ballot", "ballot.seen_at").alias("first_seen"),
        F.max("ballot.seen_at").alias("last_seen_at"),
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_ballots = batch_df.filter("ballots IS NULL").select("voter", "ballot")
        repeat_voters = batch_df.filter("ballots IS NOT NULL").drop("ballot")

        def merge_alerts(existing_alerts: DataFrame) -> DataFrame:
            ballots_to_check = new_ballots.union(
                _find_superseded_ballots(repeat_voters, existing_alerts)
            )
            new_alerts = _build_alerts(
                ballots_to_check, repeat_voters.select("voter", "first")
            )
            # Deduplicate alerts per ballot, keeping the one with the earliest first vote.
            preferred_alert = F.min_by(
                F.struct(*existing_alerts.columns), "first"
            ).alias("alert")
            return (
                existing_alerts.unionByName(new_alerts)
                .groupBy("vote_id")
                .agg(preferred_alert)
                .select("alert.*")
            )

        alerts.update(
            batch_id,
            repeat_voters.select(decode_voter_id("voter").alias("voter_id")),
            merge_alerts,
        )

    # Each batch emits its own ballots together with the updated state rows of its repeat voters.
    updates = ballots.unionByName(
        voter_stats.filter("ballots > 1"), allowMissingColumns=True
    )
    job.run(
        LARGE_STATE_SETTINGS,
        alerts=foreach_batch_writer(updates, "update", upsert_alerts),
    )
    return alerts.read().select(*_ALERT_COLUMNS)


def _find_superseded_ballots(
    repeat_voters: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Return ballots from earlier batches whose voter's earliest vote arrived in this batch.

    A voter's only prior ballot is in ``first_seen``. If there are several, all are in the alerts.
    """
    known_voters = repeat_voters.filter("first_seen.seen_at < last_seen_at")
    affected_voters = known_voters.filter("first.seen_at = last_seen_at")
    keyed_alerts = existing_alerts.withColumn("voter", encode_voter_id())
    stale_alerts = lookup_join(
        keyed_alerts, affected_voters.select("voter"), ["voter"], "left_semi"
    )
    referenced_ballots = stale_alerts.select(
        "voter", F.explode(F.array("ballot", "first")).alias("ballot")
    )
    return referenced_ballots.union(
        affected_voters.select("voter", "first_seen")
    ).distinct()


def _build_alerts(ballots: DataFrame, first_ballots: DataFrame) -> DataFrame:
    joined = lookup_join(
        ballots.select("*", "ballot.vote_id"), first_ballots, ["voter"]
    )
    seconds_later = F.expr(
        "(ballot.inserted_at - first.inserted_at) div INTERVAL 1 SECOND"
    )
    return joined.filter("vote_id != first.vote_id").select(
        "vote_id",
        decode_voter_id("voter").alias("voter_id"),
        F.col("first.vote_id").alias("first_vote_id"),
        seconds_later.alias("seconds_later"),
        (~F.col("ballot.state").eqNullSafe(F.col("first.state"))).alias("other_state"),
        "ballot",
        "first",
    )
