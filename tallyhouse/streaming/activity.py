"""Streaming jobs for turnout windows and reporting sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    period_number,
    period_start,
    parse_timestamp_strict,
)
from tallyhouse.session import materialize
from tallyhouse.sources.store import Location
from tallyhouse.streaming.live import (
    LiveJob,
    foreach_batch_writer,
    complete_mode_writer,
)

TURNOUT_WINDOWS = "turnout_windows"
EXCLUDED_VOTES = "set_aside_votes"
LOCATION_SESSIONS = "location_sessions"

_WINDOWS_SCHEMA = """
    state string, window_start timestamp_ntz, window_end timestamp_ntz, ballots bigint
"""
_SESSIONS_SCHEMA = """
    voting_location string, session_start timestamp_ntz, session_end timestamp_ntz, ballots bigint
"""

_WINDOW, _SLIDE = "1 hour", timedelta(minutes=15)
_MAX_REPORT_DELAY = timedelta(hours=2)
_SESSION_GAP = "60 minutes"

# Without this, all ballots of the postal centre would be shuffled to one task before merging.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def stream_turnout_windows(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``turnout_windows``: ballots per state in 1-hour windows sliding every 15 minutes.

    Votes with an unparseable voting time, or inserted over two hours after being cast, are written
    to ``set_aside_votes`` with the reason. Exclusion depends only on the row and not on a
    watermark, so the counts are independent of arrival order.
    """
    job = LiveJob(spark, "stream_turnout_windows", source, output, every)
    quarter_hour = F.when(
        F.col("reason").isNull(), period_number(F.col("cast_at"), _SLIDE)
    )
    # Keep state per 15-minute interval, so only the counts are expanded into four windows each.
    quarter_hour_counts = (
        _with_exclusion_reason(job.ballots("state", "voting_time", "inserted_at"))
        .groupBy("state", quarter_hour.alias("quarter"))
        .count()
    )

    def write_windows(counts: DataFrame) -> None:
        windows = (
            counts.filter(F.col("quarter").isNotNull())
            .withColumn("start", period_start(F.col("quarter"), _SLIDE))
            .groupBy("state", F.window("start", _WINDOW, f"{_SLIDE.seconds} seconds"))
            .agg(F.sum("count").alias("ballots"))
        )
        bounds = ["window.start AS window_start", "window.end AS window_end"]
        job.output.overwrite(
            TURNOUT_WINDOWS, windows.selectExpr("state", *bounds, "ballots")
        )

    excluded_votes = (
        _with_exclusion_reason(job.arrivals("votes"))
        .filter(F.col("reason").isNotNull())
        .drop("cast_at")
    )
    excluded_writer = excluded_votes.writeStream.format(job.output.file_format)
    job.run(
        windows=complete_mode_writer(quarter_hour_counts, write_windows),
        set_aside=excluded_writer.option("path", job.output.path(EXCLUDED_VOTES)),
    )
    return job.output.read_or_empty(TURNOUT_WINDOWS, _WINDOWS_SCHEMA)


def _with_exclusion_reason(votes: DataFrame) -> DataFrame:
    """Add the parsed ``cast_at`` timestamp and a ``reason``, which is null unless excluded."""
    cast_at = F.col("cast_at")
    reason = F.when(cast_at.isNull(), "unreadable voting time").when(
        F.col("inserted_at") > cast_at + F.lit(_MAX_REPORT_DELAY), "reported late"
    )
    return votes.withColumn(
        "cast_at", parse_timestamp_strict("voting_time")
    ).withColumn("reason", reason)


def stream_location_sessions(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``location_sessions``: the reporting sessions of each voting location.

    A gap of more than an hour ends a session, so outages appear as gaps and bulk uploads as
    short, high-volume sessions. Sessions are never finalized: a late vote can merge two of them.
    The table is bucketed by location. Each micro-batch is sessionized separately and merged into
    the buckets of the locations it contains.
    """
    job = LiveJob(spark, "stream_location_sessions", source, output, every)
    sessions = job.keyed_table(
        job.output, LOCATION_SESSIONS, _SESSIONS_SCHEMA, "voting_location"
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(
            batch_df.groupBy(
                "voting_location", F.session_window("inserted_at", _SESSION_GAP)
            )
            .agg(
                F.min("inserted_at").alias("session_start"),
                F.max("inserted_at").alias("session_end"),
                F.count("*").alias("ballots"),
            )
            .drop("session_window")
        )
        sessions.update(
            batch_id,
            new_sessions,
            lambda existing: _merge_sessions(existing.unionByName(new_sessions)),
        )

    reports = job.ballots("voting_location", "inserted_at").filter(
        "voting_location IS NOT NULL"
    )
    job.run(
        _MERGE_BEFORE_SHUFFLE,
        sessions=foreach_batch_writer(reports, "append", upsert_sessions),
    )
    return sessions.read()


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each location's sessions that overlap or are separated by at most the session gap."""
    location_window = Window.partitionBy("voting_location").orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= previous_end + F.expr(
        f"INTERVAL {_SESSION_GAP}"
    )
    return (
        sessions.withColumn(
            "opened", F.when(is_within_gap, None).otherwise(F.col("session_start"))
        )
        .withColumn("session_start", F.max("opened").over(location_window))
        .groupBy("voting_location", "session_start")
        .agg(
            F.max("session_end").alias("session_end"), F.sum("ballots").alias("ballots")
        )
    )
