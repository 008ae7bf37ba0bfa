"""Streaming election results: tally, state winners and electors.

The streaming state is the tally itself, one row per state and party. After each micro-batch the
full tally goes through the same transformations as in the batch jobs, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.tally import count_valid_votes
from tallyhouse.plans.count.electoral import publish_elector_totals
from tallyhouse.plans.count.states import publish_state_results
from tallyhouse.sources.inputs import read_electors
from tallyhouse.sources.outbox import read_latest_announcement, queue_announcement
from tallyhouse.sources.schemas import RESULT_TABLES
from tallyhouse.sources.store import Location
from tallyhouse.streaming.live import LiveJob, complete_mode_writer

LIVE_TALLY = "live_tally"
ALERT_CHANNEL = "alert"

# Scan tasks pre-aggregate, so a few state partitions suffice on a cluster of any size, and each
# one costs a checkpoint file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def stream_tally(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``live_tally``, the valid votes per state and party, as vote files arrive."""
    job = LiveJob(spark, "stream_tally", source, output, every)
    _run_tally_stream(job, lambda tally: job.output.overwrite(LIVE_TALLY, tally))
    return job.output.read_or_empty(
        LIVE_TALLY, "state string, party string, votes bigint"
    )


def stream_state_results(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``election_results``, the state winners shown on the map, as vote files arrive."""
    job = LiveJob(spark, "stream_state_results", source, output, every)
    _run_tally_stream(job, lambda tally: publish_state_results(tally, job.output))
    return job.output.read_or_empty(
        "election_results", RESULT_TABLES["election_results"]
    )


def stream_electoral_alerts(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the elector totals per party, and queue an alert whenever the standings change.

    Updates ``election_results`` and ``election_results_out`` and appends to ``outbox``.
    Returns each party's total with its line in the latest alert.
    """
    job = LiveJob(spark, "stream_electoral_alerts", source, output, every)
    electors = read_electors(spark, source)

    def publish_results(tally: DataFrame) -> None:
        publish_state_results(tally, job.output)
        totals = publish_elector_totals(electors, job.output)
        queue_announcement(job.output, totals, channel=ALERT_CHANNEL)

    _run_tally_stream(job, publish_results)
    totals = job.output.read_or_empty(
        "election_results_out", RESULT_TABLES["election_results_out"]
    )
    latest_alert = read_latest_announcement(job.output, ALERT_CHANNEL).select(
        F.inline("standings")
    )
    alert_lines = latest_alert.selectExpr("final_party AS party", "line AS alert_line")
    join_condition = F.col("final_party").eqNullSafe(F.col("party"))
    return totals.join(alert_lines, join_condition, "left").drop("party")


def _run_tally_stream(job: LiveJob, publish: Callable[[DataFrame], object]) -> None:
    tally = count_valid_votes(job.ballots("state", "party", "vote_valid"))
    job.run(_SMALL_STATE_SETTINGS, tally=complete_mode_writer(tally, publish))
