"""Streaming job that applies vote corrections to the tally incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.operators.changes import (
    change_sort_key,
    is_known_operation,
    get_latest_change_per_vote,
    results_in_valid_vote,
)
from tallyhouse.operators.joins import sparse_join
from tallyhouse.operators.tally import roll_up_tally
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location
from tallyhouse.streaming.keyed_table import KeyedTable
from tallyhouse.streaming.live import BatchLog, LiveJob, foreach_batch_writer

CORRECTED_TALLY = "corrected_tally"

# The (state, party) group that a ballot counts towards; null if it is not counted.
_CELL = "struct<state: string, party: string>"
_COUNTED_SCHEMA = f"vote_id bigint, cell {_CELL}"
_DECISION_SCHEMA = f"""
    {_COUNTED_SCHEMA}, changed_at timestamp_ntz, change_id bigint, former {_CELL}, batch bigint
"""
_TALLY_SCHEMA = "state string, party string, votes bigint"


def stream_corrected_tally(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``corrected_tally`` from a stream of vote changes that may arrive out of order.

    Existing votes are counted once, on the job's first run. After that, a change newer than any
    seen for its ballot is recorded with its previous and new (state, party), and only these deltas
    are applied to the previous batch's tally. Deletes are kept as tombstones, so an older change
    cannot restore a deleted ballot. Votes and decisions are bucketed by vote_id, and each batch
    reads only the buckets of the ballots it changes.
    """
    job = LiveJob(spark, "stream_corrected_tally", source, output, every)
    counted_votes = job.keyed_table(
        job.work, "counted_votes", _COUNTED_SCHEMA, "vote_id"
    )
    decisions = job.keyed_table(job.work, "decisions", _DECISION_SCHEMA, "vote_id")
    initial_tally = _initialize_tally(job, counted_votes)
    tally_log = BatchLog(job.work, "tallies", _TALLY_SCHEMA)

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(get_latest_change_per_vote(batch_df, ["cell"]))

        def merge_decisions(existing: DataFrame) -> DataFrame:
            stored_votes = counted_votes.read_around(incoming)
            changed_votes = sparse_join(
                stored_votes, incoming.select("vote_id"), ["vote_id"], "left_semi"
            )
            return _resolve_latest_decisions(
                incoming,
                existing.unionByName(changed_votes, allowMissingColumns=True),
                batch_id,
            )

        new_decisions = decisions.update(batch_id, incoming, merge_decisions).filter(
            F.col("batch") == batch_id
        )
        additions = new_decisions.filter("cell IS NOT NULL").selectExpr(
            "cell.*", "1 AS votes"
        )
        retractions = new_decisions.filter("former IS NOT NULL").selectExpr(
            "former.*", "-1 AS votes"
        )
        previous_tally = (
            tally_log.read_batch(batch_id - 1) if batch_id else initial_tally
        )
        updated_tally = roll_up_tally(
            previous_tally.union(additions).union(retractions), ["state"]
        ).filter("votes > 0")
        job.output.overwrite(CORRECTED_TALLY, tally_log.write(updated_tally, batch_id))

    if not job.output.is_complete(CORRECTED_TALLY):
        job.output.overwrite(CORRECTED_TALLY, initial_tally)
    columns = (
        "vote_id",
        "changed_at",
        "change_id",
        "op",
        "state",
        "party",
        "vote_valid",
    )
    changes = job.ballots(*columns, table="vote_changes").filter(is_known_operation())
    cell = F.when(results_in_valid_vote(), F.struct("state", "party"))
    job.run(
        changes=foreach_batch_writer(
            changes.withColumn("cell", cell), "append", apply_changes
        )
    )
    return job.output.read(CORRECTED_TALLY, _TALLY_SCHEMA)


def _initialize_tally(job: LiveJob, counted_votes: KeyedTable) -> DataFrame:
    """Snapshot each valid vote's state and party on the first run, and return the initial tally.

    Votes inserted later must not be retracted from a tally that never included them.
    """
    if not job.work.is_complete("opening_tally"):
        valid_votes = read_ballots(job.spark, job.source).filter(is_valid())
        snapshot = counted_votes.create(
            valid_votes.select("vote_id", F.struct("state", "party").alias("cell"))
        )
        tally = snapshot.groupBy("cell.state", "cell.party").agg(
            F.count("*").alias("votes")
        )
        job.work.overwrite("opening_tally", tally)
    return job.work.read("opening_tally", _TALLY_SCHEMA)


def _resolve_latest_decisions(
    incoming: DataFrame, existing: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest decision per ballot, setting ``former`` to the old cell on updated rows.

    Snapshot votes in ``existing`` have a null change time, so they sort before any change.
    """
    new_versions = incoming.withColumn("is_new", F.lit(True))
    versions = existing.unionByName(new_versions, allowMissingColumns=True)
    version = F.struct(change_sort_key().alias("order"), "cell", "former", "batch")
    version_pairs = versions.groupBy("vote_id").agg(
        F.max(F.when(F.col("is_new"), version)).alias("new"),
        F.max(F.when(F.col("is_new").isNull(), version)).alias("old"),
    )
    new_decision = F.expr(
        f"struct(new.order, new.cell, old.cell AS former, {batch_id}L AS batch)"
    )
    latest = F.when(
        F.expr("old IS NULL OR new.order > old.order"), new_decision
    ).otherwise(F.col("old"))
    return version_pairs.select("vote_id", latest.alias("latest")).selectExpr(
        "vote_id", "latest.cell", "latest.order.*", "latest.former", "latest.batch"
    )
