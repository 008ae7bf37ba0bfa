"""Tests for job I/O, shuffle volume and intermediate table cleanup."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyhouse.plans.analysis.races import state_margins
from tallyhouse.plans.corrections.merge import apply_vote_changes
from tallyhouse.plans.ingest.extracts import export_public_ballots
from tallyhouse.plans.ingest.load import load_votes
from tallyhouse.plans.models.matching import voter_match_scores
from tallyhouse.plans.quality.copies import reloaded_votes
from tallyhouse.session import BUCKET_ROWS_SETTING, drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import FolderStore
from tallyhouse.streaming.activity import stream_location_sessions
from tallyhouse.streaming.corrections import stream_corrected_tally
from tallyhouse.streaming.loading import stream_load_votes
from tallyhouse.streaming.repeat_alerts import stream_repeat_vote_alerts
from tests.support.compare import rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import (
    make_vote_change,
    append_to_table,
    make_document,
    message,
    minutes_after_open,
    vote,
    write_election,
)

_ROW_FACTORIES = {
    "votes": lambda n: vote(n, voter_id=str(n // 2), voting_location=str(n // 2)),
    "vote_changes": lambda n: make_vote_change(
        n, n // 2, "replace", minutes_after_open(n), party="B"
    ),
    "vote_feed": lambda n: message(n, make_document()),
}


@pytest.mark.parametrize(
    "job, table",
    [
        (stream_corrected_tally, "vote_changes"),
        (stream_load_votes, "vote_feed"),
        (stream_location_sessions, "votes"),
        (stream_repeat_vote_alerts, "votes"),
    ],
)
def test_micro_batch_io_does_not_scale_with_stored_data(spark, tmp_path, job, table):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, "200")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def measure_batch_io(num_stored):
        source = tmp_path / f"in-{num_stored}"
        output = tmp_path / f"out-{num_stored}"
        for name in {table, "votes"}:
            append_to_table(
                source, name, map(_ROW_FACTORIES[name], range(1, num_stored))
            )
        if job is stream_load_votes:
            load_votes(session, source, output)
        job(session, source, output)
        append_to_table(source, table, [_ROW_FACTORIES[table](0)])
        with recorded_tasks(spark, tmp_path) as tasks:
            job(session, source, output)
        return sum(task.rows_read + task.rows_written for task in tasks)

    assert 0 < measure_batch_io(4000) < 1.5 * measure_batch_io(400)


@pytest.mark.parametrize("write", [FolderStore.append, FolderStore.overwrite])
def test_feed_is_scanned_once_regardless_of_prior_write_mode(spark, tmp_path, write):
    # The malformed payloads are synthetic test data.
    payloads = [None, "", "{", "{}", *[make_document()] * 496]
    feed = [*map(message, range(500), payloads)] * 2
    source = write_election(tmp_path / "in", votes=[vote(-1)], vote_feed=feed)
    output = FolderStore(spark, tmp_path / "out")
    write(output, "votes", read_input(spark, source, "votes"))
    with recorded_tasks(spark, tmp_path) as tasks:
        load_votes(spark, source, output)
    assert rows(output.read("votes", "vote_id long")) == [
        (n,) for n in (-1, *range(3, 500))
    ]
    quarantined_df = output.read(
        "quarantined_messages", "message_id long, payload string"
    )
    assert rows(quarantined_df) == list(enumerate(payloads[:3]))
    assert sum(task.rows_read for task in tasks) < 1.5 * len(feed)


@pytest.mark.parametrize("job", [apply_vote_changes, reloaded_votes])
def test_unaffected_documents_are_not_shuffled(
    large_scale_spark, large_election, tmp_path, job
):
    votes_df = read_input(large_scale_spark, large_election, "votes")
    with recorded_tasks(large_scale_spark, tmp_path) as full_shuffle_tasks:
        votes_df.repartition("vote_id").write.format("noop").mode("overwrite").save()
    with recorded_tasks(large_scale_spark, tmp_path) as job_tasks:
        job(large_scale_spark, large_election)
    job_bytes, full_shuffle_bytes = (
        sum(task.bytes_shuffled for task in tasks)
        for tasks in (job_tasks, full_shuffle_tasks)
    )
    assert job_bytes < 0.6 * full_shuffle_bytes


def test_export_aggregates_identical_rows_before_shuffle(large_scale_spark, tmp_path):
    source = write_election(tmp_path / "in", votes=map(vote, range(5000)))
    with recorded_tasks(large_scale_spark, tmp_path) as tasks:
        recount_df = export_public_ballots(large_scale_spark, source)
    assert sum(task.rows_received for task in tasks) < 50
    assert rows(recount_df, "ballots") == [(5000,)]


def test_high_cardinality_states_are_not_ranked_in_one_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    base_votes = [vote(n, state=f"State {n}") for n in range(4000)]
    opposing_votes = [vote(4000 + n, state=f"State {n}", party="B") for n in range(10)]
    source = write_election(tmp_path / "in", votes=base_votes + opposing_votes)
    with recorded_tasks(spark, tmp_path) as tasks:
        ranks = rows(state_margins(session, source), "closeness")
    assert ranks == [(1,)] * 10 + [(11,)] * 3990
    assert max(task.rows_received for task in tasks) < 1000
    assert [task.rows_read for task in tasks].count(
        len(base_votes + opposing_votes)
    ) == 1


def test_job_retains_only_intermediate_table_used_by_result(spark, messy_election):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    scores_df = voter_match_scores(spark, messy_election)
    [retained_path] = set(checkpoint_dir.iterdir()) - paths_before
    assert "string" not in dict(spark.read.parquet(str(retained_path)).dtypes).values()
    assert not scores_df.isEmpty()


def test_cleanup_retains_table_used_only_by_subquery(spark):
    @drops_spent_stages
    def job():
        return spark.range(1).select(
            materialize(spark.range(7, 8)).scalar().alias("found")
        )

    assert rows(job()) == [(7,)]
