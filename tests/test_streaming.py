"""Test how the streaming jobs handle restarts, crashes and late-arriving data."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.ingest.load import load_votes
from tallyhouse.sources.outbox import read_outbox
from tallyhouse.sources.store import FolderStore
from tallyhouse.streaming.activity import (
    stream_location_sessions,
    stream_turnout_windows,
)
from tallyhouse.streaming.corrections import stream_corrected_tally
from tallyhouse.streaming.live import SourceRewrittenError
from tallyhouse.streaming.loading import stream_load_votes
from tallyhouse.streaming.repeat_alerts import stream_repeat_vote_alerts
from tallyhouse.streaming.results import (
    stream_electoral_alerts,
    stream_state_results,
    stream_tally,
)
from tests.support.compare import rows
from tests.support.tables import (
    make_vote_change,
    append_to_table,
    make_document,
    message,
    minutes_after_open,
    vote,
    make_votes_for_tally,
    write_election,
)

STREAMED_TABLES = {
    stream_load_votes: "vote_feed",
    stream_tally: "votes",
    stream_state_results: "votes",
    stream_electoral_alerts: "votes",
    stream_turnout_windows: "votes",
    stream_location_sessions: "votes",
    stream_repeat_vote_alerts: "votes",
    stream_corrected_tally: "vote_changes",
}


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job between a micro-batch write and its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def run_until_crash(job, *args, should_continue=lambda batch_id: False, **kwargs):
        def patched_foreach_batch(writer, write_batch):
            def write_and_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if not should_continue(batch_id):
                    raise OSError("power cut")

            return original_foreach_batch(writer, write_and_crash)

        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(*args, **kwargs)

    return run_until_crash


def test_alerts_are_queued_only_when_the_standings_change(spark, tmp_path, crash):
    source = tmp_path / "in"
    output = FolderStore(spark, tmp_path / "out")
    append_to_table(source, "state_electors", [{"state": "Alder", "electors": 10}])
    append_to_table(source, "votes", make_votes_for_tally({("Elm", "A"): 1}))
    assert stream_electoral_alerts(spark, source, output).isEmpty()
    append_to_table(
        source, "votes", make_votes_for_tally({("Alder", "A"): 1}, first_id=10)
    )
    crash(stream_electoral_alerts, spark, source, output)
    append_to_table(
        source, "votes", make_votes_for_tally({("Alder", "A"): 1}, first_id=20)
    )
    stream_electoral_alerts(spark, source, output)
    append_to_table(
        source, "votes", make_votes_for_tally({("Alder", None): 3}, first_id=30)
    )

    assert rows(stream_electoral_alerts(spark, source, output)) == [
        (None, 10, "None: 10 electors")
    ]
    queued_messages = rows(read_outbox(output), "message_number", "body")
    assert queued_messages == [(1, "A: 10 electors"), (2, "None: 10 electors")]


def test_late_arriving_first_vote_updates_existing_alerts(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_to_table(
        source,
        "votes",
        [
            vote(2, minutes_after_open(2), voter_id="7"),
            vote(3, minutes_after_open(3), voter_id="7"),
        ],
    )
    assert rows(stream_repeat_vote_alerts(spark, source, output)) == [
        (3, "7", 2, 60, False)
    ]
    append_to_table(
        source, "votes", [vote(9, minutes_after_open(0.51), voter_id="7", state=None)]
    )
    alerts_df = stream_repeat_vote_alerts(spark, source, output)
    assert rows(alerts_df) == [(2, "7", 9, 89, True), (3, "7", 9, 149, True)]
    stored_df = spark.read.parquet(str(output / "repeat_vote_alerts.parquet"))
    assert rows(stored_df, "vote_id", "first_vote_id") == [(2, 9), (3, 9)]


def test_rewritten_single_file_source_raises_error(spark, tmp_path):
    source = write_election(tmp_path / "in", votes=[vote(1)])
    output = tmp_path / "out"
    for _ in range(2):
        assert rows(stream_tally(spark, source, output), "votes") == [(1,)]
    write_election(source, votes=map(vote, range(6)))
    with pytest.raises(SourceRewrittenError):
        stream_tally(spark, source, output)


def test_crash_during_partition_upsert_loses_no_sessions(spark, tmp_path, monkeypatch):
    source, output = tmp_path / "in", tmp_path / "out"
    append_to_table(source, "votes", [vote(1)])
    stream_location_sessions(spark, source, output)
    append_to_table(source, "votes", [vote(2)])

    def truncate_and_crash(store, name, updates_df, partition_col):
        store.overwrite(name, updates_df.limit(0), folders_by=[partition_col])
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FolderStore, "upsert_partitions", truncate_and_crash)
        stream_location_sessions(spark, source, output)
    assert rows(stream_location_sessions(spark, source, output), "ballots") == [(2,)]


def test_single_vote_is_flagged_when_earlier_and_later_votes_arrive_in_one_batch(
    spark, tmp_path
):
    source, output = tmp_path / "in", tmp_path / "out"
    for minutes in ([5], [4, 6], [7], [3]):
        append_to_table(
            source,
            "votes",
            [vote(n, minutes_after_open(n), voter_id="007") for n in minutes],
        )
        alerts_df = stream_repeat_vote_alerts(spark, source, output)
    assert rows(alerts_df) == [(n, "007", 3, 60 * (n - 3), False) for n in (4, 5, 6, 7)]


def test_out_of_order_change_does_not_restore_deleted_vote(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_to_table(source, "votes", [vote(1, party="A"), vote(2, party="B")])
    append_to_table(
        source,
        "vote_changes",
        [make_vote_change(1, 1, "delete", minutes_after_open(9))],
    )
    assert rows(stream_corrected_tally(spark, source, output)) == [("Alder", "B", 1)]
    stale_change = make_vote_change(2, 1, "replace", minutes_after_open(8), party="C")
    change_to_null = make_vote_change(
        3, 2, "replace", minutes_after_open(8), state=None, party=None
    )
    append_to_table(source, "vote_changes", [stale_change, change_to_null])
    assert rows(stream_corrected_tally(spark, source, output)) == [(None, None, 1)]


def test_late_vote_merges_two_sessions_at_exact_one_hour_gap(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    append_to_table(
        source,
        "votes",
        [
            vote(1, minutes_after_open(0)),
            vote(2, minutes_after_open(120)),
            vote(3, minutes_after_open(180.001)),
        ],
    )
    assert stream_location_sessions(spark, source, output).count() == 3
    append_to_table(source, "votes", [vote(4, minutes_after_open(60))])
    sessions_df = stream_location_sessions(spark, source, output).drop(
        "voting_location"
    )
    assert rows(sessions_df) == [
        (minutes_after_open(0), minutes_after_open(120), 3),
        (minutes_after_open(180.001), minutes_after_open(180.001), 1),
    ]


def test_late_votes_and_unparseable_timestamps_are_quarantined_exactly_once(
    spark, tmp_path, crash
):
    source = tmp_path / "in"
    output = FolderStore(spark, tmp_path / "out")
    votes = [
        vote(1, minutes_after_open(120)),
        vote(2, minutes_after_open(120.1)),
        vote(3, voting_time=""),
    ]
    append_to_table(source, "votes", votes)
    crash(stream_turnout_windows, spark, source, output)
    windows = rows(
        stream_turnout_windows(spark, source, output), "window_start", "ballots"
    )
    assert windows == [(minutes_after_open(start), 1) for start in (-45, -30, -15, 0)]
    quarantined_df = output.read("set_aside_votes", "vote_id long, reason string")
    assert rows(quarantined_df) == [(2, "reported late"), (3, "unreadable voting time")]


def test_streaming_loader_resumes_from_batch_loader_output(spark, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    for n in range(3):
        append_to_table(source, "vote_feed", [message(n, make_document())])
    load_votes(spark, source, output)
    append_to_table(source, "vote_feed", [message(3, None)])
    assert rows(stream_load_votes(spark, source, output)) == [(1, 3, 1, 3)]


def test_micro_batches_clean_up_intermediate_tables(spark, messy_election, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    stream_corrected_tally(spark, messy_election, tmp_path)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_streaming_tally_consumes_streaming_loader_output(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    loaded_dir = tmp_path / "loaded"
    output = tmp_path / "out"
    for message_ids, expected_count in (([1, 2], 2), ([2, 3], 3)):
        append_to_table(
            feed_dir, "vote_feed", [message(n, make_document()) for n in message_ids]
        )
        stream_load_votes(spark, feed_dir, loaded_dir)
        assert rows(stream_tally(spark, loaded_dir, output)) == [
            ("Alder", "Republican", expected_count)
        ]


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, crash
):
    source = tmp_path / "in"
    output = FolderStore(spark, tmp_path / "out")
    append_to_table(source, "votes", [vote(1)])
    tally_snapshots = []

    def record_tally_and_append_file(batch_id):
        tally_snapshots.extend(rows(output.read("live_tally", "votes long")))
        append_to_table(source, "votes", [vote(batch_id + 2)])
        os.utime(
            source / "votes.parquet" / f"delivery-{batch_id + 1}.parquet",
            (10**9, 10**9),
        )
        return batch_id < 2

    initial_conf = spark.conf.getAll
    crash(
        stream_tally,
        spark,
        source,
        output,
        every="100 milliseconds",
        should_continue=record_tally_and_append_file,
    )
    assert tally_snapshots == [(1,), (2,), (3,)]
    assert spark.conf.getAll == initial_conf
