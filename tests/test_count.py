"""Tests for vote counting rules, job idempotency and crash recovery."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.count import election
from tallyhouse.plans.count.election import election_run, restart_drill
from tallyhouse.plans.count.electoral import (
    electoral_tally,
    electoral_tally_full,
    popular_vote,
    result_message,
)
from tallyhouse.plans.count.notifications import result_notifications
from tallyhouse.plans.count.refresh import refresh_state_results
from tallyhouse.plans.count.results_map import UnmappedStateError, map_table
from tallyhouse.plans.count.states import state_results
from tallyhouse.plans.demographics.statistics import age_statistics, gender_statistics
from tallyhouse.sources.inputs import read_result
from tallyhouse.sources.outbox import read_outbox
from tallyhouse.sources.schemas import RESULT_TABLES, SchemaMismatchError
from tallyhouse.sources.store import FolderStore
from tests.support.compare import assert_matches_definition, rows
from tests.support.tables import (
    append_to_table,
    make_document,
    message,
    minutes_after_open,
    make_votes_for_tally,
    write_election,
)


def list_part_files(folder, table):
    return sorted((folder / f"{table}.parquet").rglob("part-*"))


def test_winner_share_divides_before_scaling(spark, tmp_path):
    tally = {("Alder", "Republican"): 127, ("Alder", "Democrat"): 113}
    source = write_election(tmp_path / "in", votes=make_votes_for_tally(tally))
    for _ in range(2):
        results_df = state_results(spark, source, tmp_path / "out")
        assert rows(results_df) == [
            ("Alder", "Republican", 127, 240, 52.916666666666664)
        ]


def test_electoral_tallies_use_different_tie_breakers(spark, tmp_path):
    tally = {("Alder", "B"): 2, ("Alder", "A"): 2, ("Alder", None): 2}
    tally |= {("Birch", None): 1, ("Elm", "Z"): 3, (None, "Z"): 3}
    source = write_election(tmp_path, votes=make_votes_for_tally(tally))
    assert rows(electoral_tally(spark, source)) == [("A", 10), (None, 7)]
    assert rows(electoral_tally_full(spark, source)) == [("Z", 10), (None, 7)]
    assert rows(popular_vote(spark, source)) == [("A", 1, 2, True), (None, 1, 1, False)]


def test_result_message_is_queued_only_when_totals_change(spark, tmp_path):
    for winner in "AABA":
        source = write_election(
            tmp_path / winner, votes=make_votes_for_tally({("Alder", winner): 1})
        )
        [(body,)] = rows(result_message(spark, source, tmp_path / "out"))
        assert f"results:\n\n{winner}: 10 electors\n\nWe would" in body
    outbox_df = read_outbox(FolderStore(spark, tmp_path / "out")).filter(
        "created_at IS NOT NULL"
    )
    queued_messages = rows(
        outbox_df, "message_number", "channel", "standings.final_party"
    )
    assert queued_messages == [(1, "sms", ["A"]), (2, "sms", ["B"]), (3, "sms", ["A"])]


def test_strict_map_rejects_unknown_state_and_preserves_existing_output(
    spark, tmp_path
):
    mapped_source = write_election(
        tmp_path / "a", votes=make_votes_for_tally({("Alder", "Republican"): 1})
    )
    unmapped_source = write_election(
        tmp_path / "b", votes=make_votes_for_tally({("Atlantis", "Democrat"): 1})
    )
    map_df = map_table(spark, mapped_source, tmp_path / "out", strict=True)
    with pytest.raises(UnmappedStateError, match="Atlantis"):
        map_table(spark, unmapped_source, tmp_path / "out", strict=True)
    assert rows(map_df) == [
        ("Alder", "AL", "Republican", 0, 100.0, "Republican: 100.0%")
    ]


def test_notifications_are_deduplicated_and_record_skip_reasons(spark, tmp_path):
    # The phone numbers are synthetic test data.
    subscriptions = [
        ("+999 (123) 456-78", "Alder"),
        ("+99912345678", "Alder"),
        ("+99912345678", None),
        ("+99912345678", "Birch"),
        ("12345", "Alder"),
    ]
    recipients = [
        {"recipient_id": n, "phone": phone, "state": state}
        for n, (phone, state) in enumerate(subscriptions)
    ]
    store = FolderStore(spark, tmp_path / "out")
    for winner in "AAB":
        votes = make_votes_for_tally({("Alder", winner): 1})
        source = write_election(tmp_path / winner, votes=votes, recipients=recipients)
        result_notifications(spark, source, store)
    outbox_df = store.read(
        "notification_outbox", "recipient_id long, edition int, party string"
    )
    assert rows(outbox_df) == [(0, 1, "A"), (0, 2, "B"), (2, 1, "A"), (2, 2, "B")]
    assert rows(
        store.read("unreached_recipients", "recipient_id long, reason string")
    ) == [
        (1, "same phone and state as another recipient"),
        (3, "no result to report"),
        (4, "no usable phone number"),
    ]


def test_restarted_run_matches_standalone_jobs(spark, messy_election, tmp_path):
    pipeline_store = FolderStore(spark, tmp_path / "run")
    standalone_store = FolderStore(spark, tmp_path / "jobs")
    row_counts = restart_drill(spark, messy_election, pipeline_store)
    assert_matches_definition(row_counts, "election_run", messy_election)
    for job in (age_statistics, gender_statistics, electoral_tally, map_table):
        job(spark, messy_election, standalone_store)
    for table, schema in RESULT_TABLES.items():
        assert pipeline_store.stored_schema(table) == schema
        assert rows(read_result(pipeline_store, table)) == rows(
            read_result(standalone_store, table)
        )


def test_restart_skips_completed_jobs_and_reruns_incomplete_ones(
    spark, messy_election, tmp_path
):
    row_counts = dict(
        rows(election_run(spark, messy_election, tmp_path, "gender_statistics"))
    )
    assert row_counts["election_results_out"] == row_counts["outbox"] == 0
    completed_files = list_part_files(tmp_path, "election_results")
    incomplete_files = list_part_files(tmp_path, "national_avg_age")
    (tmp_path / "national_avg_age.parquet" / "_SUCCESS").unlink()

    row_counts = election_run(spark, messy_election, tmp_path)
    assert_matches_definition(row_counts, "election_run", messy_election)
    assert list_part_files(tmp_path, "election_results") == completed_files
    assert list_part_files(tmp_path, "national_avg_age") != incomplete_files


def test_crash_after_announcement_does_not_duplicate_message(
    spark, tmp_path, monkeypatch
):
    source = write_election(
        tmp_path / "in", votes=make_votes_for_tally({("Alder", "A"): 1})
    )
    original_announce = election.announce_totals

    def announce_and_crash(store):
        original_announce(store)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(election, "announce_totals", announce_and_crash)
        election_run(spark, source, tmp_path / "out")
    assert dict(rows(election_run(spark, source, tmp_path / "out")))["outbox"] == 1


def test_restart_recomputes_results_when_votes_change(spark, tmp_path):
    source = write_election(
        tmp_path / "in", votes=make_votes_for_tally({("Alder", "A"): 1})
    )
    store = FolderStore(spark, tmp_path / "out")
    election_run(spark, source, store, stop_after="state_results")
    write_election(
        source, votes=make_votes_for_tally({("Alder", "A"): 1, ("Alder", "B"): 2})
    )
    election_run(spark, source, store)
    assert rows(read_result(store, "election_results_out")) == [("B", 10)]


def test_run_writes_nothing_on_votes_schema_mismatch(spark, tmp_path):
    source = write_election(tmp_path / "in")
    pq.write_table(pa.table({"vote_id": ["1"]}), source / "votes.parquet")
    with pytest.raises(
        SchemaMismatchError, match="vote_id is string.*voter.address.state is missing"
    ):
        election_run(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_incremental_refresh_matches_full_refresh(spark, messy_election, tmp_path):
    for day in ("2025-10-13", "2025-10-14", "2025-10-14", "2025-10-15"):
        refresh_state_results(spark, messy_election, tmp_path, through=day)
    files_before = list_part_files(tmp_path, "tally_by_instalment")
    results_df = refresh_state_results(spark, messy_election, tmp_path)
    assert_matches_definition(results_df, "refresh_state_results", messy_election)
    assert set(files_before) < set(list_part_files(tmp_path, "tally_by_instalment"))


def test_refresh_recovers_from_crash_and_processes_late_messages(
    spark, tmp_path, monkeypatch
):
    source, output = tmp_path / "in", tmp_path / "out"
    append_to_table(source, "votes", make_votes_for_tally({("Alder", "A"): 1}))
    append_to_table(source, "vote_feed", [message(1, make_document(party="B"))])

    def crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FolderStore, "append", crash)
        refresh_state_results(spark, source, output)
    assert rows(refresh_state_results(spark, source, output)) == [
        ("Alder", "A", 1, 2, 50.0, 1)
    ]

    late_messages = [
        message(n, make_document(party="B"), received_at=minutes_after_open(n - 1))
        for n in (1, 2, 3)
    ]
    append_to_table(source, "vote_feed", late_messages)
    assert rows(refresh_state_results(spark, source, output)) == [
        ("Alder", "B", 3, 4, 75.0, 3)
    ]
