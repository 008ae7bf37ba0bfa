"""Test the count, refresh and publish jobs that share an output store."""

from __future__ import annotations

import pytest

from tallyhouse.plans.count.election import election_run
from tallyhouse.plans.count.publication import publish_stored_results
from tallyhouse.plans.count.refresh import refresh_state_results
from tallyhouse.plans.count.states import state_results
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.outbox import read_latest_announcement
from tallyhouse.sources.schemas import SchemaMismatchError
from tallyhouse.sources.store import FolderStore
from tests.support.compare import rows
from tests.support.tables import (
    make_document,
    message,
    make_votes_for_tally,
    write_election,
)


def test_publishes_stored_results_without_reading_votes(spark, tmp_path):
    tally = {("Alder", "Republican"): 2, ("Birch", None): 1, ("Nowhere", "B"): 1}
    output = FolderStore(spark, tmp_path / "out")
    state_results(
        spark,
        write_election(tmp_path / "counted", votes=make_votes_for_tally(tally)),
        output,
    )
    initial_version = output.version("election_results")
    recipient = {"recipient_id": 1, "phone": "+99912345678"}  # Dummy phone number
    source = write_election(tmp_path / "in", recipients=[recipient])
    (source / "votes.parquet").write_text("deliberately unreadable")

    assert rows(publish_stored_results(spark, source, output)) == [
        ("Alder", "Republican", 100.0, "AL", 0, 10, "Republican: 10 electors"),
        ("Birch", None, 100.0, "BI", 1, 7, "None: 7 electors"),
        ("Nowhere", "B", 100.0, None, 1, None, None),
    ]
    assert output.version("election_results") == initial_version
    outbox_df = output.read("notification_outbox", "body string")
    assert rows(outbox_df) == [("Republican leads the nation with 10 electors.",)]


@pytest.mark.parametrize("stored", [None, "state string, party string"])
def test_nothing_is_published_from_missing_or_incomplete_results(
    spark, tmp_path, stored
):
    source = write_election(tmp_path / "in")
    output = FolderStore(spark, tmp_path / "out")
    if stored:
        output.overwrite(
            "election_results", to_struct_type(spark, [("Alder", "A")], stored)
        )
    with pytest.raises(SchemaMismatchError, match="election_results"):
        publish_stored_results(spark, source, output)
    assert len(list(tmp_path.glob("out/*"))) == bool(stored)


def test_rerun_rebuilds_tables_overwritten_by_other_jobs(spark, tmp_path):
    feed = [message(n, make_document(party="B")) for n in range(2)]
    source = write_election(
        tmp_path / "in", votes=make_votes_for_tally({("Alder", "A"): 1}), vote_feed=feed
    )
    output = FolderStore(spark, tmp_path / "out")
    for job in (
        election_run,
        refresh_state_results,
        publish_stored_results,
        election_run,
    ):
        job(spark, source, output)
    assert rows(output.read("election_results", "party string")) == [("A",)]
    assert rows(output.read("election_results_out", "final_party string")) == [("A",)]
    assert "A: 10 electors" in read_latest_announcement(output).first()["body"]
