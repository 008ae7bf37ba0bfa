"""Test the tables that the load, cleaning and export jobs write in addition to their reports."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tallyhouse.plans.corrections.merge import apply_vote_changes
from tallyhouse.plans.ingest.extracts import export_public_ballots
from tallyhouse.plans.ingest.load import load_votes
from tallyhouse.plans.ingest.rehearsal import rehearsal_votes
from tallyhouse.plans.quality.copies import reloaded_votes
from tallyhouse.plans.quality.state_names import repair_state_names
from tallyhouse.plans.quality.validation import validate_votes
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import FolderStore
from tests.support.compare import assert_matches_definition, query, rows
from tests.support.tables import (
    ELECTORS,
    WEIGHTS,
    vote,
    make_votes_for_tally,
    write_election,
)


def documents(spark, source):
    records = read_input(spark, source, "votes").toArrow().to_pylist()
    records_by_id = {row["vote_id"]: row for row in records}
    assert len(records_by_id) == len(records)
    return records_by_id


@pytest.mark.parametrize("lost", ["votes", "quarantined_messages"])
def test_load_is_idempotent_across_reruns_and_crashes(
    spark, messy_election, tmp_path, monkeypatch, lost
):
    original_append = FolderStore.append

    def append_or_fail(store, name, df):
        if name == lost:
            raise OSError("power cut")
        original_append(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FolderStore, "append", append_or_fail)
        load_votes(spark, messy_election, tmp_path)
    for _ in range(2):
        report_df = load_votes(spark, messy_election, tmp_path)
        assert_matches_definition(report_df, "load_votes", messy_election)

    schema = "message_id long, payload string, reason string"
    quarantined_df = FolderStore(spark, tmp_path).read("quarantined_messages", schema)
    assert rows(
        quarantined_df.filter("reason IS NOT NULL"), "message_id", "payload"
    ) == query(
        messy_election,
        """SELECT DISTINCT message_id, payload FROM vote_feed JOIN messages USING (message_id)
           WHERE NOT is_readable ORDER BY 1""",
    )


def test_every_vote_is_either_clean_or_quarantined(spark, messy_election, tmp_path):
    invalid_ids = {
        vote_id for vote_id, _ in rows(validate_votes(spark, messy_election, tmp_path))
    }
    original = documents(spark, messy_election)
    assert documents(spark, tmp_path) == {
        n: row for n, row in original.items() if n not in invalid_ids
    }
    quarantined_df = FolderStore(spark, tmp_path).read(
        "quarantined_votes", "vote_id long"
    )
    assert rows(quarantined_df) == [(vote_id,) for vote_id in sorted(invalid_ids)]


def test_deduplication_removes_all_duplicates_and_preserves_other_votes(
    spark, messy_election, tmp_path
):
    duplicate_ids = {
        row[0] for row in rows(reloaded_votes(spark, messy_election, tmp_path))
    }
    original = documents(spark, messy_election)
    assert duplicate_ids
    assert documents(spark, tmp_path) == {
        n: row for n, row in original.items() if n not in duplicate_ids
    }
    assert reloaded_votes(spark, tmp_path).isEmpty()


def test_repair_updates_only_matched_state_names(spark, messy_election, tmp_path):
    report = rows(repair_state_names(spark, messy_election, tmp_path))
    matches = {raw: (state, rule) for raw, state, rule, _ in report}
    assert matches["Brch"] == ("Birch", "typo")
    assert matches["bi"] == ("Birch", "abbrev")
    assert matches["ce"] == matches["Cidar"] == (None, "none")

    expected = documents(spark, messy_election)
    for address in (
        row["voter"]["address"] for row in expected.values() if row["voter"]
    ):
        address["state"] = matches[address["state"]][0] or address["state"]
    assert documents(spark, tmp_path) == expected


def test_apply_vote_changes_is_idempotent(spark, messy_election, tmp_path):
    first_output = FolderStore(spark, tmp_path / "once")
    second_output = FolderStore(spark, tmp_path / "twice")
    merged = rows(apply_vote_changes(spark, messy_election, first_output))
    first_output.overwrite(
        "vote_changes", read_input(spark, messy_election, "vote_changes")
    )
    assert rows(apply_vote_changes(spark, first_output, second_output)) == merged
    assert documents(spark, second_output) == documents(spark, first_output)
    assert rows(first_output.read("ignored_changes", "change_id long")) == query(
        messy_election,
        "SELECT change_id FROM vote_changes EXCEPT SELECT change_id FROM changes ORDER BY 1",
    )


@pytest.mark.parametrize(
    "job",
    [
        apply_vote_changes,
        reloaded_votes,
        repair_state_names,
        validate_votes,
        rehearsal_votes,
    ],
)
def test_jobs_refuse_to_overwrite_source_votes(spark, tmp_path, job):
    source = write_election(tmp_path, votes=make_votes_for_tally({("Alder", "A"): 1}))
    with pytest.raises(ValueError, match="other than the source"):
        job(spark, source, f"file://{source}/")
    assert len(documents(spark, source)) == 1


def test_export_is_partitioned_by_state_and_excludes_pii(
    spark, messy_election, tmp_path
):
    previous_source = write_election(
        tmp_path / "earlier", votes=make_votes_for_tally({("Gone", "A"): 1})
    )
    for source in (previous_source, messy_election):
        export_public_ballots(spark, source, tmp_path / "out")

    states = []
    for partition_dir in (tmp_path / "out" / "public_ballots.json").glob("folder=*"):
        files = partition_dir.glob("*.json")
        records = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert set().union(*records) <= {
            "state",
            "voting_location",
            "vote_valid",
            "party",
        }
        [state] = {record.get("state") for record in records}
        states.append((state,))
    expected = query(messy_election, "SELECT DISTINCT state FROM leaves")
    assert sorted(states, key=repr) == sorted(expected, key=repr)


def test_export_does_not_leak_arrival_order(spark, tmp_path):
    votes = [vote(n, voting_location=str(n % 7), party="AB"[n % 2]) for n in range(200)]
    exports = []
    for name, ordered_votes in {"forward": votes, "backward": votes[::-1]}.items():
        source = write_election(tmp_path / name, votes=ordered_votes)
        export_public_ballots(spark, source, source)
        files = sorted(source.glob("public_ballots.json/*/*.json"))
        exports.append("".join(file.read_text() for file in files))
    assert exports[0] == exports[1]
    assert exports[0].count("\n") == len(votes)


def test_synthetic_votes_match_source_turnout_and_are_deterministic_per_seed(
    spark, large_scale_spark, messy_election, tmp_path
):
    tally_df = rehearsal_votes(spark, messy_election, tmp_path / "a")
    assert rows(tally_df.groupBy("state").sum("votes")) == query(
        messy_election,
        """SELECT state, count(*) FROM leaves JOIN state_electors USING (state)
           GROUP BY 1 ORDER BY 1""",
    )
    rehearsal_votes(large_scale_spark, messy_election, tmp_path / "b")
    rehearsal_votes(spark, messy_election, tmp_path / "c", seed=1)
    baseline, rerun, reseeded = (documents(spark, tmp_path / name) for name in "abc")
    assert baseline == rerun != reseeded


@pytest.mark.parametrize("first_appends", [False, True])
def test_appended_synthetic_votes_continue_existing_id_sequence(
    spark, tmp_path, first_appends
):
    source = write_election(tmp_path / "in")
    output = tmp_path / "out"
    for append in (first_appends, True, True):
        rehearsal_votes(spark, source, output, per_state=5, append=append)
    assert sorted(documents(spark, output)) == list(range(1, 3 * 5 * len(ELECTORS) + 1))


@pytest.mark.parametrize("even_odds", [False, True])
def test_synthetic_votes_are_well_formed_and_match_party_probabilities(
    spark, tmp_path, even_odds
):
    source = write_election(tmp_path / "in")
    output = tmp_path / "out"
    tally_df = rehearsal_votes(
        spark, source, output, 12_000, "2023-06-06", even_odds=even_odds
    )
    shares = dict(
        rows(
            tally_df.filter("party = 'Republican'").selectExpr("state", "votes / 12000")
        )
    )
    expected_shares = {
        state: 0.5 if even_odds else WEIGHTS.get(state, 0.5) for state in ELECTORS
    }
    assert shares == pytest.approx(expected_shares, abs=0.02)
    assert (
        query(
            output,
            """SELECT count(DISTINCT vote_id), count(DISTINCT good_id), count(age), min(age), max(age),
                  count(*) FILTER (cast_at < inserted_at), min(voted) FROM ballots""",
        )
        == [(72_000, 72_000, 72_000, 18, 90, 72_000, date(2023, 6, 6))]
    )
