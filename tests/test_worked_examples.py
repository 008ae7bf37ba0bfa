"""Test small cases against results computed by hand, independently of the reference SQL."""

from __future__ import annotations

import pytest

from tallyhouse.plans.analysis.allocations import proportional_electors
from tallyhouse.plans.analysis.races import tipping_point
from tallyhouse.plans.corrections.history import vote_history
from tallyhouse.plans.corrections.merge import correction_flows
from tallyhouse.plans.ingest.extracts import ballot_secrecy_risks
from tallyhouse.plans.integrity.identities import similar_voter_pairs
from tallyhouse.plans.integrity.polling_places import location_peak_rates
from tallyhouse.plans.integrity.roll import check_against_roll, turnout_rates
from tallyhouse.plans.timeline.turning_points import lead_changes, state_decision_points
from tests.support.compare import rows
from tests.support.tables import (
    make_vote_change,
    minutes_after_open,
    make_registration,
    vote,
    make_votes_for_tally,
    write_election,
)


def make_vote_sequence(parties, first_id=1, **overrides):
    """Build one vote per character of ``parties``, a minute apart; "-" marks a rejected ballot."""
    return [
        vote(
            n,
            minutes_after_open(n),
            party=party,
            vote_valid="No" if party == "-" else "Yes",
            **overrides,
        )
        for n, party in enumerate(parties, first_id)
    ]


def test_lead_changes_only_when_another_party_is_strictly_ahead(spark, tmp_path):
    source = write_election(tmp_path, votes=make_vote_sequence("ABAB-BAA"))
    assert rows(lead_changes(spark, source)) == [
        (1, "Alder", minutes_after_open(1), "A", None, 1),
        (6, "Alder", minutes_after_open(6), "B", "A", 5),
        (8, "Alder", minutes_after_open(8), "A", "B", 7),
    ]


def test_state_is_decided_when_lead_exceeds_remaining_ballots(spark, tmp_path):
    votes = make_vote_sequence("AABA-B") + make_vote_sequence(
        "AB", first_id=10, state="Birch"
    )
    assert rows(
        state_decision_points(spark, write_election(tmp_path, votes=votes))
    ) == [
        ("Alder", 6, "A", 5, minutes_after_open(5), 5),
        ("Birch", 2, None, None, None, None),
    ]


def test_peak_rate_uses_earliest_busiest_window_with_exclusive_end(spark, tmp_path):
    minute_party_pairs = [(0, "A"), (4, "A"), (5, "B"), (5, "B"), (9, "A"), (20, "A")]
    votes = [
        vote(
            n,
            voting_time=f"{minutes_after_open(minute):%Y-%m-%d %H:%M:%S.%f}",
            party=party,
        )
        for n, (minute, party) in enumerate(minute_party_pairs)
    ]
    peaks_df = location_peak_rates(spark, write_election(tmp_path, votes=votes))
    assert rows(peaks_df) == [("Town Hall\nOakton", 6, minutes_after_open(4), 3, 2)]


def test_tipping_point_state_gives_leader_an_electoral_majority(spark, tmp_path):
    tally = {("Alder", "A"): 3, ("Alder", "B"): 1, ("Birch", "B"): 1, ("Cedar", "A"): 2}
    assert rows(
        tipping_point(
            spark, write_election(tmp_path, votes=make_votes_for_tally(tally))
        )
    ) == [
        ("Alder", "A", 10, 50.0, 2, 15, True),
        ("Birch", "A", 7, -100.0, 3, 22, False),
        ("Cedar", "A", 5, 100.0, 1, 5, False),
    ]


def test_remaining_electors_are_allocated_by_largest_remainder_then_votes(
    spark, tmp_path
):
    tally = {("Alder", "A"): 1, ("Alder", "B"): 3, ("Birch", "A"): 5, ("Birch", "B"): 4}
    source = write_election(
        tmp_path, votes=make_votes_for_tally(tally | {("Birch", None): 1})
    )
    assert rows(proportional_electors(spark, source)) == [
        ("Alder", "A", 1, 2),
        ("Alder", "B", 3, 8),
        ("Birch", "A", 5, 3),
        ("Birch", "B", 4, 3),
        ("Birch", None, 1, 1),
    ]


def test_history_lists_stored_vote_then_changes_in_chronological_order(spark, tmp_path):
    changes = [
        make_vote_change(7, 1, "delete", minutes_after_open(9)),
        make_vote_change(8, 1, "replace", minutes_after_open(5), party="B"),
        make_vote_change(8, 1, "replace", minutes_after_open(5), party="B"),
        make_vote_change(9, 2, "review", minutes_after_open(1)),
    ]
    source = write_election(
        tmp_path, votes=make_vote_sequence("AA"), vote_changes=changes
    )
    assert rows(vote_history(spark, source)) == [
        (
            1,
            0,
            None,
            "stored",
            minutes_after_open(1),
            minutes_after_open(5),
            "Alder",
            "A",
            "Yes",
        ),
        (
            1,
            1,
            8,
            "replace",
            minutes_after_open(5),
            minutes_after_open(9),
            "Alder",
            "B",
            "Yes",
        ),
        (1, 2, 7, "delete", minutes_after_open(9), None, None, None, None),
    ]


def test_correction_flows_compare_each_ballot_with_its_latest_change(spark, tmp_path):
    changes = [
        make_vote_change(1, 1, "replace", minutes_after_open(1), party="C"),
        make_vote_change(
            2, 1, "replace", minutes_after_open(2), party="B", state="Birch"
        ),
        make_vote_change(3, 2, "replace", minutes_after_open(1), party="B"),
        make_vote_change(4, 3, "delete", minutes_after_open(1)),
        make_vote_change(
            5, 9, "insert", minutes_after_open(1), party="A", vote_valid="No"
        ),
    ]
    source = write_election(
        tmp_path, votes=make_vote_sequence("AAAA"), vote_changes=changes
    )
    assert rows(correction_flows(spark, source)) == [
        ("absent", None, "not counted", "A", 1, 0),
        ("counted", "A", "absent", None, 1, 0),
        ("counted", "A", "counted", "B", 2, 1),
    ]


def test_blank_ballots_count_toward_group_size_but_do_not_mask_secrecy_risk(
    spark, tmp_path
):
    parties_by_location = {
        "Barn": ["A", "A", None, " "],
        "Hall": ["A", "B", None],
        "Shed": [None, ""],
    }
    location_party_pairs = [
        (location, party)
        for location, parties in parties_by_location.items()
        for party in parties
    ]
    votes = [
        vote(n, voting_location=location, party=party)
        for n, (location, party) in enumerate(location_party_pairs)
    ]
    risks_df = ballot_secrecy_risks(spark, write_election(tmp_path, votes=votes))
    assert rows(risks_df) == [("Alder", "Barn", "A", 2, 4)]


def test_name_shared_by_many_voter_ids_yields_each_pair_once(
    large_scale_spark, tmp_path
):
    source = write_election(
        tmp_path, votes=[*map(vote, range(600)), vote(600, first_name="Ava")]
    )
    pair_counts_df = (
        similar_voter_pairs(large_scale_spark, source).groupBy("distance").count()
    )
    assert rows(pair_counts_df) == [(0, 600 * 599 // 2), (1, 600)]


def test_roll_check_reports_first_applicable_finding(spark, tmp_path):
    voter_roll = [
        *(
            make_registration(n, "1", status=status)
            for n, status in enumerate(["active"] * 2 + [None])
        ),
        make_registration(3, "3", status="Active"),
        make_registration(4, "4", status="cancelled"),
        make_registration(5, "4", state="Birch"),
        make_registration(6, "5", birth_date=None),
        make_registration(7, "6", state=None),
        make_registration(8, " 7"),
    ]
    votes = [*map(vote, (1, 2, 3, 4)), vote(5, birth_date=None), vote(6, state=None)]
    votes += [vote(7, voter_id=" 7"), vote(8, vote_valid="No")]
    findings_df = check_against_roll(
        spark, write_election(tmp_path, votes=votes, voter_roll=voter_roll)
    )
    assert rows(findings_df, "vote_id", "finding") == [
        (2, "unregistered"),
        (3, "inactive"),
        (4, "other_state"),
        (5, "other_birth_date"),
        (6, "other_state"),
        (7, "bad_id"),
    ]


def test_turnout_is_attributed_to_registration_location(spark, tmp_path):
    voter_roll = [
        make_registration(1, "1"),
        make_registration(2, "2"),
        make_registration(3, "x", state=None),
    ]
    voter_roll.append(make_registration(4, "4", status="pending"))
    votes = [
        vote(1, state="Birch", vote_valid="No"),
        vote(5, voter_id="1"),
        vote(3, voter_id="x"),
    ]
    source = write_election(tmp_path, votes=[*votes, vote(4)], voter_roll=voter_roll)
    assert rows(turnout_rates(spark, source)) == [
        ("nation", None, None, 3, 1, pytest.approx(100 / 3)),
        ("place", "Alder", "Town Hall\nOakton", 2, 1, 50.0),
        ("place", None, "Town Hall\nOakton", 1, 0, 0.0),
        ("state", "Alder", None, 2, 1, 50.0),
        ("state", None, None, 1, 0, 0.0),
    ]
