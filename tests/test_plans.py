"""Test the main jobs' physical plans: how often they scan the votes and which fields they read."""

from __future__ import annotations

import re

import pytest

from tallyhouse.operators.tally import count_valid_votes, get_state_winners
from tallyhouse.plans.analysis.allocations import (
    proportional_electors,
    results_by_election,
)
from tallyhouse.plans.analysis.geography import results_rollup
from tallyhouse.plans.analysis.races import swing_from_weights, unranked_margins
from tallyhouse.plans.count.election import summarize_ballots
from tallyhouse.plans.count.states import party_shares_by_state
from tallyhouse.plans.demographics.breakdowns import (
    age_quartiles,
    electors_by_voter_group,
    party_share_by_age_gender,
)
from tallyhouse.plans.demographics.statistics import voter_age
from tallyhouse.plans.estimates.sketches import (
    approx_frequent_values,
    approx_reporting_delays,
)
from tallyhouse.plans.ingest.extracts import ballot_secrecy_risks, votes_flat
from tallyhouse.plans.models.projection import early_projection
from tallyhouse.plans.quality.validation import field_profile
from tallyhouse.plans.timeline.hours import hourly_turnout
from tallyhouse.sources.inputs import read_ballots


@pytest.fixture
def plan(capsys):
    """Return a function that parses a physical plan into (operator, details) pairs, children first."""

    def get_plan_nodes(df):
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)\n\n", capsys.readouterr().out, re.M | re.S
        )

    return get_plan_nodes


def find_vote_scans(nodes):
    return [
        index for index, (_, details) in enumerate(nodes) if "/votes.parquet" in details
    ]


def get_read_schema_fields(details):
    return set(re.findall(r"(\w+):string", details.split("ReadSchema")[1]))


def test_state_winners_scan_once_with_column_pruning_and_predicate_pushdown(
    spark, small_election, plan
):
    nodes = plan(
        get_state_winners(count_valid_votes(read_ballots(spark, small_election)))
    )
    [scan_index] = find_vote_scans(nodes)
    assert get_read_schema_fields(nodes[scan_index][1]) == {
        "state",
        "party",
        "vote_valid",
    }
    assert "EqualTo(vote.vote_valid,Yes)" in nodes[scan_index][1]
    assert not any("Join" in name for name, _ in nodes)


def test_ballot_summary_reads_six_fields_in_one_scan(spark, small_election, plan):
    nodes = plan(summarize_ballots(read_ballots(spark, small_election)))
    [scan_index] = find_vote_scans(nodes)
    expected = {"state", "party", "vote_valid", "gender", "birth_date", "voting_date"}
    assert get_read_schema_fields(nodes[scan_index][1]) == expected


@pytest.mark.parametrize("job", [votes_flat, voter_age])
def test_row_level_jobs_use_no_shuffles_or_python_udfs(
    spark, small_election, plan, job
):
    operators = {name for name, _ in plan(job(spark, small_election))}
    assert operators == {"Scan", "ColumnarToRow", "Project"}


@pytest.mark.parametrize(
    "job",
    [
        age_quartiles,
        approx_frequent_values,
        approx_reporting_delays,
        ballot_secrecy_risks,
        early_projection,
        electors_by_voter_group,
        field_profile,
        hourly_turnout,
        party_share_by_age_gender,
        party_shares_by_state,
        proportional_electors,
        results_by_election,
        results_rollup,
        swing_from_weights,
        unranked_margins,
    ],
)
def test_ballots_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_election, plan, job
):
    nodes = plan(job(spark, small_election))
    [scan_index] = find_vote_scans(nodes)
    operators = [name for name, _ in nodes[scan_index:]]
    scan_stage_operators = operators[: operators.index("Exchange")]
    assert scan_stage_operators[-1] in ("HashAggregate", "ObjectHashAggregate")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
