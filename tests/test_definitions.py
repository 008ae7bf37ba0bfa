"""Compare every job that produces an exact result with its reference SQL definition."""

from __future__ import annotations

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.definitions import list_sql_jobs
from tests.support.compare import assert_matches_definition

JOB_BY_NAME = {job.__name__: job for job in JOBS}

# Jobs that switch strategy when a lookup is too large to broadcast or a key is skewed.
SIZE_AWARE_JOBS = [
    "apply_vote_changes",
    "audit_sample",
    "check_against_roll",
    "correction_flows",
    "crowded_addresses",
    "lead_changes",
    "location_outliers",
    "location_peak_rates",
    "recount_results",
    "reloaded_votes",
    "repair_state_names",
    "repeat_voters",
    "result_notifications",
    "risk_limiting_audit",
    "similar_voter_pairs",
    "state_decision_points",
    "state_margins",
    "stream_corrected_tally",
    "stream_repeat_vote_alerts",
    "turnout_rates",
    "validate_votes",
    "vote_history",
    "voter_identity_clusters",
]


@pytest.mark.parametrize("job", list_sql_jobs())
@pytest.mark.parametrize(
    "election", ["messy_election", "small_election", "empty_election"]
)
def test_job_matches_sql_definition(spark, request, election, job):
    source = request.getfixturevalue(election)
    assert_matches_definition(JOB_BY_NAME[job](spark, source), job, source)


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_large_scale_strategy_matches_sql_definition(
    large_scale_spark, messy_election, job
):
    result_df = JOB_BY_NAME[job](large_scale_spark, messy_election)
    assert_matches_definition(result_df, job, messy_election)
