"""Test that results are unchanged when shuffle output is lost during a job."""

from __future__ import annotations

from tallyhouse.plans.analysis.races import state_margins
from tests.support.compare import assert_matches_definition
from tests.support.failures import losing_shuffles
from tests.support.metrics import recorded_tasks


def test_range_partitioning_and_salted_joins_recover_from_shuffle_loss(
    large_scale_spark, small_election, tmp_path
):
    with recorded_tasks(large_scale_spark, tmp_path) as tasks, losing_shuffles(
        large_scale_spark
    ):
        margins_df = state_margins(large_scale_spark, small_election)
        assert_matches_definition(margins_df, "state_margins", small_election)
    assert any(task.lost_input for task in tasks)
