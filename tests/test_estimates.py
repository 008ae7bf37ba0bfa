"""Tests that compare sampling and sketch estimates with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.estimates import sketches
from tallyhouse.plans.estimates.audit_plan import risk_limiting_audit
from tallyhouse.plans.estimates.samples import audit_sample, quick_count
from tallyhouse.plans.estimates.sketches import (
    approx_distinct_voters,
    approx_frequent_values,
    approx_reporting_delays,
)
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import FolderStore
from tests.support.compare import query, rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import append_to_table, make_votes_for_tally, write_election


@pytest.fixture
def sharded_election(medium_election, tmp_path_factory, monkeypatch):
    """Split votes into files with skewed sizes and different time ranges, one shard per file."""
    monkeypatch.setattr(sketches, "_TASKS_PER_SHARD", 1)
    folder = tmp_path_factory.mktemp("sharded")
    votes, electors = (
        pq.read_table(medium_election / f"{name}.parquet").to_pylist()
        for name in ("votes", "state_electors")
    )
    append_to_table(folder, "state_electors", electors)
    for start, end in pairwise([0, 3, 200, 9000, 13_000, len(votes)]):
        append_to_table(folder, "votes", votes[start:end])
    return folder


@pytest.fixture(
    params=["large_election", "sharded_election", "messy_election", "empty_election"]
)
def election(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_voters_is_within_three_percent(spark, election, tmp_path):
    exact_counts = query(
        election,
        """SELECT 'nation', NULL, count(good_id), count(DISTINCT good_id) FROM ballots UNION ALL
           SELECT 'state', state, count(good_id), count(DISTINCT good_id) FROM ballots GROUP BY 2
           ORDER BY 1, 2 NULLS LAST""",
    )
    expected = [
        (*area, pytest.approx(voters, rel=0.03, abs=2))
        for *area, voters in exact_counts
    ]
    assert rows(approx_distinct_voters(spark, election, tmp_path)) == expected
    sketches_df = FolderStore(spark, tmp_path).read(
        "daily_voter_sketches", "state string, day date"
    )
    state_days_sql = (
        "SELECT DISTINCT state, inserted_at::DATE FROM leaves ORDER BY 1 NULLS LAST, 2"
    )
    assert rows(sketches_df) == query(election, state_days_sql)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, election):
    delays = dict(
        query(
            election,
            """SELECT state, list_sort(list((epoch_us(inserted_at) - epoch_us(cast_at)) / 1e6))
               FROM ballots WHERE cast_at IS NOT NULL GROUP BY state""",
        )
    )
    estimates = rows(approx_reporting_delays(spark, election))
    assert {row[0]: row[1] for row in estimates} == {
        state: len(d) for state, d in delays.items()
    }
    for state, ballots, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays[state], value) + 1
            max_rank = bisect_right(delays[state], value)
            tolerance = 0.002 * ballots + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * ballots <= max_rank + tolerance


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, election
):
    result = rows(approx_frequent_values(spark, election))
    for field in ("voter_id", "birth_date", "street", "zip_code", "voting_location"):
        counts_sql = (
            f"SELECT {field}, count(*) FROM leaves WHERE {field} IS NOT NULL GROUP BY 1"
        )
        exact_counts = dict(query(election, counts_sql))
        non_null_count = sum(exact_counts.values())
        estimates = {
            value: ballots
            for path, value, ballots in result
            if path == LEAF_PATHS[field]
        }
        assert {
            value
            for value, ballots in exact_counts.items()
            if ballots > 0.001 * non_null_count
        } <= set(estimates)
        for value, ballots in estimates.items():
            assert exact_counts[value] >= 0.0005 * non_null_count
            assert abs(ballots - exact_counts[value]) <= 0.0005 * non_null_count


@pytest.mark.parametrize(
    "job", [approx_distinct_voters, approx_frequent_values, approx_reporting_delays]
)
def test_sketches_merge_when_most_partitions_are_empty(spark, messy_election, job):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert rows(job(no_aqe_spark, messy_election)) == rows(job(spark, messy_election))


def test_quick_count_is_accurate_and_deterministic_with_correct_margin_of_error(
    spark, election
):
    tally = query(
        election, "SELECT tally.* FROM tally JOIN state_electors USING (state)"
    )
    totals, sample_counts = Counter(), Counter()
    for state, _, votes in tally:
        totals[state] += votes
    estimates = rows(quick_count(spark, election))
    assert estimates == rows(quick_count(spark, election))

    percentages = {}
    for state, party, sample_size, votes, percentage, margin in estimates:
        share = votes / sample_size
        assert sample_size == min(totals[state], 1000)
        assert percentage == pytest.approx(100 * share)
        variance = share * (1 - share) / sample_size * (1 - sample_size / totals[state])
        assert margin == pytest.approx(196 * math.sqrt(variance))
        sample_counts[state] += votes
        percentages[state, party] = percentage
    assert sample_counts == {state: min(votes, 1000) for state, votes in totals.items()}
    for state, party, votes in tally:
        tolerance = 8 if totals[state] > 1000 else 1e-9
        assert (
            abs(percentages.get((state, party), 0) - 100 * votes / totals[state])
            <= tolerance
        )


def test_planned_audit_sample_confirms_winner(spark, tmp_path):
    tally = {
        ("Alder", "A"): 3000,
        ("Alder", "B"): 2000,
        ("Birch", "A"): 50,
        ("Birch", "B"): 50,
    }
    source = write_election(tmp_path, votes=make_votes_for_tally(tally))
    plan = {
        row.state: row
        for row in risk_limiting_audit(spark, source, "dice", 0.01).collect()
    }
    assert plan["Birch"][2:] == (100, 100, 0.0, True)

    alder_plan = plan["Alder"]
    sample_df = audit_sample(spark, source, "dice", alder_plan.ballots_to_check).filter(
        "state = 'Alder'"
    )
    sample_counts = dict(rows(sample_df.groupBy("party").count()))
    assert alder_plan.risk == pytest.approx(
        1 / (1.2 ** sample_counts["A"] * 0.8 ** sample_counts["B"])
    )
    assert alder_plan.risk <= 0.01
    assert not alder_plan.full_recount


def count_ballots_until_confirmed(parties, risk_limit):
    """Return the number of ballots a sequential audit checks, using per-loser likelihood ratios."""
    (winner, winner_votes), *losers = Counter(parties).most_common()
    winner_shares = {
        loser: winner_votes / (winner_votes + votes) for loser, votes in losers
    } or {"nobody": 1}
    likelihood_ratios = dict.fromkeys(winner_shares, 1.0)
    for ballots_checked, party in enumerate(parties, 1):
        for loser, share in winner_shares.items():
            likelihood_ratios[loser] *= {winner: 2 * share, loser: 2 - 2 * share}.get(
                party, 1
            )
        if min(likelihood_ratios.values()) >= 1 / risk_limit:
            return ballots_checked
    return len(parties)


def test_planned_audit_stops_as_soon_as_risk_limit_is_met(spark, large_election):
    parties_by_state = defaultdict(list)
    sample_order_sql = """SELECT state, party FROM valid SEMI JOIN state_electors USING (state)
                         ORDER BY sha256('42:' || vote_id)"""
    for state, party in query(large_election, sample_order_sql):
        parties_by_state[state].append(party)
    sample_sizes = dict(
        rows(risk_limiting_audit(spark, large_election), "state", "ballots_to_check")
    )
    assert sample_sizes == {
        state: count_ballots_until_confirmed(parties, 0.05)
        for state, parties in parties_by_state.items()
    }


def test_audit_plan_avoids_full_sort_for_landslide_or_tied_race(spark, tmp_path):
    tally = {
        ("Alder", "A"): 7000,
        ("Alder", "B"): 3000,
        ("Birch", "A"): 5000,
        ("Birch", "B"): 5000,
    }
    source = write_election(tmp_path / "in", votes=make_votes_for_tally(tally))
    with recorded_tasks(spark, tmp_path) as tasks:
        risk_limiting_audit(spark, source).collect()
    assert sum(task.rows_received for task in tasks) < 1000
