"""Tests for the shuffle volume of match scoring. All voters are synthetic."""

from __future__ import annotations

import random

from tallyhouse.plans.models.matching import voter_match_scores
from tests.support.compare import rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import vote, write_election


def test_addresses_of_unmatched_ballots_are_not_shuffled(spark, tmp_path):
    rng, street_length = random.Random(3), 1000
    voters = [
        {
            "voter_id": str(n),
            "last_name": rng.randbytes(4).hex(),
            "birth_date": f"{1900 + n % 100}-01-01",
            "street": rng.randbytes(street_length // 2).hex(),
        }
        for n in range(2000)
    ]
    votes = [
        vote(n, **voter) for n, voter in enumerate([*voters, voters[5], voters[5]])
    ]
    source = write_election(tmp_path / "in", votes=votes)
    with recorded_tasks(spark, tmp_path) as tasks:
        scores_df = voter_match_scores(spark, source)
    pairs = rows(scores_df, "vote_id_a", "vote_id_b", "address_agreement")
    assert pairs == [(5, 2000, "equal"), (5, 2001, "equal")]
    assert sum(task.bytes_shuffled for task in tasks) < 0.4 * street_length * len(votes)
