"""Tests for fuzzy name matching among voters who share a birth date. All voters are synthetic."""

from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

from tallyhouse.plans.integrity.identities import similar_voter_pairs
from tests.support.compare import rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import vote, write_election


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:i] + longer[i + 1 :] in (shorter, shorter[:i] + shorter[i + 1 :])
        for i in range(len(longer))
    )


def test_non_matches_sharing_surname_and_birth_date_are_shuffled_once(
    large_scale_spark, tmp_path
):
    rng = random.Random(1)
    voters = [
        {
            "first_name": "".join(rng.choices(ascii_lowercase, k=6)),
            "last_name": "Featherstonehaugh",
            "birth_date": f"{1000 + n // 2}-01-01",
        }
        for n in range(2000)
    ]
    votes = [vote(n, **voter) for n, voter in enumerate([*voters, voters[0]])]
    source = write_election(tmp_path / "in", votes=votes)
    with recorded_tasks(large_scale_spark, tmp_path) as tasks:
        assert rows(similar_voter_pairs(large_scale_spark, source)) == [
            ("0", "2000", 0)
        ]
    assert sum(task.rows_received for task in tasks) < 3 * len(votes)


def test_finds_all_pairs_for_sparse_dates_skewed_dates_and_large_blocks(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_name():
        return "".join(rng.choices("aé😀", k=rng.randint(1, 4)))

    voters = [(make_name(), make_name(), f"{1950 + n % 30}-01-01") for n in range(1200)]
    voters += [(make_name(), make_name(), "1900-01-01") for _ in range(400)]
    voters += [(make_name(), "featherstonehaugh", "1999-09-09") for _ in range(150)]
    votes = [
        vote(n, first_name=first, last_name=last, birth_date=birth_date)
        for n, (first, last, birth_date) in enumerate(voters)
    ]
    records = [
        (str(n), f"{first} {last}", birth_date)
        for n, (first, last, birth_date) in enumerate(voters)
    ]
    expected = [
        (a, b, int(name_a != name_b))
        for (a, name_a, birth_date_a), (b, name_b, birth_date_b) in combinations(
            sorted(records), 2
        )
        if birth_date_a == birth_date_b and within_one_edit(name_a, name_b)
    ]
    assert (
        rows(similar_voter_pairs(spark, write_election(tmp_path, votes=votes)))
        == expected
    )
