"""Tests for per-location results and their shuffle volume. All locations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.analysis.geography import location_results
from tests.support.compare import rows
from tests.support.metrics import recorded_tasks
from tests.support.tables import vote, write_election


def test_location_address_is_not_shuffled_per_voter(large_scale_spark, tmp_path):
    locations = [random.Random(n).randbytes(200).hex() for n in range(200)]
    addresses = locations * 50
    votes = [vote(n, voting_location=address) for n, address in enumerate(addresses)]
    source = write_election(tmp_path / "in", votes=votes)
    with recorded_tasks(large_scale_spark, tmp_path) as tasks:
        result = rows(location_results(large_scale_spark, source))
    assert [row[:3] for row in result] == [
        (location, 50, 50) for location in sorted(locations)
    ]
    assert sum(task.bytes_shuffled for task in tasks) < 0.25 * sum(map(len, addresses))


def test_locations_with_hash_collision_are_counted_separately(spark, tmp_path):
    location = "Oakton Town Hall"
    colliding_location = "WOmhTnLVfwkl5Jzi"
    assert rows(
        spark.range(1).select(
            F.xxhash64(F.lit(location)) == F.xxhash64(F.lit(colliding_location))
        )
    )[0][0]
    votes = [
        vote(1, voting_location=location, party="A"),
        vote(2, voting_location=location, party="A"),
        vote(3, voting_location=colliding_location, party="B", voter_id="1"),
    ]
    assert set(
        rows(location_results(spark, write_election(tmp_path, votes=votes)))
    ) == {
        (location, 2, 2, 2, 0.0, "A", 2, 100.0),
        (colliding_location, 1, 1, 1, 0.0, "B", 1, 100.0),
    }


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_handles_null_empty_and_duplicate_values(request, session, tmp_path):
    votes = [
        vote(1, voting_location=None),
        vote(2, voting_location="", voter_id=None, vote_valid=None),
        vote(3, voting_location="Hall", voter_id="", party=None),
        vote(4, voting_location="Hall", voter_id="Hall", party=None),
        vote(5, voting_location="Hall", voter_id="Hall", vote_valid="No"),
        vote(6, voting_location="Hall", voter_id=None, vote_valid="yes"),
        vote(7, voting_location="Hall ", voter_id="7", party="B"),
        vote(8, voting_location="Hall ", voter_id="07", party="A"),
    ]
    source = write_election(tmp_path, votes=votes)
    assert rows(location_results(request.getfixturevalue(session), source)) == [
        ("", 1, 0, 0, 100.0, None, 0, None),
        ("Hall", 4, 2, 2, 50.0, None, 2, 100.0),
        ("Hall ", 2, 2, 2, 0.0, "A", 1, 50.0),
    ]
