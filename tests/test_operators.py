"""Test the generic operators against brute-force results on skewed and edge-case inputs."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.edits import join_one_edit_apart, with_blocking_keys
from tallyhouse.operators.joins import fits_broadcast, lookup_join, sparse_join
from tallyhouse.operators.medians import exact_median
from tallyhouse.operators.running import (
    has_skewed_group,
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from tallyhouse.operators.sampling import sample_bottom_k_per_stratum
from tallyhouse.session import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    materialize,
)
from tallyhouse.sources.frames import to_struct_type
from tests.support.compare import rows


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, sparse_join])
def test_lookup_and_sparse_joins_match_null_safe_join(any_spark, join, how):
    keys = ["hot"] * 40 + [None] * 30 + ["absent"] * 20 + list("abcdefghij")
    lookup = {"hot": 1, None: 2, "a": 3, "j": 4, "unused": 5}
    expected = {
        "inner": [(n, key, lookup[key]) for n, key in enumerate(keys) if key in lookup],
        "left": [(n, key, lookup.get(key)) for n, key in enumerate(keys)],
        "left_semi": [(n, key) for n, key in enumerate(keys) if key in lookup],
        "left_anti": [(n, key) for n, key in enumerate(keys) if key not in lookup],
    }
    left_df = to_struct_type(any_spark, enumerate(keys), "vote_id long, key string")
    right_df = to_struct_type(any_spark, lookup.items(), "key string, value int")
    assert rows(join(left_df, right_df, ["key"], how)) == expected[how]


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "1000")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ballots_df = session.range(60_000).selectExpr(
        "id AS vote_id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(ballots_df, session.range(60_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 20_000


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(50_000).select(F.repeat(F.lit("x"), 1000).alias("text"))
    )
    assert not fits_broadcast(compressible_df)
    assert fits_broadcast(compressible_df.limit(100))


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_cover_only_preceding_rows(spark, split):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    data = [
        (step, rng.choice(groups), rng.choice([None, *range(-9, 9)]))
        for step in range(400)
    ]
    values_by_key, expected = defaultdict(list), []
    for step, key, value in data:
        preceding = [x for x in values_by_key[key] if x is not None]
        expected.append(
            (
                step,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
        values_by_key[key].append(value)

    df = to_struct_type(
        spark, rng.sample(data, len(data)), "step int, key string, value int"
    )
    value = F.col("value")
    aggregates = {
        "sum": total(value),
        "max": running_max(value),
        "min": running_min(value),
    }
    running_df = with_running_aggregates(df, ["key"], ["step"], aggregates, split)
    assert rows(running_df, "step", *aggregates) == expected


def test_group_is_skewed_only_if_large_in_absolute_and_relative_terms(spark):
    def is_skewed(sizes):
        return has_skewed_group(
            to_struct_type(spark, [(size,) for size in sizes], "size long"), "size"
        )

    assert is_skewed([1_000_000, 10, 10])
    assert not is_skewed([1_000, 10, 10])
    assert not is_skewed([1_000_000] * 50)
    assert not is_skewed([])


@pytest.mark.parametrize("split", [False, True])
def test_medians_are_exact_for_odd_even_and_tied_groups(spark, split):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(12) / 8 for _ in range(size)]
        for size in [*range(1, 12), 200]
    }
    data = [(size, size, value) for size, values in groups.items() for value in values]
    df = to_struct_type(spark, data, "key int, size int, value double")
    medians_df = exact_median(df, ["key"], "value", "size", split)
    assert rows(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_fuzzy_join_returns_exactly_the_pairs_at_edit_distance_one(spark):
    alphabet = "aé😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]

    def generate_single_edits(text):
        splits = [(text[:pos], text[pos:]) for pos in range(len(text) + 1)]
        return {
            prefix + char + suffix[num_deleted:]
            for (prefix, suffix), char, num_deleted in product(
                splits, ["", *alphabet], (0, 1)
            )
        } - {text}

    df = to_struct_type(spark, [(text,) for text in texts], "a string")
    pairs_df = join_one_edit_apart(df, "a", df.toDF("b"), "b")
    assert rows(pairs_df) == sorted(
        (a, b) for a in texts for b in generate_single_edits(a) & set(texts)
    )


def test_strings_one_edit_apart_share_a_blocking_key(spark):
    texts = ["abcdéfghij😀lmnop"[:length] for length in range(1, 17)]
    pairs = [
        (text, text[:pos] + char + text[pos + num_deleted :])
        for text in texts
        for pos, char, num_deleted in product(range(len(text) + 1), ["", "z"], (0, 1))
    ]
    distinct_rows = {(text,) for pair in pairs for text in pair} | {("zbcdéfghij😀z",)}
    keyed_df = with_blocking_keys(
        to_struct_type(spark, distinct_rows, "text string"), "text", "outline"
    )
    blocking_keys = defaultdict(set)
    for text, key in rows(keyed_df):
        blocking_keys[text].add(key)
    assert all(blocking_keys[left] & blocking_keys[right] for left, right in pairs)
    assert not blocking_keys["abcdéfghij😀l"] & blocking_keys["zbcdéfghij😀z"]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(-1000, 1000), 500)
    chain = nodes[:200]
    star = nodes[200:450]
    cycle = nodes[450:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
    ]
    components_df = connected_components(
        to_struct_type(spark, edges, "a long, b long"), "a", "b"
    )
    components = (chain, star, cycle)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node > min(component)
    ]
    assert rows(components_df) == sorted(expected)


def test_bottom_k_sampling_handles_non_uniform_sort_keys(spark):
    ballots_df = spark.range(5000).selectExpr(
        "id AS vote_id", "'a' AS key", "0.5 + id / 1e4 AS ticket"
    )
    strata_df = to_struct_type(spark, [("a", 5000)], "key string, population long")
    sample_df = sample_bottom_k_per_stratum(
        ballots_df, strata_df, "key", "ticket", F.col("ticket"), size=5
    )
    assert rows(sample_df, "vote_id", "draw_number") == [(n, n + 1) for n in range(5)]
