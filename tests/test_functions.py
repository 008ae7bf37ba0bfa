"""Unit tests for column expressions using hand-picked values."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import age, age_band, encode_voter_id
from tallyhouse.functions.dates import (
    timestamp_ntz_literal,
    micros_between,
    period_number,
    period_start,
    parse_date_strict,
    parse_timestamp_strict,
)
from tallyhouse.functions.draws import normal, uniform
from tallyhouse.functions.text import digest, format_plain_decimal
from tallyhouse.sources.feed import (
    EMPTY_PAYLOAD,
    NOT_AN_OBJECT,
    WRONG_STRUCTURE,
    parse_payloads,
)
from tallyhouse.sources.frames import to_struct_type


def evaluate(spark, schema, values, expression):
    df = to_struct_type(spark, [(value,) for value in values], schema)
    return df.select(expression).toArrow().column(0).to_pylist()


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        day.isoformat(): day
        for day in (date(2024, 2, 29), date.min, date(1582, 10, 10))
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
    ]
    parsed = evaluate(
        spark, "text string", [*valid, *invalid], parse_date_strict("text")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_timestamp_preserves_microseconds_in_daylight_saving_gap(spark):
    texts = [
        "2025-03-09 02:30:00.000001",
        "2025-03-09 02:30:00",
        "2025-03-09 24:00:00.000000",
    ]
    parsed = evaluate(spark, "text string", texts, parse_timestamp_strict("text"))
    assert parsed == [datetime(2025, 3, 9, 2, 30, 0, 1), None, None]


def test_durations_ignore_daylight_saving(spark):
    duration = micros_between(
        timestamp_ntz_literal("2025-03-09 01:00:00"),
        timestamp_ntz_literal("2025-03-09 04:00:00"),
    )
    assert spark.range(1).select(duration).first()[0] == 3 * 3600 * 10**6


def test_period_start_aligns_to_interval_boundary_in_any_year(spark):
    expected = {
        "2025-03-09 02:44:59.999999": datetime(2025, 3, 9, 2, 30),
        "1969-12-31 23:45:00.000000": datetime(1969, 12, 31, 23, 45),
        "0001-01-01 00:00:00.000001": datetime.min,
        "9999-12-31 23:59:59.999999": datetime(9999, 12, 31, 23, 45),
        None: None,
    }
    interval = timedelta(minutes=15)
    start = period_start(
        period_number(parse_timestamp_strict("text"), interval), interval
    )
    assert evaluate(spark, "text string", expected, start) == list(expected.values())


def test_digests_differ_when_text_moves_between_fields(spark):
    pairs = list(product([None, "", "a", "b", "ab", "þ", "ÿ"], repeat=2))
    df = to_struct_type(spark, pairs * 2, "one string, two string")
    assert df.select(digest("one", "two")).distinct().count() == len(pairs)


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    age_by_days = {6569: 17, 6570: 18, 0: 0, -364: 0, -365: -1}
    voting_date = date(2025, 10, 14)
    dates = [
        (str(voting_date - timedelta(days)), str(voting_date)) for days in age_by_days
    ]
    df = to_struct_type(spark, dates, "birth_date string, voting_date string")
    assert [row[0] for row in df.select(age()).collect()] == list(age_by_days.values())


def test_age_band_boundaries(spark):
    bands = {
        -1: "under 18",
        17: "under 18",
        18: "18-29",
        29: "18-29",
        30: "30-44",
        44: "30-44",
    }
    bands |= {45: "45-64", 64: "45-64", 65: "65+", None: "unknown"}
    assert evaluate(spark, "age int", bands, age_band()) == list(bands.values())


def test_encode_voter_id_distinguishes_leading_zeros(spark):
    ids = ["7", "007", "999999999", "1234567890", "7 ", "٧", None]
    unpadded, padded, largest, *invalid = evaluate(
        spark, "voter_id string", ids, encode_voter_id()
    )
    assert len({unpadded, padded, largest} - {None}) == 3
    assert invalid == [None] * 4


def test_format_plain_decimal_uses_fewest_digits_and_no_exponent(spark):
    rng = random.Random(3)
    percentages = [50.0, 100.0, *(rng.randint(1, n) / n * 100 for n in range(1, 3000))]
    formatted = evaluate(
        spark, "x double", [*percentages, 0.00005], format_plain_decimal(F.col("x"))
    )
    assert formatted == [*map(repr, percentages), "0.00005"]


def test_random_samples_match_distribution_regardless_of_partitioning(spark):
    def collect_samples(num_partitions):
        df = spark.range(0, 20_000, 1, num_partitions)
        return df.select(uniform("u", "id"), normal("n", "id")).collect()

    uniform_samples, normal_samples = zip(*collect_samples(1), strict=True)
    assert collect_samples(1) == collect_samples(7)
    assert statistics.quantiles(uniform_samples) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.015
    )
    assert statistics.quantiles(normal_samples) == pytest.approx(
        [-0.674, 0, 0.674], abs=0.04
    )


def test_invalid_payloads_are_rejected_with_correct_reason(spark):
    # The malformed payloads are synthetic.
    expected_reasons = {
        "{}": None,
        ' {"voter": null, "extra": [1]}\n': None,
        '{"voting_time": "a", "voting_time": "b"}': None,
        None: EMPTY_PAYLOAD,
        " ": EMPTY_PAYLOAD,
        "null": NOT_AN_OBJECT,
        "[{}]": NOT_AN_OBJECT,
        "{} {}": NOT_AN_OBJECT,
        '{"a": NaN}': NOT_AN_OBJECT,
        '{"a": 1,}': NOT_AN_OBJECT,
        '{"a": 01}': NOT_AN_OBJECT,
        '{"a": "line\nbreak"}': NOT_AN_OBJECT,
        '{"voter": {"address": "1 Mill': NOT_AN_OBJECT,
        '{"voter": {"address": "1 Mill Lane"}}': WRONG_STRUCTURE,
        '{"vote": []}': WRONG_STRUCTURE,
    }
    parsed_df = parse_payloads(
        to_struct_type(spark, [(text,) for text in expected_reasons], "payload string")
    )
    assert dict(parsed_df.select("payload", "reason").collect()) == expected_reasons
