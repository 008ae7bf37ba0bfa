"""Tests that compare JSON payload parsing with Python's json module.

The payloads are synthetic: edge-case documents and thousands of randomly corrupted variants.
"""

from __future__ import annotations

import json
import random
from collections import Counter
from typing import NamedTuple

import pytest

from tallyhouse.plans.count.refresh import refresh_state_results
from tallyhouse.plans.ingest.load import load_votes
from tallyhouse.plans.quality.feed_checks import feed_schema_inference
from tallyhouse.sources.feed import EXCEEDS_LIMITS
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import FolderStore
from tests.support.compare import rows
from tests.support.tables import make_document, message, write_election

SECTIONS = ("voter", "voter.address", "vote", "vote.election", "vote.voting_choice")
TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
EDGE_CASE_VALUES = [
    *[None, True, 0, -12, 1.5, "", '":"', "a\\", 'a":1'],
    *[[], [{"b": "c"}], {}, {":": ","}],
    *[1e22, -0.0, [2.5e-9, {"x": 1e16}], ": 1.5,"],
]


class JsonNumber(NamedTuple):
    text: str


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(8)

    def make_edge_case_payload():
        document = make_document(
            state=rng.choice(["Alder", "Bírch"]), party=rng.choice("AB")
        )
        *parent_keys, key = rng.choice(
            [*SECTIONS, *LEAF_PATHS.values(), "x1", "vote.é"]
        ).split(".")
        at(document, parent_keys)[key] = rng.choice(EDGE_CASE_VALUES)
        separators = rng.choice([(",", ":"), (", ", ": "), (" ,", " :\n")])
        return json.dumps(
            document, ensure_ascii=rng.random() < 0.5, separators=separators
        )

    def corrupt(text):
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(["", *'"{}[]:,\\0.-e \t'])
            + text[offset + rng.randrange(2) :]
        )

    return [
        corrupt(make_edge_case_payload()) if n % 4 else make_edge_case_payload()
        for n in range(6000)
    ]


@pytest.fixture(scope="module")
def feed(tmp_path_factory, payloads):
    messages = [message(n, payload) for n, payload in enumerate(payloads)]
    return write_election(tmp_path_factory.mktemp("feed"), vote_feed=messages)


@pytest.fixture(scope="module")
def objects(payloads):
    parsed = {}
    for message_id, payload in enumerate(payloads):
        try:
            parsed[message_id] = json.loads(
                payload, parse_float=JsonNumber, parse_int=JsonNumber
            )
        except ValueError:
            continue
    return {
        message_id: value
        for message_id, value in parsed.items()
        if isinstance(value, dict)
    }


def at(value, keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_leaf_value(document, name):
    value = at(document, LEAF_PATHS[name].split("."))
    return value if value is None or isinstance(value, str) else json_text(value)


def json_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def test_loads_only_well_formed_documents_with_all_leaf_fields(spark, feed, objects):
    expected = [
        (message_id, *[get_leaf_value(document, name) for name in LEAF_PATHS])
        for message_id, document in objects.items()
        if all(
            isinstance(at(document, path.split(".")), dict | None) for path in SECTIONS
        )
    ]
    loaded_df = load_votes(spark, feed).filter("status = 'loaded'")
    assert rows(loaded_df, "message_id", *LEAF_PATHS) == expected


def test_schema_inference_finds_every_key_path(spark, feed, objects):
    def iter_path_types(obj, prefix):
        for key, value in obj.items():
            yield prefix + key, TYPE_NAMES.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_path_types(value, f"{prefix}{key}.")

    counts = Counter(
        pair
        for document in objects.values()
        for pair in set(iter_path_types(document, ""))
    )
    expected = sorted(
        (*pair, count, count / len(objects) * 100) for pair, count in counts.items()
    )
    assert rows(feed_schema_inference(spark, feed)) == expected


def test_vote_is_counted_when_unrelated_section_is_malformed(spark, feed, objects):
    valid_votes = [
        document
        for document in objects.values()
        if get_leaf_value(document, "vote_valid") == "Yes"
    ]
    expected = Counter(get_leaf_value(document, "state") for document in valid_votes)
    del expected[None]
    assert (
        dict(rows(refresh_state_results(spark, feed), "state", "added_votes"))
        == expected
    )


def test_preserves_numeric_literals_and_tolerates_long_unknown_keys(spark, tmp_path):
    values = [
        "1.50",
        "1e3",
        "123456789.0",
        "1e999",
        "-0",
        "9" * 5000,
        '[1.50,{"a":1E+2}]',
    ]
    texts = [f'{{"voter": {{"voter_id": {value} }} }}' for value in values]
    texts += [f'{{"{"k" * 60_000}": 1.0, "voter": {{"voter_id": "7"}} }}']
    texts += ['{"unknown": ' + "[" * depth + "]" * depth + "}" for depth in (997, 998)]
    source = write_election(
        tmp_path / "in", vote_feed=map(message, range(len(texts)), texts)
    )
    output = FolderStore(spark, tmp_path / "out")
    loaded_df = load_votes(spark, source, output).filter("status = 'loaded'")
    assert rows(loaded_df, "message_id", "voter_id") == list(
        enumerate([*values, "7", None])
    )
    assert rows(output.read("quarantined_messages", "reason string")) == [
        (EXCEEDS_LIMITS,)
    ]
    inferred_schema = rows(
        feed_schema_inference(spark, source), "path", "json_type", "messages"
    )
    assert {("k" * 60_000, "number", 1), ("voter.voter_id", "number", 6)} < set(
        inferred_schema
    )
