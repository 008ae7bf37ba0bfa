"""Generate a small election dataset full of ties, duplicates, nulls and malformed values.

All data is synthetic, including the corrupted payloads and phone numbers.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.tables import (
    make_vote_change,
    make_document,
    message,
    minutes_after_open,
    make_registration,
    write_election,
)

STATES = [
    *["Alder"] * 12,
    *["Birch"] * 6,
    *["Cedar", "Cédar", "Elm", "Fir"] * 2,
    *[
        None,
        "",
        " alder ",
        "ALDER",
        "bi",
        "ce",
        "Brch",
        "Cidar",
        "Aldér",
        "a/b=c%20",
        "N/A",
    ],
]
PARTIES = [
    *["Republican", "Democrat"] * 5,
    None,
    None,
    None,
    "",
    "Élan",
    "￮",
    "😀",
    "a\nb",
]
PLACES = [
    *["Postal Centre"] * 4,
    "Hall 1\nOakton",
    "Hall 2\nOakton",
    'The "Barn"',
    "",
    None,
]
FIRST_NAMES = [
    "Ann",
    " ann ",
    "Anna",
    "Anne",
    "Ånn",
    "Nan",
    "Ann Marie",
    "Bo",
    "😀",
    "",
    " ",
    None,
]
LAST_NAMES = [
    "Lind",
    "LIND",
    "Lindd",
    "Lund",
    "Lnid",
    "Marie Lind",
    "Øst",
    "Ost",
    "",
    None,
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "unknown",
        "1900-01-01",
        "2025-02-30",
        "1980-5-17",
        " 1980-05-17",
        "1980-05-17\n",
    ],
    *[
        "0000-01-01",
        "2007-10-19",
        "2007-10-20",
        "2026-10-13",
        "2026-10-14",
        "1980-05-17T00:00",
    ],
]
EDGE_CASE_TIMES = [
    *[
        None,
        "",
        "2025-10-14 06:00:00",
        "2025-10-14T06:00:00.000000",
        "2025-10-14 24:00:00.000000",
    ],
    *[
        "2025-10-14 06:00:60.000000",
        "2025-03-09 02:30:00.000000",
        "1969-12-31 23:59:59.999999",
    ],
]
EDGE_CASE_IDS = [None, "", "UNKNOWN", " 7", "7\n", "007", "٧", "1234567890"]
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        "  ",
        "upload failed",
        "null",
        "7",
        '"text"',
        "[{}]",
        "{}",
        " {} \n",
        '{"a":',
    ],
    *[
        "{} trailing",
        "{}{}",
        "{},{}",
        '{}],"items":[{}',
        "{'voter': null}",
        '{"a":"\\q"}',
    ],
    *[
        '{"voter":""}',
        '{"voter":[]}',
        '{"voter":null,"vote":{"election":7}}',
        '{"Voter":7}',
    ],
    '{"vote":{"election":"x","vote_valid":"Yes"},"voter":{"address":{"state":"Birch"}}}',
    '{"vote":{"voting_choice":[1],"vote_valid":"Yes"},"voter":{"address":{"state":"Elm"}}}',
    '{"voter":{"voter_id":12,"address":{"state":5}},"vote":{"vote_valid":"\\u0059es"}}',
    '{"voter":{"gender":true,"first_name":{"a":[1,2]}},"vote":{"election":{"year":20.5}}}',
    '{"a.b":-1.5e3,"a":{"b":2,"c1":{"d":{"e":{"f":[{"g":1}]}}}},"q\\"": "x\\":", "_seal" : "1"}',
]
PHONE_NUMBERS = [
    *[
        "+99912345678",
        "+999 123-456 (78)",
        "+99987654321",
        "+12345678",
        "+1234567",
        "99912345678",
    ],
    *["+1234567890123456", "+99912345678\n", "none", "", None],
]


def write_messy_election(folder: Path, seed: int = 1, num_ballots: int = 900) -> Path:
    rng = random.Random(seed)
    vote_ids = rng.sample(range(-50, num_ballots * 3), num_ballots)
    votes = [
        {
            "vote_id": n,
            "inserted_at": _random_arrival_time(rng),
            **_random_document(rng),
        }
        for n in vote_ids
    ]
    for duplicate in rng.sample(votes, num_ballots // 8):
        original = rng.choice(votes[:4])
        duplicate.update(
            {field: original[field] for field in ("voting_time", "voter", "vote")}
        )
    subscribed_states = [*STATES, None, None]
    recipients = [
        {
            "recipient_id": n,
            "phone": rng.choice(PHONE_NUMBERS),
            "state": rng.choice(subscribed_states),
        }
        for n in range(120)
    ]
    return write_election(
        folder,
        votes=votes,
        vote_feed=_shuffle_with_duplicates(rng, _generate_vote_feed(rng, votes)),
        vote_changes=_shuffle_with_duplicates(
            rng, _generate_vote_changes(rng, vote_ids)
        ),
        recipients=recipients,
        voter_roll=_generate_voter_roll(rng, votes),
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    """Return a skewed arrival time: a third share one bulk upload, the rest cluster on a few times."""
    if rng.random() < 1 / 3:
        return minutes_after_open(480)
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1, 500_000]))
    return (
        minutes_after_open(rng.choice([0, 5, 60, 120, 121, 180, 300, 360, 600, 1500]))
        + jitter
    )


def _random_document(rng: random.Random) -> dict:
    def maybe_edge_case(default: str, edge_cases: list) -> str | None:
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    cast_at = minutes_after_open(rng.choice([0, 2.5, 5, 5.05, 10, 60, 360, 400]))
    cast_at += timedelta(microseconds=rng.choice([0, 0, 1, -1, 2_000_000]))
    birth_date = f"{rng.choice(range(1935, 2005, 3))}-05-{rng.choice([17, 18])}"
    document = make_document(
        voting_time=maybe_edge_case(
            cast_at.strftime("%Y-%m-%d %H:%M:%S.%f"), EDGE_CASE_TIMES
        ),
        voter_id=maybe_edge_case(
            str(rng.choice([7, *rng.sample(range(900), 9)])), EDGE_CASE_IDS
        ),
        first_name=rng.choice(FIRST_NAMES),
        last_name=rng.choice(LAST_NAMES),
        street=rng.choice(
            ["1 Mill Lane", " 1 MILL LANE", "1 Mill  Lane", "Élm Row", " ", None]
        ),
        city=maybe_edge_case("Oakton", ["OAKTON", "Ashby", "", None]),
        state=rng.choice(STATES),
        zip_code=rng.choice(["10001", "10002", "", None]),
        birth_date=maybe_edge_case(birth_date, EDGE_CASE_DATES),
        gender=rng.choice(["Male", "Female", "Male", "Female", "X", "", None]),
        voting_date=maybe_edge_case(
            "2025-10-14", ["2025-10-14"] * 6 + ["2025-10-09", "14.10.2025", None]
        ),
        voting_location=rng.choice(PLACES),
        election_type=maybe_edge_case("General Election", ["Runoff", None]),
        election_year=maybe_edge_case("2025", ["2024", None]),
        vote_valid=maybe_edge_case("Yes", ["No", "No", "No", "yes", "Yes ", "", None]),
        party=rng.choice(PARTIES),
    )
    if rng.random() < 0.04:
        document[rng.choice(["voter", "vote"])] = None
    return document


def _generate_vote_feed(rng: random.Random, votes: list[dict]) -> list[dict]:
    resent_payloads = [
        {key: row[key] for key in ("vote", "voter", "voting_time")}
        for row in votes[:30]
    ]
    new_payloads = [
        json.dumps(_random_document(rng), indent=rng.choice([None, 1]))
        for _ in range(90)
    ]
    return [
        message(
            n,
            payload,
            batch_id=n % 4,
            received_at=minutes_after_open(rng.randrange(4000)),
        )
        for n, payload in enumerate(
            [*EDGE_CASE_PAYLOADS, *resent_payloads, *resent_payloads[:5], *new_payloads]
        )
    ]


def _generate_vote_changes(rng: random.Random, vote_ids: list[int]) -> list[dict]:
    target_ids = [*[vote_ids[0]] * 30, *vote_ids[:50], *range(100_000, 100_010)]
    operations = [
        "insert",
        "replace",
        "replace",
        "replace",
        "delete",
        "delete",
        "DELETE",
        None,
    ]
    return [
        make_vote_change(
            n,
            rng.choice(target_ids),
            rng.choice(operations),
            minutes_after_open(rng.randrange(12) * 90),
        )
        | _random_document(rng)
        for n in rng.sample(range(1000), 240)
    ]


def _generate_voter_roll(rng: random.Random, votes: list[dict]) -> list[dict]:
    voters = [row["voter"] for row in votes if row["voter"]]
    return [
        make_registration(
            n,
            rng.choice([voter["voter_id"]] * 5 + [str(5000 + n)]),
            birth_date=rng.choice([voter["birth_date"]] * 5 + EDGE_CASE_DATES[:3]),
            state=rng.choice([voter["address"]["state"]] * 40 + STATES),
            voting_location=rng.choice(PLACES),
            status=rng.choice(["active"] * 6 + ["cancelled", "Active", None]),
        )
        for n, voter in enumerate(rng.choices(voters, k=len(voters)))
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(with_duplicates, len(with_duplicates))
