"""Builders for small input tables. All people, places and phone numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import INPUT_TABLES, LEAF_PATHS

POLLS_OPEN = datetime(2025, 10, 14, 6)

ELECTORS = {"Alder": 10, "Birch": 7, "Cedar": 5, "Cédar": 4, "Dogwood": 3, "Fir": 0}
REGIONS = {
    "Alder": "AL",
    "Birch": "BI",
    "Cedar": "CE",
    "Cédar": "CE",
    "Elm": "EL",
    "Fir": "FI",
}
WEIGHTS = {"Alder": 0.6, "Birch": 0.35, "Cedar": 0.5}

_DEFAULT_DOCUMENT = {
    "voting_time": "2025-10-14 06:00:00.000000",
    "voter_id": "1",
    "first_name": "Ada",
    "last_name": "Lind",
    "street": "1 Mill Lane",
    "city": "Oakton",
    "state": "Alder",
    "zip_code": "10001",
    "birth_date": "1980-05-17",
    "gender": "Female",
    "voting_date": "2025-10-14",
    "voting_location": "Town Hall\nOakton",
    "election_type": "General Election",
    "election_year": "2025",
    "vote_valid": "Yes",
    "party": "Republican",
}


def minutes_after_open(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after the polls open."""
    return POLLS_OPEN + timedelta(minutes=minutes)


def make_document(**leaves) -> dict:
    """Build a nested vote document from valid defaults, overriding the given leaf fields."""
    document: dict = {}
    for name, value in (_DEFAULT_DOCUMENT | leaves).items():
        *parent_keys, leaf_key = LEAF_PATHS[name].split(".")
        node = document
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = value
    return document


def vote(vote_id: int, inserted_at: datetime = POLLS_OPEN, **leaves) -> dict:
    document = make_document(**({"voter_id": str(vote_id)} | leaves))
    return {"vote_id": vote_id, "inserted_at": inserted_at, **document}


def make_votes_for_tally(
    tally: Mapping[tuple[str | None, str | None], int], first_id: int = 1
) -> list[dict]:
    """Build valid votes matching the given counts per (state, party)."""
    vote_ids = count(first_id)
    return [
        vote(next(vote_ids), state=state, party=party)
        for (state, party), num_votes in tally.items()
        for _ in range(num_votes)
    ]


def message(
    message_id: int, payload, batch_id: int = 1, received_at: datetime = POLLS_OPEN
) -> dict:
    serialized_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "message_id": message_id,
        "batch_id": batch_id,
        "received_at": received_at,
        "payload": serialized_payload,
    }


def make_vote_change(
    change_id: int, vote_id: int, op: str | None, changed_at: datetime, **leaves
) -> dict:
    document = {} if op == "delete" and not leaves else make_document(**leaves)
    metadata = {
        "change_id": change_id,
        "vote_id": vote_id,
        "changed_at": changed_at,
        "op": op,
    }
    return metadata | document


def make_registration(registration_id: int, voter_id: str | None, **overrides) -> dict:
    """Build an active registration matching the default document, overriding the given columns."""
    defaults = {
        name: _DEFAULT_DOCUMENT[name]
        for name in ("birth_date", "state", "voting_location")
    }
    base_row = {
        "registration_id": registration_id,
        "voter_id": voter_id,
        "status": "active",
    }
    return base_row | defaults | overrides


def write_election(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write all input tables to a folder. Omitted lookups use defaults; other omitted tables are empty."""
    lookups = {
        "state_electors": [
            {"state": state, "electors": n} for state, n in ELECTORS.items()
        ],
        "state_lookup": [
            {"name": name, "abbrev": abbrev, "latitude": 0.0, "longitude": 0.0}
            for name, abbrev in REGIONS.items()
        ],
        "state_weights": [
            {"state": state, "w0": w, "w1": 1 - w} for state, w in WEIGHTS.items()
        ],
    }
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        _write_parquet(
            folder / f"{table}.parquet", table, (lookups | tables).get(table, [])
        )
    return folder


def append_to_table(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows as a new Parquet file in the table's directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    _write_parquet(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def _write_parquet(path: Path, table: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table])), path
    )
