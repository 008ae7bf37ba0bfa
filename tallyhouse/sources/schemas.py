"""Schemas for the vote document, input tables and result tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_DOCUMENT_FIELDS = {
    "voting_time": _TEXT,
    "voter": _struct(
        voter_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        address=_struct(street=_TEXT, city=_TEXT, state=_TEXT, zip_code=_TEXT),
        birth_date=_TEXT,
        gender=_TEXT,
    ),
    "vote": _struct(
        voting_date=_TEXT,
        voting_location=_TEXT,
        election=_struct(type=_TEXT, year=_TEXT),
        vote_valid=_TEXT,
        voting_choice=_struct(party=_TEXT),
    ),
}

DOCUMENT = _struct(**_DOCUMENT_FIELDS)

INPUT_TABLES = {
    "votes": _struct(vote_id=_LONG, inserted_at=_TIME, **_DOCUMENT_FIELDS),
    "vote_feed": _struct(
        message_id=_LONG, batch_id=_LONG, received_at=_TIME, payload=_TEXT
    ),
    "vote_changes": _struct(
        change_id=_LONG,
        vote_id=_LONG,
        changed_at=_TIME,
        op=_TEXT,
        reason=_TEXT,
        **_DOCUMENT_FIELDS,
    ),
    "recipients": _struct(
        recipient_id=_LONG,
        name=_TEXT,
        kind=_TEXT,
        phone=_TEXT,
        state=_TEXT,
        subscribed_at=_TIME,
    ),
    "voter_roll": _struct(
        registration_id=_LONG,
        voter_id=_TEXT,
        birth_date=_TEXT,
        gender=_TEXT,
        state=_TEXT,
        voting_location=_TEXT,
        status=_TEXT,
        registered_at=_TIME,
    ),
    "state_electors": _struct(state=_TEXT, electors=_LONG),
    "state_lookup": _struct(
        name=_TEXT, abbrev=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE
    ),
    "state_weights": _struct(state=_TEXT, w0=_DOUBLE, w1=_DOUBLE),
}

RESULT_TABLES = {
    "election_results": _struct(
        state=_TEXT, party=_TEXT, votes=_LONG, total_votes=_LONG, percentage=_DOUBLE
    ),
    "avg_age_by_state_and_party": _struct(
        state=_TEXT, party=_TEXT, average_age=_DOUBLE
    ),
    "national_avg_age": _struct(national_average_age=_DOUBLE),
    "avg_age_all_voters": _struct(average_age_all_voters=_DOUBLE),
    "gender_percentages_by_state": _struct(
        state=_TEXT, gender=_TEXT, count=_LONG, total=_LONG, percentage=_DOUBLE
    ),
    "gender_percentages_total": _struct(
        gender=_TEXT, count=_LONG, total=_LONG, percentage=_DOUBLE
    ),
    "election_results_out": _struct(final_party=_TEXT, electors=_LONG),
    "map_table": _struct(
        state=_TEXT,
        abbrev=_TEXT,
        party=_TEXT,
        party_code=IntegerType(),
        percentage=_DOUBLE,
        hover_text=_TEXT,
    ),
}

# Maps each flattened ballot column to its field path in the nested document.
LEAF_PATHS = {
    "voting_time": "voting_time",
    "voter_id": "voter.voter_id",
    "first_name": "voter.first_name",
    "last_name": "voter.last_name",
    "street": "voter.address.street",
    "city": "voter.address.city",
    "state": "voter.address.state",
    "zip_code": "voter.address.zip_code",
    "birth_date": "voter.birth_date",
    "gender": "voter.gender",
    "voting_date": "vote.voting_date",
    "voting_location": "vote.voting_location",
    "election_type": "vote.election.type",
    "election_year": "vote.election.year",
    "vote_valid": "vote.vote_valid",
    "party": "vote.voting_choice.party",
}


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing declared fields or has mismatched data types."""


def get_leaf_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Return the data type of each non-struct field, keyed by dotted path."""
    leaf_types = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaf_types.update(get_leaf_types(field.dataType, f"{prefix}{field.name}."))
        else:
            leaf_types[prefix + field.name] = field.dataType
    return leaf_types


def prune_schema(
    schema: StructType, paths: Collection[str], prefix: str = ""
) -> StructType:
    """Prune a nested schema to the given dotted paths."""
    pruned_schema = StructType()
    for field in schema:
        path = prefix + field.name
        if path in paths:
            pruned_schema.add(field)
        elif isinstance(field.dataType, StructType):
            nested_schema = prune_schema(field.dataType, paths, f"{path}.")
            if nested_schema.fields:
                pruned_schema.add(field.name, nested_schema)
    return pruned_schema


def check_schema(
    table: str,
    stored_schema: StructType,
    with_types: bool = True,
    optional: Collection[str] = (),
) -> None:
    """Raise ``SchemaMismatchError`` unless ``stored_schema`` has every declared leaf field.

    Reading with an explicit schema fills missing fields with nulls, so a job would publish an empty
    count instead of failing. Extra fields are allowed, and ``optional`` fields may be missing.
    """
    actual = get_leaf_types(stored_schema)
    errors = [
        f"{path} is {actual[path].simpleString() if path in actual else 'missing'}"
        f" (expected {expected.simpleString()})"
        for path, expected in get_leaf_types(
            (INPUT_TABLES | RESULT_TABLES)[table]
        ).items()
        if (
            with_types and actual[path] != expected
            if path in actual
            else path not in optional
        )
    ]
    if errors:
        raise SchemaMismatchError(
            f"table {table} does not match its schema: {'; '.join(errors)}"
        )
