"""Strict parsing of JSON payloads containing vote documents.

Spark's JSON parser stops after the first value, so it would accept a document with trailing
garbage. Each payload is therefore parsed as the middle element of a three-element array. The outer
elements are sentinels derived from the payload's hash. Both are parsed in their expected positions
only if the payload is exactly one JSON value.

The parser also reformats numbers (1.50 becomes 1.5) and rejects very long numbers and keys. The few
payloads that may be affected are sanitized first. Such numbers are quoted and wrapped in markers,
which are stripped from the leaf fields after parsing. Oversized keys, which never match a schema
field, are replaced with empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.sources.schemas import DOCUMENT

EMPTY_PAYLOAD = "empty payload"
NOT_AN_OBJECT = "not one well-formed JSON object"
WRONG_STRUCTURE = "a section of the document is not an object"
EXCEEDS_LIMITS = "too deeply nested or too large to read"

# JSON parser limits. The depth excludes the two nesting levels added by the envelope.
_MAX_NESTING_DEPTH = 998
_MAX_PAYLOAD_LENGTH = 20_000_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END = r"(?=[ \t\r\n]*+[,}\]])"
_LOSSY_NUMBER = (
    r"(?<=[:,\[ \t\r\n])(?=-0|-?[0-9]++[.eE]|-?[0-9]{19})"
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+{_VALUE_END}"
)
_END_OF_NUMBER = rf"[0-9]{_VALUE_END}"
_LONG_KEY_CHARS = 20_000
_LONG_KEY = (
    rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_LONG_KEY_CHARS},}}+"'
    r"(?=[ \t\r\n]*+:)"
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _mark(payload: Column) -> Column:
    return F.concat(F.lit("#"), _seal(payload), F.lit("#"))


def _replace_tokens(text: Column, token: str, replacement: Column) -> Column:
    """Replace matches of ``token`` (capture group 2) that do not start inside a JSON string."""
    pattern = rf'(?s)\G((?:(?!{token})(?:{_STRING}|[^"]))*+)({token})'
    return F.regexp_replace(text, F.lit(pattern), F.concat(F.lit("$1"), replacement))


def _sanitize_payload(payload: Column) -> Column:
    """Blank oversized keys and wrap lossy numbers in markers, without changing JSON validity."""
    shortened = _replace_tokens(payload, _LONG_KEY, F.lit('""'))
    text = F.when(F.octet_length(payload) > _LONG_KEY_CHARS, shortened).otherwise(
        payload
    )
    quoted = F.concat(
        F.lit('"'), _mark(payload), F.lit("$2"), _mark(payload), F.lit('"')
    )
    marked = _replace_tokens(text, _LOSSY_NUMBER, quoted)
    return F.when(payload.rlike(_END_OF_NUMBER), marked).otherwise(text)


def _strip_markers(value: Column, data_type: DataType, marker: Column) -> Column:
    if not isinstance(data_type, StructType):
        stripped = F.regexp_replace(
            value, F.concat(F.lit('"?'), marker, F.lit('"?')), ""
        )
        return F.when(value.contains(marker), stripped).otherwise(value)
    fields = [
        _strip_markers(value[f.name], f.dataType, marker).alias(f.name)
        for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _exceeds_limits(payload: Column) -> Column:
    brackets = F.regexp_extract_all(
        F.regexp_replace(payload, _STRING, ""), F.lit(r"[\[\]{}]"), 0
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        should_decrement = bracket.isin("]", "}") & (depth <= _MAX_NESTING_DEPTH)
        return depth + F.when(should_decrement, -1).otherwise(1)

    too_deep = F.aggregate(brackets, F.lit(0), update_depth) > _MAX_NESTING_DEPTH
    return (F.length(payload) > _MAX_PAYLOAD_LENGTH) | too_deep


def _parse_with_envelope(payload: Column, document_schema: StructType) -> Column:
    item_schema = StructType(list(document_schema)).add("_seal", "string")
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("rejected", "string")
    )
    sentinel = F.concat(F.lit('{"_seal":"'), _seal(payload), F.lit('"}'))
    items = F.concat(
        sentinel, F.lit(","), _sanitize_payload(payload), F.lit(","), sentinel
    )
    envelope_json = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    return F.from_json(envelope_json, envelope_schema, _STRICT_JSON)


def _is_envelope_intact(envelope: Column, payload: Column) -> Column:
    items = envelope["items"]
    sentinel = _seal(payload)
    is_intact = (
        envelope["rejected"].isNull()
        & (F.size(items) == 3)
        & F.get(items, 1).isNotNull()
        & (F.get(items, 0)["_seal"] == sentinel)
        & (F.get(items, 2)["_seal"] == sentinel)
    )
    return F.coalesce(is_intact, F.lit(False))


def is_json_object(payload: Column) -> Column:
    """Check whether a payload is exactly one well-formed JSON object, regardless of its fields."""
    envelopes = F.array(_parse_with_envelope(payload, StructType()))
    return F.exists(envelopes, lambda envelope: _is_envelope_intact(envelope, payload))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into nested document columns, setting ``reason`` on failure.

    Numbers and booleans keep their JSON text, and unknown keys are ignored. When the reason is
    ``WRONG_STRUCTURE``, parsable sections are kept. For other failures the document is undefined.
    """
    payload = F.col("payload")
    envelope = F.col("_envelope")
    # Use explode so the payload is parsed only once, however many downstream filters reference it.
    parsed = messages.withColumn(
        "_envelope", F.explode(F.array(_parse_with_envelope(payload, DOCUMENT)))
    )
    reason = (
        F.when(_is_envelope_intact(envelope, payload), None)
        .when(payload.isNull() | (F.trim(payload) == ""), EMPTY_PAYLOAD)
        .when(is_json_object(payload), WRONG_STRUCTURE)
        .when(_exceeds_limits(payload), EXCEEDS_LIMITS)
        .otherwise(NOT_AN_OBJECT)
    )
    document = F.get(envelope["items"], 1)
    sections = [
        _strip_markers(document[section.name], section.dataType, F.col("_mark")).alias(
            section.name
        )
        for section in DOCUMENT
    ]
    with_marker = parsed.withColumn("_mark", _mark(payload))
    return with_marker.select(*messages.columns, *sections, reason.alias("reason"))
