"""Schema inference for the vote feed and reconciliation of its batches with the stored votes."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.shares import percentage
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.feed import is_json_object, parse_payloads
from tallyhouse.sources.inputs import flatten, read_ballots, read_input
from tallyhouse.sources.store import Location

# A quote after a letter or digit always closes a string, so these match only actual JSON values.
# Replacing a match with a shorter value of the same type never changes whether the JSON is valid.
_AFTER_KEY = r'":(?<=\w":)[ \t\r\n]*+'
_STRING_VALUE = _AFTER_KEY + r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_VALUE = _AFTER_KEY + r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?![0-9.])"


@drops_spent_stages
def feed_schema_inference(spark: SparkSession, source: Location) -> DataFrame:
    """Count messages by key path and JSON type, at any nesting depth.

    Every message is scanned, so unknown fields and type drift are detected. Payloads are stripped
    of their values in the JVM and grouped by the resulting structure, so only the few distinct
    structures are parsed in Python.
    """
    without_strings = F.regexp_replace("payload", _STRING_VALUE, '":""')
    structure = F.regexp_replace(without_strings, _NUMBER_VALUE, '":0').alias("outline")
    by_structure = read_input(spark, source, "vote_feed").groupBy(structure)
    structure_counts = materialize(
        by_structure.agg(F.count_distinct("message_id").alias("messages"))
    )
    object_structures = structure_counts.where(is_json_object(F.col("outline")))
    fields = object_structures.select(
        F.inline(_make_typed_paths_udf()("outline")), "messages"
    )
    field_counts = fields.groupBy("path", "json_type").agg(
        F.sum("messages").alias("messages")
    )
    total_objects = object_structures.agg(F.sum("messages")).scalar()
    return field_counts.withColumn("percentage", percentage("messages", total_objects))


def _make_typed_paths_udf() -> Callable[[str], Column]:
    """Build a pandas UDF that extracts the distinct (path, json_type) pairs of a JSON object.

    The UDF is self-contained, so executors do not need this package installed.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def extract_typed_paths(json_text: str) -> list[dict[str, str]]:
        path_types = set()
        stack = [("", json.loads(json_text, parse_int=float))]
        while stack:
            prefix, obj = stack.pop()
            for key, value in obj.items():
                path = prefix + key.encode(errors="replace").decode()
                path_types.add((path, type_names.get(type(value), "number")))
                if isinstance(value, dict):
                    stack.append((f"{path}.", value))
        return [
            {"path": path, "json_type": json_type} for path, json_type in path_types
        ]

    @F.pandas_udf("array<struct<path: string, json_type: string>>")
    def typed_paths_udf(json_texts: pd.Series) -> pd.Series:
        return json_texts.map(extract_typed_paths)

    return typed_paths_udf


def feed_batch_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Reconcile each batch by counting its unparseable, already stored and new messages.

    A message is already stored if a vote has the same voter ID and voting time. More
    ``deliveries`` than ``messages`` indicates redelivery. Both sides are reduced to their distinct
    keys before the join, so a document that is repeatedly sent or stored does not cause skew.
    """
    join_keys = ["voter_id", "voting_time"]
    feed = flatten(parse_payloads(read_input(spark, source, "vote_feed")))
    feed_counts = feed.groupBy(
        "batch_id", F.col("reason").isNull().alias("is_readable"), *join_keys
    ).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
    )
    stored_keys = (
        read_ballots(spark, source)
        .select(*join_keys, F.lit(True).alias("is_stored"))
        .distinct()
    )
    is_readable = F.col("is_readable")
    is_stored = F.col("is_stored").isNotNull()

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    return (
        feed_counts.join(stored_keys.hint("merge"), join_keys, "left")
        .groupBy("batch_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            count_messages_if(~is_readable).alias("unreadable"),
            count_messages_if(is_readable & is_stored).alias("already_stored"),
            count_messages_if(is_readable & ~is_stored).alias("new_messages"),
        )
    )
