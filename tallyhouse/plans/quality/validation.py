"""Validation and data profiling of the stored vote documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import (
    DAYS_PER_YEAR,
    VOTING_AGE,
    has_known_validity,
    has_well_formed_id,
)
from tallyhouse.functions.dates import parse_date_strict, parse_timestamp_strict
from tallyhouse.functions.text import is_not_blank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import drops_spent_stages
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.inputs import read_ballots, read_electors, read_input
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import Location, open_separate_output

QUARANTINED_VOTES = "quarantined_votes"


@drops_spent_stages
def validate_votes(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Split the stored votes into clean and quarantined tables and return the failed checks.

    Clean votes are written unchanged to the output ``votes`` table. Each failing vote is written
    once to ``quarantined_votes`` with all its ``problems``: the names of malformed or missing
    fields, plus ``underage`` if applicable. Returns one row per vote and problem.
    """
    store = open_separate_output(spark, source, output)
    votes = read_input(spark, source, "votes")
    with_leaf_fields = votes.withColumns(
        {name: F.col(path) for name, path in LEAF_PATHS.items()}
    )
    with_parsed_dates = with_leaf_fields.withColumns(
        {
            "born": parse_date_strict("birth_date"),
            "voted": parse_date_strict("voting_date"),
        }
    )
    known_states = read_electors(spark, source).select(
        "state", F.lit(True).alias("is_listed")
    )
    validated = lookup_join(with_parsed_dates, known_states, ["state"], "left").select(
        *votes.columns, _failed_checks().alias("problems")
    )
    is_clean = F.size("problems") == 0
    tables = store.overwrite_all(
        {
            "votes": validated.filter(is_clean).drop("problems"),
            QUARANTINED_VOTES: validated.filter(~is_clean),
        }
    )
    return tables[QUARANTINED_VOTES].select(
        "vote_id", F.explode("problems").alias("problem")
    )


def _failed_checks() -> Column:
    is_adult = F.datediff("voted", "born") >= VOTING_AGE * DAYS_PER_YEAR
    checks = {
        "voter_id": has_well_formed_id(),
        "state": F.col("is_listed"),
        "party": F.col("party") != "",
        "vote_valid": has_known_validity(),
        "birth_date": F.col("born").isNotNull(),
        "voting_date": F.col("voted").isNotNull(),
        "voting_time": parse_timestamp_strict("voting_time").isNotNull(),
        "underage": F.coalesce(is_adult, F.lit(True)),
    }
    failures = [
        F.when(condition, None).otherwise(name) for name, condition in checks.items()
    ]
    return F.array_except(F.array(*failures), F.array(F.lit(None).cast("string")))


def field_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each leaf field: null, blank and distinct counts, max length and most frequent value.

    All statistics are exact. They are aggregated from (field, value) counts computed in a single
    scan, which avoids skew even when one value dominates a field.
    """
    paths = list(LEAF_PATHS.values())
    unpivoted = read_ballots(spark, source).select(
        F.posexplode(F.array(*LEAF_PATHS)).alias("field", "value")
    )
    counts = unpivoted.groupBy("field", "value").agg(F.count("*").alias("ballots"))
    # Add a zero-count row per field so every field appears even when the table is empty.
    placeholder_rows = [(field_index, None, 0) for field_index in range(len(paths))]
    counts = counts.union(
        to_struct_type(
            spark, placeholder_rows, "field int, value string, ballots bigint"
        )
    )

    value = F.col("value")
    ballot_count = F.col("ballots")

    def ballot_count_if(condition: Column) -> Column:
        return F.when(condition, ballot_count).otherwise(0)

    frequency_sort_key = F.when(value.isNotNull(), F.struct(-ballot_count, value))
    profile = counts.groupBy("field").agg(
        F.sum(ballot_count_if(value.isNull())).alias("null_values"),
        F.sum(ballot_count_if(~is_not_blank(value))).alias("blank_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.min(frequency_sort_key)["value"].alias("top_value"),
        F.max(ballot_count_if(value.isNotNull())).alias("top_count"),
    )
    return profile.select(
        F.lit(paths)[F.col("field")].alias("path"), *profile.columns[1:]
    )
