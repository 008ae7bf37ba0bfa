"""Detection and repair of state names that do not match the lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.edits import join_one_edit_apart
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots, read_electors, read_input
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import Location, open_separate_output


def states_unmatched(spark: SparkSession, source: Location) -> DataFrame:
    """List the states with no valid votes, no electors or no entry in the map lookup.

    These states are silently dropped from the electoral tally or cannot be drawn on the map.
    """
    valid_votes = read_ballots(spark, source).filter(is_valid())
    vote_counts = valid_votes.groupBy("state").agg(F.count("*").alias("valid_votes"))
    map_states = read_input(spark, source, "state_lookup").select(
        F.col("name").alias("state"), F.lit(True).alias("on_map")
    )
    return (
        vote_counts.join(read_electors(spark, source), "state", "full")
        .join(map_states, "state", "full")
        .fillna({"valid_votes": 0, "on_map": False})
        .filter("valid_votes = 0 OR electors IS NULL OR NOT on_map")
    )


@drops_spent_stages
def repair_state_names(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Write the vote table with misspelled and abbreviated states replaced by canonical names.

    Returns each raw value with its ballot count, canonical name and the rule that matched it.
    Matching runs once per distinct value rather than once per ballot.
    """
    store = open_separate_output(spark, source, output)
    votes = read_input(spark, source, "votes")
    with_raw_state = votes.withColumn("raw_state", F.col(LEAF_PATHS["state"]))
    raw_state_counts = materialize(
        with_raw_state.groupBy("raw_state").agg(F.count("*").alias("ballots"))
    )
    matches = match_state_names(
        raw_state_counts, read_input(spark, source, "state_lookup")
    )
    report = materialize(
        raw_state_counts.join(matches, "raw_state", "left")
        .fillna({"matched_by": "none"})
        .select("raw_state", "state", "matched_by", "ballots")
    )

    repairs = report.filter("state != raw_state").select("raw_state", "state")
    voter = F.col("voter")
    canonical_state = F.col("state")
    updated_voter = voter.withField("address.state", canonical_state)
    repaired_voter = F.when(canonical_state.isNull(), voter).otherwise(updated_voter)
    joined = lookup_join(with_raw_state, repairs, ["raw_state"], "left")
    store.overwrite(
        "votes", joined.withColumn("voter", repaired_voter).select(*votes.columns)
    )
    return report


def match_state_names(raw_states: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return (raw_state, state, matched_by) using the first rule that matches exactly one state."""
    normalized = raw_states.select(
        "raw_state", normalize_text("raw_state").alias("folded")
    )
    canonical = lookup.select(
        "name",
        normalize_text("name").alias("folded_name"),
        normalize_text("abbrev").alias("folded_abbrev"),
    )
    max_name_length = canonical.agg(F.max(F.length("folded_name"))).scalar()
    typo_candidates = normalized.filter(F.length("folded") <= max_name_length + 1)
    matches_by_rule = {
        "exact": normalized.join(canonical, F.col("raw_state") == F.col("name")),
        "folded": normalized.join(canonical, F.col("folded") == F.col("folded_name")),
        "abbrev": normalized.join(canonical, F.col("folded") == F.col("folded_abbrev")),
        "typo": join_one_edit_apart(
            typo_candidates, "folded", canonical, "folded_name"
        ),
    }
    ranked_matches = [
        pairs.select(
            "raw_state", "name", F.lit(rule).alias("rule"), F.lit(rank).alias("rank")
        )
        for rank, (rule, pairs) in enumerate(matches_by_rule.items())
    ]
    unambiguous = (
        reduce(DataFrame.union, ranked_matches)
        .groupBy("raw_state", "rule", "rank")
        .agg(F.count("*").alias("names"), F.min("name").alias("name"))
        .filter("names = 1")
    )
    return unambiguous.groupBy("raw_state").agg(
        F.min_by("name", "rank").alias("state"),
        F.min_by("rule", "rank").alias("matched_by"),
    )
