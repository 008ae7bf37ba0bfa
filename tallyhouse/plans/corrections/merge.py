"""Jobs that merge corrections into the vote table and report their effect on the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.shares import top_ranked_party
from tallyhouse.operators.changes import (
    DELETE,
    is_known_operation,
    get_latest_change_per_vote,
    results_in_valid_vote,
)
from tallyhouse.operators.joins import broadcast_if_small, sparse_join
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import flatten, read_ballots, read_input
from tallyhouse.sources.schemas import DOCUMENT
from tallyhouse.sources.store import Location, open_separate_output

IGNORED_CHANGES = "ignored_changes"


@drops_spent_stages
def apply_vote_changes(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Apply the latest change to each ballot and write the merged vote table.

    Upserted votes record the applied ``change_id``. Existing votes keep their ``inserted_at``,
    while new votes use the change timestamp. Reapplying the same change log is idempotent.
    Changes with an unknown operation are written to ``ignored_changes``.
    """
    store = open_separate_output(spark, source, output)
    votes = read_input(spark, source, "votes")
    changes = read_input(spark, source, "vote_changes")
    latest_changes = materialize(
        get_latest_change_per_vote(
            changes.filter(is_known_operation()), ["op", *DOCUMENT.names]
        )
    )

    # Join only the changed IDs to the vote table so unchanged rows go straight to the writer.
    changed_ids = latest_changes.select("vote_id")
    insert_times = votes.select("vote_id", "inserted_at")
    unchanged = sparse_join(votes, changed_ids, ["vote_id"], "left_anti")
    matched_insert_times = sparse_join(
        insert_times, changed_ids, ["vote_id"], "left_semi"
    )
    upserts = (
        latest_changes.filter(F.col("op") != DELETE)
        .join(matched_insert_times, "vote_id", "left")
        .withColumn("inserted_at", F.coalesce("inserted_at", "changed_at"))
        .select(*votes.columns, "change_id")
    )
    tables = store.overwrite_all(
        {
            "votes": unchanged.unionByName(upserts, allowMissingColumns=True),
            IGNORED_CHANGES: changes.filter(~is_known_operation()).dropDuplicates(
                ["change_id"]
            ),
        }
    )
    merged = flatten(tables["votes"])
    return merged.select(
        "vote_id", "change_id", "voter_id", "state", "party", "vote_valid"
    )


@drops_spent_stages
def recount_results(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each state's winner before and after corrections, and flag states that flipped.

    Both counts come from one scan of the votes. ``before`` counts all existing valid votes;
    ``after`` counts the unchanged ones plus the latest changes that result in a valid vote.
    """
    latest_changes = _read_latest_changes(spark, source)
    changed_ids = broadcast_if_small(latest_changes.select("vote_id", "change_id"))
    originals = (
        read_ballots(spark, source)
        .filter(is_valid())
        .join(changed_ids, "vote_id", "left")
    )

    def flag_votes(ballots: DataFrame, before: Column, after: Column) -> DataFrame:
        return ballots.select(
            "state", "party", before.alias("before"), after.alias("after")
        )

    tally = (
        flag_votes(originals, F.lit(True), F.col("change_id").isNull())
        .union(
            flag_votes(
                latest_changes.filter(results_in_valid_vote()),
                F.lit(False),
                F.lit(True),
            )
        )
        .filter(F.col("state").isNotNull())
        .groupBy("state", "party")
        .agg(F.count_if("before").alias("before"), F.count_if("after").alias("after"))
    )
    results = tally.groupBy("state").agg(
        *_winner_aggregates("before"), *_winner_aggregates("after")
    )
    return results.withColumn(
        "flipped", ~F.col("party_before").eqNullSafe(F.col("party_after"))
    )


@drops_spent_stages
def correction_flows(spark: SparkSession, source: Location) -> DataFrame:
    """Count corrected ballots by their status and party before and after the corrections.

    The status is ``counted``, ``not counted`` or ``absent`` (not in the table). If all transitions
    favour one party, or many ballots ``moved`` to another state, audit who made the corrections.
    """
    latest_changes = _read_latest_changes(spark, source)
    status = F.when(is_valid(), "counted").otherwise("not counted")
    snapshot = F.struct(status.alias("status"), "party", "state")
    originals = read_ballots(spark, source).select("vote_id", snapshot.alias("before"))
    before_images = originals.join(
        broadcast_if_small(latest_changes.select("vote_id")), "vote_id", "left_semi"
    )
    after_images = latest_changes.select(
        "vote_id", F.when(F.col("op") != DELETE, snapshot).alias("after")
    )

    def build_group_cols(side: str) -> list[Column]:
        return [
            F.coalesce(f"{side}.status", F.lit("absent")).alias(f"status_{side}"),
            F.col(f"{side}.party").alias(f"party_{side}"),
        ]

    before, after = F.col("before"), F.col("after")
    state_changed = (
        before.isNotNull()
        & after.isNotNull()
        & ~before["state"].eqNullSafe(after["state"])
    )
    return (
        after_images.join(before_images, "vote_id", "left")
        .groupBy(*build_group_cols("before"), *build_group_cols("after"))
        .agg(F.count("*").alias("ballots"), F.count_if(state_changed).alias("moved"))
    )


def _read_latest_changes(spark: SparkSession, source: Location) -> DataFrame:
    changes = flatten(
        read_input(spark, source, "vote_changes").filter(is_known_operation())
    )
    return materialize(
        get_latest_change_per_vote(changes, ["op", "state", "party", "vote_valid"])
    )


def _winner_aggregates(votes_col: str) -> list[Column]:
    return [
        F.when(F.max(votes_col) > 0, top_ranked_party(votes_col)).alias(
            f"party_{votes_col}"
        ),
        F.max(votes_col).alias(f"votes_{votes_col}"),
        F.sum(votes_col).alias(f"total_{votes_col}"),
    ]
