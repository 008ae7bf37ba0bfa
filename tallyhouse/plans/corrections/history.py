"""Audit trail of changed ballots (SCD Type 2 history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import DELETE, is_known_operation
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import (
    has_skewed_group,
    running_min,
    total,
    with_running_aggregates,
)
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import flatten, read_ballots, read_input
from tallyhouse.sources.store import Location, open_store

_TRACKED_COLUMNS = ("state", "party", "vote_valid")
_ORDER_COLUMNS = ("is_change", "valid_from", "change_id")


@drops_spent_stages
def vote_history(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Publish every version of each changed ballot with its validity interval.

    The original ballot, if any, is version 0, and changes are numbered from 1. The latest version
    has a null ``valid_to``. Overwrites ``vote_history``.
    """
    changes = flatten(
        read_input(spark, source, "vote_changes").filter(is_known_operation())
    )
    tracked_cols = [
        F.when(F.col("op") != DELETE, F.col(name)).alias(name)
        for name in _TRACKED_COLUMNS
    ]
    revisions = changes.select(
        "vote_id",
        "change_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        *tracked_cols,
    ).distinct()

    change_counts = materialize(changes.groupBy("vote_id").count())
    originals = (
        read_ballots(spark, source)
        .join(
            broadcast_if_small(change_counts.select("vote_id")), "vote_id", "left_semi"
        )
        .selectExpr(
            "vote_id", "'stored' AS op", "inserted_at AS valid_from", *_TRACKED_COLUMNS
        )
    )
    versions = revisions.unionByName(originals, allowMissingColumns=True).withColumn(
        "is_change", F.col("change_id").isNotNull().cast("int")
    )

    is_skewed = has_skewed_group(change_counts, "count")
    numbered = with_running_aggregates(
        versions,
        ["vote_id"],
        _ORDER_COLUMNS,
        {"earlier": total(F.col("is_change"))},
        is_skewed,
    )
    desc_order = [F.desc(column) for column in _ORDER_COLUMNS]
    with_valid_to = with_running_aggregates(
        numbered,
        ["vote_id"],
        desc_order,
        {"valid_to": running_min(F.col("valid_from"))},
        is_skewed,
    )
    version = (F.col("earlier") + F.col("is_change")).cast("int").alias("version")
    history = with_valid_to.select(
        "vote_id",
        version,
        "change_id",
        "op",
        "valid_from",
        "valid_to",
        *_TRACKED_COLUMNS,
    )
    return open_store(spark, output).overwrite("vote_history", history)
