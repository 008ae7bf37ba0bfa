"""Process a change data capture (CDC) log with at-least-once, out-of-order delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid

DELETE = "delete"
_OPERATIONS = ("insert", "replace", DELETE)


def is_known_operation() -> Column:
    """Check whether a change is an insert, replace or delete. Other operations have no effect."""
    return F.coalesce(F.col("op").isin(*_OPERATIONS), F.lit(False))


def results_in_valid_vote() -> Column:
    """Check whether applying a flattened change leaves its ballot as a valid vote."""
    return F.coalesce((F.col("op") != DELETE) & is_valid(), F.lit(False))


def change_sort_key() -> Column:
    """Return the sort key for a vote's changes: ``changed_at``, then ``change_id``."""
    return F.struct("changed_at", "change_id")


def get_latest_change_per_vote(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest change per vote: vote_id, changed_at, change_id and the given columns.

    Partial aggregation keeps one candidate per vote in each task, so duplicate deliveries and
    votes with many changes add no shuffle cost.
    """
    latest = F.max_by(F.struct("changed_at", "change_id", *columns), change_sort_key())
    return (
        changes.groupBy("vote_id").agg(latest.alias("last")).select("vote_id", "last.*")
    )
