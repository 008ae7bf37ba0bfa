"""Column expressions for percentages and party ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100``, dividing first for consistent rounding; null if total is 0."""
    return F.try_divide(part, total) * 100


def party_rank_key(score_column: str = "votes") -> Column:
    """Build a sort key that orders by score descending, then party name ascending, nulls last."""
    party = F.col("party")
    return F.struct(
        (-F.col(score_column)).alias("deficit"), party.isNull().alias("unnamed"), party
    )


def top_ranked_party(score_column: str = "votes") -> Column:
    """Return the top party by ``party_rank_key``, as an aggregate or window expression."""
    return F.min_by("party", party_rank_key(score_column))
