"""Fuzzy matching of strings at edit distance 1, using an equi-join instead of a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_one_edit_apart(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose strings are exactly one edit apart.

    An edit inserts, deletes or substitutes one code point. Two such strings become equal after
    deleting at most one code point from each, so these deletion variants serve as the join key.
    The number of strings per variant is bounded by its length and the alphabet size, regardless of
    skew in ``on``.

    Candidate generation shuffles only hashes of the variants and strings. Candidates are then
    joined back to the full rows and verified, so both inputs are read twice.
    """
    left = left.withColumn("_left", F.xxhash64(*on, left_col))
    right = right.withColumn("_right", F.xxhash64(*on, right_col))
    candidates = (
        _hash_deletion_variants(left, left_col, on, "_left")
        .join(
            _hash_deletion_variants(right, right_col, on, "_right").hint("merge"),
            "_form",
        )
        .filter(F.col("_left") != F.col("_right"))
        .select("_left", "_right")
        .distinct()
    )
    pairs = (
        candidates.join(left, "_left")
        .join(right, ["_right", *on])
        .drop("_left", "_right")
    )
    return pairs.filter(F.levenshtein(left_col, right_col, 1) == 1)


def with_blocking_keys(
    df: DataFrame, column: str, key_col: str, on: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into three or six rows, each with a blocking key in ``key_col``.

    Each key hashes ``on`` and two thirds of the string. A single edit leaves the prefix before it
    and the suffix after it unchanged, so strings within one edit share a key. Thirds are also
    computed for the length minus one, since the matching string may be one code point shorter.
    """
    length = F.length(column)
    segmented_df = df.withColumn(
        "_third",
        F.explode(F.sequence(((length - 1) / 3).cast("int"), (length / 3).cast("int"))),
    )
    third = F.col("_third")
    blocking_keys = [
        F.xxhash64(
            *on, third, F.left(column, third * i), F.right(column, third * (2 - i))
        )
        for i in range(3)
    ]
    return segmented_df.withColumn(key_col, F.explode(F.array(*blocking_keys))).drop(
        "_third"
    )


def _hash_deletion_variants(
    df: DataFrame, column: str, on: Sequence[str], key: str
) -> DataFrame:
    """Return ``key`` with a hash of the string and of each distinct one-code-point deletion."""
    text = F.col(column)
    pos = F.col("_gap")
    one = F.lit(1)
    # The position just past the end deletes nothing, which keeps the original string. A run of
    # repeated characters needs only one deletion.
    positions_df = df.withColumn("_gap", F.explode(F.sequence(one, F.length(text) + 1)))
    deduped_df = positions_df.filter(
        (pos == 1) | (text.substr(pos, one) != text.substr(pos - 1, one))
    )
    variant_hash = F.xxhash64(*on, F.overlay(text, F.lit(""), pos, one))
    return deduped_df.select(key, variant_hash.alias("_form"))
