"""Compute exact per-group medians without loading a whole group into memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import total, with_running_aggregates


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, group_size_col: str, split: bool
) -> DataFrame:
    """Return one row per group with the ``median`` of ``value_col``, which must not contain nulls.

    Each row must have its group's row count in ``group_size_col``. Duplicate values are counted
    before the shuffle, and the median is located with a running count over the distinct values.
    """
    counts_df = df.groupBy(*keys, group_size_col, value_col).agg(
        F.count("*").alias("times")
    )
    ranked_df = with_running_aggregates(
        counts_df, keys, [value_col], {"below": total(F.col("times"))}, split
    )
    group_size = F.col(group_size_col)
    count_below = F.col("below")
    is_middle = (2 * count_below <= group_size) & (
        2 * (count_below + F.col("times")) >= group_size
    )
    median = (F.min(value_col) + F.max(value_col)) / 2
    return ranked_df.filter(is_middle).groupBy(*keys).agg(median.alias("median"))
