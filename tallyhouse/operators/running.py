"""Running sums, minimums and maximums over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import get_hot_key_rows, materialize, get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    aggregate: Callable[[Column], Column]
    combine: Callable[..., Column]
    value: Column


def _null_safe_sum(*parts: Column) -> Column:
    return sum((F.coalesce(part, F.lit(0)) for part in parts), F.lit(0))


def total(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the preceding rows (0 for the first row)."""
    return RunningAggregate(F.sum, _null_safe_sum, value)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the preceding rows (null for the first row)."""
    return RunningAggregate(F.max, F.greatest, value)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the preceding rows (null for the first row)."""
    return RunningAggregate(F.min, F.least, value)


def has_skewed_group(group_counts: DataFrame, count_col: str) -> bool:
    """Return whether any group exceeds both the hot key threshold and the mean partition size."""
    spark = group_counts.sparkSession
    max_rows, total_rows = group_counts.agg(F.max(count_col), F.sum(count_col)).first()
    return bool(total_rows) and max_rows > max(
        get_hot_key_rows(spark), total_rows / get_shuffle_partitions(spark)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    split: bool,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    ``order_by`` must have no ties within a group. If ``split`` is false, a plain window is used.
    Otherwise (see ``has_skewed_group``), rows are range-partitioned evenly, so a group may span
    partitions. Each range's window result is combined with an offset from the preceding ranges.
    """
    if not split:
        window = _preceding_rows_window(keys, order_by)
        return df.withColumns(
            {
                name: spec.combine(spec.aggregate(spec.value).over(window), F.lit(None))
                for name, spec in aggregates.items()
            }
        )

    # Range bounds are sampled, so materialize to keep them stable across both passes and retries.
    repartitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    with_range_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    window = _preceding_rows_window([*keys, "_range"], order_by)
    offsets = F.broadcast(_compute_range_offsets(with_range_id, keys, aggregates))
    return join_null_safe(with_range_id, offsets, [*keys, "_range"], "left").select(
        *df.columns,
        *[
            spec.combine(
                spec.aggregate(spec.value).over(window), F.col(f"_{name}")
            ).alias(name)
            for name, spec in aggregates.items()
        ],
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_range_offsets(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each range's starting offsets by aggregating the preceding ranges.

    Only a range's first group can continue from an earlier range, so each has at most one row.
    """
    partials = df.groupBy(*keys, "_range").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    window = _preceding_rows_window(keys, ["_range"])
    offset_cols = [
        spec.aggregate(F.col(name)).over(window).alias(f"_{name}")
        for name, spec in aggregates.items()
    ]
    offsets = partials.select(
        *keys, "_range", *offset_cols, F.count("*").over(window).alias("_before")
    )
    return offsets.filter(F.col("_before") > 0).drop("_before")
