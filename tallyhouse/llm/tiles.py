"""Pairwise comparison within groups that may be too large for a single task.

Each group is split into parts of bounded weight, and a tile is a pair of parts. Rows flagged
``settled`` already have known relationships to each other. They go into separate parts that are
never paired with each other, so a huge group of near-duplicates only needs tiles for its few
unsettled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def with_parts(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Add each row's ``part`` index and its group's ``parts`` and ``settled_parts`` counts.

    ``df`` must have a ``digest`` column that identifies each group member and a boolean ``settled``
    column. Settled parts are numbered first.
    """

    def count_parts(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

    is_settled = F.col("settled")
    part_counts = df.groupBy(group_col).agg(
        count_parts(is_settled).alias("settled_parts"),
        (count_parts(is_settled) + count_parts(~is_settled)).alias("parts"),
    )
    joined_df = lookup_join(
        df, materialize(part_counts), [group_col], spread_by="digest"
    )
    row_hash = F.xxhash64("digest", group_col)
    first_unsettled = F.col("settled_parts")
    unsettled_part = first_unsettled + F.pmod(
        row_hash, F.col("parts") - first_unsettled
    )
    part = F.when(is_settled, F.pmod(row_hash, first_unsettled)).otherwise(
        unsettled_part
    )
    return joined_df.withColumn("part", part)


def with_tiles(parts_df: DataFrame) -> DataFrame:
    """Replicate each row once per ``tile`` it belongs to. Tile ids are unique within a group.

    ``diagonal`` marks the tiles that pair a part with itself.
    """
    start = F.when(F.col("settled"), F.col("settled_parts")).otherwise(0)
    partners = F.when(start < F.col("parts"), F.sequence(start, F.col("parts") - 1))
    paired_df = parts_df.withColumn("partner", F.explode(partners))
    tile = F.least("part", "partner") * F.col("parts") + F.greatest("part", "partner")
    tiled_df = paired_df.withColumns(
        {"tile": tile, "diagonal": F.col("part") == F.col("partner")}
    )
    return tiled_df.drop("partner", "parts", "settled_parts")
