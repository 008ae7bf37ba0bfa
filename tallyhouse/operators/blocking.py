"""Blocking for record linkage: generate candidate pairs without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import sparse_join
from tallyhouse.session import materialize


def field_mask(fields: Sequence[str], selected_fields: Sequence[str]) -> int:
    """Return a bitmask of the positions of ``selected_fields`` in ``fields``."""
    return sum(1 << fields.index(field) for field in selected_fields)


def generate_candidate_pairs(
    df: DataFrame, fields: Sequence[str], max_block_size: int
) -> DataFrame:
    """Return (vote_id_a, vote_id_b) for distinct records that share a block. Pairs may repeat.

    ``df`` has one row per record and block, with vote_id, ``fields``, a ``field_mask`` named
    ``agree`` and a ``family``. A block is the rows of a family that match on the masked fields.

    All records in a block are paired. A value shared by more than ``max_block_size`` distinct
    records indicates a placeholder or an institution rather than one person, so oversized blocks
    are repeatedly split on each remaining field until the sub-blocks are small enough. Their
    records are also paired with the block's minimum vote_id, which keeps them connected when no
    other field matches.
    """

    def is_masked(bit: int) -> Column:
        return F.col("agree").bitwiseAND(1 << bit) != 0

    key_cols = [
        F.when(is_masked(bit), F.col(field)) for bit, field in enumerate(fields)
    ]
    refined_masks = [
        F.when(~is_masked(bit) & F.col(field).isNotNull(), F.col("agree") + (1 << bit))
        for bit, field in enumerate(fields)
    ]
    pair_dfs = []
    while True:
        keyed_df = df.withColumn("block", F.xxhash64("family", "agree", *key_cols))
        block_stats = keyed_df.groupBy("block").agg(
            F.count("*").alias("size"), F.min("vote_id").alias("first")
        )
        blocks_df = materialize(block_stats.filter("size > 1"))
        members_df = materialize(sparse_join(keyed_df, blocks_df, ["block"]))
        is_small = F.col("size") <= max_block_size
        ids_df = (
            members_df.filter(is_small)
            .groupBy("block")
            .agg(F.collect_list("vote_id").alias("ids"))
        )
        exploded_df = ids_df.select(F.explode("ids").alias("vote_id_a"), "ids")
        pair_dfs.append(
            exploded_df.select("vote_id_a", F.explode("ids").alias("vote_id_b"))
        )

        oversized_df = members_df.filter(~is_small)
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, pair_dfs).filter("vote_id_a < vote_id_b")
        pair_dfs.append(oversized_df.select("first", "vote_id"))
        split_df = oversized_df.withColumn(
            "agree", F.explode(F.array(*refined_masks))
        ).filter("agree IS NOT NULL")
        df = split_df.select(*df.columns).distinct()
