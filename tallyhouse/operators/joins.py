"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StringType

from tallyhouse.session import (
    get_broadcast_bytes,
    get_hot_key_rows,
    materialize,
    get_shuffle_partitions,
)
from tallyhouse.sources.schemas import get_leaf_types

_SLOT_BYTES = 8
_SAMPLES_PER_HOT_KEY = 100

# Salted keys hash to arbitrary partitions; several small buckets per partition even out the load.
_SALTS_PER_PARTITION = 8

# A blocked Bloom filter: each key sets a few bits of one 64-bit word. It takes 64 MiB at most.
_FILTER_BITS_PER_KEY = 4
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "vote_id",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast or salted join to handle key skew.

    If the lookup's measured size is small enough, it is broadcast and ``rows`` is not shuffled.
    Otherwise each hot key is salted by ``spread_by``, a column that varies within a key, and its
    lookup row is replicated for each salt value.

    Null keys match each other, as they do in ``groupBy``. ``how`` is inner, left, left_semi or
    left_anti. The lookup is read twice, so pass a stored or materialized table.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)
    return _salted_join(rows, lookup, keys, how, spread_by)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "vote_id",
) -> DataFrame:
    """Join like ``lookup_join``, optimized for wide rows with a low match rate.

    If the lookup is too large to broadcast, a size-bounded Bloom filter is broadcast instead. Rows
    it rejects are never shuffled and the rest are joined exactly, so a saturated filter affects
    performance but not correctness. The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*keys)
    num_words = min(lookup.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _FILTER_BITS_PER_KEY), F.lit(num_words)
    )
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63)
        for i in range(_FILTER_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ),
    )
    bloom_df = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = probed_df.filter(may_match).drop(*bloom_df.columns)
    joined_df = _salted_join(candidates_df, lookup, keys, how, spread_by)
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = probed_df.filter(~may_match).drop(*bloom_df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table's measured size allows it, else a sort-merge join.

    This is sufficient when the join keys are unique on the other side and so cannot be skewed.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Check the in-memory size against the broadcast limit; the on-disk size may be far smaller."""
    leaf_types = get_leaf_types(df.schema)
    row_bytes = F.lit(_SLOT_BYTES * (len(leaf_types) + 2)).cast("long")
    for path, data_type in leaf_types.items():
        if isinstance(data_type, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(path), F.lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += (
                F.coalesce(F.array_size(path) + 2, F.lit(0)).cast("long") * _SLOT_BYTES
            )
        elif isinstance(data_type, (ArrayType, MapType)):
            return False
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_bytes(df.sparkSession)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping a single copy of the key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    salt_counts = _estimate_hot_key_salt_counts(rows, keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
        return hashed_df.join(F.broadcast(salt_counts), "_key_hash", "left").fillna(
            {"_ways": 1}
        )

    salted_df = with_salt_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), F.col("_ways")).alias("_salt")
    )
    replicated_df = with_salt_count(lookup).select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), F.col("_ways") - 1)).alias("_salt"),
    )
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the number of salt buckets for each hot key from a sample.

    With N shuffle partitions, only the N most frequent keys are considered, since no other key can
    exceed the average partition size. The sample affects only partitioning, never the join result.
    The estimate is materialized so that both sides of the join use the same salt counts.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    rows_per_task = get_hot_key_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_task)
    sample_df = rows.select(F.xxhash64(*keys).alias("_key_hash")).sample(
        fraction, seed=0
    )
    top_keys = (
        sample_df.groupBy("_key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    required_salts = F.ceil(F.col("count") / (fraction * rows_per_task))
    salt_count = F.least(required_salts, F.lit(num_partitions * _SALTS_PER_PARTITION))
    return materialize(
        top_keys.select("_key_hash", salt_count.alias("_ways")).filter("_ways > 1")
    )
