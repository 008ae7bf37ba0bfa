"""Single-pass sketches whose size does not grow with the number of ballots.

Each scan task produces one sketch per group. Sketches are merged in two stages, first within shards
of a fixed number of scan tasks and then across shards, so no single task receives all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import encode_voter_id
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    parse_timestamp_strict,
)
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import Location, open_store

VOTER_SKETCHES = "daily_voter_sketches"

_TASKS_PER_SHARD = 512

# 2**16 registers: at most 64 KiB per sketch and a standard error of 0.4%.
_HLL_PRECISION_BITS = 16

# Sketching a shard and downsampling to evenly spaced quantiles each add at most 0.05% rank error.
_QUANTILE_ACCURACY = 2000
_QUANTILE_POINTS_PER_SHARD = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking 12,000 values overestimates a count by less than 0.025% of the ballots, so a threshold of
# 0.09% keeps every value above 0.1% and none below 0.05%. Fewer than 2,000 values can exceed it.
_HIGH_CARDINALITY_FIELDS = (
    "voter_id",
    "birth_date",
    "street",
    "zip_code",
    "voting_location",
)
_MAX_TRACKED_VALUES = 12_000
_TOP_K = 2_000
_FREQUENT_SHARE = 0.0009


def approx_distinct_voters(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Estimate the number of distinct well-formed voter IDs per state and nationally.

    Overwrites ``daily_voter_sketches`` with one HyperLogLog sketch per state and day. Estimates
    merge these sketches, so a voter seen on several days or in several states is counted once.
    """
    ballots = read_ballots(spark, source).select(
        "state",
        F.col("inserted_at").cast("date").alias("day"),
        encode_voter_id().alias("voter"),
    )
    shard_sketches = (
        _with_shard(ballots)
        .groupBy("state", "day", "shard")
        .agg(
            F.count("voter").alias("ballots"),
            F.hll_sketch_agg("voter", _HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    daily_sketches = shard_sketches.groupBy("state", "day").agg(
        F.sum("ballots").alias("ballots"), F.hll_union_agg("sketch").alias("sketch")
    )
    return estimate_voters(
        open_store(spark, output).overwrite(VOTER_SKETCHES, daily_sketches)
    )


def estimate_voters(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored daily sketches into state and national estimates."""
    agg_exprs = [
        F.coalesce(F.sum("ballots"), F.lit(0)).alias("ballots"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("voters"),
    ]
    by_state = sketches.groupBy(F.lit("state").alias("area_level"), "state").agg(
        *agg_exprs
    )
    national = sketches.agg(F.lit("nation").alias("area_level"), *agg_exprs)
    return by_state.unionByName(national, allowMissingColumns=True)


def approx_reporting_delays(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the delay in seconds between casting and storing a ballot, per state.

    Returns the median and the 90th and 99th percentiles as observed values, without interpolation.
    Each shard is reduced to evenly spaced quantiles, which are then weighted by its ballot count.
    """
    delay = (
        micros_between(parse_timestamp_strict("voting_time"), F.col("inserted_at"))
        / MICROS_PER_SECOND
    )
    probabilities = ", ".join(
        f"{(i + 0.5) / _QUANTILE_POINTS_PER_SHARD}D"
        for i in range(_QUANTILE_POINTS_PER_SHARD)
    )
    quantile_points = F.percentile_approx(
        "delay", F.expr(f"array({probabilities})"), _QUANTILE_ACCURACY
    )
    delays = _with_shard(
        read_ballots(spark, source).select("state", delay.alias("delay"))
    )
    shard_quantiles = delays.groupBy("state", "shard").agg(
        F.count("delay").alias("weight"), quantile_points.alias("marks")
    )

    state_window = Window.partitionBy("state")
    ranked = shard_quantiles.select(
        "state", "weight", F.explode("marks").alias("delay")
    ).withColumns(
        {
            "rank": F.sum("weight").over(state_window.orderBy("delay")),
            "all": F.sum("weight").over(state_window),
        }
    )
    quantiles = [
        F.min(
            F.when(F.col("rank") >= probability * F.col("all"), F.col("delay"))
        ).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    ballot_count = F.expr(f"sum(weight) div {_QUANTILE_POINTS_PER_SHARD}").alias(
        "ballots"
    )
    return ranked.groupBy("state").agg(ballot_count, *quantiles)


def approx_frequent_values(spark: SparkSession, source: Location) -> DataFrame:
    """Find placeholders and other heavy hitters in high-cardinality fields, with estimated counts.

    Reports every value above 0.1% of a field's non-null count, and none below 0.05%.
    The ballots are not shuffled.
    """

    def build_sketch(field: str) -> Column:
        return F.struct(
            F.lit(LEAF_PATHS[field]).alias("path"),
            F.count(field).alias("filled"),
            F.expr(f"approx_top_k_accumulate({field}, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )

    ballots = _with_shard(read_ballots(spark, source).select(*_HIGH_CARDINALITY_FIELDS))
    shard_sketches = ballots.groupBy("shard").agg(
        F.array(*map(build_sketch, _HIGH_CARDINALITY_FIELDS)).alias("fields")
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})"
    return (
        shard_sketches.select(F.inline("fields"))
        .groupBy("path")
        .agg(
            F.sum("filled").alias("filled"),
            F.expr(f"approx_top_k_estimate({merged_sketch}, {_TOP_K})").alias("top"),
        )
        .select("path", "filled", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") > _FREQUENT_SHARE * F.col("filled"))
        )
        .select(
            "path", F.col("item").alias("field_value"), F.col("count").alias("ballots")
        )
    )


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", F.floor(F.spark_partition_id() / _TASKS_PER_SHARD))
