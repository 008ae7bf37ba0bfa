"""Geographic breakdowns of results below the state level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.shares import percentage
from tallyhouse.operators.tally import count_valid_votes, winners, with_shares
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_ADDRESS_COLUMNS = ["state", "city", "zip_code"]
_LEVELS = ["nation", "state", "city", "zip"]
_PLACE, _KEY = "voting_location", "place_key"


def results_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Return party results at the national, state, city and postal code levels.

    ``area_level`` distinguishes nulls introduced by the rollup from missing values.
    Ballots are aggregated once, by postal code, and then rolled up to the higher levels.
    """
    grouping_sets = [
        [*_ADDRESS_COLUMNS[:depth], "party"] for depth in range(len(_LEVELS))
    ]
    depth = sum(1 - F.grouping(column) for column in _ADDRESS_COLUMNS)
    zip_tally = count_valid_votes(read_ballots(spark, source), _ADDRESS_COLUMNS)
    tally = zip_tally.groupingSets(grouping_sets, *_ADDRESS_COLUMNS, "party").agg(
        F.lit(_LEVELS)[depth].alias("area_level"), F.sum("votes").alias("votes")
    )
    area_keys = ["area_level", *_ADDRESS_COLUMNS]
    is_leading = F.col("votes") == F.max("votes").over(Window.partitionBy(*area_keys))
    shares = with_shares(tally.select(*area_keys, "party", "votes"), area_keys)
    return shares.withColumn("is_leading", is_leading)


@drops_spent_stages
def location_results(spark: SparkSession, source: Location) -> DataFrame:
    """Return ballot and voter counts, invalid percentage and winning party per polling place.

    Distinct voters are counted by (location, voter), so the postal voting centre causes no skew.
    Long addresses are hashed to reduce shuffle size. On a hash collision, the aggregation is
    rerun on the full address, so the result is always exact.
    """
    ballots = read_ballots(spark, source).filter(F.col(_PLACE).isNotNull())
    keyed_ballots = ballots.withColumn(_KEY, F.xxhash64(_PLACE))
    turnout = materialize(_aggregate_turnout(keyed_ballots))
    if not turnout.filter("places_with_key > 1").isEmpty():
        keyed_ballots = ballots.withColumn(_KEY, F.col(_PLACE))
        turnout = _aggregate_turnout(keyed_ballots)
    location_winners = winners(count_valid_votes(keyed_ballots, [_KEY]), [_KEY])
    results = turnout.join(location_winners, _KEY, "left").fillna(
        {"votes": 0, "total_votes": 0}
    )
    return results.select(
        _PLACE,
        "ballots",
        "voters",
        F.col("total_votes").alias("valid_votes"),
        percentage(F.col("ballots") - F.col("total_votes"), "ballots").alias(
            "invalid_percentage"
        ),
        "party",
        "votes",
        "percentage",
    )


def _aggregate_turnout(keyed_ballots: DataFrame) -> DataFrame:
    """Count ballots per location, along with distinct voters and locations per key.

    Each ballot is expanded into two rows: one with its address for the ballot count, and one with
    its voter ID and no address. Both counts come from one scan and are combined by a window over
    the key.
    """
    ballot_row = [_PLACE, F.lit(None), F.lit(1)]
    voter_row = [F.lit(""), "voter_id", F.lit(0)]
    stacked = F.stack(F.lit(2), *ballot_row, *voter_row).alias(
        _PLACE, "voter_id", "ballots"
    )
    totals = (
        keyed_ballots.select(_KEY, stacked)
        .groupBy(_KEY, _PLACE)
        .agg(
            F.sum("ballots").alias("ballots"),
            F.count_distinct("voter_id").alias("voters"),
        )
    )
    is_location_row = F.col("ballots") > 0
    key_window = Window.partitionBy(_KEY)
    return (
        totals.withColumn("voters", F.sum("voters").over(key_window))
        .withColumn("places_with_key", F.count_if(is_location_row).over(key_window))
        .filter(is_location_row)
    )
