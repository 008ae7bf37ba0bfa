"""Election results by age band and gender."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import age, age_band
from tallyhouse.operators.electors import winner_takes_all
from tallyhouse.operators.tally import (
    count_valid_votes,
    roll_up_tally,
    winners,
    with_shares,
)
from tallyhouse.sources.inputs import read_ballots, read_electors
from tallyhouse.sources.store import Location

# Maps each dimension to the flag column that indicates whether a row is grouped by it.
_DIMENSIONS = {"state": "by_state", "age_band": "by_age", "gender": "by_gender"}


def party_share_by_age_gender(spark: SparkSession, source: Location) -> DataFrame:
    """Compute party shares of valid votes for every combination of state, age band and gender.

    The ``by_*`` flags distinguish a rolled-up dimension from a null value in the data.
    """
    grouping_sets = [
        [*dimensions, "party"]
        for size in range(len(_DIMENSIONS) + 1)
        for dimensions in combinations(_DIMENSIONS, size)
    ]
    flags = [
        (F.grouping(dimension) == 0).alias(flag)
        for dimension, flag in _DIMENSIONS.items()
    ]
    # Pre-aggregate so the eight grouping sets expand the tally rather than the raw ballots.
    grouped = _tally_by_dimensions(spark, source).groupingSets(
        grouping_sets, *_DIMENSIONS, "party"
    )
    tally = grouped.agg(*flags, F.sum("votes").alias("votes"))
    group_cols = [*_DIMENSIONS.values(), *_DIMENSIONS]
    return with_shares(tally.select(*group_cols, "party", "votes"), group_cols)


def electors_by_voter_group(spark: SparkSession, source: Location) -> DataFrame:
    """Return the states and electors each party would win if only one gender or age band voted."""
    tally = _tally_by_dimensions(spark, source).withColumnRenamed("age_band", "age")
    group_cols = ["dimension", "voter_group"]
    unpivoted = tally.unpivot(
        ["state", "party", "votes"], ["gender", "age"], *group_cols
    )
    results = winners(
        roll_up_tally(unpivoted, [*group_cols, "state"]), [*group_cols, "state"]
    )
    return winner_takes_all(results, read_electors(spark, source), group_cols).drop(
        "votes"
    )


def age_quartiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute exact voter age quartiles by state and party, including invalid votes.

    Quartiles are far less sensitive to placeholder birth dates than averages. They are computed
    from a histogram of whole years, so group size does not grow with the number of ballots.
    """
    ballots = read_ballots(spark, source)
    # Count ages instead of filtering on them so each date is parsed once; count() ignores nulls.
    histogram = (
        ballots.withColumn("age", age())
        .groupBy("state", "party", "age")
        .agg(F.count("age").alias("voters"))
        .filter(F.col("voters") > 0)
    )
    quartiles = F.percentile("age", [0.25, 0.5, 0.75], F.col("voters"))
    return histogram.groupBy("state", "party").agg(
        F.sum("voters").alias("ages"),
        F.min("age").alias("min_age"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max("age").alias("max_age"),
    )


def _tally_by_dimensions(spark: SparkSession, source: Location) -> DataFrame:
    ballots = read_ballots(spark, source).withColumn("age", age())
    return count_valid_votes(
        ballots.withColumn("age_band", age_band()), list(_DIMENSIONS)
    )
