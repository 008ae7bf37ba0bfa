"""Detect polling places with anomalous results or voting rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    MICROSECOND,
    period_number,
    period_start,
    parse_timestamp_strict,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import exact_median
from tallyhouse.operators.running import has_skewed_group
from tallyhouse.operators.tally import count_valid_votes, roll_up_tally, winners
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_LOCATION_COLUMN = "voting_location"

_TICK_MICROS = 5 * MICROS_PER_SECOND
_TICKS_PER_SPAN = 60


@drops_spent_stages
def location_outliers(
    spark: SparkSession, source: Location, min_votes: int = 20
) -> DataFrame:
    """Score how far the state winner's share at each polling place deviates from the state median.

    The score is the distance from the median share in units of the median absolute deviation;
    unlike a z-score, it is robust to outliers. Locations with fewer than ``min_votes`` valid votes
    from a state are too noisy to score and are excluded.
    """
    ballots = read_ballots(spark, source).filter(F.col("state").isNotNull())
    tally = materialize(count_valid_votes(ballots, ["state", _LOCATION_COLUMN]))
    location_total = F.sum("votes").over(Window.partitionBy("state", _LOCATION_COLUMN))
    eligible = (
        tally.filter(F.col(_LOCATION_COLUMN).isNotNull())
        .withColumn("valid_votes", location_total)
        .filter(F.col("valid_votes") >= min_votes)
    )
    state_winners = materialize(
        winners(roll_up_tally(tally, ["state"]))
        .select("state", F.col("party").alias("winner"))
        .join(
            eligible.groupBy("state").agg(
                F.count_distinct(_LOCATION_COLUMN).alias("places")
            ),
            "state",
        )
    )
    winner_votes = F.when(
        F.col("party").eqNullSafe(F.col("winner")), F.col("votes")
    ).otherwise(0)
    location_shares = materialize(
        lookup_join(eligible, state_winners, ["state"], spread_by=_LOCATION_COLUMN)
        .groupBy("state", _LOCATION_COLUMN, "valid_votes", "winner", "places")
        .agg((F.sum(winner_votes) / F.col("valid_votes")).alias("share"))
    )

    is_skewed = has_skewed_group(state_winners, "places")

    def with_median(df: DataFrame, column: str) -> DataFrame:
        medians = materialize(exact_median(df, ["state"], column, "places", is_skewed))
        renamed = medians.withColumnRenamed("median", f"median_{column}")
        return lookup_join(df, renamed, ["state"], spread_by=_LOCATION_COLUMN)

    share_diff = F.col("share") - F.col("median_share")
    deviations = with_median(location_shares, "share").withColumn(
        "deviation", F.abs(share_diff)
    )
    return with_median(deviations, "deviation").select(
        "state",
        _LOCATION_COLUMN,
        "valid_votes",
        F.col("winner").alias("party"),
        "share",
        "median_share",
        F.try_divide(share_diff, "median_deviation").alias("score"),
    )


@drops_spent_stages
def location_peak_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Find each polling place's busiest five-minute window and the top single-party count in it.

    A burst for one party is a sign of ballot stuffing. Sliding windows start at a ballot's
    timestamp and have microsecond precision. Counts per five-second bucket (tick) first prune the
    candidate start times, so no task has to sort all the ballots of a location.
    """
    with_location = read_ballots(spark, source).filter(
        F.col(_LOCATION_COLUMN).isNotNull()
    )
    micros = period_number(parse_timestamp_strict("voting_time"), MICROSECOND).alias(
        "micros"
    )
    ballots = (
        materialize(with_location.select("vote_id", _LOCATION_COLUMN, "party", micros))
        .filter(F.col("micros").isNotNull())
        .withColumn("tick", F.expr(f"micros div {_TICK_MICROS}"))
    )
    peaks = materialize(_find_busiest_spans(ballots, _find_candidate_ticks(ballots)))

    offset_micros = F.col("micros") - F.col("start")
    peak_ballots = lookup_join(ballots, peaks, [_LOCATION_COLUMN]).filter(
        offset_micros.between(0, _TICKS_PER_SPAN * _TICK_MICROS - 1)
    )
    group_keys = [_LOCATION_COLUMN, "ballots", "peak_start"]
    with_peak_start = peak_ballots.withColumn(
        "peak_start", period_start(F.col("start"), MICROSECOND)
    )
    party_counts = with_peak_start.groupBy(*group_keys, "party").count()
    return party_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("peak_ballots"), F.max("count").alias("peak_party_ballots")
    )


def _find_candidate_ticks(ballots: DataFrame) -> DataFrame:
    """Return the ticks in which a location's busiest window may start.

    The window starting at a tick's first ballot covers five minutes of whole ticks, which gives a
    lower bound on its count. No window starting in that tick extends more than one tick further,
    which gives an upper bound.
    """
    location_window = Window.partitionBy(_LOCATION_COLUMN)

    def rolling_count(num_ticks: int) -> Column:
        def cumulative_count(end_offset: int) -> Column:
            frame = location_window.orderBy("tick").rangeBetween(
                Window.unboundedPreceding, end_offset
            )
            return F.sum("count").over(frame)

        return cumulative_count(num_ticks - 1) - cumulative_count(0) + F.col("count")

    bounds = (
        ballots.groupBy(_LOCATION_COLUMN, "tick")
        .count()
        .select(
            _LOCATION_COLUMN,
            F.col("tick").alias("opening"),
            F.sum("count").over(location_window).alias("ballots"),
            rolling_count(_TICKS_PER_SPAN).alias("at_least"),
            rolling_count(_TICKS_PER_SPAN + 1).alias("at_most"),
        )
    )
    with_max_lower_bound = bounds.withColumn(
        "reached", F.max("at_least").over(location_window)
    )
    return with_max_lower_bound.filter("at_most >= reached").drop("at_most", "reached")


def _find_busiest_spans(ballots: DataFrame, candidate_ticks: DataFrame) -> DataFrame:
    """Return the ``start`` of each location's busiest window, taking the earliest on ties.

    As a window slides through its starting tick, that tick's ballots leave it and those of the
    tick five minutes later enter. Only these two boundary ticks are processed at ballot level.
    """
    start_tick, tick = F.col("opening"), F.col("tick")
    boundary_ticks = candidate_ticks.withColumn(
        "tick", F.explode(F.array(start_tick, start_tick + _TICKS_PER_SPAN))
    )
    start = (F.col("micros") - (tick - start_tick) * _TICK_MICROS).alias("start")
    boundary_counts = (
        lookup_join(ballots, materialize(boundary_ticks), [_LOCATION_COLUMN, "tick"])
        .groupBy(_LOCATION_COLUMN, "ballots", "opening", "at_least", start)
        .agg(
            F.count_if(tick == start_tick).alias("lost"),
            F.count_if(tick > start_tick).alias("gained"),
        )
    )
    delta = F.col("gained") - F.col("lost")
    prior_delta_sum = (
        F.sum(delta).over(
            Window.partitionBy(_LOCATION_COLUMN, "opening").orderBy("start")
        )
        - delta
    )
    spans = boundary_counts.withColumn(
        "in_span", F.col("at_least") + prior_delta_sum
    ).filter("lost > 0")
    peak_start = F.min(F.struct(-F.col("in_span"), "start"))["start"]
    return spans.groupBy(_LOCATION_COLUMN, "ballots").agg(peak_start.alias("start"))
