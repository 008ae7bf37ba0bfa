"""State race margins and comparisons with historical results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import REPUBLICAN, is_two_party_vote
from tallyhouse.functions.shares import percentage
from tallyhouse.operators.electors import winner_takes_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.margins import unranked_margins
from tallyhouse.operators.running import total, with_running_aggregates
from tallyhouse.operators.swing import with_expected_share
from tallyhouse.operators.tally import count_valid_votes, leading_party, winners
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots, read_electors, read_weights
from tallyhouse.sources.store import Location


@drops_spent_stages
def state_margins(spark: SparkSession, source: Location) -> DataFrame:
    """Return each state's margin of victory, ranked by ``closeness`` (1 is the closest race)."""
    margins = materialize(unranked_margins(spark, source))
    # Each misspelling counts as a separate state, so there may be too many to sort in one task.
    rank_keys = ["margin_percentage"]
    margin_counts = with_running_aggregates(
        margins.groupBy(*rank_keys).count(),
        [],
        rank_keys,
        {"closer": total(F.col("count"))},
        split=True,
    )
    ranks = margin_counts.select(
        *rank_keys, (F.col("closer") + 1).cast("int").alias("closeness")
    )
    return lookup_join(margins, materialize(ranks), rank_keys, spread_by="state")


@drops_spent_stages
def tipping_point(spark: SparkSession, source: Location) -> DataFrame:
    """Rank states by the leading party's margin, descending, and flag the tipping point.

    The leader has the most electors. The tipping point is the state at which the running sum
    first exceeds half of all electors, including those of states without a valid vote.
    """
    electors = read_electors(spark, source)
    tally = materialize(count_valid_votes(read_ballots(spark, source)))
    leader = leading_party(winner_takes_all(winners(tally), electors), "electors")
    is_leader = F.col("party").eqNullSafe(F.col("leader"))

    def max_votes_if(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("votes")).otherwise(0))

    margin = percentage(
        max_votes_if(is_leader) - max_votes_if(~is_leader), F.sum("votes")
    )
    margins = (
        tally.join(electors, "state")
        .withColumn("leader", leader)
        .groupBy("state", "leader", "electors")
        .agg(margin.alias("margin_percentage"))
    )

    # The single window partition is small: one row per state with electors.
    margin_window = Window.partitionBy("leader").orderBy(
        F.desc("margin_percentage"), "state"
    )
    ranked = margins.withColumns(
        {
            "position": F.row_number().over(margin_window),
            "cumulative_electors": F.sum("electors").over(margin_window),
            "all_electors": electors.agg(F.sum("electors")).scalar(),
        }
    )
    has_majority = 2 * F.col("cumulative_electors") > F.col("all_electors")
    is_tipping = has_majority & (F.count_if(has_majority).over(margin_window) == 1)
    return ranked.withColumn("is_tipping", is_tipping).drop("all_electors")


def swing_from_weights(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each state's Republican share of the two-party vote with its historical share.

    ``swing`` is the difference in percentage points. ``flipped`` is true if the two shares are
    on opposite sides of 50%.
    """
    votes = read_ballots(spark, source).filter(
        is_two_party_vote() & F.col("state").isNotNull()
    )
    shares = votes.groupBy("state").agg(
        F.count("*").alias("two_party_votes"),
        (F.count_if(F.col("party") == REPUBLICAN) / F.count("*")).alias(
            "observed_share"
        ),
    )
    observed = F.col("observed_share")
    expected = F.col("expected_share")
    return with_expected_share(shares, read_weights(spark, source)).withColumns(
        {
            "swing": (observed - expected) * 100,
            "flipped": (observed - 0.5) * (expected - 0.5) < 0,
        }
    )
