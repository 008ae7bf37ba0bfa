"""Detection of the individual ballots that changed the lead or decided the result in a state.

Sorting all of a state's ballots would put a large state in a single partition. Instead, ballots
are pre-aggregated by state, party and short time slot. The aggregates identify the slots that may
contain a turning point and give the running totals at the start of each. Only the ballots in those
slots are sorted, each slot independently, and slots skewed by a bulk upload are split further.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import VALID, is_valid
from tallyhouse.functions.dates import period_number
from tallyhouse.functions.shares import top_ranked_party
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import (
    has_skewed_group,
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_SLOT_LENGTH = timedelta(minutes=10)
_SLOT_KEY = ["state", "slot"]
_ARRIVAL_ORDER = ["inserted_at", "vote_id"]


@drops_spent_stages
def lead_changes(spark: SparkSession, source: Location) -> DataFrame:
    """Find every valid ballot that changed the leading party in a state.

    A tie has no leader, and regaining the lead after only a tie does not count as a change. The
    most recent leader is therefore the party that first reached the running maximum vote count,
    and the lead changes when a different party exceeds that maximum.
    """
    has_state_and_party = F.col("state").isNotNull() & F.col("party").isNotNull()
    ballots = _assign_slots(
        read_ballots(spark, source).filter(is_valid() & has_state_and_party)
    )
    contested_slots = materialize(_find_contested_slots(_count_by_slot(ballots)))
    slot_ballots, is_skewed = _replay_slots(ballots, contested_slots)

    rank_key = F.struct(
        (-F.col("party_votes")).alias("deficit"), *_ARRIVAL_ORDER, "party"
    )
    preceding_aggs = {"seen": total(F.lit(1)), "best": running_min(rank_key)}
    with_aggregates = with_running_aggregates(
        slot_ballots, _SLOT_KEY, _ARRIVAL_ORDER, preceding_aggs, is_skewed
    )
    max_in_slot = -F.col("best.deficit")
    is_new_max = F.col("party_votes") > F.greatest(max_in_slot, "top_before")
    leader_in_slot = F.when(max_in_slot > F.col("top_before"), F.col("best.party"))
    candidate_changes = with_aggregates.filter(
        is_new_max & ~F.col("party").eqNullSafe(leader_in_slot)
    ).select(
        "vote_id",
        "state",
        "inserted_at",
        "party",
        (F.col("ballots_before") + F.col("seen") + 1).alias("votes_counted"),
    )

    # The first new maximum in a slot may just extend a lead carried over from an earlier slot.
    candidate_changes = materialize(candidate_changes)
    is_skewed = has_skewed_group(candidate_changes.groupBy("state").count(), "count")
    previous_leader_aggs = {"latest": running_max(F.struct("votes_counted", "party"))}
    return (
        with_running_aggregates(
            candidate_changes,
            ["state"],
            ["votes_counted"],
            previous_leader_aggs,
            is_skewed,
        )
        .withColumn("previous_party", F.col("latest.party"))
        .filter(~F.col("party").eqNullSafe(F.col("previous_party")))
        .select(
            "vote_id",
            "state",
            "inserted_at",
            "party",
            "previous_party",
            "votes_counted",
        )
    )


@drops_spent_stages
def state_decision_points(spark: SparkSession, source: Location) -> DataFrame:
    """Find the ballot in each state after which the remaining ballots cannot change the winner.

    This is where a party's lead first exceeds the number of remaining ballots, valid or not. The
    condition is monotonic, so exactly one slot contains the decision point and only the final
    winner can reach it. A state that ends tied or has no valid votes is never decided.
    """
    ballots = _assign_slots(
        read_ballots(spark, source).filter(F.col("state").isNotNull())
    )
    slot_counts = materialize(_count_by_slot(ballots))
    slot_ballots, is_skewed = _replay_slots(
        ballots, materialize(_find_deciding_slots(slot_counts))
    )

    winner_increment = F.when(_is_winner(), F.col("vote")).otherwise(0)
    rival_votes = F.when(~_is_winner(), F.col("party_votes"))
    preceding_aggs = {
        "seen": total(F.lit(1)),
        "gained": total(winner_increment),
        "rival": running_max(rival_votes),
    }
    position = F.col("ballots_before") + F.col("seen") + 1
    winner_votes = F.col("winner_before") + F.col("gained") + winner_increment
    lead = winner_votes - F.greatest("rival_before", "rival", rival_votes)
    decision_point = F.struct(position.alias("position"), "winner", *_ARRIVAL_ORDER)
    decided_states = (
        with_running_aggregates(
            slot_ballots, _SLOT_KEY, _ARRIVAL_ORDER, preceding_aggs, is_skewed
        )
        .filter(lead > F.col("state_ballots") - position)
        .groupBy("state")
        .agg(F.min(decision_point).alias("first"))
    )
    state_totals = slot_counts.groupBy("state").agg(F.sum("ballots").alias("ballots"))
    return state_totals.join(decided_states, "state", "left").select(
        "state",
        "ballots",
        F.col("first.winner").alias("party"),
        "first.vote_id",
        F.col("first.inserted_at").alias("decided_at"),
        F.col("first.position").alias("ballots_counted"),
    )


def _assign_slots(ballots: DataFrame) -> DataFrame:
    slot = period_number(F.col("inserted_at"), _SLOT_LENGTH).alias("slot")
    valid_flag = F.col("vote_valid").eqNullSafe(VALID).cast("int").alias("vote")
    return ballots.select("state", "party", *_ARRIVAL_ORDER, slot, valid_flag)


def _cumulative_slot_window(end_offset: int) -> WindowSpec:
    """Return a window over a state's slots, ending at the current (0) or previous (-1) slot."""
    ordered_window = Window.partitionBy("state").orderBy("slot")
    return ordered_window.rangeBetween(Window.unboundedPreceding, end_offset)


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _is_winner() -> Column:
    return F.col("party").eqNullSafe(F.col("winner"))


def _count_by_slot(ballots: DataFrame) -> DataFrame:
    """Count ballots and votes per state, slot and party; ``closing`` is the running vote total."""
    slot_counts = ballots.groupBy(*_SLOT_KEY, "party").agg(
        F.count("*").alias("ballots"), F.sum("vote").alias("votes")
    )
    party_window = Window.partitionBy("state", "party").orderBy("slot")
    ballots_before = _zero_if_null(F.sum("ballots").over(_cumulative_slot_window(-1)))
    with_ballots_before = slot_counts.withColumn("ballots_before", ballots_before)
    return with_ballots_before.withColumn("closing", F.sum("votes").over(party_window))


def _find_contested_slots(slot_counts: DataFrame) -> DataFrame:
    """Find the slots in which the lead may change.

    A party sets a new maximum only if its closing count exceeds all counts in earlier slots. A slot
    is skipped if no party does, or if the same single party does as in the last slot with one.
    """
    slot_window = Window.partitionBy(*_SLOT_KEY)
    is_new_max = F.col("closing") > F.col("top_before")
    new_max_party = F.when(is_new_max, F.col("party"))
    previous_max_party = F.last(
        F.when(is_new_max, F.struct("sole_setter")), ignorenulls=True
    )
    is_uncontested = F.coalesce(
        F.col("sole_setter") == F.col("last_time.sole_setter"), F.lit(False)
    )
    return (
        slot_counts.withColumn(
            "top_before",
            _zero_if_null(F.max("closing").over(_cumulative_slot_window(-1))),
        )
        .withColumn("setters", F.count(new_max_party).over(slot_window))
        .withColumn(
            "sole_setter",
            F.when(F.col("setters") == 1, F.max(new_max_party).over(slot_window)),
        )
        .withColumn("last_time", previous_max_party.over(_cumulative_slot_window(-1)))
        .filter((F.col("setters") > 0) & ~is_uncontested)
        .select(*slot_counts.columns, "top_before")
    )


def _find_deciding_slots(slot_counts: DataFrame) -> DataFrame:
    """Find the slot in which each state goes from undecided to decided."""
    state_window = Window.partitionBy("state")
    with_state_results = slot_counts.withColumns(
        {
            "winner": top_ranked_party("closing").over(state_window),
            "state_ballots": F.sum("ballots").over(state_window),
        }
    )

    def max_votes_if(condition: Column, end_offset: int) -> Column:
        return _zero_if_null(
            F.max(F.when(condition, F.col("closing"))).over(
                _cumulative_slot_window(end_offset)
            )
        )

    def is_decided(end_offset: int) -> Column:
        remaining_ballots = F.col("state_ballots") - _zero_if_null(
            F.sum("ballots").over(_cumulative_slot_window(end_offset))
        )
        return (
            max_votes_if(_is_winner(), end_offset)
            - max_votes_if(~_is_winner(), end_offset)
            > remaining_ballots
        )

    flagged_slots = with_state_results.withColumns(
        {
            "winner_before": max_votes_if(_is_winner(), -1),
            "rival_before": max_votes_if(~_is_winner(), -1),
            "decides": is_decided(0) & ~is_decided(-1),
        }
    )
    return flagged_slots.filter("decides").drop("decides")


def _replay_slots(ballots: DataFrame, slots: DataFrame) -> tuple[DataFrame, bool]:
    """Return the ballots in the given slots with ``party_votes``, and whether any slot is skewed.

    ``party_votes`` is the party's running vote total in the state, including the current ballot.
    """
    is_skewed = has_skewed_group(
        slots.groupBy(*_SLOT_KEY).agg(F.sum("ballots").alias("size")), "size"
    )
    slot_ballots = lookup_join(ballots, slots, [*_SLOT_KEY, "party"])
    with_running_totals = with_running_aggregates(
        slot_ballots,
        [*_SLOT_KEY, "party"],
        _ARRIVAL_ORDER,
        {"in_slot": total(F.col("vote"))},
        is_skewed,
    )
    votes_before_slot = F.col("closing") - F.col("votes")
    return (
        with_running_totals.withColumn(
            "party_votes", votes_before_slot + F.col("in_slot") + F.col("vote")
        ),
        is_skewed,
    )
