"""Incremental refresh of the state results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import is_valid
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.tally import (
    count_valid_votes,
    roll_up_tally,
    get_state_winners,
)
from tallyhouse.sources.feed import WRONG_STRUCTURE, parse_payloads
from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.inputs import flatten, read_ballots, read_input
from tallyhouse.sources.store import FolderStore, Location, open_folder

STORED_TALLY = "tally_by_instalment"
APPLIED_INSTALMENTS = "applied_instalments"

_TALLY_SCHEMA = "state string, party string, votes bigint, instalment string"
_APPLIED_SCHEMA = "instalment string, deliveries bigint"
_STORED_VOTES = "stored"


def refresh_state_results(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    through: str | None = None,
) -> DataFrame:
    """Merge new feed records into the stored tally and refresh the state results.

    The stored votes form the initial batch (``instalment``), followed by one batch per calendar day
    of the feed, up to and including ``through`` (yyyy-MM-dd) if given. Each batch is upserted into
    its own partition, so reruns and retries are idempotent. A day is reprocessed only if more of
    its records have arrived. ``added_votes`` is the number of a state's votes from the feed.
    """
    store = open_folder(spark, output)
    received_date = F.col("received_at").cast("date")
    feed = read_input(spark, source, "vote_feed").withColumn(
        "instalment", received_date.cast("string")
    )
    if through:
        feed = feed.filter(received_date <= F.lit(through).cast("date"))

    # Safe to collect: both have one entry per calendar day.
    applied = _read_applied_instalments(store)
    feed_counts = feed.groupBy("instalment").count().collect()
    pending = {
        day: row_count
        for day, row_count in feed_counts
        if row_count > applied.get(day, 0)
    }

    updates = _tally_by_day(feed, sorted(pending))
    if _STORED_VOTES not in applied:
        initial_tally = count_valid_votes(read_ballots(spark, source))
        updates = updates.unionByName(
            initial_tally.withColumn("instalment", F.lit(_STORED_VOTES))
        )
        pending[_STORED_VOTES] = 0
    if pending:
        store.upsert_partitions(STORED_TALLY, updates, "instalment")
        store.append(
            APPLIED_INSTALMENTS, to_struct_type(spark, pending.items(), _APPLIED_SCHEMA)
        )
    tally = store.read_or_empty(STORED_TALLY, _TALLY_SCHEMA)
    return store.overwrite("election_results", _results(tally))


def _read_applied_instalments(store: FolderStore) -> dict[str, int]:
    applied = store.read_or_empty(APPLIED_INSTALMENTS, _APPLIED_SCHEMA)
    return dict(applied.groupBy("instalment").max("deliveries").collect())


def _tally_by_day(feed: DataFrame, days: list[str]) -> DataFrame:
    """Tally each of the given days in a single feed scan, deduplicating by ``message_id``."""
    pending = feed.filter(F.col("instalment").isin(days))
    if days:
        # Filter on the uncast column so predicate pushdown can skip files from earlier days.
        pending = pending.filter(F.col("received_at") >= timestamp_ntz_literal(days[0]))
    is_object = F.col("reason").isNull() | (F.col("reason") == WRONG_STRUCTURE)
    votes = flatten(parse_payloads(pending)).filter(is_valid() & is_object)
    grouped = votes.groupBy("instalment", "state", "party")
    return grouped.agg(F.count_distinct("message_id").alias("votes"))


def _results(tally: DataFrame) -> DataFrame:
    feed_votes = F.when(F.col("instalment") != _STORED_VOTES, F.col("votes")).otherwise(
        0
    )
    added_votes = tally.groupBy("state").agg(F.sum(feed_votes).alias("added_votes"))
    return get_state_winners(roll_up_tally(tally, ["state"])).join(added_votes, "state")
