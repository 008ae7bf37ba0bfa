"""Publish downstream outputs from stored state results without recounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.count.electoral import announce_totals, publish_elector_totals
from tallyhouse.plans.count.notifications import notify_recipients
from tallyhouse.plans.count.results_map import publish_map
from tallyhouse.session import drops_spent_stages, run_concurrently
from tallyhouse.sources.inputs import check_result, read_electors, read_input
from tallyhouse.sources.outbox import DEFAULT_CHANNEL, read_latest_announcement
from tallyhouse.sources.store import Location, open_store


@drops_spent_stages
def publish_stored_results(
    spark: SparkSession,
    source: Location,
    output: Location,
    channel: str = DEFAULT_CHANNEL,
) -> DataFrame:
    """Publish the elector totals, announcement, notifications and map from ``election_results``.

    The table is read from ``output`` and left unchanged. It may come from a full count, a refresh
    or a streaming job. No votes are read: ``source`` provides only lookup tables and recipients.
    If the table is missing or lacks a column, the job fails before writing anything. Returns each
    state on the map with its winning party's elector total and announcement line.
    """
    store = open_store(spark, output)
    check_result(store, "election_results")
    electors = read_electors(spark, source)
    state_lookup = read_input(spark, source, "state_lookup")
    recipients = read_input(spark, source, "recipients")

    def publish_and_announce_totals() -> None:
        publish_elector_totals(electors, store)
        announce_totals(store, channel)

    map_df, *_ = run_concurrently(
        spark,
        [
            lambda: publish_map(state_lookup, store),
            lambda: notify_recipients(recipients, electors, store),
            publish_and_announce_totals,
        ],
    )
    standings = read_latest_announcement(store, channel).select(F.inline("standings"))
    party_lines = standings.selectExpr(
        "final_party AS party", "electors AS party_electors", "line AS message_line"
    )
    states = map_df.select("state", "party", "percentage", "abbrev", "party_code")
    return join_null_safe(states, party_lines, ["party"], "left")
