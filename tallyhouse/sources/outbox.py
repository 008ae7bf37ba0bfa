"""Outbox table that queues standings announcements for delivery by a separate sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import party_label
from tallyhouse.sources.store import Store

OUTBOX = "outbox"
DEFAULT_CHANNEL = "sms"

_OUTBOX_SCHEMA = """
    message_number bigint, created_at timestamp, channel string, body string,
    standings array<struct<line: string, final_party: string, electors: bigint>>
"""


def read_outbox(store: Store) -> DataFrame:
    """Read all announcements queued so far."""
    return store.read_or_empty(OUTBOX, _OUTBOX_SCHEMA)


def read_latest_announcement(store: Store, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Return the channel's latest announcement, or an empty DataFrame if there is none."""
    announcements = read_outbox(store).filter(F.col("channel") == channel)
    return announcements.orderBy(F.desc("message_number")).limit(1)


def queue_announcement(
    store: Store,
    totals: DataFrame,
    header: str = "",
    footer: str = "",
    channel: str = DEFAULT_CHANNEL,
) -> None:
    """Queue one message with a line for each (final_party, electors) row of ``totals``.

    The message is skipped if its body matches the channel's latest message, so job retries and
    replayed batches do not create duplicates. There is at most one line per state with electors.
    """
    line = F.format_string("%s: %d electors", party_label("final_party"), "electors")
    entry = F.struct(line.alias("line"), "final_party", "electors")
    standings = F.array_sort(F.collect_list(entry))
    body = F.concat(F.lit(header), F.array_join("standings.line", "\n"), F.lit(footer))
    latest = read_latest_announcement(store, channel).select(
        F.struct("message_number", "body")
    )
    message = totals.agg(standings.alias("standings")).select(
        "standings", body.alias("body"), latest.scalar().alias("latest")
    )
    new_message = message.filter(F.col("body") != F.coalesce("latest.body", F.lit("")))
    store.append(
        OUTBOX,
        new_message.select(
            (F.coalesce("latest.message_number", F.lit(0)) + 1).alias("message_number"),
            F.current_timestamp().alias("created_at"),
            F.lit(channel).alias("channel"),
            "body",
            "standings",
        ),
    )
