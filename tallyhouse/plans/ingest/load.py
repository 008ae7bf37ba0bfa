"""Load JSON documents from the vote feed into the vote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.feed import parse_payloads
from tallyhouse.sources.inputs import flatten, read_input
from tallyhouse.sources.schemas import DOCUMENT, INPUT_TABLES, LEAF_PATHS
from tallyhouse.sources.store import Location, Store, open_store

QUARANTINED_MESSAGES = "quarantined_messages"

_LOADED_SCHEMA = (
    StructType(list(INPUT_TABLES["votes"]))
    .add("message_id", "long")
    .add("batch_id", "long")
)
_QUARANTINE_SCHEMA = StructType(list(INPUT_TABLES["vote_feed"])).add("reason", "string")


def load_votes(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Load each feed message once, and quarantine those that cannot be parsed.

    Documents are appended, still nested, to ``votes``, with the message id as their vote_id, so
    downstream jobs can use the output as their source. The rest go to ``quarantined_messages``
    with their payload and the reason. Messages already in either table are skipped, which makes
    reruns and restarts idempotent. Returns one flat row per message, read back from both tables.
    """
    store = open_store(spark, output)
    messages = read_input(spark, source, "vote_feed").dropDuplicates(["message_id"])
    store_messages(exclude_stored_messages(messages, store), store)
    return read_stored_messages(store).select("message_id", "status", *LEAF_PATHS)


def exclude_stored_messages(messages: DataFrame, store: Store) -> DataFrame:
    """Return the messages that are neither loaded nor quarantined. Only the stored ids are read."""
    return messages.join(
        read_stored_messages(store).select("message_id"), "message_id", "left_anti"
    )


def store_messages(messages: DataFrame, store: Store) -> None:
    """Parse deduplicated messages once and append each to the vote or quarantine table."""
    is_parsed = F.col("reason").isNull()
    parsed = parse_payloads(messages).withColumn(
        "payload", F.when(~is_parsed, F.col("payload"))
    )
    parsed.persist()
    try:
        votes = parsed.withColumns(
            {"vote_id": F.col("message_id"), "inserted_at": F.col("received_at")}
        )
        store.append(
            QUARANTINED_MESSAGES, parsed.filter(~is_parsed).drop(*DOCUMENT.names)
        )
        # Write the votes last. If the table was previously written in full, appending invalidates
        # every cache that depends on it, so a later write would recompute the messages.
        store.append("votes", votes.filter(is_parsed).select(*_LOADED_SCHEMA.names))
    finally:
        parsed.unpersist()


def read_stored_messages(store: Store) -> DataFrame:
    """Read every stored message with its batch, ``status`` and, if loaded, flattened document."""
    loaded = flatten(store.read_or_empty("votes", _LOADED_SCHEMA))
    quarantined = store.read_or_empty(QUARANTINED_MESSAGES, _QUARANTINE_SCHEMA)
    return loaded.withColumn("status", F.lit("loaded")).unionByName(
        quarantined.select(
            "message_id", "batch_id", F.lit("quarantined").alias("status")
        ),
        allowMissingColumns=True,
    )
