"""Import votes from a document database dump, where the object id is the only identifier."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import sparse_join
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.schemas import DOCUMENT, INPUT_TABLES
from tallyhouse.sources.store import (
    FolderStore,
    Location,
    open_separate_output,
    open_store,
)

UNIDENTIFIED_DOCUMENTS = "unidentified_documents"

_DUMP_SCHEMA = StructType(list(DOCUMENT)).add("_id", "string")
_UNIDENTIFIED_SCHEMA = (
    StructType(list(DOCUMENT)).add("given_id", "string").add("reason", "string")
)
_IMPORTED_SCHEMA = StructType(list(INPUT_TABLES["votes"])).add("object_id", "string")

# 24 hex digits, bare or as extended JSON. The first eight encode the Unix timestamp in seconds.
_OBJECT_ID = r'\A(?:\{\s*"\$oid"\s*:\s*")?(\p{XDigit}{24})(?:"\s*\})?\z'
_TIME_DIGITS, _SERIAL_DIGITS = 8, 16
_ID_KEY = ["serial", "seconds"]


@drops_spent_stages
def import_store_documents(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Append the documents of a database dump to a vote table that downstream jobs can read.

    The dump is ``votes.json`` (JSON Lines) in the source folder, or the collection itself. The
    import is idempotent: each object id is loaded once, even across repeated or overlapping dumps.
    It gets a new, stable ``vote_id``, and its embedded timestamp becomes ``inserted_at``. Documents
    without a valid ``_id`` are quarantined in ``unidentified_documents`` with the reason. Returns
    the stored vote table.
    """
    dump_store = open_store(spark, source)
    if isinstance(dump_store, FolderStore):
        dump_store = FolderStore(spark, dump_store.root, "json")
    store = open_separate_output(spark, dump_store, output)
    object_id = F.lower(F.regexp_extract("_id", _OBJECT_ID, 1))
    documents = dump_store.read("votes", _DUMP_SCHEMA).withColumn(
        "object_id", object_id
    )

    stored_votes = store.read_or_empty("votes", _IMPORTED_SCHEMA)
    quarantined = store.read_or_empty(UNIDENTIFIED_DOCUMENTS, _UNIDENTIFIED_SCHEMA)
    inventory, id_counts = _build_id_inventory(documents, stored_votes, quarantined)

    max_id = stored_votes.agg(F.max("vote_id")).first()[0] if id_counts["new"] else None
    next_id = (max_id or 0) + 1
    seconds = _split_object_id()["seconds"]
    new_votes = (
        _select_new_documents(documents.filter(_has_object_id()), inventory, id_counts)
        .withColumn("vote_id", next_id + F.monotonically_increasing_id())
        .withColumn(
            "inserted_at",
            timestamp_ntz_literal("1970-01-01") + F.lit(timedelta(seconds=1)) * seconds,
        )
    )
    store.append("votes", new_votes.select(*_IMPORTED_SCHEMA.names))

    unidentified = inventory.filter("serial IS NULL AND copies > stored")
    new_copies = F.array_repeat(
        "unidentified", (F.col("copies") - F.col("stored")).cast("int")
    )
    store.append(UNIDENTIFIED_DOCUMENTS, unidentified.select(F.inline(new_copies)))
    return store.read("votes", _IMPORTED_SCHEMA)


def _has_object_id() -> Column:
    return F.coalesce(F.col("object_id") != "", F.lit(False))


def _split_object_id() -> dict[str, Column]:
    """Split the object id losslessly into epoch seconds and a signed serial (null if missing)."""
    timestamp_hex = F.substring("object_id", 1, _TIME_DIGITS)
    serial_hex = F.substring("object_id", _TIME_DIGITS + 1, _SERIAL_DIGITS)
    return {
        "seconds": F.conv(timestamp_hex, 16, 10).cast("long"),
        "serial": F.conv(serial_hex, 16, -10).cast("long"),
    }


def _id_category_conditions() -> dict[str, Column]:
    """Return an inventory filter per category. ``held_back`` means already stored or duplicated."""
    has_id = F.col("serial").isNotNull()
    is_new = F.col("stored") == 0
    is_unique = F.col("copies") == 1
    return {
        "new": has_id & is_new,
        "new_repeated": has_id & is_new & ~is_unique,
        "held_back": has_id & ~(is_new & is_unique),
    }


def _build_id_inventory(
    documents: DataFrame, stored_votes: DataFrame, quarantined: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Build the id inventory and count the ids per category in a single scan of the dump.

    Each row counts an object id's occurrences in the dump (``copies``) and in the output
    (``stored``). Documents without an id are kept in full in the ``unidentified`` struct, so they
    can be quarantined directly from the inventory.
    """
    reason = F.when(F.col("_id").isNull(), "no _id").otherwise(
        "_id is not an object id"
    )
    record = F.struct(*_UNIDENTIFIED_SCHEMA.names)
    keyed = documents.withColumns(
        {**_split_object_id(), "given_id": F.col("_id"), "reason": reason}
    )
    dump_keys = keyed.select(
        *_ID_KEY, F.when(~_has_object_id(), record).alias("unidentified")
    )
    stored_keys = (
        stored_votes.withColumns(_split_object_id())
        .select(*_ID_KEY)
        .unionByName(
            quarantined.select(record.alias("unidentified")), allowMissingColumns=True
        )
    )
    all_keys = dump_keys.withColumn("is_stored", F.lit(False)).unionByName(
        stored_keys.withColumn("is_stored", F.lit(True))
    )
    key_counts = (
        all_keys.groupBy(*_ID_KEY, "unidentified")
        .agg(
            F.count_if(~F.col("is_stored")).alias("copies"),
            F.count_if("is_stored").alias("stored"),
        )
        .filter("copies > 0")
    )
    observation = Observation()
    metrics = (
        F.count_if(condition).alias(category)
        for category, condition in _id_category_conditions().items()
    )
    inventory = materialize(key_counts.observe(observation, *metrics))
    return inventory, observation.get


def _select_new_documents(
    documents: DataFrame, inventory: DataFrame, id_counts: dict[str, int]
) -> DataFrame:
    """Return one document for each object id that is not stored yet.

    Uses a semi join on the inventory's new ids or an anti join on its ``held_back`` ids, whichever
    set is smaller. This avoids shuffling the entire dump on both a first import and a re-import.
    """
    # Duplicates may be identical in every field, so only a row id can distribute them across tasks.
    keyed = documents.withColumns(
        {**_split_object_id(), "place": F.monotonically_increasing_id()}
    )

    def filter_by_category(how: str, category: str) -> DataFrame:
        ids = inventory.filter(_id_category_conditions()[category]).select(*_ID_KEY)
        return sparse_join(keyed, ids, _ID_KEY, how, spread_by="place").select(
            *documents.columns
        )

    if id_counts["new"] <= id_counts["held_back"]:
        return filter_by_category("left_semi", "new").dropDuplicates(["object_id"])
    unique_docs = filter_by_category("left_anti", "held_back")
    if not id_counts["new_repeated"]:
        return unique_docs
    return unique_docs.unionByName(
        filter_by_category("left_semi", "new_repeated").dropDuplicates(["object_id"])
    )
