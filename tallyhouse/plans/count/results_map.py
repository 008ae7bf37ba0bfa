"""Build the table used to render the results map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import REPUBLICAN
from tallyhouse.functions.text import party_label, format_plain_decimal
from tallyhouse.plans.count.states import state_results
from tallyhouse.sources.inputs import read_input, read_result
from tallyhouse.sources.store import Location, Store, open_store

_MAX_STATES_IN_ERROR = 10


class UnmappedStateError(LookupError):
    """Raised when a state has a result but no entry in the map's lookup table."""


def map_table(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish each state's abbreviation, colour code and hover label for the results map.

    A state missing from the lookup table is kept with a null abbreviation. With ``strict``, the
    job instead raises ``UnmappedStateError`` before overwriting ``map_table``.
    """
    store = open_store(spark, output)
    state_results(spark, source, store)
    return publish_map(read_input(spark, source, "state_lookup"), store, strict)


def publish_map(
    state_lookup: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Overwrite ``map_table`` with map data built from the stored ``election_results``."""
    abbreviations = state_lookup.select(F.col("name").alias("state"), "abbrev")
    joined = read_result(store, "election_results").join(abbreviations, "state", "left")
    if strict:
        unmatched = joined.filter(F.col("abbrev").isNull()).orderBy("state")
        if examples := [row.state for row in unmatched.take(_MAX_STATES_IN_ERROR)]:
            raise UnmappedStateError(
                f"state_lookup lacks states that have results, such as {examples}"
            )
    label = F.format_string(
        "%s: %s%%", party_label("party"), format_plain_decimal(F.col("percentage"))
    )
    map_df = joined.select(
        "state",
        "abbrev",
        "party",
        F.when(F.col("party") == REPUBLICAN, 0).otherwise(1).alias("party_code"),
        "percentage",
        label.alias("hover_text"),
    )
    return store.overwrite("map_table", map_df)
