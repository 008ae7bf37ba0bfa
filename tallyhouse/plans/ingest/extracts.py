"""Vote extracts: a typed table for analysts and an anonymized public export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import VALID
from tallyhouse.functions.dates import parse_date_strict, parse_timestamp_strict
from tallyhouse.functions.text import is_not_blank
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import FolderStore, Location, open_folder

PUBLIC_BALLOTS = "public_ballots"

_PUBLIC_FIELDS = ("state", "voting_location", "vote_valid", "party")
_FOLDER_NAME_LENGTH = 40
_LINES_PER_CHUNK = 256


def votes_flat(spark: SparkSession, source: Location) -> DataFrame:
    """Flatten every vote into one typed row. Unparseable dates and timestamps become null."""
    typed_columns = {
        "voting_time": parse_timestamp_strict("voting_time"),
        "birth_date": parse_date_strict("birth_date"),
        "voting_date": parse_date_strict("voting_date"),
        "vote_valid": F.col("vote_valid").eqNullSafe(VALID),
    }
    ballots = read_ballots(spark, source)
    return ballots.withColumns(typed_columns).withColumnRenamed(
        "vote_valid", "is_valid"
    )


def export_public_ballots(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Export every ballot without personal fields as JSON Lines, partitioned by state.

    Rows are sorted because arrival order could reveal who cast which ballot. Identical rows are
    aggregated to a count before the shuffle and expanded after it. Returns ballot counts read back
    from the written files, matching what a consumer of the export would compute.
    """
    export_store = FolderStore(spark, open_folder(spark, output).root, "json")
    counts = read_ballots(spark, source).groupBy(*_PUBLIC_FIELDS).count()
    chunk_size = F.least(F.col("count") - F.col("chunk"), F.lit(_LINES_PER_CHUNK))
    export_rows = (
        counts.withColumn(
            "chunk", F.explode(F.expr(f"sequence(0, count - 1, {_LINES_PER_CHUNK})"))
        )
        # Range partitioning keeps small states in one file and splits large states and locations.
        .repartitionByRange(get_shuffle_partitions(spark), *_PUBLIC_FIELDS, "chunk")
        .withColumn("line", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*_PUBLIC_FIELDS)
        .withColumn("folder", _safe_folder_name())
        .sortWithinPartitions("folder", *_PUBLIC_FIELDS)
    )
    written = export_store.overwrite(PUBLIC_BALLOTS, export_rows, folders_by=["folder"])
    return written.groupBy(*_PUBLIC_FIELDS).agg(F.count("*").alias("ballots"))


def ballot_secrecy_risks(spark: SparkSession, source: Location) -> DataFrame:
    """List the groups in the public export that would reveal how someone voted.

    The export includes each ballot's state and polling place. If the ballots in such a group name
    only one party, anyone known to have voted there cannot have chosen another. ``ballots`` counts
    the ballots for that party, and ``all_ballots`` counts the whole group, including blank ballots.
    """
    non_blank_party = F.when(is_not_blank("party"), F.col("party"))
    groups = read_ballots(spark, source).groupBy(
        "state", "voting_location", non_blank_party.alias("party")
    )
    location_window = Window.partitionBy("state", "voting_location")
    party_counts = groups.agg(F.count("*").alias("ballots")).withColumns(
        {
            "all_ballots": F.sum("ballots").over(location_window),
            "parties": F.count("party").over(location_window),
        }
    )
    return party_counts.filter("parties = 1 AND party IS NOT NULL").drop("parties")


def _safe_folder_name() -> Column:
    """Build a readable, filesystem-safe name, with a hash to avoid collisions between states."""
    state = F.col("state")
    sanitized = F.left(
        F.regexp_replace(state, "[^A-Za-z0-9]", "_"), F.lit(_FOLDER_NAME_LENGTH)
    )
    return F.coalesce(
        F.concat(sanitized, F.lit("-"), F.hex(F.xxhash64(state))), F.lit("no_state")
    )
