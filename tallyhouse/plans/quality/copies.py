"""Deduplication of vote documents stored more than once by repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import digest
from tallyhouse.operators.joins import sparse_join
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import flatten, read_input
from tallyhouse.sources.schemas import LEAF_PATHS
from tallyhouse.sources.store import Location, open_separate_output


@drops_spent_stages
def reloaded_votes(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Write a deduplicated vote table and return the removed duplicates.

    Duplicates match on all sixteen leaf fields; the earliest inserted row is kept. Documents are
    compared by SHA-256 digest, so the shuffle carries 32 bytes instead of each full document.
    """
    store = open_separate_output(spark, source, output)
    votes = read_input(spark, source, "votes")
    content_digest = digest(*LEAF_PATHS).alias("digest")
    digests = materialize(
        flatten(votes).select("vote_id", "inserted_at", content_digest)
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min(F.struct("inserted_at", "vote_id"))["vote_id"].alias("kept_vote_id"),
        F.count("*").alias("copies"),
    )
    duplicates = sparse_join(
        digests, materialize(digest_groups.filter("copies > 1")), ["digest"]
    )
    removed = materialize(
        duplicates.filter("vote_id != kept_vote_id").select(
            "vote_id", "kept_vote_id", "copies"
        )
    )
    removed_ids = removed.select("vote_id")
    store.overwrite("votes", sparse_join(votes, removed_ids, ["vote_id"], "left_anti"))
    return removed
