"""Entity resolution for ballots and voter ids that may belong to the same person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import has_well_formed_id, encode_voter_id
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frequent import shared_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.names import (
    find_similar_name_pairs,
    has_name_and_birth_date,
    find_name_match_candidates,
)
from tallyhouse.session import (
    drops_spent_stages,
    materialize,
    run_concurrently,
    get_shuffle_partitions,
)
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_SPELLING_KEY = ["birth_date", "name"]
_IDS_PER_TILE = 256


@drops_spent_stages
def similar_voter_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Find every pair of voter ids with the same birth date and names within edit distance 1.

    Avoids a pairwise comparison of everyone who shares a birth date: name spellings are matched
    with an equi-join, and ids are paired only for matching spellings.
    """
    name = F.lower(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    ballots = read_ballots(spark, source).filter(
        has_well_formed_id() & has_name_and_birth_date()
    )
    voters = ballots.select("vote_id", "voter_id", "birth_date", name.alias("name"))
    candidates = find_name_match_candidates(voters, encode_voter_id())
    candidate_ids = materialize(
        candidates.select(*_SPELLING_KEY, "voter_id").distinct()
    )
    spellings = materialize(candidate_ids.groupBy(*_SPELLING_KEY).count())

    # The pair count is quadratic in the ids per spelling. Bounded-size buckets (tiles) distribute
    # pair generation across tasks, and hashing assigns ids to buckets without a sort.
    bucket_id = F.pmod(F.xxhash64("voter_id"), F.ceil(F.col("count") / _IDS_PER_TILE))
    buckets = materialize(
        lookup_join(candidate_ids, spellings, _SPELLING_KEY, spread_by="voter_id")
        .groupBy(*_SPELLING_KEY, bucket_id.alias("tile"))
        .agg(F.collect_list("voter_id").alias("ids"))
    )
    exact_matches = spellings.filter("count > 1").selectExpr(
        "birth_date", "name AS name_a", "name AS name_b", "0 AS distance"
    )
    matches = exact_matches.unionByName(
        find_similar_name_pairs(spellings).withColumn("distance", F.lit(1))
    )
    return _expand_to_id_pairs(matches, buckets)


def _expand_to_id_pairs(matches: DataFrame, buckets: DataFrame) -> DataFrame:
    """Expand matched spellings into voter id pairs, keeping the minimum edit distance per pair."""
    for side in "ab":
        ids = buckets.selectExpr(
            "birth_date", f"name AS name_{side}", f"ids AS ids_{side}"
        )
        matches = matches.join(ids, ["birth_date", f"name_{side}"])
    pairs = (
        matches.repartition(
            get_shuffle_partitions(buckets.sparkSession), "ids_a", "ids_b"
        )
        .select(F.explode("ids_a").alias("a"), "ids_b", "distance")
        .select("a", F.explode("ids_b").alias("b"), "distance")
        .filter("a < b OR (a > b AND distance > 0)")
    )
    return pairs.groupBy(
        F.least("a", "b").alias("voter_id_a"), F.greatest("a", "b").alias("voter_id_b")
    ).agg(F.min("distance").alias("distance"))


@drops_spent_stages
def voter_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster ballots that are transitively linked by voter id or by name and birth date.

    Each shared key is represented by its first ballot, called its hub. A ballot with both kinds of
    shared key forms an edge between two hubs, so connected components runs on a much smaller graph.
    ``cluster_id`` is the smallest vote_id in a cluster; singleton clusters are excluded.
    """
    first_name = normalize_text("first_name")
    # The length prefix prevents key collisions such as "ann|ajones" and "anna|jones".
    person_key = F.concat_ws(
        " ", "birth_date", F.length(first_name), first_name, normalize_text("last_name")
    )
    keys = materialize(
        read_ballots(spark, source).select(
            "vote_id",
            encode_voter_id().alias("id"),
            F.when(has_name_and_birth_date(), person_key).alias("person"),
        )
    )
    id_hubs, person_hubs = run_concurrently(
        spark,
        [partial(shared_keys, keys, key, f"{key}_hub") for key in ("id", "person")],
    )
    with_person_hub = lookup_join(keys, person_hubs, ["person"], "left")
    is_first_of_id = F.col("id").isNotNull() & (
        F.coalesce("id_hub", "vote_id") == F.col("vote_id")
    )
    linked_ballots = materialize(
        lookup_join(with_person_hub, id_hubs, ["id"], "left")
        .withColumn("node", F.coalesce("id_hub", "person_hub"))
        .filter(F.col("node").isNotNull())
        .select("vote_id", "node", "person_hub", is_first_of_id.alias("is_first_of_id"))
    )

    components = connected_components(
        linked_ballots.filter("node != person_hub"), "node", "person_hub"
    )
    members = lookup_join(linked_ballots, components, ["node"], "left").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("ballots"), F.count_if("is_first_of_id").alias("voter_ids")
    )
    return lookup_join(
        members.select("vote_id", "cluster_id"),
        materialize(cluster_sizes),
        ["cluster_id"],
    )
