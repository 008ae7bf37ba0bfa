"""Probabilistic record linkage to find ballots cast by the same voter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import encode_voter_id
from tallyhouse.functions.dates import parse_date_strict
from tallyhouse.functions.text import digest, normalize_or_null
from tallyhouse.operators.blocking import field_mask, generate_candidate_pairs
from tallyhouse.operators.frequent import shared_keys
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.operators.linkage import (
    LEVEL_NAMES,
    agreement_level,
    fit_match_log_odds,
)
from tallyhouse.operators.names import (
    find_similar_name_pairs,
    find_name_match_candidates,
)
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_MATCH_FIELDS = ("voter_id", "first_name", "last_name", "birth_date", "address")

# Two ballots are a candidate pair if they agree on every field of at least one rule.
_BLOCKING_RULES = (
    ("voter_id",),
    ("first_name", "last_name", "birth_date"),
    ("first_name", "last_name", "address"),
    ("birth_date", "address"),
)
_BALLOTS_PER_RANDOM_BUCKET = 1000


@drops_spent_stages
def voter_match_scores(
    spark: SparkSession, source: Location, largest_block: int = 50
) -> DataFrame:
    """Estimate the probability that two ballots belong to one voter, using an unsupervised model.

    Exact duplicates are paired with their first occurrence, which represents them in blocking.
    Distinct records are paired if they share a voter ID, two of name, birth date and address, or
    a birth date with names one edit apart. Blocks with more than ``largest_block`` records are
    split on the remaining fields before pairing. Each output row contains the agreement level of
    every field and the ``match_probability``.
    """
    records = materialize(_normalize_records(read_ballots(spark, source)))
    duplicate_pairs = materialize(_find_exact_duplicates(records))
    duplicate_ids = duplicate_pairs.selectExpr("vote_id_b AS vote_id")
    deduplicated = sparse_join(records, duplicate_ids, ["vote_id"], "left_anti")
    block_members = _block_by_rule(deduplicated).unionByName(
        _block_by_spelling(deduplicated)
    )
    pairs = materialize(
        generate_candidate_pairs(block_members, _MATCH_FIELDS, largest_block)
        .distinct()
        .union(duplicate_pairs)
    )
    candidates = materialize(_compare_pairs(_with_records(pairs, records)))
    ballot_count = records.count()
    random_pairs = _compare_pairs(_sample_random_pairs(records, ballot_count))
    log_odds = fit_match_log_odds(candidates, random_pairs, _MATCH_FIELDS, ballot_count)
    return candidates.select(
        "vote_id_a",
        "vote_id_b",
        *[
            F.lit(LEVEL_NAMES)[F.col(field)].alias(f"{field}_agreement")
            for field in _MATCH_FIELDS
        ],
        log_odds.alias("log_odds"),
        (1 / (1 + F.exp(-log_odds))).alias("match_probability"),
    )


def _normalize_records(ballots: DataFrame) -> DataFrame:
    """Normalize the identifying fields, replacing placeholders and unparseable values with null."""
    separator = F.lit("\n")
    town = F.concat(normalize_or_null("city"), separator, normalize_or_null("state"))
    return ballots.withColumn("town", town).select(
        "vote_id",
        encode_voter_id().alias("voter_id"),
        normalize_or_null("first_name").alias("first_name"),
        normalize_or_null("last_name").alias("last_name"),
        F.when(parse_date_strict("birth_date").isNotNull(), F.col("birth_date")).alias(
            "birth_date"
        ),
        F.concat(normalize_or_null("street"), separator, "town").alias("address"),
        "town",
    )


def _has_all_fields(rule: tuple[str, ...]) -> Column:
    return F.least(F.lit(True), *map(F.isnotnull, rule))


def _find_exact_duplicates(records: DataFrame) -> DataFrame:
    """Pair each duplicate with its first occurrence, if it has all fields of a blocking rule."""
    matchable = records.filter(F.greatest(*map(_has_all_fields, _BLOCKING_RULES)))
    # Prefilter on a 64-bit hash so only likely duplicates are shuffled with a full digest.
    keyed = matchable.withColumn("key", F.xxhash64(*_MATCH_FIELDS, "town"))
    duplicate_keys = materialize(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates = sparse_join(keyed, duplicate_keys, ["key"], "left_semi")
    with_string_ids = candidates.withColumn(
        "voter_id", F.col("voter_id").cast("string")
    )
    digests = materialize(
        with_string_ids.select(
            "vote_id", digest(*_MATCH_FIELDS, "town").alias("record")
        )
    )
    linked = lookup_join(
        digests, shared_keys(digests, "record", "vote_id_a"), ["record"]
    )
    return linked.filter("vote_id_a < vote_id").selectExpr(
        "vote_id_a", "vote_id AS vote_id_b"
    )


def _hash_or_null(field: str) -> Column:
    return F.when(F.isnotnull(field), F.xxhash64(field))


def _build_block_members(
    records: DataFrame, family_id: Column, agreement_mask: Column
) -> DataFrame:
    """Build the input rows for ``generate_candidate_pairs``, with the match fields hashed."""
    hashes = [_hash_or_null(field).alias(field) for field in _MATCH_FIELDS]
    members = records.select(
        "vote_id", *hashes, family_id.alias("family"), agreement_mask.alias("agree")
    )
    return members.filter("agree IS NOT NULL")


def _block_by_rule(records: DataFrame) -> DataFrame:
    masks = [
        F.when(_has_all_fields(rule), field_mask(_MATCH_FIELDS, rule))
        for rule in _BLOCKING_RULES
    ]
    return _build_block_members(
        records, F.lit(0).cast("long"), F.explode(F.array(*masks))
    )


def _block_by_spelling(records: DataFrame) -> DataFrame:
    """Build a block for each pair of names one edit apart, containing the records of both."""
    join_keys = ["birth_date", "name"]
    with_full_name = records.withColumn(
        "name", F.concat("first_name", F.lit(" "), "last_name")
    )
    voters = with_full_name.select("vote_id", *join_keys).dropna()
    candidates = (
        find_name_match_candidates(voters, F.xxhash64("name"))
        .select(*join_keys)
        .distinct()
    )
    name_blocks = find_similar_name_pairs(materialize(candidates)).select(
        "birth_date",
        F.explode(F.array("name_a", "name_b")).alias("name"),
        F.xxhash64("name_a", "name_b").alias("family"),
    )
    matched = sparse_join(with_full_name, materialize(name_blocks), join_keys)
    return _build_block_members(
        matched, F.col("family"), F.lit(field_mask(_MATCH_FIELDS, ["birth_date"]))
    )


def _with_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join each pair to its two records, added as structs ``a`` and ``b``."""
    ids = pairs.select(
        F.explode(F.array("vote_id_a", "vote_id_b")).alias("vote_id")
    ).distinct()
    paired_records = materialize(sparse_join(records, ids, ["vote_id"], "left_semi"))
    for side, other_side in ("ab", "ba"):
        join_key = f"vote_id_{side}"
        lookup = paired_records.select(
            F.col("vote_id").alias(join_key), F.struct("*").alias(side)
        )
        pairs = lookup_join(
            pairs, lookup, [join_key], spread_by=f"vote_id_{other_side}"
        )
    return pairs


def _sample_random_pairs(records: DataFrame, ballot_count: int) -> DataFrame:
    """Hash the records into small buckets and pair each with the previous one in its bucket.

    Addresses and towns are only compared for equality, so they are hashed to reduce shuffle size.
    """
    id_hash = F.xxhash64("vote_id")
    bucket = F.pmod(id_hash, F.lit(ballot_count // _BALLOTS_PER_RANDOM_BUCKET + 1))
    hashed = records.withColumns(
        {field: _hash_or_null(field) for field in ("address", "town")}
    )
    bucketed = hashed.withColumn("pile", bucket).repartition("pile")
    previous_record = F.lag("a").over(
        Window.partitionBy("pile").orderBy(id_hash, "vote_id")
    )
    pairs = bucketed.withColumn("a", F.struct(*records.columns)).withColumn(
        "b", previous_record
    )
    return pairs.filter(F.col("b").isNotNull())


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")

    def is_within_edit_distance(field: str, max_distance: int) -> Column:
        return F.levenshtein(a[field], b[field], max_distance) >= 0

    is_close = {
        "voter_id": F.lit(False),
        "first_name": is_within_edit_distance("first_name", 2),
        "last_name": is_within_edit_distance("last_name", 2),
        "birth_date": is_within_edit_distance("birth_date", 1),
        "address": a["town"] == b["town"],
    }
    return pairs.select(
        a["vote_id"].alias("vote_id_a"),
        b["vote_id"].alias("vote_id_b"),
        *[
            agreement_level(a[field], b[field], is_close[field]).alias(field)
            for field in _MATCH_FIELDS
        ],
    )
