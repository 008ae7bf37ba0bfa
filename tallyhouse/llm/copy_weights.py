"""Downweight heavily duplicated documents so they do not dominate corpus statistics.

A document's fingerprints are its smallest clause hashes (a bottom-k sketch), most of which its
near duplicates share. A fingerprint is a heavy hitter if its documents make up too much of the
corpus. A document is downweighted only if most of its fingerprints are heavy hitters, so a common
header or footer is not penalized. Uses only built-in expressions and shuffles only fingerprints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import let, literal_array, text_or_empty

# Use integer weights so sums do not depend on row order.
FULL_WEIGHT = 1000

_EXTRA_CLAUSE_DELIMITERS = ",\n。"
_MIN_CLAUSE_BYTES = 24
_NUM_FINGERPRINTS = 5


def compute_duplicate_weight(docs: DataFrame, max_share: float) -> Column:
    """Return a row weight: ``FULL_WEIGHT``, or less if ``text`` is heavily duplicated in ``docs``.

    Exact or near duplicates that together exceed ``max_share`` of all bytes are downweighted to
    about that share, but never below the weight of one document. Weights are always positive, and
    null text is treated as empty. Runs one full scan of ``docs`` and collects only the top
    5 / ``max_share`` fingerprints, the maximum possible number of heavy hitters.
    """
    if not 0 < max_share <= 1:
        raise ValueError("the share of a group of copies must be in (0, 1]")
    # Add a null fingerprint to every document so its group sums to the total corpus size.
    fingerprint_col = F.explode(
        F.array_append(_clause_fingerprints(), F.lit(None).cast("long"))
    ).alias("mark")
    fingerprints = docs.select(
        fingerprint_col, F.octet_length(text_or_empty()).alias("size")
    )
    totals = fingerprints.groupBy("mark").agg(F.sum("size").alias("size"), F.count("*"))
    top_rows = totals.orderBy(F.desc("size"), "mark").take(
        math.ceil(_NUM_FINGERPRINTS / max_share) + 1
    )
    max_bytes = max_share * top_rows[0]["size"] if top_rows else 0
    heavy_hitter_weights = {
        fingerprint: math.ceil(FULL_WEIGHT * max(max_bytes / num_bytes, 1 / num_docs))
        for fingerprint, num_bytes, num_docs in top_rows[1:]
        if num_bytes > max_bytes and num_docs > 1
    }
    if not heavy_hitter_weights:
        return F.lit(FULL_WEIGHT)
    weight_map = F.map_from_arrays(
        literal_array(heavy_hitter_weights.keys(), "long"),
        literal_array(heavy_hitter_weights.values(), "int"),
    )
    weights = F.transform(
        _clause_fingerprints(),
        lambda fingerprint: F.coalesce(weight_map[fingerprint], F.lit(FULL_WEIGHT)),
    )
    return let(
        F.sort_array(weights),
        lambda sorted_weights: F.get(
            sorted_weights, F.shiftright(F.size(sorted_weights), 1)
        ),
    )


def _clause_fingerprints() -> Column:
    """Return the smallest clause hashes. Hashing the full text too guarantees at least one."""
    # Splitting on a single character avoids a much more expensive regex split.
    normalized = text_or_empty()
    for delimiter in _EXTRA_CLAUSE_DELIMITERS:
        normalized = F.replace(normalized, F.lit(delimiter), F.lit("."))
    clauses = F.filter(
        F.split(normalized, r"\."),
        lambda clause: F.octet_length(clause) >= _MIN_CLAUSE_BYTES,
    )
    hashes = F.transform(
        F.array_append(clauses, text_or_empty()), lambda clause: F.xxhash64(clause)
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _NUM_FINGERPRINTS)
