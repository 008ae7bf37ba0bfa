"""Detect license notices anywhere in a text, using only built-in Spark expressions.

Texts and templates are split into overlapping windows of word shingles. Text windows are joined on
their MinHash bands to a broadcast index of template windows. Each hit gives a candidate template
and start offset, which is verified by the exact fraction of the template's shingles in that
passage. Only these short passages are shuffled. Each index has a row limit; if the templates exceed
it, they are split across several indexes and the texts are scanned once per index.
"""

from __future__ import annotations

import json
import math
import random
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import index_range
from tallyhouse.llm.license_templates import CATEGORIES, COMMON_LICENSES, Template
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import drops_spent_stages, materialize

_TOKEN_PATTERN = r"[a-z\p{L}\p{N}]+"

# A shingle is two words and a window is four shingles; a text's windows overlap by half.
_WINDOW_SIZE = 4
_STRIDE = 2
_ROWS_PER_BAND = 2

# The shortest template (two shingles) fits entirely in some window. For a longer template with
# containment of at least 0.75, some window matches three of four shingles. In both cases, a text
# window and a template window have a Jaccard similarity of at least 0.5.
_MIN_SHARED_SHINGLES = 2
_MIN_CONTAINMENT = 0.75
_WINDOW_SIMILARITY = _MIN_SHARED_SHINGLES / _WINDOW_SIZE

# Fraction of the template length added to each end of a passage, to allow for inserted words.
_SLACK = 0.2
_HASH_MASK = (1 << 31) - 1


def required_band_count(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the fewest LSH bands that keep misses at ``similarity`` within ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log(1 - similarity**rows_per_band)
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_containment: float = 0.85,
    miss_probability: float = 0.001,
    index_rows: int = 300_000,
) -> DataFrame:
    """Return (doc_id, text_hash, license, category, start_word, end_word, containment) per match.

    Words are runs of letters and digits, lowercased and indexed from 0. A passage matches if it
    contains at least ``min_containment`` of a template's shingles. The band count is chosen so
    that a match is missed with probability at most ``miss_probability``. Overlapping matches are
    deduplicated by highest containment, then longest span, then license name.

    ``index_rows`` limits the size of each broadcast, at about 100 bytes per row, and does not
    affect the result. A template takes one row per word and band, and is rejected if it alone
    exceeds the limit. The cost of a match is quadratic in template length, so prefer distinctive
    paragraphs to full license texts.

    Texts are never truncated; null and empty texts have no matches. Rows with the same id (which
    may be null) and the same text are counted once. Other columns are ignored.
    """
    if not _MIN_CONTAINMENT <= min_containment <= 1:
        raise ValueError(f"the containment must be between {_MIN_CONTAINMENT} and 1")
    num_bands = required_band_count(
        _WINDOW_SIMILARITY, _ROWS_PER_BAND, miss_probability
    )
    *earlier_dfs, last_df = [
        _score_candidate_passages(docs, batch, num_bands).filter(
            F.col("containment") >= min_containment
        )
        for batch in _batch_templates(templates, index_rows // num_bands)
    ]
    return _deduplicate_overlapping_matches(
        reduce(DataFrame.union, map(materialize, earlier_dfs), last_df)
    )


@drops_spent_stages
def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = COMMON_LICENSES
) -> DataFrame:
    """Summarize ``find_licenses`` as (doc_id, n_matches, licenses, category) per row of ``docs``.

    ``licenses`` is a sorted, comma-separated list of names, and ``category`` is the most
    restrictive among them. A text with no matches, including a null text, gets an empty
    ``licenses`` and a null category. Each row gets the result for its own text, even if ids are
    null or duplicated. Empty input returns no rows.
    """
    join_keys = ["doc_id", "text_hash"]
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    summary = (
        find_licenses(docs, templates)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_matches"),
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
            F.max_by("category", category_rank).alias("category"),
        )
    )
    hashed_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined_df = lookup_join(
        hashed_df, materialize(summary), join_keys, "left", spread_by="doc_id"
    )
    return joined_df.drop("text_hash").fillna({"n_matches": 0, "licenses": ""})


def _batch_templates(
    templates: Sequence[Template], max_words: int
) -> Iterator[list[Template]]:
    """Yield one or more batches of templates, each with at most ``max_words`` words."""
    batch, batch_words = [], 0
    for template in templates:
        word_count = len(re.findall(r"[^\W_]+", template.text))
        if word_count <= _MIN_SHARED_SHINGLES:
            raise ValueError(
                f"a template needs three words at least: {template.text!r}"
            )
        if word_count > max_words:
            raise ValueError(
                f"a template of {template.license} has over {max_words} words"
            )
        if batch_words + word_count > max_words:
            yield batch
            batch, batch_words = [], 0
        batch.append(template)
        batch_words += word_count
    yield batch


def _score_candidate_passages(
    docs: DataFrame, templates: Sequence[Template], num_bands: int
) -> DataFrame:
    """Find candidate passages by LSH banding and score each by containment of its template."""
    templates_df = _build_template_table(docs.sparkSession, templates)
    index = _banded_windows(templates_df, num_bands, 1, last_holds=_WINDOW_SIZE).select(
        "band_key",
        "template",
        F.size("words").alias("length"),
        F.col("at").alias("template_at"),
        F.array_compact(F.array(*_shingle_columns())).alias("template_window"),
    )

    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _extract_words().alias("words")
    )
    windows = _banded_windows(
        texts, num_bands, _STRIDE, last_holds=_MIN_SHARED_SHINGLES
    )
    # Each shingle shared by the two windows implies a start offset for the template in the text.
    start_offsets = [
        (F.col("at") + i + 1 - F.col("template_at"))
        - F.nullifzero(F.array_position("template_window", shingle)).cast("int")
        for i, shingle in enumerate(_shingle_columns())
    ]
    num_shared = sum(offset.isNotNull().cast("int") for offset in start_offsets)
    hits = windows.join(F.broadcast(index), "band_key").filter(
        num_shared >= _MIN_SHARED_SHINGLES
    )
    hits = hits.withColumn("start", F.coalesce(*start_offsets))

    start = F.col("start")
    slack = (F.col("length") * _SLACK).cast("int")
    passage_start = F.greatest(start - slack, F.lit(0))
    candidates = hits.select(
        "doc_id",
        "text_hash",
        "template",
        F.greatest(start, F.lit(0)).alias("start_word"),
        F.least(start + F.col("length"), F.size("words")).alias("end_word"),
        F.slice(
            "words", passage_start + 1, start + F.col("length") + slack - passage_start
        ).alias("passage"),
    ).distinct()

    template_shingles = templates_df.select(
        "template", "license", "category", _shingles("words").alias("wanted")
    )
    containment = F.size(F.array_intersect("wanted", _shingles("passage"))) / F.size(
        "wanted"
    )
    scored_df = candidates.join(F.broadcast(template_shingles), "template").withColumn(
        "containment", containment
    )
    return scored_df.select(
        "doc_id",
        "text_hash",
        "license",
        "category",
        "start_word",
        "end_word",
        "containment",
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    json_col = F.lit(json.dumps([template._asdict() for template in templates]))
    parsed = F.from_json(
        json_col, "array<struct<license: string, category: string, text: string>>"
    )
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("template", "fields")
    )
    return df.select("template", "fields.*").withColumn("words", _extract_words())


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _shingles(words_col: str) -> Column:
    """Return the distinct shingles of a word array column, as strings."""
    bigrams = F.transform(
        index_range(F.size(words_col) - 1),
        lambda i: F.concat_ws(" ", F.get(words_col, i), F.get(words_col, i + 1)),
    )
    return F.array_distinct(bigrams)


def _shingle_columns() -> list[Column]:
    return [F.col(f"shingle_{i}") for i in range(_WINDOW_SIZE)]


def _banded_windows(
    df: DataFrame, num_bands: int, stride: int, last_holds: int
) -> DataFrame:
    """Return a row per ``words`` window and band, with ``at``, shingle hashes and ``band_key``.

    This avoids higher-order functions, so whole-stage codegen fuses it with the downstream join
    into one loop and a text's word array is not copied for each output row.
    """
    starts = index_range(F.greatest(F.size("words") - last_holds, F.lit(1)), stride)
    windows = df.withColumn("at", F.explode(starts))
    words = [F.get("words", F.col("at") + i) for i in range(_WINDOW_SIZE + 1)]
    shingle_hashes = {
        f"shingle_{i}": F.when(
            pair[1].isNotNull(), F.xxhash64(*pair).bitwiseAND(_HASH_MASK)
        )
        for i, pair in enumerate(pairwise(words))
    }

    # Multiplying by an odd number permutes the hashes; each band row gets its own multiplier.
    rng = random.Random(0)
    multipliers = [
        [rng.getrandbits(31) | 1 for _ in range(_ROWS_PER_BAND)]
        for _ in range(num_bands)
    ]
    banded = windows.withColumns(shingle_hashes).withColumn(
        "band", F.explode(F.lit(multipliers))
    )
    minhashes = [
        F.least(
            *(
                (col * F.get("band", row)).bitwiseAND(_HASH_MASK)
                for col in _shingle_columns()
            )
        )
        for row in range(_ROWS_PER_BAND)
    ]
    return banded.withColumn("band_key", F.xxhash64(*minhashes))


def _deduplicate_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match in each group of transitively overlapping matches."""
    partition_keys = ["doc_id", "text_hash"]
    position_window = Window.partitionBy(*partition_keys).orderBy("start_word")
    prev_max_end = F.max("end_word").over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.coalesce(prev_max_end <= F.col("start_word"), F.lit(True)),
        F.col("start_word"),
    )
    grouped = matches.withColumn("opens", group_start).withColumn(
        "chain", F.max("opens").over(position_window)
    )
    rank_window = Window.partitionBy(*partition_keys, "chain").orderBy(
        F.desc("containment"),
        F.col("start_word") - F.col("end_word"),
        "license",
        "start_word",
    )
    ranked = grouped.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter("place = 1").select(*matches.columns)
