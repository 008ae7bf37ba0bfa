"""Judging documents by how much more they resemble trusted text than the corpus at large.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
counted from trusted documents and one from all documents, and a document's score is the mean
log-likelihood ratio of its n-grams. See Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Everything is a built-in expression, and no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.copy_weights import FULL_WEIGHT, compute_duplicate_weight
from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    index_range,
    literal_array,
    restore_original_columns,
    pack_original_columns,
    text_or_empty,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

# Runs of letters and digits, or of punctuation: junk shows most in the second kind.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"

# Added to the observed and to the expected count of a bucket, so that rare buckets say little.
_PRIOR_COUNT = 2 * FULL_WEIGHT


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 10_000,
    max_trusted: int = 500_000,
    max_copy_share: float = 0.002,
) -> list[float]:
    """For each bucket, the smoothed log of its probability in trusted text over that in ``docs``.

    ``trusted`` lists doc_ids of ``docs``. The corpus is counted whole; the target is fitted on all
    of these ids or, beyond ``max_trusted``, on about that many, chosen by hash. Null and unknown
    ids are ignored. Without any trusted text all ratios are zero, and the model rejects nothing.

    A group of exact or near copies counts for about ``max_copy_share`` of the corpus at most.
    Otherwise it would make its own n-grams look like junk, and all other junk look better. The
    default is sized for a text of fifty words, whose weight falls on a hundredth of the buckets
    and raises them by a fifth.
    """
    ids = trusted.select("doc_id").dropna()
    is_drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(ids.count(), 1))) < max_trusted
    flags = materialize(
        ids.filter(is_drawn).distinct().withColumn("trusted", F.lit(True))
    )
    flagged = lookup_join(
        docs.select("doc_id", text_or_empty()), flags, ["doc_id"], "left", "text"
    )
    weighed = with_columns_evaluated_once(
        flagged,
        tokens=_extract_tokens(),
        weight=compute_duplicate_weight(docs, max_copy_share),
    )
    tokens = weighed.select("*", F.posexplode("tokens"))
    successor = F.hash(F.get("tokens", F.col("pos") + 1))
    both = F.array(*_ngram_buckets(F.hash("col"), successor, buckets))
    grams = tokens.select("trusted", "weight", F.explode(both).alias("bucket"))
    if_trusted = F.when(F.col("trusted"), F.col("weight")).otherwise(0)
    counts = grams.groupBy("bucket").agg(F.sum("weight"), F.sum(if_trusted)).collect()

    ratios = [0.0] * buckets
    share = sum(target for _, _, target in counts) / max(
        1, sum(raw for _, raw, _ in counts)
    )
    for bucket, raw, target in counts:
        ratios[bucket] = math.log(
            (target + _PRIOR_COUNT) / (raw * share + _PRIOR_COUNT)
        )
    return ratios


def assess_quality(
    docs: DataFrame,
    log_ratios: list[float],
    min_score: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """The rows of ``docs`` with their measures and verdict, replacing columns of the same names.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their code points;
    - ``n_symbols``: characters out of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in a three-word window that the text holds more than once;
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated;
    - ``score``: the mean of ``log_ratios`` over the text's n-grams, 0 if it has none;
    - ``kept``: not ``base_failed``, and a score of ``min_score`` or more.

    Ordinary text scores near zero at any corpus size. The default rejects text whose n-grams are
    on average a third less likely in trusted text than in the corpus.

    Each row is judged by its whole text alone, so ids may be null and rows may repeat. A null text
    is empty and fails. An empty table gives no rows.
    """
    text, lines = F.col("text"), F.col("lines")
    work = with_columns_evaluated_once(
        pack_original_columns(docs),
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, _SYMBOL_PATTERN, "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    work = _with_repeat_words(work).select(
        "original",
        "text",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )

    ratios = literal_array(log_ratios, "double")

    def ratios_at(token: Column, at: Column) -> Column:
        successor = F.coalesce(F.get("hashes", at + 1), F.hash(F.lit(None)))
        unigram, bigram = _ngram_buckets(token, successor, len(log_ratios))
        return F.get(ratios, unigram) + F.get(ratios, bigram)

    total = F.aggregate(
        F.transform("hashes", ratios_at), F.lit(0.0), lambda a, b: a + b
    )
    repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    work = with_columns_evaluated_once(
        work, hashes=F.transform(_extract_tokens(), lambda token: F.hash(token))
    ).withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | repetitive,
            "score": total / F.greatest(2 * F.size("hashes"), F.lit(1)),
        }
    )
    work = work.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )
    return restore_original_columns(
        work, {name: F.col(name) for name in (*counts, "base_failed", "kept", "score")}
    )


def _extract_tokens() -> Column:
    return F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, successor: Column, buckets: int
) -> tuple[Column, Column]:
    """From the hashes of a token and of the next, the buckets of the unigram and of the bigram."""
    pair = token.bitwiseXOR(F.shiftleft(successor, 1))
    return F.pmod(token, F.lit(buckets)), F.pmod(pair, F.lit(buckets))


def _with_repeat_words(work: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, in n log n steps for a text of n ``words``.

    Each window becomes one number with its hash above its position. Sorting brings equal windows
    together, and neighbours with one hash are confirmed word by word.
    """
    words = F.col("words")
    windows = F.col("windows")
    mask = F.col("mask")

    def window(at: Column) -> list[Column]:
        return [F.get(words, at + step) for step in range(3)]

    def numbered(at: Column) -> Column:
        second, third = (
            F.shiftleft(F.get("hashes", at + step), step) for step in (1, 2)
        )
        mixed = F.get("hashes", at).bitwiseXOR(second).bitwiseXOR(third)
        # Numbers that cannot be null are sorted several times faster.
        return F.coalesce(mixed.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(at), F.lit(0))

    def position(rank: Column) -> Column:
        return F.get(windows, rank).bitwiseAND(mask).cast("int")

    def equals_next(rank: Column) -> Column:
        differing_bits = F.get(windows, rank).bitwiseXOR(F.get(windows, rank + 1))
        same_words = F.array(*window(position(rank))) == F.array(
            *window(position(rank + 1))
        )
        return (differing_bits.bitwiseOR(mask) == mask) & same_words

    def covered(rank: Column) -> Column:
        return F.array(
            *(position(rank + side) + step for side in (0, 1) for step in range(3))
        )

    work = with_columns_evaluated_once(
        work,
        hashes=F.transform(words, lambda word: F.xxhash64(word)),
        mask=F.pow(2, F.ceil(F.log2(F.size(words) + 1))).cast("long") - 1,
    )
    work = with_columns_evaluated_once(
        work,
        windows=F.sort_array(F.transform(index_range(F.size(words) - 2), numbered)),
    )
    repeats = F.filter(index_range(F.size(windows) - 1), equals_next)
    count = F.size(F.array_distinct(F.flatten(F.transform(repeats, covered))))
    return work.withColumn("n_repeat_words", count)
