"""Logistic regression on ballots with low- and high-cardinality categorical features.

Broad features, such as whether an id is well-formed, have a small, fixed set of categories and are
fitted jointly with Spark ML. Local features come from free text, such as the polling place, so
their cardinality grows with the data. Each local category shifts the log-odds according to its
excess of positive labels, with more shrinkage when the between-category variance is low. This needs
only an aggregation and a join, so no category is dropped and no task or model has to hold them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.frames import to_struct_type

# Prior variance of a category's effect on the log-odds.
_PRIOR_VARIANCE = 0.7**2
_MIN_VARIANCE = 1e-6
_MAX_LOG_ODDS = 20.0


def fit_and_score(
    ballots: DataFrame,
    is_held_out: Column,
    broad_features: Sequence[Column],
    local_features: Sequence[Sequence[Column]],
) -> DataFrame:
    """Return the held-out ballots with the predicted ``probability`` that their 0/1 ``label`` is 1.

    The model is trained on the remaining ballots, which are aggregated in a single pass into counts
    per feature combination. A local feature may span several columns, and null is treated as its
    own category. Categories unseen in training have no effect.
    """
    broad_keys = {
        f"_broad{i}": _category_hash(i, [col]) for i, col in enumerate(broad_features)
    }
    local_keys = {
        f"_local{i}": _category_hash(i, cols) for i, cols in enumerate(local_features)
    }
    keys = broad_keys | local_keys
    keyed_df = ballots.withColumns(keys)
    counts_df = keyed_df.groupBy(*keys).agg(
        F.count_if(~is_held_out).alias("trials"),
        F.count_if(~is_held_out & (F.col("label") == 1)).alias("ones"),
    )
    cells = materialize(counts_df).withColumn("_cell", F.xxhash64(*keys))

    baseline_df = materialize(_fit_broad(cells, list(broad_keys)))
    cells = lookup_join(
        cells.filter("trials > 0"), baseline_df, list(broad_keys), spread_by="_cell"
    )
    scored_df = lookup_join(keyed_df.filter(is_held_out), baseline_df, list(broad_keys))
    for key in local_keys:
        shifts = _fit_local(cells, key)
        cells = _apply_log_odds_shift(
            lookup_join(cells, shifts, [key], "left", spread_by="_cell")
        )
        scored_df = _apply_log_odds_shift(lookup_join(scored_df, shifts, [key], "left"))
    return scored_df.select(*ballots.columns, _probability().alias("probability"))


def _category_hash(feature_index: int, columns: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(feature_index), *columns, *map(F.isnull, columns))


def _fit_broad(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a ridge logistic regression and return ``_log_odds`` per broad feature combination."""
    groups_df = materialize(
        cells.groupBy(*keys).agg(
            F.sum("trials").alias("trials"), F.sum("ones").alias("ones")
        )
    ).withColumn("terms", F.array(*keys).cast("array<string>"))
    # One positive and one negative pseudo-observation, outside all real categories, keep the fit
    # finite if a label never occurs.
    pseudo_counts = to_struct_type(
        cells.sparkSession,
        [([], 1, 0), (["blank"], 1, 1)],
        "terms array<string>, trials bigint, ones bigint",
    )
    train_df = (
        groups_df.filter("trials > 0")
        .select(*pseudo_counts.columns)
        .union(pseudo_counts)
    )
    trials, positives = train_df.agg(F.sum("trials"), F.sum("ones")).first()
    fisher_information = positives * (trials - positives) / trials

    vectorize = (
        CountVectorizer(inputCol="terms", outputCol="features").fit(train_df).transform
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trials",
        linkPredictionCol="_log_odds",
        regParam=1 / (_PRIOR_VARIANCE * fisher_information),
        tol=1e-4,
    ).fit(vectorize(train_df.withColumn("label", F.col("ones") / F.col("trials"))))
    return model.transform(vectorize(groups_df)).select(*keys, "_log_odds")


def _probability() -> Column:
    clipped = F.least(
        F.greatest("_log_odds", F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped))


def _fit_local(cells: DataFrame, key: str) -> DataFrame:
    """Estimate each category's ``_shift``: the log ratio of observed to currently predicted odds.

    The ratio is smoothed with pseudo-counts at the predicted rate. The less the categories vary
    beyond sampling noise, the stronger the smoothing.
    """
    trials = F.col("trials")
    positives = F.col("ones")
    prob = F.col("chance")
    category_stats = materialize(
        cells.groupBy(key).agg(
            F.sum(trials).alias("trials"),
            F.sum(positives).alias("ones"),
            (F.sum(trials * _probability()) / F.sum(trials)).alias("chance"),
        )
    )
    binomial_var = trials * prob * (1 - prob)
    weight = 1 / (1 + binomial_var * _PRIOR_VARIANCE) ** 2
    excess_var = F.sum(weight * ((positives - trials * prob) ** 2 - binomial_var))
    [variance] = category_stats.agg(
        excess_var / (F.sum(weight * binomial_var**2) + 1)
    ).first()

    smoothing = 1 / (max(variance or 0, _MIN_VARIANCE) * prob * (1 - prob))
    odds_ratio = (positives / prob + smoothing) / (
        (trials - positives) / (1 - prob) + smoothing
    )
    return category_stats.select(key, F.log(odds_ratio).alias("_shift"))


def _apply_log_odds_shift(df: DataFrame) -> DataFrame:
    log_odds = F.col("_log_odds") + F.coalesce("_shift", F.lit(0.0))
    return df.withColumn("_log_odds", log_odds).drop("_shift")
