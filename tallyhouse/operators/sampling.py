"""Reproducible stratified sampling with a fixed sample size per stratum."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def sample_bottom_k_per_stratum(
    df: DataFrame,
    strata: DataFrame,
    stratum_key: str,
    sort_key: str,
    quantile: Column,
    size: int,
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``sort_key`` per stratum, ranked in ``draw_number``.

    ``strata`` contains ``stratum_key`` and ``population``; rows in unlisted strata are ignored.
    ``quantile`` maps the sort key to [0, 1] and must be monotonically non-decreasing.

    Sort keys are uniformly distributed, so the lowest fall below a threshold derived from the
    population. Only those rows are shuffled and sorted. If a stratum yields too few rows, sampling
    is retried with a higher threshold, so the result is always exact.
    """
    if size < 1:
        raise ValueError("the sample size must be at least 1")
    strata = materialize(strata)
    target_count = strata.agg(F.sum(F.least("population", F.lit(size)))).first()[0] or 0
    eligible = lookup_join(df, strata, [stratum_key])
    draw_number = F.row_number().over(Window.partitionBy(stratum_key).orderBy(sort_key))
    oversample_size = size + 6 * math.sqrt(size) + 20
    while True:
        candidates = eligible.filter(quantile * F.col("population") <= oversample_size)
        ranked = candidates.withColumn("draw_number", draw_number)
        sample = materialize(ranked.filter(F.col("draw_number") <= size))
        if (
            sample.count() >= target_count
            or strata.filter(F.col("population") > oversample_size).isEmpty()
        ):
            return sample
        oversample_size *= 4
