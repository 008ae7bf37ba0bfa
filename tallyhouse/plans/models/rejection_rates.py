"""Ballot rejection rates per polling place, with empirical Bayes smoothing."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import REJECTED, has_known_validity
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

# Search bounds for each of the two prior parameters.
_SMALLEST, _LARGEST = 0.001, 10_000.0
_SCAN_POINTS = 24
_GOLDEN_SECTION_STEPS = 24
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@drops_spent_stages
def smoothed_rejection_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate each polling place's rejection rate, shrunk toward the overall rate.

    Raw rates are noisy for places with few ballots. The true rates are modeled with a beta prior
    whose ``alpha`` and ``beta`` are fitted across all places, then added to each place as
    pseudo-counts of rejected and accepted ballots.
    """
    has_location = F.col("voting_location").isNotNull()
    ballots = read_ballots(spark, source).filter(has_known_validity() & has_location)
    location_counts = materialize(
        ballots.groupBy("voting_location").agg(
            F.count("*").alias("ballots"),
            F.count_if(F.col("vote_valid") == REJECTED).alias("rejected"),
        )
    )
    alpha, beta = fit_beta_binomial(location_counts, "rejected", "ballots")
    rate = (F.col("rejected") + alpha) / (F.col("ballots") + alpha + beta)
    return location_counts.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "smoothed_rate": rate}
    )


def fit_beta_binomial(
    groups: DataFrame, successes_col: str, trials_col: str
) -> tuple[float, float]:
    """Fit beta-binomial parameters to the group counts by maximum likelihood.

    The likelihood depends only on the frequency of each success, failure and trial count.
    Non-negative integers summing to N have fewer than sqrt(2N) + 1 distinct values, so Spark
    reduces any number of groups to three small histograms and the driver optimizes over those.
    """
    counts = F.array(
        successes_col, F.col(trials_col) - F.col(successes_col), trials_col
    )
    unpivoted = groups.select(F.posexplode(counts).alias("kind", "value"))
    histograms = [[], [], []]
    for index, value, frequency in sorted(
        unpivoted.groupBy("kind", "value").count().collect()
    ):
        histograms[index].append((value, frequency))

    def sum_log_rising_factorials(index: int, base: float) -> float:
        log_gamma_base = math.lgamma(base)
        return sum(
            frequency * (math.lgamma(base + n) - log_gamma_base)
            for n, frequency in histograms[index]
        )

    def optimize_ratio(log_concentration: float) -> tuple[float, float, float]:
        """Maximize the likelihood for a fixed alpha + beta, where it is unimodal in their ratio."""
        concentration = math.exp(log_concentration)

        def to_alpha_beta(log_ratio: float) -> tuple[float, float]:
            return concentration / (1 + math.exp(-log_ratio)), concentration / (
                1 + math.exp(log_ratio)
            )

        def log_likelihood(log_ratio: float) -> float:
            return sum(
                sum_log_rising_factorials(index, base)
                for index, base in enumerate(to_alpha_beta(log_ratio))
            )

        min_parameter = max(_SMALLEST, concentration - _LARGEST)
        max_log_ratio = math.log((concentration - min_parameter) / min_parameter)
        log_ratio = _golden_section_search(
            log_likelihood, -max_log_ratio, max_log_ratio
        )
        return log_likelihood(log_ratio) - sum_log_rising_factorials(
            2, concentration
        ), *to_alpha_beta(log_ratio)

    # There may be several local maxima in alpha + beta, so bracket the best with a coarse grid.
    grid = np.linspace(math.log(2 * _SMALLEST), math.log(2 * _LARGEST), _SCAN_POINTS)
    best_index = int(np.argmax([optimize_ratio(point)[0] for point in grid]))
    low = grid[max(best_index - 1, 0)]
    high = grid[min(best_index + 1, _SCAN_POINTS - 1)]
    _, *parameters = optimize_ratio(
        _golden_section_search(lambda point: optimize_ratio(point)[0], low, high)
    )
    alpha, beta = np.clip(parameters, _SMALLEST, _LARGEST).tolist()
    return alpha, beta


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the point that maximizes a unimodal function, using golden-section search."""
    left = high - _GOLDEN_RATIO * (high - low)
    right = low + _GOLDEN_RATIO * (high - low)
    left_value = objective(left)
    right_value = objective(right)
    for _ in range(_GOLDEN_SECTION_STEPS):
        if left_value < right_value:
            low, left, left_value = left, right, right_value
            right = low + _GOLDEN_RATIO * (high - low)
            right_value = objective(right)
        else:
            high, right, right_value = right, left, left_value
            left = high - _GOLDEN_RATIO * (high - low)
            left_value = objective(left)
    return (low + high) / 2
