"""Vote share projections from partial returns and each state's historical two-party share.

A state's Republican share is modelled as its historical share plus a national trend and a
state-level random effect. The trend has an intercept (the national swing) and a slope, which
measures how much historical differences between states have shrunk or grown. This is the
small-area model of Fay and Herriot (1979): estimates for states with few returns shrink towards
their history and the national trend, while those with many rely on their own returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOTE_VARIANCE = 0.25

_EVEN_SHARE = 0.5

# Prior standard deviations: 0.25 for the slope, and five points each for the swing and the state
# effects. The prior on the state effects has the weight of two fully counted states.
_PRIOR_SLOPE_VARIANCE = 0.25**2
_PRIOR_VARIANCE = 0.05**2
_PRIOR_STATES = 2
_MIN_VARIANCE = 0.02**2

# For states with no historical share, use the typical variance of states around an even split.
_NO_HISTORY_VARIANCE = 0.15**2


def with_expected_share(states: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each state's historical Republican share, defaulting to 0.5 if unknown."""
    return _with_history(states, weights).drop("_doubt")


def clamp_share(share: Column) -> Column:
    """Clamp a modelled share to [0, 1]."""
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def project_shares(returns: DataFrame, weights: DataFrame) -> DataFrame:
    """Fit the model separately for each ``as_of``, given one row per state.

    Input rows contain ``republican`` and ``democrat`` vote counts. Adds ``expected_share``,
    ``projected_share`` and two components of the projection's uncertainty: ``shared_error``, the
    standard deviation of the error common to all states, and the state-specific ``own_variance``.
    """
    votes, deviation = F.col("_votes"), F.col("_gap")
    observed_deviation = F.try_divide("republican", votes) - F.col("expected_share")
    deviations = (
        _with_history(returns, weights)
        .withColumn("_votes", F.col("republican") + F.col("democrat"))
        .withColumn("_gap", F.coalesce(observed_deviation, F.lit(0.0)))
    )

    # Estimate the between-state variance from an initial fit's residuals, minus sampling variance.
    noise_variance = F.try_divide(F.lit(VOTE_VARIANCE), votes) + F.col("_doubt")
    weight = F.col("_precision") ** 2
    prior_weight = _PRIOR_STATES / _PRIOR_VARIANCE**2
    weighted_excess = F.coalesce(
        _sum_over_states(
            weight * ((deviation - F.col("_trend")) ** 2 - noise_variance)
        ),
        F.lit(0.0),
    )
    state_variance = (weighted_excess + prior_weight * _PRIOR_VARIANCE) / (
        _sum_over_states(weight) + prior_weight
    )
    initial_fit = _with_trend(deviations, F.lit(_PRIOR_VARIANCE))
    final_fit = _with_trend(
        initial_fit, F.greatest(state_variance, F.lit(_MIN_VARIANCE))
    )

    shrinkage = 1 - F.col("_spread") * F.col("_precision")
    share = (
        F.col("expected_share")
        + (1 - shrinkage) * deviation
        + shrinkage * F.col("_trend")
    )
    return final_fit.select(
        *returns.columns,
        "expected_share",
        clamp_share(share).alias("projected_share"),
        (shrinkage / F.sqrt("_swing_precision")).alias("shared_error"),
        (shrinkage * F.col("_spread")).alias("own_variance"),
    )


def _with_history(states: DataFrame, weights: DataFrame) -> DataFrame:
    joined = states.join(weights.select("state", "w0"), "state", "left")
    history_cols = {
        "expected_share": F.coalesce("w0", F.lit(_EVEN_SHARE)),
        "_doubt": F.when(F.col("w0").isNull(), _NO_HISTORY_VARIANCE).otherwise(0.0),
    }
    return joined.withColumns(history_cols).drop("w0")


def _sum_over_states(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("as_of"))


def _with_trend(deviations: DataFrame, state_variance: Column) -> DataFrame:
    """Regress state deviations on historical share, given the between-state variance."""
    votes = F.col("_votes")
    deviation = F.col("_gap")
    expected_share = F.col("expected_share")
    precision = F.col("_precision")
    centred_share = F.col("_lean")
    mean_share = F.try_divide(
        _sum_over_states(precision * expected_share), _sum_over_states(precision)
    )
    swing = _sum_over_states(precision * deviation) / F.col("_swing_precision")
    slope_precision = (
        _sum_over_states(precision * centred_share * centred_share)
        + 1 / _PRIOR_SLOPE_VARIANCE
    )
    slope = _sum_over_states(precision * centred_share * deviation) / slope_precision
    return (
        deviations.withColumn("_spread", state_variance + F.col("_doubt"))
        .withColumn("_precision", votes / (VOTE_VARIANCE + votes * F.col("_spread")))
        .withColumn("_lean", expected_share - F.coalesce(mean_share, expected_share))
        .withColumn(
            "_swing_precision", _sum_over_states(precision) + 1 / _PRIOR_VARIANCE
        )
        .withColumn("_trend", swing + slope * centred_share)
    )
