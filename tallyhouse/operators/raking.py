"""Raking (iterative proportional fitting) of sample weights to population margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import materialize


def rake(cells: DataFrame, margin_cols: Sequence[str], sweeps: int) -> DataFrame:
    """Add a ``weight`` column to a materialized table of ``sampled`` and ``population`` counts.

    Weights are initialized to the sampled counts. Each sweep iterates over the margin columns and
    scales each category's weights to sum to its population. Unsampled categories are skipped.

    Each sweep runs as one query of aggregations and joins, regardless of the number of cells. The
    joins have no hint, so Spark broadcasts the scale factors only after checking their size.
    """
    scale_factor = F.coalesce(
        F.try_divide(F.sum("population"), F.sum("weight")), F.lit(0.0)
    )
    cells = cells.withColumn("weight", F.col("sampled").cast("double"))
    for _ in range(sweeps):
        for margin_col in margin_cols:
            scale_factors = cells.groupBy(margin_col).agg(scale_factor.alias("_scale"))
            joined = join_null_safe(cells, scale_factors, [margin_col], "inner")
            cells = joined.withColumn("weight", F.col("weight") * F.col("_scale")).drop(
                "_scale"
            )
        cells = materialize(cells)
    return cells
