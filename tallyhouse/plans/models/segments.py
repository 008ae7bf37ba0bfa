"""Segmentation of polling places with k-means clustering."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ballot import FEMALE, REPUBLICAN, age
from tallyhouse.session import drops_spent_stages, materialize
from tallyhouse.sources.inputs import read_ballots
from tallyhouse.sources.store import Location

_LOCATION_COLUMN = "voting_location"
_FEATURE_COLUMNS = ("average_age", "female_share", "republican_share")

_PLACES_PER_TASK = 100_000
_MAX_FIT_ATTEMPTS = 10


@drops_spent_stages
def location_segments(
    spark: SparkSession, source: Location, segments: int = 4, min_ages: int = 10
) -> DataFrame:
    """Cluster polling places by average age, female share and Republican share using k-means.

    The features are standardized so they carry equal weight. Places with fewer than ``min_ages``
    non-null ages are excluded. Segments are numbered by ascending average age, and the result is
    deterministic across runs.
    """
    ballots = (
        read_ballots(spark, source)
        .filter(F.col(_LOCATION_COLUMN).isNotNull())
        .withColumn("age", age())
    )
    location_stats = materialize(
        ballots.groupBy(_LOCATION_COLUMN)
        .agg(
            F.count("age").alias("ages"),
            F.avg("age").alias("average_age"),
            (F.count_if(F.col("gender") == FEMALE) / F.count("*")).alias(
                "female_share"
            ),
            (F.count_if(F.col("party") == REPUBLICAN) / F.count("*")).alias(
                "republican_share"
            ),
        )
        .filter(F.col("ages") >= min_ages)
        .drop("ages")
    )
    row_count, distinct_count, *feature_stats = location_stats.agg(
        F.count("*"),
        F.count_distinct(*_FEATURE_COLUMNS),
        *[F.array(F.avg(c), F.stddev_pop(c)) for c in _FEATURE_COLUMNS],
    ).first()
    num_clusters = min(segments, distinct_count)
    if num_clusters < 2:
        return location_stats.withColumn("segment", F.lit(0))

    scaled_features = [
        (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    features = location_stats.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Initial centers are sampled by position, so partitioning and order must depend only on the data.
    repartitioned = features.repartition(
        math.ceil(row_count / _PLACES_PER_TASK), _LOCATION_COLUMN
    )
    model = _fit_kmeans(
        repartitioned.sortWithinPartitions(_LOCATION_COLUMN), num_clusters
    )

    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = F.lit([sorted(centers).index(center) for center in centers])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(features).select(*location_stats.columns, segment)


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with different initial centers if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=200, tol=1e-3
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} occupied segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
