"""Weighted k-means over pre-aggregated points."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
)

from quillwake.session import materialize

log = logging.getLogger(__name__)

_MEAN_PARTS = 8
_PARTS_PER_ARRAY = 100_000


def fit_kmeans(
    points: DataFrame, n_clusters: int, n_runs: int = 1, max_iterations: int = 100
) -> KMeansModel | None:
    """Return the lowest-cost model of `n_runs` seeded fits, or None if `points` is empty.

    Each row has `features` and is weighted by `count`. Spark ignores weights when initializing
    centroids, which favors rare outliers. To compensate, points are replicated in proportion to
    their weight, a few times on average, and the weight is split evenly across the replicas.
    """
    points = materialize(points.select("features", "count"), "points")
    (mean_count,) = points.agg(avg("count")).first()
    if mean_count is None:
        return None
    n_replicas = ceil(col("count") / mean_count * _MEAN_PARTS)
    # Explode in two stages to bound the array size for points with very large weights.
    remaining_replicas = explode(sequence(n_replicas, lit(1), lit(-_PARTS_PER_ARRAY)))
    array_size = least("parts_left", lit(_PARTS_PER_ARRAY)).cast("int")
    weight = explode(array_repeat(col("count") / n_replicas, array_size))
    replicated = points.withColumn("parts_left", remaining_replicas).select(
        "features", weight.alias("weight")
    )

    estimator = KMeans(k=n_clusters, weightCol="weight", maxIter=max_iterations)
    models = [estimator.setSeed(seed).fit(replicated) for seed in range(n_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "K-means had not settled after %d steps; raise max_iterations",
            max_iterations,
        )
    return best_model
