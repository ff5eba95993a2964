"""Segmentation of accounts by activity, such as occasional editors, regular editors and bots."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_distinct, lit, log1p

from quillwake.functions.events import is_human_event, page_key
from quillwake.models.clustering import fit_kmeans
from quillwake.session import materialize

_COUNT_COLUMNS = ["row_count", "page_count", "day_count"]


def editor_segments(
    lake: DataFrame, segments: int = 5, attempts: int = 3, max_iterations: int = 100
) -> DataFrame:
    """Return each user's activity and `segment`, using the best of several seeded k-means runs.

    Counts are log-transformed. Users with identical features are aggregated into one weighted
    point, so clustering processes far fewer rows than there are users.
    """
    users = (
        lake.filter(col("user").isNotNull())
        .withColumn("page", page_key())
        .groupBy("user")
        .agg(
            count("*").alias("row_count"),
            count_distinct("page").alias("page_count"),
            count_distinct("ts").alias("day_count"),
            avg((~is_human_event()).cast("int")).alias("bot_share"),
        )
    )
    users = materialize(users, "user-activity")
    features = array_to_vector(array(*map(log1p, _COUNT_COLUMNS), "bot_share")).alias(
        "features"
    )
    points = (
        users.groupBy(*_COUNT_COLUMNS, "bot_share").count().select(features, "count")
    )
    model = fit_kmeans(points, segments, attempts, max_iterations)
    if model is None:
        return users.withColumn("segment", lit(0))
    return (
        model.setPredictionCol("segment")
        .transform(users.select("*", features))
        .drop("features")
    )
