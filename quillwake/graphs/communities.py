"""Community detection on a bipartite user-page graph by modularity optimization.

With the labels of one side fixed, each node on the other can pick its best label independently
(Barber 2007). Alternating sides yields many small, dense communities, so between steps, communities
are merged where that increases modularity (Liu and Murata 2010). Ties are broken by hashes, so the
result doesn't depend on partitioning.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    min_by,
    when,
    xxhash64,
)

from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import first_per_key
from quillwake.session import (
    Materializer,
    materialize,
    make_rolling_materializer,
    workspace,
)

log = logging.getLogger(__name__)

_ROUNDING = 1e-12


def detect_user_communities(edges: DataFrame, min_gain: float = 0.0) -> DataFrame:
    """Return each `user` with a numeric community `label`, given distinct `user, page` edges.

    Iterate until modularity improves by no more than `min_gain`; that last iteration is discarded.
    """
    iterations = _passes(edges)
    best_labels, best_modularity = next(iterations)
    for users, modularity in iterations:
        log.info(
            "A pass took the modularity from %.6f to %.6f", best_modularity, modularity
        )
        if modularity - best_modularity <= min_gain + _ROUNDING:
            break
        best_labels, best_modularity = users, modularity
    return best_labels.select("user", "label")


def _passes(edges: DataFrame) -> Iterator[tuple[DataFrame, float]]:
    """Yield the user labels and modularity after each iteration, indefinitely."""
    edges_with_degrees = edges
    for side in ("user", "page"):
        degrees = edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        edges_with_degrees = lookup_join(edges_with_degrees, degrees, [side])
    edges = materialize(edges_with_degrees, "edges")
    edge_count = max(edges.count(), 1)

    materialize_labels = make_rolling_materializer(edges.sparkSession, "labels", keep=2)
    users = materialize_labels(_initial_labels(edges))
    while True:
        with workspace(edges.sparkSession, "communities") as materializer:
            pages = materializer(
                _propagate_labels(edges, users, "page", edge_count).drop("gain")
            )
            merges = _find_best_merges(materializer, edges, users, pages, edge_count)
            pages = pages.join(merges, "label", "left")
            pages = pages.withColumn("label", coalesce("other", "label"))
            users = materialize_labels(
                _propagate_labels(edges, pages, "user", edge_count)
            )
        yield users, (users.agg(F.sum("gain")).first()[0] or 0) / edge_count


def _initial_labels(edges: DataFrame) -> DataFrame:
    """Label each user with a weighted MinHash of their pages, so similar users tend to match.

    Single-editor pages are only used as a fallback, and high-degree pages are rarely selected.
    """
    page_degree = col("page_degree")
    weighted_hash = F.abs(xxhash64("page").cast("double")) * when(
        page_degree > 1, page_degree
    ).otherwise(1e30)
    initial_label = min_by(xxhash64("page"), weighted_hash).alias("label")
    return edges.groupBy("user", "user_degree").agg(initial_label)


def _propagate_labels(
    edges: DataFrame, fixed_labels: DataFrame, side: str, edge_count: int
) -> DataFrame:
    """Assign each node on `side` the neighbor label whose count most exceeds its expected count."""
    other_side = "user" if side == "page" else "page"
    volumes = fixed_labels.groupBy("label").agg(
        F.sum(f"{other_side}_degree").alias("volume")
    )
    expected_edges = col(f"{side}_degree") * (col("volume") / edge_count)
    candidates = (
        edges.join(
            lookup_join(fixed_labels.select(other_side, "label"), volumes, ["label"]),
            other_side,
        )
        .groupBy(side, f"{side}_degree", "label", "volume")
        .agg((count("*") - expected_edges).alias("gain"))
    )
    return first_per_key(candidates, [side], [desc("gain"), "label"]).drop("volume")


def _find_best_merges(
    materializer: Materializer,
    edges: DataFrame,
    users: DataFrame,
    pages: DataFrame,
    edge_count: int,
) -> DataFrame:
    """Map `label` to `other`, the larger community whose merge gives the best modularity gain."""
    community_edges = (
        edges.join(users, "user")
        .join(pages.withColumnRenamed("label", "other"), "page")
        .groupBy("label", "other")
        .count()
    )
    bidirectional_edges = materializer(community_edges).selectExpr(
        "stack(2, label, other, count, 0L, other, label, 0L, count) "
        "AS (label, other, from_users, from_pages)"
    )
    volumes = bidirectional_edges.groupBy("label").agg(
        F.sum("from_users").alias("user_ends"), F.sum("from_pages").alias("page_ends")
    )
    pairs = bidirectional_edges.groupBy("label", "other").agg(
        F.sum(col("from_users") + col("from_pages")).alias("links")
    )
    other_volumes = volumes.toDF("other", "other_user_ends", "other_page_ends")
    expected_numerator = expr(
        "1d * user_ends * other_page_ends + 1d * page_ends * other_user_ends"
    )
    size = array(expr("user_ends + page_ends"), "label")
    other_size = array(expr("other_user_ends + other_page_ends"), "other")
    gains = (
        lookup_join(lookup_join(pairs, volumes, ["label"]), other_volumes, ["other"])
        .withColumn("gain", col("links") - expected_numerator / edge_count)
        .filter((size < other_size) & (col("gain") > 0))
    )
    candidates = first_per_key(gains, ["label"], [desc("gain"), "other"]).select(
        "label", "other"
    )
    candidates = materializer(candidates)
    # Merge targets keep their label; otherwise their sources would end up in the wrong community.
    merge_targets = candidates.select(col("other").alias("label")).distinct()
    return candidates.join(merge_targets, "label", "left_anti")
