"""Compute PageRank for many independent graphs at once.

Score that is not propagated along edges (each node's teleport share, and the entire score of a
dangling node) is distributed uniformly over its graph. Summing it separately would require a second
pass over the scores in each iteration. Instead, every graph gets a virtual pool node that holds the
amount to redistribute next. That amount is linear in the previous scores, so each iteration reduces
to one sparse matrix-vector multiplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from quillwake.operators.joins import lookup_join
from quillwake.session import materialize, make_rolling_materializer

_PRODUCTS_PER_PASS = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on `graph, source, target` edges and return `graph, node, score`.

    Scores start uniform and are updated `iterations` times. Duplicate edges count once. The scores
    of each graph sum to 1.
    """
    edges = materialize(edges.distinct(), "links")
    nodes = materialize(_index_nodes(edges), "nodes")
    pools = nodes.groupBy("graph").agg(
        (-1 - F.min("id")).alias("pool"), count("*").alias("size")
    )
    matrix = materialize(
        _build_transition_matrix(edges, nodes, pools, damping), "transitions"
    )

    # All score starts in the pool, so the first multiplication yields the uniform scores. No score
    # depends on a dangling node's, so only the last multiplication needs to compute those.
    scores = pools.select(col("pool").alias("id"), lit(1.0).alias("score"))
    materializer = make_rolling_materializer(edges.sparkSession, "scores")
    for iteration in range(1, iterations + 1):
        scores = _multiply_matrix_vector(matrix.filter(~col("dead_end")), scores)
        if iteration % _PRODUCTS_PER_PASS == 0:
            scores = materializer(scores)
    return nodes.join(_multiply_matrix_vector(matrix, scores), "id").select(
        "graph", "node", "score"
    )


def _multiply_matrix_vector(matrix: DataFrame, scores: DataFrame) -> DataFrame:
    # Grouping by more than the join key forces a separate shuffle for the next join. AQE needs that
    # shuffle to split skewed keys (a pool or any other high-degree node) across tasks.
    return (
        matrix.join(scores.withColumnRenamed("id", "source"), "source")
        .groupBy("pool", col("target").alias("id"))
        .agg(F.sum(col("weight") * col("score")).alias("score"))
        .drop("pool")
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(
            "graph", posexplode(array("target", "source")).alias("leaves", "node")
        )
        .groupBy("graph", "node")
        .agg(F.sum("leaves").alias("links_out"))
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, pools: DataFrame, damping: float
) -> DataFrame:
    """Return the fraction (`weight`) of each `source` score passed to `target` per iteration."""
    targets = lookup_join(nodes, pools, ["graph"]).withColumn(
        "dead_end", col("links_out") == 0
    )
    edge_transitions = (
        edges.join(
            nodes.toDF("graph", "source", "source_links", "source_id"),
            ["graph", "source"],
        )
        .join(targets.withColumnRenamed("node", "target"), ["graph", "target"])
        .select("pool", "source_id", "id", "dead_end", damping / col("source_links"))
    )
    pool_transitions = targets.select("pool", "pool", "id", "dead_end", 1 / col("size"))

    # For each transition into a node, also add to the pool the share that the node will not
    # propagate along its edges.
    teleport_weight = col("weight") * when(col("dead_end"), 1.0).otherwise(1 - damping)
    to_node = struct("target", "dead_end", "weight")
    to_pool = struct(
        col("pool").alias("target"),
        lit(False).alias("dead_end"),
        teleport_weight.alias("weight"),
    )
    return (
        edge_transitions.union(pool_transitions)
        .toDF("pool", "source", "target", "dead_end", "weight")
        .select("pool", "source", inline(array(to_node, to_pool)))
        .groupBy("pool", "source", "target", "dead_end")
        .agg(F.sum("weight").alias("weight"))
    )
