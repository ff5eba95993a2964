"""Compute the root and depth of each node in a forest using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from quillwake.session import make_rolling_materializer

_JUMPS_PER_PASS = 3


def compute_roots_and_depths(parents: DataFrame) -> DataFrame:
    """Return `graph, node, root, depth`, given one `graph, node, parent` row per node.

    Each parent must be null or a node in the same graph, and there must be no cycles. Every node
    points to an ancestor and repeatedly jumps to that ancestor's pointer, so the distance covered
    grows exponentially: a chain of a million nodes takes ten passes.
    """
    is_root = col("parent").isNull()
    pointers = parents.select(
        "graph",
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("settled"),
    )
    materializer = make_rolling_materializer(parents.sparkSession, "pointers")
    pointers = materializer(pointers)
    while not (unresolved := pointers.filter(~col("settled"))).isEmpty():
        ancestors = pointers.toDF(
            "graph", "root", "next_root", "next_depth", "next_settled"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = unresolved.join(ancestors, ["graph", "root"]).select(
                "graph",
                "node",
                col("next_root").alias("root"),
                (col("depth") + col("next_depth")).alias("depth"),
                col("next_settled").alias("settled"),
            )
        pointers = materializer(pointers.filter("settled").unionByName(unresolved))
    return pointers.drop("settled")
