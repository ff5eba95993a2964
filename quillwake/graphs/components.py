"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020)."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from quillwake.session import materialize, make_rolling_materializer

# Limits on how much data a task holds in memory at a time.
_EDGES_PER_CHUNK = 1_000_000
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and its component's `leader` for the edges (`a`, `b`), ignoring self-loops.

    The leader is a representative node of the component. Each iteration merges every node into the
    lowest-hash node among itself and its neighbors. This shrinks any graph, including long chains,
    by a constant factor, so the iteration count is logarithmic in the graph size. Before each
    iteration, tasks compress paths within their own partition, which eliminates most iterations.
    The partition count drops as the graph shrinks, so the last million edges take one iteration.
    """
    merges = []
    materializer = make_rolling_materializer(edges.sparkSession, "stars")
    while edge_count := (
        star_edges := materializer(_contract_to_local_stars(edges, seed=len(merges)))
    ).count():
        merge = (
            star_edges.select(
                "leader", "hash", explode(array("node", "leader")).alias("node")
            )
            .groupBy("node")
            .agg(F.min(struct("hash", "leader"))["leader"].alias("leader"))
        )
        merges.append(materialize(merge, "merges"))
        edges = (
            star_edges.join(merges[-1].toDF("leader", "a"), "leader")
            .join(merges[-1].toDF("node", "b"), "node")
            .select("a", "b")
            .distinct()
            .repartition(math.ceil(edge_count / _EDGES_PER_CHUNK))
        )

    components = star_edges.select("node", "leader").limit(0)
    for merge in reversed(merges):
        components = merge.join(
            components.toDF("leader", "last_leader"), "leader", "left"
        ).select("node", coalesce("last_leader", "leader").alias("leader"))
    return components


def _contract_to_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Contract edges locally to `node` -> lower-`hash` `leader` pairs, preserving connectivity."""
    node_type = edges.schema["a"].dataType.simpleString()
    hash_cols = (xxhash64(lit(seed), side).alias(f"hash_{side}") for side in "ab")
    hashed_edges = edges.filter(col("a") != col("b")).select("a", "b", *hash_cols)
    return hashed_edges.mapInArrow(
        _contract_chunks, f"node {node_type}, leader {node_type}, hash bigint"
    )


def _contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[node_indices] = np.concatenate(
            [batch[f"hash_{side}"] for side in "ab" for batch in chunk]
        )

        hash_order = np.argsort(hashes)
        ranks = np.argsort(hash_order)
        leaders = hash_order[
            _min_connected_nodes(len(nodes), *np.split(ranks[node_indices], 2))[ranks]
        ]
        star_edges = {
            "node": nodes,
            "leader": nodes.take(leaders),
            "hash": hashes[leaders],
        }
        yield pa.record_batch(star_edges).filter(leaders != np.arange(len(nodes)))


def _min_connected_nodes(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, for nodes 0 to `node_count` - 1."""
    parents = np.arange(node_count)
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
