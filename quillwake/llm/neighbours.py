"""Nearest neighbour search by inner product, using multi-index hashing (Norouzi et al. 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and
Lazebnik 2011). Each code substring has its own hash table. A code within Hamming distance r of a
query differs from it by at most r // m bits in at least one of m substrings, so probing every table
to that radius finds all such codes. Candidates are then reranked by exact inner product.

The search radius is adaptive per query. Any vector that outscores the current k-th result lies
within a known angle, and the radius grows until it covers such a vector with the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from quillwake.llm.arrays import sizes_to_offsets, concat_ranges
from quillwake.llm.batches import get_shuffle_partitions
from quillwake.operators.ordered import top_per_group
from quillwake.session import materialize

_ROTATION_STEPS = 30


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    bits: int = 128,
    sample_rows: int = 8192,
    shard_rows: int = 16384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Both inputs need an integer `vec_id` and an `embedding`. Self-matches by id are excluded, and
    ties are broken by the smaller id. `recall` is the target probability of retrieving the hardest
    true neighbour. The rotation is fitted on at most `sample_rows` vectors. All vectors are indexed
    in shards of about `shard_rows`, and each shard is searched with blocks of about `block_rows`
    queries.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component, or doesn't have the most common dimension. Duplicate ids are resolved by
    keeping the lexicographically greatest vector. Other columns are ignored. A query with fewer
    than `k` candidates returns all of them.
    """
    if k < 1 or not 0 < recall < 1 or bits < 64 or bits % 64:
        raise ValueError(
            "k must be positive, recall between 0 and 1, and bits a multiple of 64"
        )
    vectors, queries = _prepare_vectors(vectors), _prepare_vectors(queries)
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors, queries = (
        df.filter(size("embedding") == dim) for df in (vectors, queries)
    )

    is_sampled = pmod(xxhash64("vec_id"), max(n_vectors, 1)) < sample_rows
    sample = (
        vectors.filter(is_sampled)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()
    )
    search = _NeighbourSearch(
        Quantiser.fit(_to_embedding_matrix(sample.sort_by("vec_id"), dim), bits),
        k,
        recall,
    )

    n_shards = max(math.ceil(n_vectors / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    candidates = (
        _group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(_group_by_tile(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(
            lambda shard, query_block: search.run(shard, query_block),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as the sign bits of their `projection`. Subtract `mean` before indexing."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Quantiser":
        """Fit a rotation of the principal axes that minimises the sample's quantisation error."""
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - mean
        centred /= np.maximum(np.abs(centred).max(initial=0), np.finfo(float).tiny)
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
        reduced = centred @ axes
        target = np.random.default_rng(0).standard_normal((axes.shape[1], bits))
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vh
            # The last term preserves the current rotation where the sample underdetermines it.
            target = reduced.T @ np.sign(reduced @ rotation) + 1e-6 * rotation
        return cls(mean, axes @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.projection > 0


class MultiIndex:
    """Index of binary codes (rows of booleans), with one hash table per code substring."""

    def __init__(self, codes: np.ndarray):
        n_codes, bits = codes.shape
        # Substrings of about log2(n_codes) bits give one or two codes per bucket.
        self._tables = math.ceil(bits / max(n_codes.bit_length() - 1, 1))
        width = math.ceil(bits / self._tables)
        bit_positions, table_ids = np.divmod(np.arange(bits), self._tables)
        self._place_values = np.zeros((bits, self._tables))
        self._place_values[np.arange(bits), table_ids] = 2.0**bit_positions
        self._table_starts = np.arange(self._tables) << width

        buckets = self._buckets(codes).ravel()
        self._members = np.argsort(buckets, kind="stable") // self._tables
        self._sizes = np.bincount(buckets, minlength=self._tables << width)
        self._starts = sizes_to_offsets(self._sizes)
        self._words = np.packbits(codes, axis=1).view(np.uint64).T.copy()
        masks = np.arange(1 << width)
        self._flips = [masks[np.bitwise_count(masks) == n] for n in range(width + 1)]

    def probe(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (fully covered radius, new rows, their Hamming distances) at increasing radii."""
        query_buckets = self._buckets(code)[:, None]
        query_words = np.packbits(code).view(np.uint64)
        visit_markers = np.full(self._words.shape[1], -1)
        for n_flips, masks in enumerate(self._flips):
            buckets = (query_buckets ^ masks).ravel()
            rows = self._members[
                concat_ranges(self._starts[buckets], self._sizes[buckets])
            ]
            rows = rows[visit_markers[rows] < 0]
            visit_markers[rows] = np.arange(len(rows))
            rows = rows[visit_markers[rows] == np.arange(len(rows))]
            distances = np.zeros(len(rows), np.int32)
            for column, word in zip(self._words, query_words):
                distances += np.bitwise_count(column[rows] ^ word)
            yield self._tables * (n_flips + 1) - 1, rows, distances

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes @ self._place_values).astype(np.int64) + self._table_starts


@dataclass(frozen=True)
class _NeighbourSearch:
    quantiser: Quantiser
    k: int
    recall: float

    def run(self, shard: pa.Table, query_block: pa.Table) -> pa.Table:
        """Return the top k matches in `shard` for each query in `query_block`."""
        mean = self.quantiser.mean
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard, len(mean))
        index = MultiIndex(self.quantiser.codes(vectors - mean))
        max_norm = np.linalg.norm(vectors - mean, axis=1).max(initial=0)
        queries = _to_embedding_matrix(query_block, len(mean))

        results = [(ids[:0], ids[:0], np.zeros(0))]
        for query_id, query in zip(query_block["vec_id"].to_numpy(), queries):
            top_ids, scores = ids[:0], np.zeros(0)
            pending = ids[:0]
            distances = np.zeros(0, np.int32)
            radius = math.inf
            for covered_radius, new_rows, new_distances in index.probe(
                self.quantiser.codes(query)
            ):
                pending = np.append(pending, new_rows)
                distances = np.append(distances, new_distances)
                in_radius = distances <= min(covered_radius, radius)
                rows = pending[in_radius]
                pending = pending[~in_radius]
                distances = distances[~in_radius]
                rows = rows[ids[rows] != query_id]
                # Unlike BLAS, einsum sums every row in the same order, so that equal vectors tie.
                new_scores = np.einsum("ij,j->i", vectors[rows], query)
                top_ids, scores = self._top(
                    np.append(top_ids, ids[rows]), np.append(scores, new_scores)
                )
                if len(top_ids) == self.k:
                    radius = self._radius(
                        scores[-1] - query @ mean, max_norm * math.hypot(*query)
                    )
                if covered_radius >= radius:
                    break
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    def _top(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(scores) > self.k:
            meets_cutoff = scores >= np.partition(scores, -self.k)[-self.k]
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((ids, -scores))[: self.k]
        return ids[order], scores[order]

    def _radius(self, min_score: float, max_score: float) -> float:
        """Return the Hamming radius covering vectors that exceed `min_score`, at the target recall.

        Each bit differs with probability angle / pi.
        """
        if not 0 < min_score or not 0 < max_score < math.inf:
            return math.inf
        bits = self.quantiser.projection.shape[1]
        flip_prob = math.acos(min(min_score / max_score, 1)) / math.pi
        stddev = math.sqrt(bits * flip_prob * (1 - flip_prob))
        return math.ceil(bits * flip_prob + NormalDist().inv_cdf(self.recall) * stddev)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduplicated = (
        df.filter(is_valid).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
    return materialize(deduplicated, "vectors")


def _group_by_tile(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
):
    """Group rows by (shard, block) tile, hashing to `bucket_col` and replicating over `replica_col`."""
    return (
        df.withColumn(bucket_col, pmod(xxhash64("vec_id"), n_buckets).cast("int"))
        .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        .repartition(get_shuffle_partitions(df), "shard", "block")
        .groupBy("shard", "block")
    )


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
