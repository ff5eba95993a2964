"""A stupid-backoff language model (Brants et al. 2007), stored as a table and scored with a join.

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
`alpha` for each backoff step. In log space this telescopes: every word starts at the
out-of-vocabulary score, and each known n-gram ending in it adds its `gain` over its own suffix. A
document's score is therefore a sum over its n-grams, joined to the model table by hash.

N-grams are packed into one array per hash shard before a shuffle and exploded afterwards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillwake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from quillwake.llm.batches import (
    compute_in_waves,
    map_chunks,
    get_shuffle_partitions,
    sanitize_text,
)
from quillwake.llm.words import Words
from quillwake.session import materialize, settings, workspace

_PACKED_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "gram": pa.list_(pa.int64()),
        "doc_id": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int64()),
        "head_gain": pa.list_(pa.float64()),
    }
)
_COUNT_TYPES = {"context": np.int64, "suffix": np.int64, "count": np.int32}
_TEXT_BYTES_PER_SHARD = 8 << 20
_TABLE_ROWS_PER_SHARD = 1 << 20
_MAX_UNMERGED_COUNTS = 1 << 20
# Lets a join on (shard, gram) reuse the existing partitioning by shard on both sides.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Lets AQE use a shuffled hash join, avoiding sorts, if every partition is within this size.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


@dataclass(frozen=True)
class BackoffModel:
    """A trained stupid-backoff model.

    `table` has one row per n-gram: `gram` (its 64-bit hash), `order`, `count` and `gain`.
    """

    table: DataFrame
    order: int
    alpha: float
    n_words: int


def train(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    leave_one_out: bool = False,
    waves: int = 2,
) -> BackoffModel:
    """Train a model by counting n-grams of up to `order` words. Duplicate rows count each time.

    Text is lowercased and split on ASCII whitespace; null texts have no words. For scoring the
    training documents, `leave_one_out` subtracts one from every count so no word predicts itself.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("the order must be positive, and alpha above 0 and at most 1")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    discount = int(leave_one_out)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    shards = math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD)

    with workspace(spark, "unigrams") as materializer:
        counts = materializer(_count_ngrams(texts, 1, shards, 0, 1, least=1))
        n_words = max((counts.agg(F.sum("count")).first()[0] or 0) - discount, 1)
        base_columns = {
            "context_count": lit(n_words),
            "suffix_score": lit(-math.log10(n_words)),
        }
        counts = counts.where(col("count") > discount).withColumns(base_columns)
        lower_order = materialize(_with_gains(counts, 1, alpha, discount), "unigrams")

    table = lower_order.drop("score")
    for length in range(2, order + 1):
        count_wave = partial(
            _count_ngrams, texts, length, shards, waves=waves, least=discount + 1
        )
        contexts = lower_order.select("gram", "count").toDF("context", "context_count")
        suffixes = lower_order.select("gram", "score").toDF("suffix", "suffix_score")
        with workspace(spark, "ngrams") as materializer, settings(
            spark, _SHUFFLED_HASH_JOIN_CONF
        ):
            with workspace(spark, "counts") as wave_materializer:
                counts = compute_in_waves(wave_materializer, waves, count_wave)
                counts = materializer(counts.join(contexts, "context").drop("context"))
            higher_order = _with_gains(
                counts.join(suffixes, "suffix"), length, alpha, discount
            )
            lower_order = materialize(
                higher_order if length < order else higher_order.drop("score"), "ngrams"
            )
        table = table.union(lower_order.drop("score"))
    return BackoffModel(table, order, alpha, n_words)


def score(
    docs: DataFrame, model: BackoffModel, head_size: int = 1 << 20, waves: int = 3
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log10_score` (summed over words) and `perplexity` per document.

    The first words of a text use the available context without a penalty. An out-of-vocabulary word
    scores as a word seen once, times `alpha`. Up to `head_size` of the most frequent n-grams are
    copied to every task and never shuffled, so the join has no hot keys. `head_size` does not
    affect the result.

    A document with no words has a score of 0 and null perplexity. Rows with the same `doc_id`,
    including null, are aggregated as one document. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    head = _Head.of(model, head_size)
    rows_per_wave = model.table.count() / waves
    shards = max(
        math.ceil(rows_per_wave / _TABLE_ROWS_PER_SHARD), get_shuffle_partitions(docs)
    )

    def score_wave(wave: int) -> DataFrame:
        exploded = (
            map_chunks(
                texts,
                partial(head.packed, shards, wave, waves),
                from_arrow_schema(_PACKED_SCHEMA),
            )
            .repartitionById(shards, "shard")
            .select("*", posexplode("gram").alias("position", "own_gram"))
            .select(
                "shard",
                *(
                    get(name, "position").alias(name)
                    for name in _PACKED_SCHEMA.names[1:]
                ),
            )
        )
        table = (
            model.table.where(
                shiftright(shiftrightunsigned("gram", 48) * waves, 16) == wave
            )
            .select(pmod("gram", shards).cast("int").alias("shard"), "gram", "gain")
            .repartitionById(shards, "shard")
        )
        return (
            exploded.join(table.hint("shuffle_hash"), ["shard", "gram"], "left")
            .withColumn("gain", coalesce("head_gain", "gain"))
            .where(col("gain").isNotNull())
            .groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), F.sum("gain").alias("gain"))
        )

    spark = docs.sparkSession
    with workspace(spark, "backoff") as materializer, settings(
        spark, _COPARTITIONED_JOIN_CONF
    ):
        scores = (
            compute_in_waves(materializer, waves, score_wave)
            .groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), F.sum("gain").alias("log10_score"))
        )
        scores = materialize(scores, "scores")
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _combine_ngram_hashes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Combine the hashes of each n-gram's first n-1 words (context) and last n-1 words (suffix)."""
    return mix64(context.view(np.uint64) * GOLDEN_GAMMA + suffix.view(np.uint64)).view(
        np.int64
    )


def _ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield n-gram, context and suffix hashes, plus row indices, for each length up to `order`."""
    words = Words.of(pc.utf8_lower(texts))
    suffix = words.hashes().view(np.int64)
    row_indices = offsets_to_row_indices(words.bounds)
    context = np.zeros_like(suffix)
    for length in range(1, order + 1):
        grams = _combine_ngram_hashes(context, suffix)
        yield grams, context, suffix, row_indices
        if length < order:
            same_row = row_indices[:-1] == row_indices[1:]
            context = grams[:-1][same_row]
            suffix = grams[1:][same_row]
            row_indices = row_indices[1:][same_row]


def _indices_in_wave(grams: np.ndarray, wave: int, waves: int) -> np.ndarray:
    """Return the indices of the hashes whose top 16 bits fall in the wave's hash range."""
    start, end = (math.ceil(i * 2**16 / waves) for i in (wave, wave + 1))
    hashes = grams.view(np.uint64)
    return np.flatnonzero((hashes >= start << 48) & (hashes <= (end << 48) - 1))


def _pack_by_shard(
    grams: np.ndarray, shards: int, /, **columns: np.ndarray | pa.Array
) -> dict:
    """Group values into one row per shard, with one array per column."""
    shard_ids = (grams % shards).astype(np.min_scalar_type(shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    offsets = run_offsets(shard_ids[sort_indices])
    return {"shard": shard_ids[sort_indices[offsets[:-1]]].astype(np.int32)} | {
        name: pa.ListArray.from_arrays(offsets, values.take(sort_indices))
        for name, values in columns.items()
    }


def _serialize_arrays(arrays: pa.ListArray) -> pa.Array:
    """Serialize arrays that only pass through the JVM as binary values.

    The JVM copies binary values in bulk, but arrays element by element.
    """
    offsets = arrays.offsets.to_numpy() * np.int32(arrays.values.type.byte_width)
    buffers = [None, pa.py_buffer(offsets), arrays.values.buffers()[1]]
    return pa.Array.from_buffers(pa.binary(), len(arrays), buffers)


def _merge_counts(
    context: np.ndarray, suffix: np.ndarray, count: np.ndarray
) -> dict[str, np.ndarray]:
    grams = _combine_ngram_hashes(context, suffix)
    sort_indices = np.argsort(grams)
    offsets = run_offsets(grams[sort_indices])
    unique_indices = sort_indices[offsets[:-1]]
    return {
        "context": context[unique_indices],
        "suffix": suffix[unique_indices],
        "count": row_sums(count[sort_indices], offsets),
    }


def _count_ngrams(
    texts: DataFrame, length: int, shards: int, wave: int, waves: int, least: int
) -> DataFrame:
    """Count the wave's n-grams of the given length, keeping those with a count of `least` or more.

    Counts are pre-aggregated per chunk, then merged per shard.
    """

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        *_, (grams, context, suffix, _) = _ngrams(chunk["text"], length)
        wave_indices = _indices_in_wave(grams, wave, waves)
        counts = _merge_counts(
            context[wave_indices],
            suffix[wave_indices],
            np.ones(len(wave_indices), np.int32),
        )
        packed = _pack_by_shard(
            _combine_ngram_hashes(counts["context"], counts["suffix"]), shards, **counts
        )
        return packed | {name: _serialize_arrays(packed[name]) for name in counts}

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge_partials(partials: list[dict]) -> dict:
            return _merge_counts(
                *(
                    np.concatenate([part[name] for part in partials])
                    for name in partials[0]
                )
            )

        partials = [dict.fromkeys(_COUNT_TYPES, np.zeros(0, np.int64))]
        for batch in batches:
            buffers = {name: b"".join(batch[name].to_pylist()) for name in _COUNT_TYPES}
            partials.append(
                {
                    name: np.frombuffer(buffers[name], _COUNT_TYPES[name])
                    for name in buffers
                }
            )
            if sum(len(part["count"]) for part in partials[1:]) > _MAX_UNMERGED_COUNTS:
                partials = [merge_partials(partials)]
        counts = merge_partials(partials)
        grams = {"gram": _combine_ngram_hashes(counts["context"], counts["suffix"])}
        yield pa.record_batch(grams | counts).filter(counts["count"] >= least)

    return (
        map_chunks(
            texts, count_chunk, "shard int, context binary, suffix binary, count binary"
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            count_shard, "gram bigint, context bigint, suffix bigint, count bigint"
        )
    )


def _with_gains(
    counts: DataFrame, length: int, alpha: float, discount: int
) -> DataFrame:
    count = col("count") - discount
    ngram_score = log10(count / col("context_count"))
    return counts.select(
        "gram",
        lit(length).alias("order"),
        count.alias("count"),
        ngram_score.alias("score"),
        (ngram_score - col("suffix_score") - math.log10(alpha)).alias("gain"),
    )


@dataclass(frozen=True)
class _Head:
    """A model's most frequent n-grams, copied to every task for map-side lookup."""

    grams: np.ndarray
    gains: np.ndarray
    order: int
    alpha: float
    n_words: int

    @classmethod
    def of(cls, model: BackoffModel, max_size: int) -> "_Head":
        # Select whole frequency buckets to cap the head's size without sorting the table.
        count_bucket = floor(4 * log2("count"))
        min_bucket, total_rows = math.inf, 0
        for bucket, n_rows in sorted(
            model.table.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (total_rows := total_rows + n_rows) <= max_size:
                min_bucket = bucket
        head = (
            model.table.where(count_bucket >= min_bucket)
            .select("gram", "gain")
            .toArrow()
        )
        grams, gains = (column.to_numpy() for column in head.columns)
        return cls(
            grams, np.append(gains, 0.0), model.order, model.alpha, model.n_words
        )

    def packed(self, shards: int, wave: int, waves: int, chunk: pa.RecordBatch) -> dict:
        """Pack the wave's tail n-grams (those not in the head) by shard, plus one summary row.

        The summary row holds each text's word count and head-only score for this wave.
        """
        grams, _, _, row_indices = zip(*_ngrams(chunk["text"], self.order))
        n_unigrams = len(row_indices[0])
        grams = np.concatenate(grams)
        row_indices = np.concatenate(row_indices)
        wave_indices = _indices_in_wave(grams, wave, waves)
        grams = grams[wave_indices]
        row_indices = row_indices[wave_indices]
        head_indices = self._index.get_indexer(grams)

        n_words = np.bincount(
            row_indices[: wave_indices.searchsorted(n_unigrams)], minlength=len(chunk)
        )
        gains = np.bincount(
            row_indices, self.gains[head_indices] + math.log10(self.alpha), len(chunk)
        )
        summary_row = _pack_by_shard(
            np.full(len(chunk), len(grams)),
            shards,
            gram=np.zeros(len(chunk), np.int64),
            doc_id=chunk["doc_id"],
            n_words=n_words,
            head_gain=gains - n_words * math.log10(self.n_words),
        )
        tail_indices = np.flatnonzero(head_indices < 0)
        grams = grams[tail_indices]
        doc_ids = chunk["doc_id"].take(row_indices[tail_indices])
        rows = [summary_row, _pack_by_shard(grams, shards, gram=grams, doc_id=doc_ids)]
        rows = pa.concat_tables(map(pa.table, rows), promote_options="default")
        return {name: rows[name].combine_chunks() for name in _PACKED_SCHEMA.names}

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.grams)
