"""Size-limited, class-balanced sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from quillwake.llm.batches import sanitize_text
from quillwake.operators.joins import lookup_join
from quillwake.session import workspace


@dataclass(frozen=True)
class Sample:
    """Full texts with their class indices. Weights restore the original class distribution."""

    texts: pa.Array
    targets: np.ndarray
    weights: np.ndarray
    classes: list


def text_metadata_columns() -> list[Column]:
    """Return the hash and byte size columns used to sample without shuffling the full texts."""
    return [
        xxhash64(sanitize_text()).alias("hash"),
        octet_length(sanitize_text()).alias("size"),
    ]


def draw_sample(
    docs: DataFrame, metadata: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample distinct texts from `docs`, roughly balanced across the `label` values in `metadata`.

    `metadata` must also have the columns from `text_metadata_columns`. The sample has at most
    `max_rows` texts and `max_bytes` bytes, and depends only on the texts and labels. Null labels,
    empty texts and texts larger than a quarter of `max_bytes` are excluded.
    """
    spark = docs.sparkSession
    is_eligible = col("label").isNotNull() & col("size").between(1, max_bytes // 4)
    with workspace(spark, "sample") as store:
        metadata = store(
            metadata.filter(is_eligible).select("hash", "size", "label").distinct()
        )
        # Scale the sort key by class size, so a class n times larger is sampled at 1/n the rate.
        sort_key = (col("hash") / 2.0**64 + 0.5) * col("count")
        with_counts = lookup_join(
            metadata, metadata.groupBy("label").count(), ["label"]
        )
        candidates = with_counts.filter(sort_key <= 2 * max_rows)
        sampled = (
            candidates.orderBy(sort_key, "hash", "label").limit(max_rows).toArrow()
        )
    sampled = sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= max_bytes)

    rows = (
        docs.select(*text_metadata_columns(), sanitize_text())
        .join(
            broadcast(spark.createDataFrame(sampled, with_counts.schema)),
            ["hash", "size"],
        )
        .distinct()
        .toArrow()
        .sort_by([("hash", "ascending"), ("label", "ascending")])
    )
    rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
    classes, targets = np.unique(rows["label"].to_numpy(), return_inverse=True)
    weights = rows["count"].to_numpy() / np.bincount(targets)[targets]
    weights *= len(weights) / max(weights.sum(), 1)
    return Sample(rows["text"].combine_chunks(), targets, weights, classes.tolist())
