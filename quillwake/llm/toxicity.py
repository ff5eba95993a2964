"""A bag-of-subwords toxicity classifier (Joulin et al. 2017, Bojanowski et al. 2017).

A word vector is the sum of the embeddings of the word and its character n-grams. A text vector is
the mean of its word vectors and feeds a linear softmax layer, trained jointly with the embeddings.
Out-of-vocabulary misspellings still share n-grams with the correctly spelled word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quillwake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    softmax,
    unique_counts,
)
from quillwake.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    apply_text_udf,
    with_struct_fields,
)
from quillwake.llm.sampling import Sample, draw_sample, text_metadata_columns
from quillwake.llm.words import SPACE, Words, to_code_points

_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_MIN_DOC_FREQUENCY = 3
# Smoothing term added to each text's word count, so one unusual word can't dominate a short text.
_NEUTRAL_WORDS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and optimizer hyperparameters."""

    subwords: int = 2048
    dimensions: int = 16
    steps: int = 200
    rate: float = 0.03
    weight_decay: float = 2e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier over hashed subwords. Buckets not listed in `buckets` have a zero embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        words = Words.plain(texts)
        token_ids, vocabulary = _build_vocabulary(words)
        vocab_ids, buckets = _hash_subwords(vocabulary)
        rows = self._rows[buckets]
        word_vectors = np.zeros((len(vocabulary), self.embeddings.shape[1]), np.float32)
        np.add.at(word_vectors, vocab_ids[rows >= 0], self.embeddings[rows[rows >= 0]])
        return row_sums(word_vectors[token_ids], words.bounds) / (
            words.counts[:, None] + _NEUTRAL_WORDS
        )

    def predict(self, texts: pa.Array) -> dict:
        scores = softmax(self.embed(texts) @ self.output.T + self.bias)[:, 1]
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_bucket_index(self.buckets)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is fitted on a sample of at most `max_rows` distinct, untruncated texts and
    `max_bytes` bytes. The sample is class-balanced where possible and reweighted to the true class
    distribution. Null ids and labels are ignored, and conflicting labels for an id resolve to 1.
    With no labels, every text scores 0.5.
    """
    doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("label"))
    labeled_metadata = docs.select("doc_id", *text_metadata_columns()).join(
        doc_labels, "doc_id"
    )
    sample = draw_sample(docs, labeled_metadata, max_rows, max_bytes)
    targets = np.array(sample.classes, int)[sample.targets]

    buckets, importances = _select_subword_features(sample, targets, config.subwords)
    bucket_index = _build_bucket_index(buckets)
    features = np.zeros((len(targets), len(buckets)), np.float32)
    for text_ids, bucket_ids, term_freqs in _iter_subword_bags(sample.texts):
        selected = bucket_index[bucket_ids] >= 0
        features[text_ids[selected], bucket_index[bucket_ids[selected]]] = term_freqs[
            selected
        ]
    return ToxicityModel(
        buckets, *_fit(features, targets, sample.weights, importances, config)
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted` (1 if >= 0.5).

    Null and empty texts embed to the zero vector, so their score depends only on the bias.
    Each row is scored independently, including duplicates.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.predict, "score double, predicted int")
    )


def _select_subword_features(
    sample: Sample, targets: np.ndarray, max_features: int
) -> tuple[np.ndarray, ...]:
    """Return the top buckets to embed and the label variance that each one explains."""
    doc_freqs = np.zeros(_NUM_BUCKETS, np.int32)
    sums, sum_squares, cross_products = np.zeros((3, _NUM_BUCKETS))
    n_samples = max(len(targets), 1)
    centered_targets = targets - targets.sum() / n_samples
    for text_ids, bucket_ids, term_freqs in _iter_subword_bags(sample.texts):
        np.add.at(doc_freqs, bucket_ids, np.int32(1))
        np.add.at(sums, bucket_ids, np.sqrt(term_freqs))
        np.add.at(sum_squares, bucket_ids, term_freqs)
        np.add.at(
            cross_products, bucket_ids, np.sqrt(term_freqs) * centered_targets[text_ids]
        )
    eligible = np.flatnonzero((doc_freqs >= _MIN_DOC_FREQUENCY) & (cross_products != 0))
    importances = cross_products[eligible] ** 2 / np.maximum(
        sum_squares[eligible] - sums[eligible] ** 2 / n_samples, 1e-12
    )
    top_indices = np.argsort(-importances, kind="stable")[:max_features]
    return eligible[top_indices], importances[top_indices]


def _fit(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    importances: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, output weights and bias using Adam with one step size per tensor.

    `features` is modified in place: each column is standardized and scaled by its importance, so
    weak features learn slowly and decay quickly. The returned parameters apply to the original,
    unscaled features.
    """
    n_samples = max(len(targets), 1)
    mean = features.sum(axis=0) / n_samples
    features -= mean
    std = np.sqrt(np.einsum("ij,ij->j", features, features) / n_samples)
    scale = importances / importances.max(initial=0) / np.maximum(std, 1e-9)
    features *= scale

    one_hot = np.eye(2)[targets]
    sample_weights = sample_weights[:, None] / n_samples
    embeddings = np.zeros((features.shape[1], config.dimensions), np.float32)
    output = np.random.default_rng(0).normal(
        0, 1 / config.dimensions, (2, config.dimensions)
    )
    bias = np.log((one_hot * sample_weights).sum(axis=0) + 1 / n_samples)
    parameters = (embeddings, output, bias)
    first_moments = [0.0] * 3
    second_moments = [0.0] * 3
    for step in range(1, config.steps + 1):
        text_vectors = features @ embeddings
        errors = (softmax(text_vectors @ output.T + bias) - one_hot) * sample_weights
        gradients = (
            features.T @ (errors @ output).astype(np.float32)
            + config.weight_decay * embeddings,
            errors.T @ text_vectors + config.weight_decay * output,
            errors.sum(axis=0),
        )
        for i, (parameter, gradient) in enumerate(zip(parameters, gradients)):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * gradient
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * np.max(
                gradient**2, initial=0
            )
            step_size = config.rate / (
                np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-9
            )
            parameter -= step_size * first_moments[i] / (1 - 0.9**step)

    embeddings *= scale[:, None]
    return embeddings, output, bias - mean @ embeddings @ output.T


def _iter_subword_bags(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (text index, bucket, smoothed term frequency) arrays for each chunk of texts."""
    for chunk in chunk_slices(texts, CHUNK_BYTES // 4):
        words = Words.plain(texts[chunk])
        token_ids, vocabulary = _build_vocabulary(words)
        vocab_ids, buckets = _hash_subwords(vocabulary)
        sizes = np.bincount(vocab_ids)
        buckets = buckets[np.argsort(vocab_ids)][
            concat_ranges(sizes_to_offsets(sizes)[token_ids], sizes[token_ids])
        ]
        pairs, counts = unique_counts(
            np.repeat(offsets_to_row_indices(words.bounds), sizes[token_ids])
            * _NUM_BUCKETS
            + buckets
        )
        text_ids, buckets = np.divmod(pairs, _NUM_BUCKETS)
        yield text_ids + chunk.start, buckets, counts / (
            words.counts[text_ids] + _NEUTRAL_WORDS
        )


def _build_vocabulary(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return the vocabulary id of each token and the vocabulary of distinct words."""
    token_ids, _ = pd.factorize(words.hashes())
    first_indices = np.flatnonzero(run_starts(np.maximum.accumulate(token_ids)))
    return token_ids, words.phrases(first_indices, first_indices + 1).cast(pa.string())


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its space-padded n-grams, returning (vocabulary id, bucket) arrays."""
    code_points, bounds = to_code_points(vocabulary)
    char_vocab_ids = offsets_to_row_indices(bounds).astype(np.int32)
    in_word = code_points != SPACE
    vocab_ids = [np.arange(len(vocabulary), dtype=np.int32)]
    buckets = [_hash_to_bucket(Words.of(vocabulary).hashes())]
    hashes = code_points * GOLDEN_GAMMA
    is_valid = np.ones(len(code_points), bool)
    for length in range(2, _LONGEST_GRAM + 1):
        # N-grams are indexed by their last character and may contain spaces only at either end.
        hashes = (np.roll(hashes ^ (hashes >> 29), 1) + code_points) * GOLDEN_GAMMA
        if length > 2:
            is_valid = np.roll(is_valid & in_word, 1)
        if length >= _SHORTEST_GRAM:
            vocab_ids.append(char_vocab_ids[is_valid])
            buckets.append(_hash_to_bucket(hashes[is_valid]))
    return np.concatenate(vocab_ids), np.concatenate(buckets)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).astype(np.int32)


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup array from bucket id to its position in `buckets`, or -1 if absent."""
    index = np.full(_NUM_BUCKETS, -1, np.int32)
    index[buckets] = np.arange(len(buckets))
    return index
