"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by FTRL-Proximal with an elastic-net penalty (McMahan et al. 2013), and the
probabilities are calibrated by temperature scaling (Guo et al. 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quillwake.llm.arrays import row_sums, softmax, unique_counts
from quillwake.llm.batches import (
    chunk_slices,
    iter_chunks,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from quillwake.llm.sampling import draw_sample, text_metadata_columns
from quillwake.llm.words import SPACE, to_code_points

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. Runs full epochs until `updates` steps or `most_passes`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.02
    updates: int = 10_000
    most_passes: int = 10

    def fit(
        self, examples: list[tuple], targets: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a (features, classes) weight matrix on sparse (feature indices, values) examples."""
        grad_sums = np.zeros(shape)
        sq_sums = np.zeros(shape)
        for _ in range(min(math.ceil(self.updates / len(examples)), self.most_passes)):
            for (features, values), target in zip(examples, targets):
                prev_grad_sums = grad_sums[features]
                prev_sq_sums = sq_sums[features]
                weights = self._weights(prev_grad_sums, prev_sq_sums)
                errors = softmax(values[None] @ weights)[0]
                errors[target] -= 1
                gradient = np.outer(values, errors)
                new_sq_sums = prev_sq_sums + gradient**2
                sigma = (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums)) / self.alpha
                grad_sums[features], sq_sums[features] = (
                    prev_grad_sums + gradient - sigma * weights,
                    new_sq_sums,
                )
        return self._weights(grad_sums, sq_sums)

    def _weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. Feature f uses `weights[rows[f]]`; most use all-zero row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> dict:
        features, values, offsets = _tf_idf(texts, self.idf)
        weight_rows = self.rows[features]
        logits = [
            row_sums(weights[weight_rows] * values, offsets)
            for weights in self.weights.T
        ]
        probabilities = softmax(np.transpose(logits) / self.temperature)
        labels = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        labels[np.diff(offsets) == 0] = UNDETERMINED
        scores = np.where(labels == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return {"lang_pred": pa.array(labels, pa.string()), "score": scores}


def train(
    docs: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a classifier on the `text` of documents with a non-null `lang`.

    Document frequencies use all labelled documents. Weights are fitted on a language-balanced
    sample of at most `max_rows` distinct, untruncated texts and `max_bytes` bytes, with a fifth
    held out for temperature calibration. Without training data, the model always predicts `und`.
    """
    docs = docs.filter(col("lang").isNotNull())
    idf = _inverse_document_frequencies(docs.select(sanitize_text()))
    metadata = docs.select(
        *text_metadata_columns(), col("lang").cast("string").alias("label")
    )
    sample = draw_sample(docs, metadata, max_rows, max_bytes)
    weight_rows = np.zeros(_NUM_FEATURES, np.int32)
    if not sample.classes:
        return LanguageModel([UNDETERMINED], idf, weight_rows, np.zeros((1, 1)))

    is_holdout = np.zeros(len(sample.targets), bool)
    for target in range(len(sample.classes)):
        class_rows = np.flatnonzero(sample.targets == target)
        is_holdout[class_rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    examples = list(_iter_examples(sample.texts.filter(~is_holdout), idf))
    for features, _ in examples:
        weight_rows[features] = 1
    seen_features = np.flatnonzero(weight_rows)
    weight_rows[seen_features] = np.arange(len(seen_features))
    examples = [(weight_rows[features], values) for features, values in examples]
    weights = ftrl.fit(
        examples, sample.targets[~is_holdout], (len(seen_features), len(sample.classes))
    )

    is_nonzero = weights.any(axis=1)
    weight_rows[seen_features] = np.cumsum(is_nonzero) * is_nonzero
    weights = np.asfortranarray(
        np.vstack([np.zeros(len(sample.classes)), weights[is_nonzero]])
    )
    model = LanguageModel(sample.classes, idf, weight_rows, weights)
    if not is_holdout.any():
        return model
    holdout = _iter_examples(sample.texts.filter(is_holdout), idf)
    logits = np.array(
        [values @ weights[weight_rows[features]] for features, values in holdout]
    )
    return replace(
        model, temperature=fit_temperature(logits, sample.targets[is_holdout])
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, based only on each row's full text.

    Null texts and texts without letters get `und` and a score of 0. Ties are broken alphabetically
    by language. Rows are scored independently, including duplicates.
    """
    return with_struct_fields(docs, apply_text_udf(model.predict, _PREDICTION_SCHEMA))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] = (),
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) and scoring at least `min_score`."""
    allowed_languages = pa.array(
        set(languages or model.languages) - {UNDETERMINED}, pa.string()
    )

    def compute_keep_mask(texts: pa.Array) -> dict:
        preds = model.predict(texts)
        return {
            "keep": pc.and_(
                pc.is_in(preds["lang_pred"], allowed_languages),
                preds["score"] >= min_score,
            )
        }

    return docs.filter(apply_text_udf(compute_keep_mask, "keep boolean").keep)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimizes log loss.

    Platt's label smoothing keeps a perfectly classified set from driving the temperature to 0.
    """
    num_samples, num_classes = logits.shape
    soft_targets = (np.eye(num_classes)[targets] * num_samples + 1) / (
        num_samples + num_classes
    )
    losses = [
        -(soft_targets * np.log(softmax(logits / t) + 1e-300)).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their counts and the row offsets.

    Features are hashed character n-grams of lowercased runs of letters, space-padded on both sides.
    """
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    is_letter = np.zeros(code_points.max(initial=0) + 1, bool)
    is_letter[code_points] = True
    is_letter[is_letter] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(is_letter)
    ]
    letter_mask = is_letter[code_points]
    code_points = np.where(letter_mask, code_points, np.uint32(SPACE))

    key_type = np.promote_types(
        np.min_scalar_type(len(offsets) << _FEATURE_BITS), np.uint32
    )
    row_start_keys = np.arange(len(offsets), dtype=key_type) << _FEATURE_BITS
    key_prefixes = np.repeat(row_start_keys[:-1], np.diff(offsets))
    keys = []
    hashes = np.zeros_like(code_points)
    valid_mask = letter_mask
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        # N-grams are indexed by their last character. The chunk ends with a space, so rolling
        # it also puts one before the first text.
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + code_points) * _HASH_MULTIPLIER
        if length == 2:
            valid_mask = letter_mask | np.roll(letter_mask, 1)
        elif length > 2:
            valid_mask = np.roll(valid_mask & letter_mask, 1)
        keys.append((key_prefixes | hashes >> (32 - _FEATURE_BITS))[valid_mask])
    keys, counts = unique_counts(np.concatenate(keys))
    return (
        (keys & (_NUM_FEATURES - 1)).astype(np.int32),
        counts,
        np.searchsorted(keys, row_start_keys),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's features, their L2-normalized TF-IDF values and the row offsets."""
    features, counts, offsets = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(row_sums(values**2, offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


def _iter_examples(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in chunk_slices(texts):
        features, values, offsets = _tf_idf(texts[row_slice], idf)
        yield from ((features[a:b], values[a:b]) for a, b in pairwise(offsets))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(doc_freqs, _term_counts(chunk["text"])[0], 1)
            doc_freqs[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_freqs, "feature bigint, n bigint")
        .groupBy("feature")
        .sum("n")
    )
    features, counts = (column.to_numpy() for column in totals.toArrow().columns)
    doc_freqs = np.bincount(features, counts, _NUM_FEATURES + 1)
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)
