"""Exact substring deduplication using super-k-mer partitioning (Li et al. 2013).

A window's minimiser is its smallest word n-gram under a fixed ordering, so identical windows have
the same minimiser. Consecutive windows usually share it too. Each such run is shuffled to its
minimiser's bucket as one string, which costs about 3x the text size, versus 20x for individual
windows. Each bucket then sorts its windows and compares them word for word.

To avoid bucket skew, frequent n-grams sort last, windows containing only frequent n-grams are keyed
by their own hash, and runs are deduplicated within each chunk of documents before the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, lit, struct

from quillwake.llm.arrays import (
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    run_starts,
    sliding_hashes,
    sliding_minima,
    unique_counts,
)
from quillwake.llm.batches import (
    iter_chunks,
    compute_in_waves,
    map_chunks,
    apply_text_udf,
    sanitize_text,
    with_lookup_fields,
)
from quillwake.llm.words import Words
from quillwake.session import materialize, settings, workspace

_MINIMISER_WORDS = 4
_MOST_WINDOWS_PER_RUN = 1024
# The n-gram frequency thresholds affect only bucket balance, never the result.
_FREQUENT_IN_CHUNK = 4
_FREQUENT_IN_CORPUS = 1000
_MOST_FREQUENT_GRAMS = 1 << 18
_SLOT_BITS = 23
_LAST_IN_ORDER = np.uint64(1 << 63)
_SPAN = "doc bigint, variant int, start int, end int"
# Which runs are deduplicated within a chunk depends on row order. If a retried task sees a different
# order, Spark detects the checksum mismatch and reruns the tasks that read its original output.
_RETRY_ON_CHANGE = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, waves: int = 2
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position, and are matched against the
    original input. Words are split on ASCII whitespace and compared exactly. Each word is removed
    with its trailing whitespace, preserving the layout of the remaining text. Adds `n_words`,
    `n_removed` and `removed`, the removed word index ranges (0-based, end-exclusive).

    Null texts stay null, and texts shorter than a window are unchanged. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(_document_key().alias("key"), sanitize_text()).select(
        "key.*", "text"
    )
    gram = min(_MINIMISER_WORDS, window)
    frequent_slots = _frequent_ngram_slots(texts.select("text"), gram)

    def find_wave_spans(wave: int) -> DataFrame:
        splitter = _RunSplitter(window, gram, frequent_slots, wave, waves)
        return (
            map_chunks(texts, splitter.runs, f"bucket int, {_SPAN}, packed binary")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(lambda runs: _find_duplicate_spans(runs, window), _SPAN)
        )

    spark = docs.sparkSession
    with workspace(spark, "substrings") as store, settings(spark, _RETRY_ON_CHANGE):
        spans = (
            compute_in_waves(store, waves, find_wave_spans)
            .groupBy(struct("doc", "variant").alias("key"))
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
        spans = materialize(spans, "repeats")

    schema = "text string, n_words bigint, n_removed bigint"
    schema += ", removed array<struct<start: int, end: int>>"
    return with_lookup_fields(
        docs,
        _document_key(),
        spans,
        lambda matched: apply_text_udf(_remove_spans, schema, matched.spans),
    )


def _document_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return struct(doc_id.alias("doc"), F.hash("text").alias("variant"))


def _frequent_ngram_slots(texts: DataFrame, gram: int) -> np.ndarray:
    """Return the hash slots of n-grams frequent enough to cause bucket skew."""

    def count_ngrams(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"])
        ngrams, counts = unique_counts(
            sliding_hashes(words.hashes(), gram)[words.windows(gram)[0]]
        )
        is_frequent = counts >= _FREQUENT_IN_CHUNK
        return {
            "gram": ngrams[is_frequent].view(np.int64),
            "count": counts[is_frequent],
        }

    frequent_ngrams = (
        map_chunks(texts, count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _FREQUENT_IN_CORPUS)
        .orderBy(desc("count"))
        .limit(_MOST_FREQUENT_GRAMS)
    )
    return _hash_slots(frequent_ngrams.toArrow()["gram"].to_numpy())


def _hash_slots(ngrams: np.ndarray) -> np.ndarray:
    return ngrams.view(np.int64) & ((1 << _SLOT_BITS) - 1)


@dataclass(frozen=True)
class _RunSplitter:
    window: int
    gram: int
    frequent_slots: np.ndarray
    wave: int
    waves: int

    def runs(self, chunk: pa.RecordBatch) -> dict:
        """Return this wave's runs. Duplicates within the chunk become spans with null `packed`."""
        chunk = chunk.sort_by([("doc", "ascending"), ("variant", "ascending")])
        chunk = chunk.filter(
            run_starts(chunk["doc"].to_numpy(), chunk["variant"].to_numpy())
        )
        words = Words.of(chunk["text"])
        windows, window_offsets = words.windows(self.window)
        doc_idx = offsets_to_row_indices(window_offsets)
        keys = self._minimisers(words.hashes())[windows]
        offsets = run_offsets(
            keys, doc_idx, (windows - words.bounds[doc_idx]) // _MOST_WINDOWS_PER_RUN
        )

        keys = mix64(keys[offsets[:-1]])
        wave_runs = np.flatnonzero((keys >> 32) % self.waves == self.wave)
        doc_idx, starts = doc_idx[offsets[wave_runs]], windows[offsets[wave_runs]]
        ends = windows[offsets[wave_runs + 1] - 1] + self.window
        packed = words.phrases(starts, ends).dictionary_encode()
        is_first = run_starts(np.maximum.accumulate(packed.indices.to_numpy()))
        duplicate_spans = _merge_ranges(
            doc_idx[~is_first], starts[~is_first], ends[~is_first]
        )

        doc_idx, starts, ends = (
            np.append(values[is_first], duplicates)
            for values, duplicates in zip((doc_idx, starts, ends), duplicate_spans)
        )
        salt_keys = mix64(duplicate_spans[1].view(np.uint64))
        return {
            "bucket": np.append(keys[wave_runs][is_first], salt_keys).astype(np.int32),
            **_build_spans(
                chunk,
                doc_idx,
                starts - words.bounds[doc_idx],
                ends - words.bounds[doc_idx],
            ),
            "packed": pa.concat_arrays(
                [packed.dictionary, pa.nulls(len(salt_keys), pa.binary())]
            ),
        }

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        ngrams = sliding_hashes(hashes, self.gram)
        sort_keys = ngrams >> 1
        sort_keys[self._is_frequent[_hash_slots(ngrams)]] = _LAST_IN_ORDER
        minimisers = sliding_minima(sort_keys, self.window - self.gram + 1)
        if (all_frequent := minimisers == _LAST_IN_ORDER).any():
            minimisers[all_frequent] = sliding_hashes(hashes, self.window)[all_frequent]
        return minimisers

    @cached_property
    def _is_frequent(self) -> np.ndarray:
        table = np.zeros(1 << _SLOT_BITS, bool)
        table[self.frequent_slots] = True
        return table


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. The input runs must be sorted by bucket.

    A chunk's last bucket may continue into the next chunk. Its runs are carried over only if they
    contain the first occurrence so far of some window; the others can't affect later results.
    """
    carryover = []
    for chunk in iter_chunks(batches, "packed"):
        yield chunk.filter(chunk["packed"].is_null()).drop_columns(["bucket", "packed"])
        runs = pa.concat_batches([*carryover, chunk.filter(chunk["packed"].is_valid())])
        words = Words.of(runs["packed"])
        windows, offsets = words.windows(window)
        window_to_run = offsets_to_row_indices(offsets)
        shift = runs["start"].to_numpy() - words.bounds[:-1]

        candidates = _duplicate_value_indices(
            sliding_hashes(words.hashes(), window)[windows]
        )
        starts = windows[candidates]
        run_idx = window_to_run[candidates]
        content_ids = (
            words.phrases(starts, starts + window)
            .dictionary_encode()
            .indices.to_numpy()
        )
        positions = (
            runs["doc"].to_numpy()[run_idx],
            runs["variant"].to_numpy()[run_idx],
            starts + shift[run_idx],
        )
        is_duplicate = np.zeros(len(windows), bool)
        is_duplicate[candidates[_later_occurrence_indices(content_ids, positions)]] = (
            True
        )

        run_idx, starts, ends = _merge_ranges(
            window_to_run[is_duplicate],
            windows[is_duplicate],
            windows[is_duplicate] + window,
        )
        yield pa.record_batch(
            _build_spans(runs, run_idx, starts + shift[run_idx], ends + shift[run_idx])
        )
        buckets = runs["bucket"].to_numpy()
        has_first_occurrence = (
            np.bincount(window_to_run[~is_duplicate], minlength=len(runs)) > 0
        )
        carryover = [runs.filter((buckets == buckets[-1:]) & has_first_occurrence)]


def _duplicate_value_indices(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_group_start = run_starts(values[order])
    return order[~(is_group_start & np.roll(is_group_start, -1))]


def _later_occurrence_indices(
    content_ids: np.ndarray, place: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return indices of items whose content also occurs at a strictly earlier position (`place`)."""
    order = np.lexsort((*reversed(place), content_ids))
    is_group_start = run_starts(content_ids[order])
    dense_ranks = np.cumsum(
        is_group_start | run_starts(*(sort_key[order] for sort_key in place))
    )
    return order[dense_ranks > np.maximum.accumulate(dense_ranks * is_group_start)]


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges within each row.

    Ranges must be relative to the chunk and sorted by start.
    """
    ends = np.maximum.accumulate(ends)
    is_range_start = run_starts(rows)
    is_range_start[1:] |= starts[1:] > ends[:-1]
    return (
        rows[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )


def _build_spans(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    return {
        "doc": source["doc"].take(rows),
        "variant": source["variant"].take(rows),
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = Words.of(texts)
    doc_idx = offsets_to_row_indices(
        sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        field.to_numpy() + words.bounds[doc_idx] for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    doc_idx, starts, ends = _merge_ranges(doc_idx[order], starts[order], ends[order])

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.offsets[1:] - 1] = False
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends], words.offsets[doc_idx + 1] - 1
    )
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False

    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    text_offsets = sizes_to_offsets(
        np.diff(words.offsets) - 1 - row_sums(byte_ends - byte_starts, span_offsets)
    )
    buffers = pa.py_buffer(text_offsets.astype(np.int32)), pa.py_buffer(
        words.data[keep_mask]
    )
    deduplicated = pa.StringArray.from_buffers(len(texts), *buffers)
    removed = [
        (boundary - words.bounds[doc_idx]).astype(np.int32)
        for boundary in (starts, ends)
    ]
    removed = pa.StructArray.from_arrays(removed, ["start", "end"])
    return {
        "text": pc.if_else(texts.is_null(), None, deduplicated),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, span_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, removed),
    }
