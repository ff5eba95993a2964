"""Benchmark decontamination: BM25 candidate retrieval followed by n-gram overlap verification.

Benchmark items are indexed by word trigram, and each passage of each training text is a query.
Passages overlap by more than the longest item, so a copied item is always fully contained in one.
Each item's score threshold is a lower bound on the score of any passage that could pass
verification, so retrieval has no false negatives.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillwake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    sliding_hashes,
    unique_counts,
)
from quillwake.llm.batches import (
    compute_in_waves,
    map_chunks,
    text_digest,
    make_temp_name,
    sanitize_text,
    with_lookup_fields,
)
from quillwake.llm.wand import BlockMaxIndex, Postings
from quillwake.llm.words import Words
from quillwake.session import materialize, workspace

_TERM_WORDS = 3
_WORDS_BEFORE_ANSWER = 32
_ROUNDING_MARGIN = 1 - 1e-9
_LEAK_SCHEMA = pa.schema(
    {
        "key": "binary",
        "item_id": "int64",
        "bm25": "double",
        "question_overlap": "double",
        "answer_overlap": "double",
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    Overlap is the fraction of distinct word trigrams found in the passage. A passage must contain
    at least `question_overlap` of the question, or `run_words` consecutive words of it. If the item
    has an answer, the passage must also contain at least `answer_overlap` of the answer. Answers
    shorter than three words are matched as a single n-gram.
    """

    question_overlap: float = 0.5
    run_words: int = 13
    answer_overlap: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.question_overlap <= 1 or self.run_words < _TERM_WORDS:
            raise ValueError(
                f"a leak needs some overlap, and runs of {_TERM_WORDS} words or more"
            )


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of item IDs with their best score and overlaps.

    `items` has an integer `item_id`, a `question` and an optional `answer`. Matching ignores case,
    punctuation and whitespace. Each task's index covers at most roughly `index_bytes` of item text;
    larger benchmarks are sharded, and the corpus is scanned once per shard.

    Null and empty texts are never flagged, and nothing is flagged if `items` is empty. Questions
    shorter than three words never match. Duplicate documents are preserved, and items are
    deduplicated. IDs may be null.
    """

    def build_leak_fields(match: Column) -> Column:
        leaks = coalesce(match.leaks, array())
        return struct(match.isNotNull().alias("contaminated"), leaks.alias("leaks"))

    return with_lookup_fields(
        docs,
        text_digest(),
        _find_leaks(docs, items, rule, index_bytes),
        build_leak_fields,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that `flag_leaks` would mark as contaminated, leaving the rest unchanged."""
    join_key = make_temp_name()
    leaked_keys = _find_leaks(docs, items, rule, index_bytes).select(
        col("key").alias(join_key)
    )
    return docs.join(leaked_keys, text_digest() == col(join_key), "anti")


def _find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    texts = docs.select(text_digest().alias("key"), sanitize_text())
    answer = (
        sanitize_text("answer")
        if "answer" in items.columns
        else lit(None).cast("string")
    )
    items = items.select(
        col("item_id").cast("bigint"),
        sanitize_text("question").alias("question"),
        answer.alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "question", "answer")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / index_bytes)

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.where(pmod(xxhash64(*items.columns), num_shards) == shard)
        return map_chunks(
            texts,
            _BenchmarkIndex(shard_items.toArrow(), rule).leaks,
            from_arrow_schema(_LEAK_SCHEMA),
        )

    with workspace(docs.sparkSession, "decontamination") as store:
        leaks = (
            compute_in_waves(store, num_shards, find_shard_leaks)
            .groupBy("key", "item_id")
            .agg(F.max(struct(*_LEAK_SCHEMA.names[1:])).alias("leak"))
            .groupBy("key")
            .agg(sort_array(collect_list("leak")).alias("leaks"))
        )
        return materialize(leaks, "leaks")


class _HashedTexts:
    """Hashes of normalized words, accessible by text index."""

    def __init__(self, words: Words):
        self.hashes = words.hashes()
        self.bounds = words.bounds

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]


class _BenchmarkIndex:
    """BM25 index over a size-limited shard of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._ids = items["item_id"].to_pylist()
        self._rule = rule
        tokenized = [Words.plain(items[name]) for name in ("question", "answer")]
        self._questions, self._answers = hashed = [
            _HashedTexts(words) for words in tokenized
        ]
        max_item_words = int((tokenized[0].counts + tokenized[1].counts).max(initial=0))
        self._stride = max_item_words + _WORDS_BEFORE_ANSWER

        terms, item_indices, _ = map(
            np.concatenate, zip(*map(_extract_trigrams, tokenized, hashed))
        )
        postings = Postings.bm25(terms, item_indices)
        self._index = BlockMaxIndex(postings, self._thresholds(postings))

    def leaks(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.plain(chunk["text"])
        texts = _HashedTexts(words)
        trigrams, text_idx, positions = _extract_trigrams(words, texts)
        term_ids = self._term_numbers.get_indexer(trigrams)
        term_ids, text_idx, positions = (
            values[term_ids >= 0] for values in (term_ids, text_idx, positions)
        )

        # Passage p of a text spans strides p - 1 and p.
        passage_offsets = sizes_to_offsets(words.counts // self._stride + 2)
        passage_id = passage_offsets[text_idx] + positions // self._stride
        packed_pairs, _ = unique_counts(
            np.append(passage_id, passage_id + 1) << 32 | np.tile(term_ids, 2)
        )
        passage_ids, term_ids = np.divmod(packed_pairs, 1 << 32)

        records = []
        for passage_id in self._index.have_pivot(passage_ids, term_ids):
            text_idx = np.searchsorted(passage_offsets, passage_id, "right") - 1
            midpoint = (passage_id - passage_offsets[text_idx]) * self._stride
            passage = texts[text_idx][
                max(midpoint - self._stride, 0) : midpoint + self._stride
            ]
            query = term_ids[
                slice(*np.searchsorted(passage_ids, [passage_id, passage_id + 1]))
            ]
            for item_idx, score in self._index.search(query.tolist()):
                if overlaps := self._verified(item_idx, passage):
                    leak = (
                        chunk["key"][text_idx].as_py(),
                        self._ids[item_idx],
                        score,
                        *overlaps,
                    )
                    records.append(dict(zip(_LEAK_SCHEMA.names, leak)))
        return pa.RecordBatch.from_pylist(records, _LEAK_SCHEMA)

    def _verified(
        self, item_idx: int, passage: np.ndarray
    ) -> tuple[float, float | None] | None:
        """Return the question and answer overlaps if the passage leaks the item, else None."""
        question = self._questions[item_idx]
        answer = self._answers[item_idx]
        rule = self._rule
        question_overlap = _ngram_overlap(question, passage, _TERM_WORDS)
        if question_overlap < rule.question_overlap and not _ngram_overlap(
            question, passage, rule.run_words
        ):
            return None
        if not len(answer):
            return question_overlap, None
        answer_overlap = _ngram_overlap(answer, passage, min(_TERM_WORDS, len(answer)))
        return (
            (question_overlap, answer_overlap)
            if answer_overlap >= rule.answer_overlap
            else None
        )

    def _thresholds(self, postings: Postings) -> np.ndarray:
        """Sum each item's k lowest term weights, where k is the fewest terms a leak must match."""
        thresholds = np.full(len(self._ids), np.inf)
        order = np.lexsort((postings.weights, postings.items))
        items = postings.items[order]
        weights = postings.weights[order]
        terms_per_run = self._rule.run_words - _TERM_WORDS + 1
        for start in run_offsets(items)[:-1]:
            terms = _ngram_hashes(self._questions[items[start]], _TERM_WORDS)
            min_overlap = self._rule.question_overlap * _ROUNDING_MARGIN
            min_matches = math.ceil(min_overlap * len(set(terms.tolist())))
            if len(terms) >= terms_per_run:
                runs = np.sort(sliding_window_view(terms, terms_per_run))
                min_matches = min(
                    min_matches, 1 + np.count_nonzero(np.diff(runs), axis=1).min()
                )
            if min_matches:
                thresholds[items[start]] = (
                    weights[start : start + min_matches].sum() * _ROUNDING_MARGIN
                )
        return thresholds

    @cached_property
    def _term_numbers(self) -> pd.Index:
        return pd.Index(self._index.terms)


def _extract_trigrams(
    words: Words, texts: _HashedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trigram's hash, text index and word position within that text."""
    starts, offsets = words.windows(_TERM_WORDS)
    text_indices = offsets_to_row_indices(offsets)
    return (
        sliding_hashes(texts.hashes, _TERM_WORDS)[starts],
        text_indices,
        starts - words.bounds[text_indices],
    )


def _ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    return sliding_hashes(words, width)[: max(len(words) - width + 1, 0)]


def _ngram_overlap(reference: np.ndarray, passage: np.ndarray, width: int) -> float:
    reference_ngrams = set(_ngram_hashes(reference, width).tolist())
    return len(
        reference_ngrams.intersection(_ngram_hashes(passage, width).tolist())
    ) / max(len(reference_ngrams), 1)
