"""A BM25 inverted index, searched with block-max WAND (Ding and Suel 2011)."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from quillwake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

POSTINGS_PER_BLOCK = 32


@dataclass(frozen=True)
class Postings:
    """Posting lists for the sorted `terms`, each holding sorted `items` and their term weights."""

    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def bm25(
        cls, terms: np.ndarray, items: np.ndarray, k1: float = 1.2, b: float = 0.75
    ) -> "Postings":
        """Build BM25-weighted posting lists from parallel arrays of (term, item) occurrences."""
        lengths = np.bincount(items)
        n_items = max(np.count_nonzero(lengths), 1)
        order = np.lexsort((items, terms))
        runs = run_offsets(terms[order], items[order])
        terms = terms[order[runs[:-1]]]
        items = items[order[runs[:-1]]]
        term_freqs = np.diff(runs)

        bounds = run_offsets(terms)
        doc_freqs = np.diff(bounds)
        idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths[items] * n_items / max(len(order), 1))
        weights = (
            np.repeat(idf, doc_freqs)
            * term_freqs
            * (k1 + 1)
            / (term_freqs + length_norm)
        )
        return cls(terms[bounds[:-1]], bounds, items, weights)


class BlockMaxIndex:
    """An index for retrieving all items whose query score meets their per-item threshold.

    Weights are normalized by their item's threshold, so the cutoff is 1 for every item.
    """

    def __init__(self, postings: Postings, thresholds: np.ndarray):
        self.terms = postings.terms
        self.bounds = postings.bounds
        self.items = postings.items
        self.thresholds = thresholds
        self.shares = postings.weights / thresholds[postings.items]

        block_counts = -(-np.diff(self.bounds) // POSTINGS_PER_BLOCK)
        self.block_bounds = sizes_to_offsets(block_counts)
        block_starts = self.bounds[
            offsets_to_row_indices(self.block_bounds)
        ] + POSTINGS_PER_BLOCK * concat_ranges(0, block_counts)
        self.block_max = np.maximum.reduceat(self.shares, block_starts)
        self.block_last = np.maximum.reduceat(self.items, block_starts)
        self.term_max = np.maximum.reduceat(self.shares, self.bounds[:-1])

    def have_pivot(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the ids of queries that have a pivot, vectorizing the first step of `search`."""
        return np.flatnonzero(np.bincount(query_ids, self.term_max[term_ids]) >= 1)

    def search(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield (item, score) for items that meet their threshold. `term_ids` must be distinct."""
        cursors = [_PostingsCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=lambda cursor: cursor.item)
            pivot_index = bisect_left(
                list(accumulate(cursor.term_max for cursor in cursors)), 1
            )
            if (
                pivot_index == len(cursors)
                or (pivot := cursors[pivot_index].item) == math.inf
            ):
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            upper_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in leading)
            )
            if sum(upper_bounds) < 1:
                # No item can match until one of these blocks ends or the next cursor is reached.
                next_items = [cursor.item for cursor in cursors[len(leading) :]]
                target = min([*block_ends, *next_items[:1]])
            elif leading[0].item == pivot:
                if (normalized_score := sum(cursor.share() for cursor in leading)) >= 1:
                    yield pivot, normalized_score * self.thresholds[pivot]
                target = pivot + 1
            else:
                target = pivot
            for cursor in leading:
                cursor.skip_to(target)


class _PostingsCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: BlockMaxIndex, term_id: int):
        self._index = index
        self._position, self._end = index.bounds[term_id : term_id + 2].tolist()
        self._block, self._block_end = index.block_bounds[
            term_id : term_id + 2
        ].tolist()
        self.term_max = index.term_max[term_id]
        self.item = int(index.items[self._position])

    def share(self) -> float:
        return self._index.shares[self._position]

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the max normalized weight and exclusive end of the block that may hold `item`."""
        block = bisect_left(self._index.block_last, item, self._block, self._block_end)
        if block == self._block_end:
            return 0.0, math.inf
        return self._index.block_max[block], self._index.block_last[block] + 1

    def skip_to(self, item: float) -> None:
        items = self._index.items
        self._position = bisect_left(items, item, self._position, self._end)
        self.item = (
            int(items[self._position]) if self._position < self._end else math.inf
        )
