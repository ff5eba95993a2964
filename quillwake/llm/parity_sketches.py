"""Parity sketches of shingle sets, and the per-task similarity comparisons that use them.

Every shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are
XORed, so their Hamming distance is at most the size of the sets' symmetric difference, which is
bounded by the similarity threshold. Two sketches at distance d differ in at most d segments, so
any remaining segments must match.

Join keys use a sparse sketch with one bit per shingle, where each segment is identified by the XOR
of the 64-bit indices of its set bits. Pairwise comparisons fold it into a dense sketch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    sliding_hashes,
)
from quillwake.llm.words import Words

# Maximum set size for each band. A segment key stores its band in the lowest bits.
_BAND_LIMITS = np.ceil(16 * 1.5 ** np.arange(48)).astype(np.int64)
BAND_MASK = 63


@dataclass(frozen=True)
class Sketcher:
    shingle_words: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle width yields a single shingle.
        width = self.shingle_words
        starts = words.bounds + width * np.arange(len(words.bounds))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = sliding_hashes(padded, width)[concat_ranges(starts[:-1], counts)]

        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(
            run_starts(hashes, offsets_to_row_indices(offsets))
        )
        return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's text index, join key, and its sketch's required match count.

        A pair is joined in the size band of its larger set, so each set is sketched for its own
        band and for every higher band that could contain a similar set.
        """
        hashes, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        min_band = np.searchsorted(_BAND_LIMITS, sizes)
        n_bands = (
            np.searchsorted(_BAND_LIMITS, sizes * denom // numer) - min_band + 1
        ) * (sizes > 0)
        text_idx = np.repeat(np.arange(len(sizes)), n_bands)
        band = concat_ranges(min_band, n_bands)

        max_band_distance = 2 * _BAND_LIMITS[band] * (denom - numer) // (denom + numer)
        max_distance = np.minimum(
            max_band_distance, sizes[text_idx] * (denom - numer) // numer
        )
        # Extra segments allow a text's most frequent ones, such as empty segments, to be skipped.
        n_segments = max_band_distance * 5 // 4 + 8
        sketch_offsets = sizes_to_offsets(n_segments)

        set_bits = hashes[concat_ranges(offsets[text_idx], sizes[text_idx])]
        segment_idx = (set_bits >> 33).view(np.int64) * np.repeat(
            n_segments, sizes[text_idx]
        ) >> 31
        parities = concat_ranges(0, n_segments).view(np.uint64) * GOLDEN_GAMMA
        np.bitwise_xor.at(
            parities,
            np.repeat(sketch_offsets[:-1], sizes[text_idx]) + segment_idx,
            set_bits,
        )

        sketch_idx = offsets_to_row_indices(sketch_offsets)
        join_keys = mix64(parities).view(np.int64) & ~BAND_MASK | band[sketch_idx]
        return text_idx[sketch_idx], join_keys, (n_segments - max_distance)[sketch_idx]

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough label edges (`a`, `b`) to connect all similar texts in a bounded tile.

        Texts flagged `left` are compared with those flagged `right`. Pairs that share a `label` or
        are already connected by earlier edges are skipped.
        """
        hashes, offsets = self.shingles(tile["text"])
        shingle_sets = np.split(hashes, offsets[1:-1])
        filter_candidates = self._hamming_filter(hashes, offsets)
        labels = tile["label"].to_numpy().copy()
        is_right = tile["right"].to_numpy()

        edges = []
        for i in np.flatnonzero(tile["left"].to_numpy()):
            for j in filter_candidates(
                i, np.flatnonzero(is_right & (labels != labels[i]))
            ):
                if labels[j] != labels[i] and self._similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def link_counts(self, tile: pa.Table) -> pa.Table:
        """For each `node` in a bounded tile, sum the `copies` of its similar texts as `linked`.

        Texts flagged `left` are compared with those flagged `right`, and a match counts for both
        endpoints. A text on both sides updates only its own count, because its matches are updated
        in their own iterations.
        """
        hashes, offsets = self.shingles(tile["text"])
        sizes = np.diff(offsets)
        filter_candidates = self._hamming_filter(hashes, offsets)
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        right_idx = np.flatnonzero(tile["right"].to_numpy())
        distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)

        match_counts = np.zeros(len(tile), np.int64)
        for i in np.flatnonzero(tile["left"].to_numpy()):
            candidates = filter_candidates(i, right_idx[nodes[right_idx] != nodes[i]])
            in_left_set = np.zeros(len(distinct_hashes), np.int64)
            in_left_set[shingle_ids[offsets[i] : offsets[i + 1]]] = 1
            candidate_shingles = shingle_ids[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            overlap = row_sums(
                in_left_set[candidate_shingles], sizes_to_offsets(sizes[candidates])
            )
            candidates = candidates[
                overlap * denom >= (sizes[i] + sizes[candidates] - overlap) * numer
            ]
            match_counts[i] += copies[candidates].sum()
            if nodes[i] not in nodes[right_idx]:
                match_counts[candidates] += copies[i]
        return pa.table({"node": nodes, "linked": match_counts}).filter(
            match_counts > 0
        )

    def _hamming_filter(self, hashes: np.ndarray, offsets: np.ndarray) -> Callable:
        """Return a function that filters candidates by sketch Hamming distance to a given set."""
        sizes = np.diff(offsets)
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        sketches = _fold_to_dense_sketches(
            hashes, offsets, math.ceil(int(sizes.max()) * (1 - self.threshold)) + 1
        )

        def filter_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=int
            )
            max_distances = (
                (sizes[i] + sizes[candidates]) * (denom - numer) // (denom + numer)
            )
            return candidates[distances <= max_distances]

        return filter_candidates

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap >= self.threshold * (len(left) + len(right) - overlap)


def _fold_to_dense_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a dense sketch of `n_words` 64-bit words for each set."""
    sketches = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_idx = offsets_to_row_indices(offsets) * n_words + (
        (hashes >> 33).view(np.int64) * n_words >> 31
    )
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (hashes & np.uint64(63)))
    return sketches.reshape(-1, n_words)
