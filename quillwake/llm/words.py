"""Vectorized tokenization of text batches, using flat arrays rather than Python objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillwake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
)

SPACE = 0x20
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized on ASCII whitespace (0x20 and 0x09 to 0x0D).

    Word i is `data[starts[i]:ends[i]]`. Text j spans words `bounds[j]:bounds[j + 1]` and bytes
    `offsets[j]:offsets[j + 1]`. The last byte of each text is whitespace.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._in_word = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace without normalizing. Null texts produce no words."""
        return cls(*_bytes_and_offsets(_append_space(texts)))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words."""
        code_points, bounds = to_code_points(pc.utf8_lower(texts))
        seen = np.zeros(code_points.max(initial=0) + 1, bool)
        seen[code_points] = True
        translation_table = np.full(len(seen), SPACE, np.uint32)
        alphanumeric = [code for code in np.flatnonzero(seen) if chr(code).isalnum()]
        translation_table[alphanumeric] = alphanumeric
        code_points = translation_table[code_points]
        code_points[bounds[1:] - 1] = ord("\n")
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return cls(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            lane = lanes[starts] & _LANE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(mix64(lane) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        sizes = self.ends - self.starts
        hashes = hash_lanes(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_lanes = (sizes[long_words] - 1) >> 3
        starts = np.repeat(self.starts[long_words], extra_lanes) + 8 * concat_ranges(
            1, extra_lanes
        )
        tail_hashes = hash_lanes(
            starts, np.repeat(self.ends[long_words], extra_lanes) - starts
        )
        hashes[long_words] += row_sums(tail_hashes, sizes_to_offsets(extra_lanes))
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's `width`-word windows, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Join the words in each [start, end) range with single spaces, as a binary array."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        compacted = self.data[keep_mask]
        compacted[offsets[1:] - 1] = SPACE
        buffer = compacted.tobytes()
        spans = zip(
            offsets[start_indices].tolist(), (offsets[end_indices] - 1).tolist()
        )
        return pa.array([buffer[start:stop] for start, stop in spans], pa.binary())


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points, with a space after each text, and per-text offsets."""
    texts = _append_space(texts)
    joined = _bytes_and_offsets(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def _append_space(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(texts, empty, space, null_handling="replace")


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets
