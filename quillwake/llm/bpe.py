"""Byte-level byte-pair encoding (BPE) and decoding based on merge ranks.

Encoding a piece of n bytes takes O(n log n) steps: a segment tree over its byte positions tracks the
leftmost lowest-ranked pair, and each merge updates three leaves. When many pieces have a similar
length, they are merged as a vectorized batch, with one tree per array row.
"""

import base64
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quillwake.llm.arrays import sizes_to_offsets
from quillwake.llm.batches import apply_text_udf, with_struct_fields

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = (1 << 31) - 1
_MIN_VECTORIZED_BATCH = 12
_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 140


@dataclass(frozen=True)
class ByteCodec:
    """Byte-level BPE tokenizer. A token's id is its rank, and every byte must have a token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteCodec":
        """Load a file with one base64 token and rank per line. Executors don't need the file."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, one pattern match at a time, without special tokens."""
        split = regex.compile(self.pattern).findall
        pieces = [split(text or "") for text in texts.to_pylist()]
        lookup_ids = self._pieces.covering(set(chain.from_iterable(pieces))).__getitem__
        packed = [b"".join(map(lookup_ids, text_pieces)) for text_pieces in pieces]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(row) // 4 for row in packed]), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to bytes. Null lists yield empty bytes; unknown ids raise ValueError."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError("the ids are not all in the vocabulary")
        offsets = np.frombuffer(tokens.buffers()[1], np.int32)
        offsets = offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        buffers = [None, pa.py_buffer(offsets), tokens.buffers()[2]]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    @cached_property
    def _pieces(self) -> "_PieceEncoder":
        return _PieceEncoder(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())


def encode(docs: DataFrame, codec: ByteCodec, verify: bool = False) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text. Null and empty texts have no tokens.

    Rows are encoded independently, including duplicates. On rank ties, the leftmost pair merges
    first. With `verify`, the job fails unless the ids decode back to the original text.
    """

    def tokenize(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        if verify and not codec.decode(ids).equals(
            texts.fill_null("").cast(pa.binary())
        ):
            raise ValueError(
                "decoding doesn't restore the texts; does the pattern skip parts?"
            )
        return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}

    return with_struct_fields(
        docs, apply_text_udf(tokenize, "token_ids array<int>, n_tokens bigint")
    )


def decode(df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Partial sequences may be invalid UTF-8."""

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def merge_byte_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-ranked pair until no merges remain, and return the token ids.

    Tokens form a doubly linked list indexed by the position of their first byte. Each token's leaf
    packs the rank of its pair with the next token and its own position into one integer.
    """
    size = len(piece)
    width = 1 << (len(piece) - 1).bit_length()
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    no_pair = _NO_RANK * width
    tree = [no_pair] * (2 * width)

    def compute_leaf(pos: int) -> int:
        end = next_pos[next_pos[pos]]
        return (
            ranks.get(piece[pos:end], _NO_RANK) * width + pos
            if end <= size
            else no_pair
        )

    def update(pos: int, min_value: int) -> None:
        node = width + pos
        while node and tree[node] != min_value:
            tree[node] = min_value
            node, min_value = node >> 1, min(min_value, tree[node ^ 1])

    for pos in range(size):
        update(pos, compute_leaf(pos))
    while tree[1] < no_pair:
        pos = tree[1] % width
        update(next_pos[pos], no_pair)
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        update(pos, compute_leaf(pos))
        if pos:
            update(prev_pos[pos], compute_leaf(prev_pos[pos]))

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


class _MinSegmentTrees:
    """Equal-width segment trees. Each node stores its subtree's minimum packed (rank, position)."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._levels = np.arange(self._width.bit_length())[:, None]
        levels = [ranks * self._width + np.arange(self._width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
        # Node 1 is the root, and node n has children 2n and 2n + 1.
        self._nodes = np.hstack([levels[0], *levels]).ravel()

    def lowest(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's minimum rank and the leftmost position with that rank."""
        return np.divmod(self._nodes[tree_ids * 2 * self._width + 1], self._width)

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and recompute its ancestors as a running minimum over siblings."""
        base = tree_ids * 2 * self._width
        path = (positions + self._width) >> self._levels
        min_values = np.empty_like(path)
        min_values[0] = ranks * self._width + positions
        min_values[1:] = self._nodes[base + (path[:-1] ^ 1)]
        self._nodes[base + path] = np.minimum.accumulate(min_values)


class _PieceEncoder:
    """Applies BPE merges to pieces and stores the results in a size-limited cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merges.append((_NO_RANK << 32 | _NO_RANK, _NO_RANK))
        self._pairs, self._merged_ranks = np.array(sorted(merges)).T.copy()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def covering(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode any uncached pieces and return the full cache of pieces to packed 32-bit ids."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces.difference(self._known):
            data = piece.encode()
            self._known_bytes += _CACHE_ENTRY_BYTES + 3 * len(data)
            if data in self._ranks:
                self._known[piece] = np.int32(self._ranks[data]).tobytes()
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append(data)
        for width, group in by_width.items():
            if len(group) < _MIN_VECTORIZED_BATCH:
                packed = [
                    np.int32(merge_byte_pairs(piece, self._ranks)).tobytes()
                    for piece in group
                ]
            else:
                packed = self._merge_in_step(group, width)
            self._known.update(zip(map(bytes.decode, group), packed))
        return self._known

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged_ranks[indices], _NO_RANK
        )

    def _merge_in_step(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Vectorized `merge_byte_pairs` for a batch of pieces of up to `width` bytes each."""
        # The extra last column is a "no neighbour" sentinel on the right and, as -1, on the left.
        positions = np.arange(width + 1)
        rows = np.arange(len(pieces))
        tokens = np.full((len(pieces), width + 1), _NO_RANK)
        byte_mask = positions < np.array([len(piece) for piece in pieces])[:, None]
        tokens[byte_mask] = self._byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        prev_pos, next_pos = (
            np.tile(positions + step, (len(pieces), 1)) for step in (-1, 1)
        )
        trees = _MinSegmentTrees(self._pair_ranks(tokens[:, :-1], tokens[:, 1:]))

        while len(rows := rows[trees.lowest(rows)[0] < _NO_RANK]):
            merged, pos = trees.lowest(rows)
            removed_pos = next_pos[rows, pos]
            left = prev_pos[rows, pos]
            right = next_pos[rows, removed_pos]
            tokens[rows, pos], tokens[rows, removed_pos] = merged, _NO_RANK
            next_pos[rows, pos], prev_pos[rows, right] = right, pos
            trees.update(rows, removed_pos, _NO_RANK)
            trees.update(rows, pos, self._pair_ranks(merged, tokens[rows, right]))
            trees.update(
                rows, left % width, self._pair_ranks(tokens[rows, left], merged)
            )

        token_mask = tokens < _NO_RANK
        packed = tokens[token_mask].astype(np.int32).tobytes()
        return [
            packed[a:b]
            for a, b in pairwise(sizes_to_offsets(4 * token_mask.sum(axis=1)).tolist())
        ]
