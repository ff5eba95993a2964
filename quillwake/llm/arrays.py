"""NumPy helpers for ragged arrays stored as flat values plus row offsets.

`offsets` always has one start offset per row plus a final end offset: row i spans `offsets[i]` up
to, but not including, `offsets[i + 1]`.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the window starting at each position, padding with zeros past the end."""
    padded = np.concatenate([values, np.zeros(window_size, np.uint64)])
    hashes = np.full(len(values), window_size, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(values)]
    return mix64(hashes)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, truncating windows at the end."""
    minima, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements, which may be vectors. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
