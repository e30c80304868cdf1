"""Task-local helpers for word shingle sets, MinHash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfward.llm.arrays import mix64, split_words

NUM_PERMUTATIONS = 128

_WHITE_SPACE = b" \t\n\v\f\r"
_SEEDS = mix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64))
_PERMUTATIONS = _SEEDS.astype(np.uint32) | np.uint32(1)
_COLUMN_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer words becomes a
    single shingle, and a text with no words has no shingles.
    """
    words, offsets = split_words(texts, _WHITE_SPACE)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingles = _rolling_hashes(hashes, shingle_size)
    return [
        (
            _deduplicate_sorted(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else _rolling_hashes(hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(offsets.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 32-bit MinHash values per set.

    Two sets agree in a column with probability equal to their Jaccard similarity.
    """
    min_hashes = np.full(
        (len(sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _COLUMN_BATCH_SIZE):
            batch = shingles[start : start + _COLUMN_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                row, np.multiply.outer(_PERMUTATIONS, batch).min(axis=1), out=row
            )
    return mix64(min_hashes ^ _SEEDS).astype(np.uint32)


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set."""
    shared = np.intersect1d(
        *(_deduplicate_sorted(np.concatenate(side)) for side in (left, right)), True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        columns = shared[start : start + _COLUMN_BATCH_SIZE]
        sizes += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _incidence_matrix(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Build a binary matrix with 1 where the row's set contains the column's shingle."""
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    for row, shingles in zip(matrix, sets):
        low = shingles.searchsorted(columns[0])
        high = shingles.searchsorted(columns[-1], "right")
        indices = columns.searchsorted(shingles[low:high])
        row[indices[columns[indices] == shingles[low:high]]] = 1
    return matrix


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:num_windows]
    for offset in range(1, window_size):
        window_hashes = mix64(window_hashes) ^ hashes[offset : offset + num_windows]
    return window_hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
