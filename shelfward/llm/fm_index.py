"""A bidirectional FM-index over the word ids of one shard, used to enumerate its phrases.

The index stores the Burrows-Wheeler transform (BWT) of the text and of the reversed text. A phrase
maps to an interval of rows in each, whose size is the phrase's frequency. Within that interval, the
forward BWT gives the words that extend the phrase to the left, and the reverse BWT those that extend
it to the right. A step in either direction updates both intervals (Lam et al., "High Throughput
Short Read Alignment via Bi-directional BWT", 2009). All phrases of the same length are extended in
one vectorised step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfward.llm.arrays import lengths_to_offsets, concat_ranges

# Separates text segments and terminates the last one. Never part of a phrase.
SEPARATOR_ID = 0


class Phrases(NamedTuple):
    """Distinct phrases of equal length, one per row of ``words``, with their BWT intervals."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    mirror_starts: np.ndarray

    def mirrored(self) -> "Phrases":
        """Return the phrases reversed, with their forward and reverse intervals swapped."""
        return Phrases(
            self.words[:, ::-1], self.counts, self.mirror_starts, self.starts
        )


class FmIndex:
    """An FM-index for phrases of up to ``depth`` words. ``ids`` must end with a separator."""

    def __init__(self, ids: np.ndarray, depth: int):
        self._size, self._depth = len(ids), depth
        self._forward = _BurrowsWheelerTransform(ids, depth)
        self._mirror = _BurrowsWheelerTransform(ids[::-1], depth)

    def extend_left(self, phrases: Phrases) -> Phrases:
        """Return all phrases in the text formed by prepending a word to one of ``phrases``."""
        return self._forward.extend(phrases)

    def extend_right(self, phrases: Phrases) -> Phrases:
        """Return all phrases in the text formed by appending a word to one of ``phrases``."""
        return self._mirror.extend(phrases.mirrored()).mirrored()

    def levels(self) -> Iterator[Phrases]:
        """Yield the phrases of each length from 1 to ``depth``, extending left and right in turn."""
        first_row = np.zeros(1, np.int64)
        phrases = Phrases(
            np.empty((1, 0), np.int32), np.array([self._size]), first_row, first_row
        )
        for length in range(self._depth):
            phrases = (
                self.extend_right(phrases) if length % 2 else self.extend_left(phrases)
            )
            yield phrases


class _BurrowsWheelerTransform:
    """The BWT for one direction, stored as row indices stably sorted by symbol.

    An occurrence's position in that array is its rank plus the number of smaller symbols. This is
    the LF mapping used by backward search.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        last_column = ids[_sorted_rotations(ids, depth) - 1]
        self._rows = _stable_argsort(last_column)
        self._first_column = last_column[self._rows]

    def extend(self, phrases: Phrases) -> Phrases:
        phrase_by_row = np.full(len(self._rows), -1, np.int32)
        phrase_ids = np.arange(len(phrases.counts), dtype=np.int32)
        phrase_by_row[concat_ranges(phrases.starts, phrases.counts)] = np.repeat(
            phrase_ids, phrases.counts
        )
        # After the LF mapping, rows with the same source interval and symbol are contiguous.
        phrase_by_row = phrase_by_row[self._rows]
        boundaries = np.diff(phrase_by_row, prepend=-2) | np.diff(
            self._first_column, prepend=-1
        )
        starts = np.flatnonzero(boundaries)
        has_parent = phrase_by_row[starts] >= 0
        starts, counts = (
            starts[has_parent],
            np.diff(starts, append=len(phrase_by_row))[has_parent],
        )
        parents = phrase_by_row[starts]
        symbols = self._first_column[starts]

        # In the opposite BWT, a phrase's extensions partition its interval in symbol order.
        parent_order = _stable_argsort(parents)
        mirror_starts = np.empty_like(starts)
        mirror_starts[parent_order] = lengths_to_offsets(counts[parent_order])[:-1]
        mirror_starts += (
            phrases.mirror_starts - lengths_to_offsets(phrases.counts)[:-1]
        )[parents]

        is_word = symbols != SEPARATOR_ID
        words = np.column_stack((symbols[is_word], phrases.words[parents[is_word]]))
        return Phrases(words, counts[is_word], starts[is_word], mirror_starts[is_word])


def _sorted_rotations(ids: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by their first ``depth`` ids, the maximum phrase length."""
    alphabet_size = int(ids.max()) + 1
    keys = ids.astype(np.int64)
    for shift in range(1, depth):
        if (int(keys.max()) + 1) * alphabet_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * alphabet_size + np.roll(ids, -shift)
    return np.argsort(keys)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort 32-bit values. Sorting packed (value, index) keys is several times faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF
