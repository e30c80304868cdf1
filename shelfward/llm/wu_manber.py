"""Multi-pattern search over a stream of symbols, using a shift table to skip most positions.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from shelfward.llm.arrays import mix64, concat_ranges

_LANE = 256


class WuManber:
    """Matcher for distinct, equal-length patterns, given as the rows of an integer matrix.

    A window slides over the stream. The shift table gives the distance it can advance before its
    trailing block of symbols could be part of a pattern. When the shift is zero, the block hash
    selects a bucket of patterns, the prefix hash narrows it down, and the remaining candidates are
    verified by direct comparison.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = length = patterns.shape[1]
        self._block = min(3, (length + 1) // 2)
        self._bits = min(25, (16 * patterns.size).bit_length())
        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end].T)] = (
                length - end
            )
        keys = self._keys(patterns)
        self._order = np.argsort(keys)
        self._sorted_keys = keys[self._order]

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self._stops(stream) - (self.length - 1)
        windows = stream[starts[:, None] + np.arange(self.length)]
        keys = self._keys(windows)
        bucket_starts = np.searchsorted(self._sorted_keys, keys)
        bucket_sizes = np.searchsorted(self._sorted_keys, keys, "right") - bucket_starts
        window_ids = np.repeat(np.arange(len(starts)), bucket_sizes)
        pattern_ids = self._order[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[window_ids] == self._patterns[pattern_ids]).all(axis=1)
        return starts[window_ids[is_match]], pattern_ids[is_match]

    def _stops(self, stream: np.ndarray) -> np.ndarray:
        """Return the end offsets of zero-shift windows, vectorizing the scan across stream chunks."""
        ends = np.arange(self.length - 1, len(stream), _LANE)
        limits = np.minimum(ends + _LANE, len(stream))
        candidate_ends = [ends[:0]]
        while len(ends):
            block = [stream[ends - offset] for offset in reversed(range(self._block))]
            shifts = self._shifts[self._slots(block)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < limits
            ends, limits = ends[is_active], limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, columns) -> np.ndarray:
        """Hash blocks, given column by column, to shift table indices."""
        hashes = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            hashes = (hashes + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the bucket of each window's last block and a 32-bit hash of its prefix into a key."""
        prefix_hashes = np.zeros(len(windows), np.uint64)
        for column in windows.T[: -self._block]:
            prefix_hashes = mix64(prefix_hashes ^ column.astype(np.uint64))
        return self._slots(windows.T[-self._block :]) << 32 | prefix_hashes.astype(
            np.uint32
        )
