"""NumPy and Arrow steps that several operators take inside their tasks.

Many short sequences are held as one flat array and its ``bounds``: sequence ``i`` runs from
``bounds[i]`` up to ``bounds[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these lengths, laid end to end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(len(positions))
    return positions


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values, none of them null, and their bounds."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each sequence's bytes as one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The reverse of :func:`binary_rows`, for at least one value."""
    return np.require(flatten_bytes(values)[0].view(dtype), requirements="A").reshape(
        len(values), -1
    )


def chunk_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of whole sequences that together stay within a size; a longer one is a run by itself."""
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, np.searchsorted(bounds, bounds[start] + size, "right") - 1)
        yield slice(start, int(end))
        start = int(end)


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of a few megabytes, which bounds working memory."""
    return chunk_slices(flatten_bytes(texts)[1], _SLICE_BYTES)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by :func:`text_ranges` of a text or binary column."""
    return (
        batch[part] for batch in batches for part in text_chunk_slices(batch[column])
    )


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII separators, with A-Z in lower case, and each text's bounds in them."""
    data, bounds = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues = np.zeros(len(raw) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    letters = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return to_binary_array(letters, lengths_to_offsets(ends - starts)), np.searchsorted(
        starts, bounds
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add links to a partition in which each position points at the first of its group."""
    while len(apart := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots
