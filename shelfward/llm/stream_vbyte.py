"""Byte-aligned variable-length encoding of 32-bit integers, with lengths in a separate stream.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value is stored in one to four bytes,
little-endian. A control byte holds ``length - 1`` for four values, two bits each, with the first
value in the lowest bits. Each sequence is zero-padded to a multiple of four values, so sequences
can be decoded individually or concatenated.
"""

import numpy as np
import pyarrow as pa

from shelfward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Indexed by control byte: the lengths of its four values, and which of their 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence delimited by ``offsets`` into control bytes and data bytes."""
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -counts % 4), 0
    )
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    data_offsets = lengths_to_offsets(_GROUP_BYTES[control])[control_offsets]
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode sequences of the given lengths into one flat array of values."""
    (control, control_offsets), (data, data_offsets) = flatten_bytes(
        control
    ), flatten_bytes(data)
    if not (
        np.array_equal(control_offsets, lengths_to_offsets((counts + 3) // 4))
        and np.array_equal(
            data_offsets, lengths_to_offsets(_GROUP_BYTES[control])[control_offsets]
        )
    ):
        raise ValueError(
            "The control bytes do not fit the data bytes or the number of values"
        )
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return np.delete(
        padded.view("<u4"),
        concat_ranges(4 * control_offsets[:-1] + counts, -counts % 4),
    )
