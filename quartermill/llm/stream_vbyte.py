"""Stream VByte codec (Lemire et al., 2018): 1-4 bytes per integer, with lengths stored separately.

Each control byte holds the lengths of four integers, two bits each, starting from the low bits.
There are only 256 possible control bytes, so a lookup table gives the data layout for each.
"""

from __future__ import annotations

import numpy as np

# For each control byte, a mask of which of its four little-endian integers' 16 bytes are stored.
_EXTRA_BYTES = np.arange(256)[:, None] >> 2 * np.arange(4) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 `values` as (control bytes, data bytes), zero-padded to groups of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the output of `encode` and return the first `count` integers."""
    values = np.zeros(16 * len(control), np.uint8)
    values[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return values.view("<u4")[:count]
