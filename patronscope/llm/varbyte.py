"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, four per control byte, least significant bits first. All offsets are
therefore known without reading the data bytes, and a whole block is decoded with one table lookup and one masked copy.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of the stored bytes among the 16 little-endian bytes of its four integers.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for threshold in (2**8, 2**16, 2**24):
        length_codes[: len(values)] += values >= threshold
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8).take(
        _stored_byte_indices(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers. Raises ``ValueError`` if the data does not match the control bytes."""
    byte_indices = _stored_byte_indices(control, count)
    if len(control) != control_size(count) or len(byte_indices) != len(data):
        raise ValueError("The control bytes do not match the data.")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[byte_indices] = data
    return values


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
