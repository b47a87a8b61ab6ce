"""Variable-byte encoding of 32-bit integers with separate control and data streams.

Follows Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018).
Each integer takes one to four little-endian data bytes. Each control byte stores the lengths of
four integers, two bits each, starting from the least significant bits.
"""

import numpy as np

GROUP = 4

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Lookup tables by control byte: the number of data bytes, and which of 16 output bytes they fill.
DATA_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control and data bytes. The input length must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[index::GROUP] << int(shift) for index, shift in enumerate(_SHIFTS)
    )
    return control, np.compress(
        _BYTE_MASKS.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data streams into four integers per control byte."""
    output = np.zeros(16 * len(control), np.uint8)
    output[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return output.view("<u4")
