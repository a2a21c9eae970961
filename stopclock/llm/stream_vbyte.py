"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data as 2-bit codes, four per control byte, least significant
bits first. Decoding therefore needs only table lookups, with no per-integer branching.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS_BY_CONTROL_BYTE = (
    (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
) + 1
_MASK_BY_LENGTH = np.array([256**length - 1 for length in range(5)], "<u4")
_USED_BYTES_BY_CODE = np.tri(4, dtype=bool)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return (control bytes, data bytes)."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for max_value in _MASK_BY_LENGTH[1:4]:
        codes[: len(values)] += values > max_value
    control = np.bitwise_or.reduce(
        [codes[slot::4] << shift for slot, shift in enumerate(_SHIFTS)]
    )
    byte_mask = _USED_BYTES_BY_CODE.take(codes[: len(values)], axis=0)
    return control, np.compress(byte_mask.ravel(), values.view(np.uint8))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    lengths = _LENGTHS_BY_CONTROL_BYTE.take(control, axis=0).ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    u32_by_offset = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return u32_by_offset[starts] & _MASK_BY_LENGTH.take(lengths)
