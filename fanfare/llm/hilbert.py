"""Hilbert curve indexing: consecutive indices always map to spatially adjacent cells."""

from __future__ import annotations

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, given `bits` bits per coordinate.

    This is Skilling's transform (Programming the Hilbert curve, 2004), vectorised over columns.
    """
    if bits * cells.shape[1] > KEY_BITS:
        raise ValueError(f"a key has room for {KEY_BITS} bits")
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level & 1) == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_upper_half, lower_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the index, so decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
