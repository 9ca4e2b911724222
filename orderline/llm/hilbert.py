"""Shifted Hilbert curves over random projections (Liao, Lopez and Leutenegger, 2001)."""

import numpy as np

_AXES = 10
_BITS = 6
# The data span two thirds of each axis, leaving the rest for the random shift.
_MAX_SHIFT = 0.5


class ShiftedCurves:
    """Orders unit vectors along several curves, so neighbours split by one stay close on another.

    Each curve has its own orthogonal projection and shift. The mean and standard deviation of the
    projections are estimated from a `sample` of vectors and only serve to balance cell occupancy.
    """

    def __init__(self, sample: np.ndarray, num_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        shape = (num_curves, dimensions, min(_AXES, dimensions))
        self._projections = np.linalg.qr(rng.standard_normal(shape))[0]
        projected = sample @ self._projections
        self._centres = projected.mean(axis=1, keepdims=True)
        self._spreads = projected.std(axis=1, keepdims=True) + 1e-9
        self._shifts = rng.uniform(0, _MAX_SHIFT, self._centres.shape)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert sort key on each curve."""
        z_scores = (vectors @ self._projections - self._centres) / self._spreads
        shifted = ((1 + np.tanh(z_scores)) / 2 + self._shifts) / (1 + _MAX_SHIFT)
        cells = (shifted * (1 << _BITS)).astype(np.uint8)
        return hilbert_index(np.moveaxis(cells, -1, 0), _BITS).T


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell. `cells[i]` holds the coordinates on axis i.

    A vectorised version of Skilling's transform ("Programming the Hilbert curve", 2004).
    """
    axes = [axis.copy() for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = ((axes[0] ^ axis) & low_mask) * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | (is_bit_set * low_mask)

    index = np.zeros(cells.shape[1:], np.int64)
    parity = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index
