"""Numbering of values in large arrays."""

from __future__ import annotations

import numpy as np

# Largest table used to number values directly; wider ranges are sorted instead.
DIRECT_VALUES = 1 << 23


def number_values(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each value among them; values lie below ``limit``."""
    if limit > DIRECT_VALUES:
        return np.unique(values, return_inverse=True)
    places = np.zeros(limit, dtype=np.int32)
    places[values] = 1
    distinct = np.flatnonzero(places)
    places[distinct] = np.arange(len(distinct))
    return distinct, places[values]
