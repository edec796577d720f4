"""Connected groups of row numbers inside one task, as arrays of parent rows."""

from __future__ import annotations

import numpy as np


def new_forest(size: int) -> np.ndarray:
    """Every row on its own."""
    return np.arange(size)


def roots_of(forest: np.ndarray) -> np.ndarray:
    """The smallest row of each row's group."""
    while True:
        higher = forest[forest]
        if (higher == forest).all():
            return forest
        forest = higher


def merge_links(forest: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the linked rows ``a[k]`` and ``b[k]``; parents always have smaller numbers."""
    while len(a):
        forest[:] = roots_of(forest)
        a, b = forest[a], forest[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(forest, np.maximum(a, b), np.minimum(a, b))
