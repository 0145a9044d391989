"""Small decision trees as arrays, looked up for many rows at once.

A tree lists its nodes level by level.  A row whose bin lies beyond a node's
cut goes right.  All nodes are compared for a block of rows at a time, which is
much faster than following each row from node to node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Rows looked up at once, so that what is compared stays in the processor's cache.
BLOCK = 16_384
# Bin numbers are single bytes; no row lies beyond this cut.
NO_CUT = 255


def leaves(codes: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches, counted from the left; ``codes`` holds bin numbers by feature and row."""
    found = np.zeros(codes.shape[1], np.uint8)
    cuts = np.minimum(cuts, NO_CUT).astype(np.uint8)[:, None]
    for start in range(0, codes.shape[1] if len(features) else 0, BLOCK):
        rows = slice(start, start + BLOCK)
        beyond = (codes[:, rows][features] > cuts).view(np.uint8)
        width = (len(features) + 1) // 2
        at = beyond[width - 1:] + 2 * np.arange(width, dtype=np.uint8)[:, None]
        while width > 1:
            width //= 2
            left, right = at[::2], at[1::2]
            at = left ^ ((left ^ right) & np.negative(beyond[width - 1:2 * width - 1]))
        found[rows] = at[0]
    return found


class Trees:
    """Fitted trees of one depth, whose cuts are values of the features; an infinite cut sends every row left."""

    def __init__(self, features: np.ndarray, cuts: np.ndarray, values: np.ndarray, feature_count: int):
        self.features, self.values, self.edges = features, values, []
        self.cuts = np.full(features.shape, NO_CUT)
        for feature in range(feature_count):
            own = (features == feature) & np.isfinite(cuts)
            self.edges.append(np.unique(cuts[own]))
            self.cuts[own] = np.searchsorted(self.edges[-1], cuts[own])

    def outputs(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each tree, the value of the leaf that each row reaches."""
        codes = np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, columns)]).astype(np.uint8)
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            yield value[leaves(codes, feature, cut)]
