"""Linking inside one task: reduce the pairs found in a block to a few edges per row."""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the positions `a[i]` and `b[i]` one label, the smallest of their set, in place.

    `labels` holds a position's set as the position of one of its members,
    starting from `arange`. A block of thousands of near copies has millions of
    pairs; afterwards one edge per position says the same.
    """
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(onward := labels[labels], labels):
            labels[:] = onward


def edges(labels: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An edge from every joined node to its set's first one."""
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes[joined], nodes[labels[joined]]
