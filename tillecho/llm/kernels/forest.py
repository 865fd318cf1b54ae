"""Reduce a partition's edges to one per non-root node while preserving connected components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCHES_PER_CHUNK = 64


def build_star_edges(src: np.ndarray, dst: np.ndarray, seed: int = 0) -> pa.RecordBatch:
    """Return (node, root, rank) rows linking each non-root node to the root of its connected component.

    The root is the node with the smallest hash, and `rank` is that hash.
    """
    endpoints = np.concatenate([src, dst])
    ranks, first_indices, node_indices = np.unique(
        _splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "node": nodes[non_roots],
            "root": nodes[root[non_roots]],
            "rank": ranks[root[non_roots]],
        }
    )


def task_stars(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `build_star_edges` to a partition's (a, b) edges, a bounded number of batches at a time."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        yield build_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)


def _splitmix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node IDs with the SplitMix64 finalizer, which is bijective."""
    hashes = nodes.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return (hashes ^ (hashes >> 31)).view(np.int64)
