"""Partition-local connected components using union-find."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

_BATCHES_PER_MERGE = 100


def point_at_local_roots(links: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the smallest node in its local component."""
    for batches in batched(links, _BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches)]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_component_roots(*node_indices.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
