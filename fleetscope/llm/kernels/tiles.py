"""Candidate verification for a set similarity join within a bounded-size tile."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa

from fleetscope.llm.kernels.arrays import (
    expand_run_lengths,
    distinct,
    lengths_to_offsets,
)

LINK_SCHEMA = "left_id long, right_id long"


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return ``spanning_links`` for similar sets that share a signature.

    A pair is a candidate only if each set's size is at most the other's ``reach``.
    """
    sizes, (max_sizes, _) = tile["n_shingles"].to_numpy(), _flatten_with_offsets(
        tile["reach"]
    )
    index = InvertedIndex(*_flatten_with_offsets(tile["signature"]))

    def find_candidates(probe: int) -> np.ndarray:
        entries, matches = index.matches(probe)
        rows = index.owners[matches]
        return distinct(
            rows[
                (sizes[rows] <= max_sizes[entries])
                & (sizes[probe] <= max_sizes[matches])
            ]
        )

    sets = PackedSets(*_flatten_with_offsets(tile["shared"]), sizes)
    return spanning_links(
        tile, find_candidates, partial(sets.similar, threshold=threshold)
    )


def spanning_links(
    tile: pa.Table,
    find_candidates: Callable[[int], np.ndarray],
    verify: Callable[[int, np.ndarray], np.ndarray],
) -> pa.Table:
    """Return a spanning forest of verified links between a tile's ``component_id`` groups.

    Each row is verified only against candidates in other components. Rows in the largest component
    are deferred: once only those remain, every cross-component pair has been checked from one side.
    """
    doc_ids = tile["doc_id"].to_numpy()
    _, labels = np.unique(tile["component_id"].to_numpy(), return_inverse=True)
    is_pending, links = np.ones(len(tile), bool), []
    while len(
        eligible := np.flatnonzero(
            is_pending & (labels != np.bincount(labels).argmax())
        )
    ):
        probe = eligible[0]
        is_pending[probe] = False
        candidates = find_candidates(probe)
        matches = verify(probe, candidates[labels[candidates] != labels[probe]])
        if len(matches):
            matched_labels, first_idx = np.unique(labels[matches], return_index=True)
            links += [
                (doc_ids[probe], match_id) for match_id in doc_ids[matches[first_idx]]
            ]
            labels[np.isin(labels, matched_labels)] = labels[probe]
    left, right = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"left_id": left, "right_id": right})


class InvertedIndex:
    """Inverted index over flattened per-row keys. ``owners`` maps each entry to its row."""

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        self._keys, self._offsets = keys, offsets
        self.owners, _ = expand_run_lengths(np.diff(offsets))
        self._order = np.argsort(keys)
        self._ordered = keys[self._order]

    def matches(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return index arrays pairing each entry of ``row`` with every entry that has its key."""
        start, end = self._offsets[row : row + 2]
        keys = self._keys[start:end]
        run_starts = np.searchsorted(self._ordered, keys, "left")
        key_idx, position = expand_run_lengths(
            np.searchsorted(self._ordered, keys, "right") - run_starts
        )
        return start + key_idx, self._order[run_starts[key_idx] + position]


class PackedSets:
    """Sets stored as a flat array with offsets. ``sizes`` may count omitted, unshared members."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        vocabulary, self._members = np.unique(members, return_inverse=True)
        self._offsets, self._sizes = offsets, sizes
        self._is_held = np.zeros(len(vocabulary), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``probe`` is at least ``threshold``."""
        self._is_held[self._own(probe)] = True
        counts = [
            np.count_nonzero(self._is_held[self._own(row)])
            for row in candidates.tolist()
        ]
        self._is_held[self._own(probe)] = False
        overlaps = np.array(counts, np.int64)
        unions = np.maximum(self._sizes[candidates] + self._sizes[probe] - overlaps, 1)
        return candidates[
            overlaps * threshold.denominator >= unions * threshold.numerator
        ]

    def _own(self, row: int) -> np.ndarray:
        return self._members[self._offsets[row] : self._offsets[row + 1]]


def _flatten_with_offsets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
