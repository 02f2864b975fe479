"""Aggregate per-key counts across blocks and return the global totals to each block.

Each block is a node with an integer ID, and a key is owned by the node whose ID equals the key's
leading bits. Keys are shuffled to their owners in packed rows, one per (sender, receiver) pair. A
direct all-to-all exchange would make the row count quadratic in the corpus size, so keys are routed
in hops. Each hop resolves a few more bits of the owner's ID and merges counts for equal keys.
Responses follow the same route in reverse and include only keys with a total count above one.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetscope.llm.kernels.arrays import is_run_start

COUNT_SCHEMA = "sender int, receiver int, keys binary, counts binary"
# Number of key bits after the owner ID prefix.
KEY_BITS = 32


@dataclass(frozen=True)
class KeyCounts:
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a membership mask for ``keys`` and the counts of the keys that were found."""
        indices = np.searchsorted(self.keys, keys)
        is_found = indices < len(self.keys)
        is_found[is_found] = self.keys[indices[is_found]] == keys[is_found]
        return is_found, self.counts[indices[is_found]]


@dataclass(frozen=True)
class Hop:
    """A routing step after which node and owner IDs differ only in the low ``free_bits`` bits."""

    free_bits: int

    def send(self, sender: int, local: KeyCounts) -> pa.Table:
        """Partition a node's counts into one packed row per receiver."""
        prefixes = local.keys >> (KEY_BITS + self.free_bits)
        starts = np.flatnonzero(is_run_start(prefixes))
        receivers = (prefixes[starts] << self.free_bits) | (sender % 2**self.free_bits)
        return self._packed(
            np.full(len(starts), sender), receivers, starts, local.keys, local.counts
        )

    def relay(self, requests: pa.Table, next_hop: "Hop") -> pa.Table:
        """Sum a node's incoming counts by key and forward them to the next hop."""
        _, keys, counts = self._unpacked(requests)
        return next_hop.send(requests["receiver"][0].as_py(), _sum_by_key(keys, counts))

    def answer(self, requests: pa.Table, totals: KeyCounts | None = None) -> pa.Table:
        """Build a node's responses. Owners omit ``totals`` and compute them from the requests."""
        row_idx, keys, counts = self._unpacked(requests)
        if totals is None:
            sums = _sum_by_key(keys, counts)
            totals = KeyCounts(sums.keys[sums.counts > 1], sums.counts[sums.counts > 1])
        is_found, counts = totals.look_up(keys)
        starts = np.flatnonzero(is_run_start(row_idx[is_found]))
        endpoints = [
            requests[name].to_numpy()[row_idx[is_found][starts]]
            for name in ("sender", "receiver")
        ]
        return self._packed(*endpoints, starts, keys[is_found], counts)

    def totals(self, responses: pa.Table) -> KeyCounts:
        """Decode the total counts from the responses to a single sender."""
        return KeyCounts(*self._unpacked(responses.sort_by("receiver"))[1:])

    @property
    def _key_bytes(self) -> int:
        """Bytes per packed key, omitting the leading bits implied by the receiver ID."""
        return math.ceil((KEY_BITS + self.free_bits) / 8)

    def _packed(
        self,
        senders: np.ndarray,
        receivers: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        fields = {
            "keys": keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._key_bytes],
            "counts": np.minimum(counts, 2**32 - 1)
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4),
        }
        columns = {
            "sender": senders.astype(np.int32),
            "receiver": receivers.astype(np.int32),
        }
        for name, values in fields.items():
            offsets = values.shape[1] * np.append(starts, len(keys)).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.table(columns)

    def _unpacked(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, key and count of each packed entry."""
        keys = rows["keys"].to_pylist()
        counts = rows["counts"].to_pylist()
        lengths = np.array([len(packed) // 4 for packed in counts], np.int64)
        row_idx = np.repeat(np.arange(len(keys), dtype=np.int32), lengths)
        padded = np.zeros((len(row_idx), 8), np.uint8)
        width = self._key_bytes
        padded[:, :width] = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, width)
        prefixes = rows["receiver"].to_numpy().astype(np.uint64) >> self.free_bits
        full_keys = (prefixes << (KEY_BITS + self.free_bits))[
            row_idx
        ] | padded.ravel().view("<u8")
        return row_idx, full_keys, np.frombuffer(b"".join(counts), "<u4")


def plan_hops(node_bits: int, fan_out: int) -> list[Hop]:
    """Plan the fewest balanced hops for ``2 ** node_bits`` nodes within the ``fan_out`` limit."""
    n_hops = max(math.ceil(node_bits / (fan_out.bit_length() - 1)), 1)
    return [
        Hop(node_bits * n_remaining // n_hops)
        for n_remaining in reversed(range(n_hops))
    ]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.flatnonzero(is_run_start(sorted_keys))
    return KeyCounts(
        sorted_keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)
    )
