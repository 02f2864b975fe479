"""A suffix array and wavelet tree for vectorized pattern matching queries."""

import numpy as np

from fleetscope.llm.kernels.arrays import is_run_start

NOT_FOUND = np.iinfo(np.int32).max


class WaveletTree:
    """Range successor queries on non-negative integers.

    Each level's nodes are stored contiguously, as in Claude and Navarro, "The Wavelet Matrix"
    (SPIRE 2012), so all queries descend a level in a few array operations.
    """

    def __init__(self, values: np.ndarray, max_query_value: int):
        self._levels = []
        for bit in reversed(range(max_query_value.bit_length())):
            goes_left = values & (1 << bit) == 0
            n_left = np.zeros(len(values) + 1, np.int32)
            np.cumsum(goes_left, out=n_left[1:])
            self._levels.append((1 << bit, n_left))
            values = np.concatenate([values[goes_left], values[~goes_left]])
        self._leaves = values

    def successor(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return each range's smallest value at or above its lower bound, or ``NOT_FOUND``.

        ``ranges`` has two rows: inclusive start indices and exclusive end indices.
        """
        n_smaller = np.zeros(len(lower_bounds), np.int32)
        nodes = ranges
        for bit, n_left in self._levels:
            left = n_left[nodes]
            goes_right = lower_bounds & bit != 0
            n_smaller += goes_right * (left[1] - left[0])
            nodes = np.where(goes_right, n_left[-1] + nodes - left, left)

        exists = n_smaller < ranges[1] - ranges[0]
        to_skip = n_smaller[exists]
        nodes = ranges[:, exists]
        for _, n_left in self._levels:
            left = n_left[nodes]
            goes_right = to_skip >= left[1] - left[0]
            to_skip -= goes_right * (left[1] - left[0])
            nodes = np.where(goes_right, n_left[-1] + nodes - left, left)
        successors = np.full(len(lower_bounds), NOT_FOUND, np.int64)
        successors[exists] = self._leaves[nodes[0]]
        return successors


class SuffixIndex:
    """An index for dyadic block occurrence and longest common extension (LCE) queries.

    A level-k block has 2**k symbols and starts at a multiple of 2**k. Suffixes are sorted by prefix
    doubling, and the ranks at each level give the start of a block's occurrences in the suffix
    array. The first and last symbols must be unique sentinels.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._ranks, self._counts = [], []
        suffixes = np.argsort(symbols).astype(np.int32)
        tied = np.arange(self.size)
        keys = symbols[suffixes]
        ranks = np.empty(self.size, np.int32)
        # Only suffixes whose two-symbol prefix occurs at least twice can match a query.
        self._indexed = tied[:0]
        while len(tied):
            width = 1 << len(self._ranks)
            starts = suffixes[tied]
            offsets = np.flatnonzero(is_run_start(keys))
            sizes = np.diff(offsets, append=len(keys))
            ranks = ranks.copy()
            counts = np.ones(self.size, np.int32)
            ranks[starts], counts[starts] = np.repeat(tied[offsets], sizes), np.repeat(
                sizes, sizes
            )
            self._ranks.append(ranks)
            self._counts.append(counts[::width].copy())

            tied = tied[np.repeat(sizes > 1, sizes)]
            if width == 2:
                self._indexed = tied
            starts = suffixes[tied]
            keys = ranks[starts] * np.int64(self.size) + ranks[starts + width]
            order = np.argsort(keys)
            suffixes[tied], keys = starts[order], keys[order]
        self._tree = WaveletTree(suffixes[self._indexed], self.size)

    @property
    def levels(self) -> range:
        """Levels, starting from 1, at which a block can occur more than once."""
        return range(1, len(self._ranks) - 1)

    def frequent_blocks(self, level: int, min_count: int) -> np.ndarray:
        """Return starts of a level's blocks occurring at least ``min_count`` (2 or more) times."""
        return np.flatnonzero(self._counts[level] >= min_count) << level

    def next_occurrence(
        self, level: int, blocks: np.ndarray, min_starts: np.ndarray
    ) -> np.ndarray:
        """Return each frequent block's first match at or after ``min_starts``, or ``NOT_FOUND``."""
        starts = np.searchsorted(self._indexed, self._ranks[level][blocks])
        ranges = np.stack([starts, starts + self._counts[level][blocks >> level]])
        return self._tree.successor(ranges, min_starts)

    def agreement_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths

    def agreement_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before each position pair (``left < right``)."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lookback = np.minimum(lengths + (1 << level), left)
            lengths += (ranks[left - lookback] == ranks[right - lookback]) * (
                1 << level
            )
        return lengths
