"""Exact moments of the triple sums of a sorted list of integers, one range of sums at a time."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Over the distinct sums v, each occurring c times: the totals of c, v * c and v * c * c.
MOMENT_COLUMNS = ["n_triples", "total", "equal_total"]

# Approximate limits on the id pairs and distinct sums that a task holds in memory.
PAIRS_AT_ONCE = 1 << 17
SUMS_AT_ONCE = 1 << 21

_SAMPLES_PER_RANGE = 64


def range_moments(
    ids: pd.Series, range_no: pd.Series, n_ranges: pd.Series
) -> pd.DataFrame:
    """Return the distinct sum count and ``MOMENT_COLUMNS`` (decimal strings) per list and range."""
    return pd.DataFrame(
        map(_compute_moments, ids, range_no, n_ranges),
        columns=["n_sums", *MOMENT_COLUMNS],
    )


def _compute_moments(
    ids: np.ndarray, range_no: int, n_ranges: int
) -> tuple[int, str, str, str]:
    if max(abs(int(ids[0])), abs(int(ids[-1]))) >= 2**60:
        ids = ids.astype(object)
    totals = np.zeros(1 + len(MOMENT_COLUMNS), object)
    for sums, counts in _iter_sum_counts(
        ids, *_estimate_range_bounds(ids, n_ranges)[range_no : range_no + 2]
    ):
        for start in range(0, len(sums), PAIRS_AT_ONCE):
            v, c = (
                arr[start : start + PAIRS_AT_ONCE].astype(object)
                for arr in (sums, counts)
            )
            totals += np.array(
                [len(v), c.sum(), (v * c).sum(), (v * c * c).sum()], object
            )
    return totals[0], *map(str, totals[1:])


def _estimate_range_bounds(ids: np.ndarray, n_ranges: int) -> list[int]:
    """Return bounds covering all sums, balanced by sampling with a fixed seed so tasks agree."""
    split_points = []
    if n_ranges > 1:
        samples = np.random.default_rng(0).choice(
            ids, (_SAMPLES_PER_RANGE * n_ranges, 3)
        )
        split_points = np.sort(samples.sum(axis=1))[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
    return [3 * ids[0], *split_points, 3 * ids[-1] + 1]


def _iter_sum_counts(
    ids: np.ndarray, low: int, end: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct sums in ``[low, end)`` and their counts, in chunks of bounded size.

    Triples are batched by their first id. If there are too many distinct sums, the largest are
    deferred to another pass.
    """
    batch_size = max(PAIRS_AT_ONCE // len(ids), 1)
    while low < end:
        sums = ids[:0]
        counts = np.zeros(0, np.int64)
        stop = end
        for start in range(0, len(ids), batch_size):
            new_sums, weights = _triple_sums(ids[start:], batch_size, low, stop)
            if len(new_sums):
                sums, counts = _aggregate_counts(
                    np.append(sums, new_sums), np.append(counts, weights)
                )
            if len(sums) > SUMS_AT_ONCE:
                sums, counts, stop = (
                    sums[:SUMS_AT_ONCE],
                    counts[:SUMS_AT_ONCE],
                    sums[SUMS_AT_ONCE],
                )
        yield sums, counts
        low = stop


def _triple_sums(
    ids: np.ndarray, batch_size: int, low: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sum ``a + b + c`` in ``[low, end)`` with ``a < b <= c``, and its weight.

    ``a`` is one of the first ``batch_size`` ids. The weight is two if ``b`` and ``c`` differ, since
    they can be swapped.
    """
    a, b = np.triu_indices(min(batch_size, len(ids)), 1, len(ids))
    pair_sums = ids[a] + ids[b]
    c_starts = np.maximum(b, np.searchsorted(ids, low - pair_sums))
    c_counts = np.maximum(np.searchsorted(ids, end - pair_sums) - c_starts, 0)
    pair_idx = np.repeat(np.arange(len(pair_sums)), c_counts)
    c = np.arange(len(pair_idx)) + (c_starts + c_counts - np.cumsum(c_counts))[pair_idx]
    return pair_sums[pair_idx] + ids[c], 1 + (c > b[pair_idx])


def _aggregate_counts(
    sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    run_starts = np.flatnonzero(np.append(True, sums[1:] != sums[:-1]))
    return sums[run_starts], np.add.reduceat(counts[order], run_starts)
