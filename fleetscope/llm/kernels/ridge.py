"""Ridge regression on random Fourier features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetscope.llm.kernels.text_statistics import as_matrix


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel (Rahimi and Recht, 2007).

    Inputs are first clipped to the training range, ``low`` to ``high``, so that out-of-range
    points are scored like the nearest training examples.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        bandwidths: np.ndarray,
        n_frequencies: int,
        seed: int,
    ) -> "FourierFeatures":
        """Sample features for a kernel with per-axis standard deviations ``bandwidths``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_frequencies)
        )
        return cls(low, high, samples / bandwidths[:, None])

    @property
    def size(self) -> int:
        """Number of output features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, points: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, followed by an intercept column."""
        angles = (np.clip(points, self.low, self.high) - self.low) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(points), 1))])


def normal_equations(
    examples: Iterator[pa.RecordBatch], features: FourierFeatures, n_folds: int
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's [Z'Z | Z'y] for each fold and emit one row per feature."""
    sums = np.zeros((features.size, n_folds, features.size + 1))
    for batch in examples:
        rows = np.column_stack(
            [features(as_matrix(batch["statistics"])), batch["label"]]
        )
        for fold in range(n_folds):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[:, fold] += (fold_rows.T @ fold_rows)[:-1]
    yield pa.record_batch(
        {"feature": np.arange(len(sums)), "sums": [s.tobytes() for s in sums]}
    )


def add_equations(parts: pa.Table) -> pa.Table:
    """Sum one feature's normal equation rows across partitions."""
    total = sum(np.frombuffer(part) for part in parts["sums"].to_pylist())
    return pa.table({"feature": parts["feature"][:1], "sums": [total.tobytes()]})


def solve(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations [Z'Z | Z'y] for the ridge weights."""
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / counts`` by pooling adjacent violators (PAVA)."""
    pools = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, n_bins = np.array(pools).T
    return np.repeat(pooled_positives / pooled_counts, n_bins.astype(int))
