"""A quality classifier: kernel ridge regression on document statistics, then calibration.

Random Fourier features approximate a Gaussian kernel. Each partition sums its examples' normal
equations, whose size does not depend on the number of examples, so all labelled rows are used.
The sums are kept per fold, which allows an out-of-fold score for every example. Isotonic
regression on those scores calibrates ridge scores into probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.kernels.ridge import (
    FourierFeatures,
    add_equations,
    fit_isotonic,
    normal_equations,
    solve,
)
from fleetscope.llm.kernels.text_statistics import (
    STATISTIC_NAMES,
    as_matrix,
    statistics,
)
from fleetscope.sources.workspace import per_core, staged, staged_summary
from fleetscope.validation import require, within

_EQUATION_SCHEMA = "feature long, sums binary"
_SCORE_BINS = 200
_DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters of the quality classifier.

    Attributes:
        n_frequencies: Number of random frequencies, each of which gives two features.
        bandwidth: Kernel bandwidth, in standard deviations of each statistic.
        penalty: Ridge penalty.
        n_folds: Number of cross-validation folds used for calibration.
    """

    n_frequencies: int = 128
    bandwidth: float = 3.0
    penalty: float = 0.01
    n_folds: int = 4
    seed: int = 0

    def __post_init__(self):
        require(
            within("n_frequencies", self.n_frequencies, 1, 1024)
            | within("n_folds", self.n_folds, 2, 10)
            | {
                "bandwidth and penalty must be positive": min(
                    self.bandwidth, self.penalty
                )
                > 0
            }
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a calibration curve that maps scores at ``knots`` to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text_statistics: Column | str) -> Column:
        """Predict the probability of label 1 from ``document_statistics``; 0 if it has no words."""
        features, weights = self.features, self.weights
        knots = self.knots
        probabilities = self.probabilities

        @F.arrow_udf("double")
        def quality_score(stats: pa.Array) -> pa.Array:
            matrix = as_matrix(stats)
            calibrated = np.interp(features(matrix) @ weights, knots, probabilities)
            return pa.array(np.where(matrix.any(axis=1), calibrated, 0.0))

        return quality_score(text_statistics)


def document_statistics(text: Column | str) -> Column:
    """Compute statistics of the full text, the classifier's only input. Null counts as empty."""
    return F.arrow_udf(statistics, "array<float>")(text)


def fit_quality_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on rows with ``statistics`` and a ``label`` of 0 or 1.

    Rows with any other label, or whose text has no words, are excluded. Rows are not deduplicated,
    and identical texts are assigned to the same fold. Other columns are ignored. With only one
    class every text scores that label, and with no examples it scores 0.5.
    """
    fold = F.pmod(F.xxhash64("statistics"), F.lit(config.n_folds)).alias("fold")
    is_valid = F.col("label").isin(0, 1) & (F.array_max("statistics") > 0)
    examples = staged_summary(
        examples.select("statistics", F.col("label").cast("double"), fold)
    )
    examples = examples.filter(is_valid)

    features = _sample_fourier_features(examples, config)
    per_fold = _aggregate_normal_equations(examples, features, config.n_folds)
    total = per_fold.sum(axis=0)
    held_out_weights = np.array(
        [solve(total - held_out, config.penalty) for held_out in per_fold]
    )
    calibration = _fit_calibration(examples, features, held_out_weights)
    return QualityModel(features, solve(total, config.penalty), *calibration)


def score_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents in ``labels`` (``doc_id``, ``label``), then score all documents.

    Returns ``doc_id`` and ``score`` for every input row, including duplicates and rows with a null
    id. Texts are read once and never shuffled. Other columns are ignored, and empty input gives
    empty output.
    """
    doc_stats = _compute_statistics(docs)
    model = fit_quality_model(_join_labels(doc_stats, labels), config)
    return doc_stats.select("doc_id", model.score("statistics").alias("score"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Keep documents that ``score_documents`` scores at least ``min_score``, with all columns.

    Null and blank texts score 0. The score depends only on the text, so duplicates are kept or
    dropped together and rows with a null id are scored too. Empty input gives empty output.
    """
    model = fit_quality_model(_join_labels(_compute_statistics(docs), labels), config)
    return docs.filter(model.score(document_statistics("text")) >= min_score)


def _compute_statistics(docs: DataFrame) -> DataFrame:
    return staged(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )


def _join_labels(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    return doc_stats.join(labels.select("doc_id", "label"), "doc_id")


def _sample_fourier_features(
    examples: DataFrame, config: TrainingConfig
) -> FourierFeatures:
    stat_cols = [F.get("statistics", i) for i in range(len(STATISTIC_NAMES))]
    aggregates = [
        F.array(*map(agg_fn, stat_cols)) for agg_fn in (F.min, F.max, F.stddev_pop)
    ]
    low, high, stddev = np.nan_to_num(
        np.array(examples.agg(*aggregates).first(), float)
    )
    bandwidths = np.where(high > low, config.bandwidth * stddev, math.inf)
    return FourierFeatures.draw(
        low, high, bandwidths, config.n_frequencies, config.seed
    )


def _aggregate_normal_equations(
    examples: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Compute [Z'Z | Z'y] per fold. Partial sums are merged on the executors, by matrix row."""
    rows = (
        per_core(examples)
        .mapInArrow(
            lambda batches: normal_equations(batches, features, n_folds),
            _EQUATION_SCHEMA,
        )
        .groupBy("feature")
        .applyInArrow(add_equations, _EQUATION_SCHEMA)
    )
    equations = np.zeros((n_folds, features.size, features.size + 1))
    for feature, sums in per_core(rows).collect():
        equations[:, feature] = np.frombuffer(sums).reshape(n_folds, -1)
    return equations


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, held_out_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit calibration knots and probabilities to a histogram of all out-of-fold scores."""

    @F.arrow_udf("long")
    def score_bin(stats: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features(as_matrix(stats)) * held_out_weights[folds.to_numpy()]).sum(
            axis=1
        )
        return pa.array(np.rint(np.clip(scores, 0, 1) * _SCORE_BINS).astype(np.int64))

    histogram = examples.groupBy(score_bin("statistics", "fold")).agg(
        F.sum("label"), F.count("*")
    )
    if not (rows := sorted(histogram.collect())):
        return np.zeros(1), np.full(1, _DEFAULT_SCORE)
    bins, positives, counts = np.array(rows, float).T
    return bins / _SCORE_BINS, fit_isotonic(positives, counts)
