"""Tests for the quality classifier, from its numeric kernels to held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import queries
from fleetscope.llm.classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from fleetscope.llm.kernels.ridge import FourierFeatures, fit_isotonic
from fleetscope.llm.kernels.text_statistics import (
    STATISTIC_NAMES,
    as_matrix,
    statistics,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_prose,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = as_matrix(
        statistics(pa.array([None, "Go go go go\n#1 today."]))
    )
    byte_ratios = np.array([1, 1, 1, 1]) / 16
    word_ratios = np.array([5, 3, 3, 1]) / 6
    expected = [*np.log1p([6, 16 / 6, 3]), *np.sqrt(byte_ratios), *np.sqrt(word_ratios)]
    assert text_stats == pytest.approx(expected) and not null_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).random((20, 3))
    bandwidths = np.array([0.3, 0.5, 2.0])
    features = FourierFeatures.draw(
        np.zeros(3), np.ones(3), bandwidths, 20_000, seed=1
    )(points)[:, :-1]
    distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(np.exp(-distances / 2), abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    fitted_rates = fit_isotonic(np.array([0, 3, 0, 1, 2]), np.array([2, 4, 1, 5, 2]))
    assert fitted_rates == pytest.approx([0, 0.4, 0.4, 0.4, 1])


def test_distributed_fit_matches_closed_form_ridge_and_is_calibrated(spark):
    rng = np.random.default_rng(1)
    points = np.ones((6000, len(STATISTIC_NAMES)), np.float32)
    points[:, :2] = rng.uniform(1, 3, (len(points), 2))
    # The decision boundary is a circle, so the classes are not linearly separable.
    true_probs = np.where(((points[:, :2] - 2) ** 2).sum(axis=1) < 0.5, 0.9, 0.2)
    labels = (rng.random(len(points)) < true_probs).astype(int)
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    train_df = make_df(
        spark, "doc_id long, statistics array<float>, label int", rows
    ).repartition(5)
    model = fit_quality_model(train_df, TrainingConfig(bandwidth=0.5, penalty=0.5))

    design = model.features(points.astype(float))
    expected_weights = np.linalg.solve(
        design.T @ design + 0.5 * np.eye(len(design.T)), design.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scores = collect_by_id(
        train_df.withColumn("score", model.score("statistics")), "score"
    )
    assert np.median([abs(scores[n] - true_probs[n]) for n in scores]) < 0.04


def test_handles_nulls_duplicates_invalid_labels_and_extra_columns(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng, 3 + n) if n % 2 else "BUY!! " * (20 + n) for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
    ]
    high_quality = [(50, random_prose(rng, 30_000)), (None, texts[1]), (1, texts[1])]
    low_quality = [(60, "BUY!! " * 200_000), (61, None), (62, " ")]
    docs = with_extra_columns(
        documents(spark, [*enumerate(texts), *high_quality, *low_quality]),
        "score",
        "label",
    )
    actual = drop_low_quality(
        docs, make_df(spark, LABELS_SCHEMA, labels), 0.3
    ).collect()
    expected = [
        (*row, "score", "label")
        for row in [*list(enumerate(texts))[1::2], *high_quality]
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1)], 1), ([(3, 0), (5, 0)], 0)]
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    scores = collect_by_id(
        score_documents(docs, make_df(spark, LABELS_SCHEMA, labels)), "score"
    )
    assert scores == {n: 0 if n < 3 else score for n in range(len(EDGE_CASE_TEXTS))}


def test_handles_empty_input(spark):
    assert (
        score_documents(
            documents(spark, {}), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_held_out_accuracy_is_high_without_label_leakage(
    spark, sample_dir, sample_quality, tmp_path
):
    held_out = [i for i in sample_quality if zlib.crc32(str(i).encode()) % 5 == 0]
    flipped = F.col("quality").bitwiseXOR(F.col("doc_id").isin(held_out).cast("int"))
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    actual = collect_by_id(
        queries.quality_classifier(spark, str(tmp_path)), "held_out", "predicted"
    )
    assert [i for i in sample_quality if actual[i][0]] == held_out
    for label in (0, 1):
        is_correct = [
            actual[i][1] == label for i in held_out if sample_quality[i] == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_score_threshold_is_inclusive(spark):
    docs = documents(spark, {1: "some words", 2: None})
    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    assert drop_low_quality(docs, empty_labels, 0.5).collect() == [(1, "some words")]
    assert drop_low_quality(docs, empty_labels, math.nextafter(0.5, 1)).collect() == []
