"""Anomaly detection for samples that fall outside their prediction band."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.functions.times import instant
from fleetscope.operators.models import predict_daily_cycle
from fleetscope.operators.rolling import (
    BAND_COLUMNS,
    RollingModel,
    prediction_band,
    with_rolling_bands,
    band_breach_direction,
    with_previous_value,
)
from fleetscope.plans.forecasts.trends import (
    METRIC_SERIES_KEY,
    estimate_series_skew,
    get_metric_points,
)
from fleetscope.sources.tables import load


def find_band_anomalies(points: DataFrame, model: RollingModel) -> DataFrame:
    """Return the points that fall outside the latest unexpired band issued before them."""
    bands = with_rolling_bands(points, METRIC_SERIES_KEY, model)
    bounds = F.when(F.col("yhat").isNotNull(), F.struct("yhat_lower", "yhat_upper"))
    with_previous_band = with_previous_value(
        bands, METRIC_SERIES_KEY, bounds, model.max_band_age
    ).select(
        *METRIC_SERIES_KEY,
        "ts",
        F.col("earlier.ts").alias("issued_at"),
        F.col("sample_value").alias("actual"),
        "earlier.value.*",
    )
    breach_direction = band_breach_direction(
        F.col("actual"), F.col("yhat_lower"), F.col("yhat_upper")
    )
    return with_previous_band.withColumn("side", breach_direction).filter(
        "side IS NOT NULL"
    )


def score_against_daily_cycle(
    samples: DataFrame, metric: str, train_until: datetime
) -> DataFrame:
    """Score each point after ``train_until`` against the band predicted from its series' history."""
    series_groups = estimate_series_skew(
        samples.filter(F.col("ts") > instant(train_until)), metric
    )
    predictions = predict_daily_cycle(
        get_metric_points(samples, metric), series_groups, train_until
    )
    breach_direction = band_breach_direction(
        F.col("actual"), F.col("yhat_lower"), F.col("yhat_upper")
    )
    return (
        predictions.withColumns(prediction_band(F.col("prediction"), F.col("sigma")))
        .select(
            *METRIC_SERIES_KEY,
            "ts",
            "n_train",
            F.col("sample_value").alias("actual"),
            *BAND_COLUMNS,
        )
        .withColumn("is_anomaly", breach_direction.isNotNull())
    )


def forecast_rolling_replay(
    spark: SparkSession,
    data_dir: str,
    metric: str = CPU_METRIC,
    model: RollingModel = RollingModel(),
) -> DataFrame:
    """Replay the rolling forecast at each historical sample, without look-ahead."""
    points = get_metric_points(load(spark, data_dir, "metric_samples"), metric)
    return (
        with_rolling_bands(points, METRIC_SERIES_KEY, model)
        .filter("n_points >= 3")
        .select(
            *METRIC_SERIES_KEY,
            F.col("ts").alias("issued_at"),
            "n_points",
            *BAND_COLUMNS,
        )
    )


def band_anomalies(
    spark: SparkSession,
    data_dir: str,
    metric: str = CPU_METRIC,
    model: RollingModel = RollingModel(),
) -> DataFrame:
    """List the samples that fall outside the preceding forecast's prediction band."""
    points = get_metric_points(load(spark, data_dir, "metric_samples"), metric)
    return find_band_anomalies(points, model)


def seasonal_anomalies(
    spark: SparkSession,
    data_dir: str,
    metric: str = CPU_METRIC,
    train_until: datetime = AS_OF - timedelta(days=1),
) -> DataFrame:
    """Fit each series' trend and daily seasonality, and flag anomalies after ``train_until``."""
    return score_against_daily_cycle(
        load(spark, data_dir, "metric_samples"), metric, train_until
    )
