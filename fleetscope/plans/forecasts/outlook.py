"""Long-range forecasts and their accuracy by horizon."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.functions.times import instant, to_micros
from fleetscope.operators.models import predict_far_ahead
from fleetscope.operators.rolling import (
    BAND_COLUMNS,
    prediction_band,
    band_breach_direction,
)
from fleetscope.plans.forecasts.trends import METRIC_SERIES_KEY, get_metric_points
from fleetscope.sources.store import publish
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import output_dir, staged
from fleetscope.validation import require, within

_FORECAST_KEY = [*METRIC_SERIES_KEY, "issued_at"]


@dataclass(frozen=True)
class ForecastConfig:
    """Issue times and horizon for long-range forecasts.

    Attributes:
        issued_at: Forecast issue times. Each forecast uses all samples at or before its issue time.
        tolerance: Maximum time between a step and the series' nearest sample used to evaluate it.
    """

    issued_at: Sequence[datetime] = (AS_OF - timedelta(days=1), AS_OF)
    step: timedelta = timedelta(hours=1)
    steps: int = 72
    tolerance: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        require(
            {
                "give one or more times of issue": self.issued_at,
                "step must be positive": self.step > timedelta(0),
                "tolerance must not be negative": self.tolerance >= timedelta(0),
            }
            | within("steps", self.steps, 1)
        )


def compute_long_range_forecasts(
    points: DataFrame, outlook: ForecastConfig
) -> DataFrame:
    """Compute the 80% band at ``ds`` and the ``history_mean`` per series, issue time and step."""
    history = _explode_issue_times(points, outlook).filter("ts <= issued_at")
    predictions = predict_far_ahead(
        history, _FORECAST_KEY, "issued_at", outlook.step, outlook.steps
    )
    return predictions.withColumns(
        prediction_band(F.col("centre"), F.col("sigma"))
    ).select(*_FORECAST_KEY, "step_no", "ds", "n_points", *BAND_COLUMNS, "history_mean")


def evaluate_accuracy_by_horizon(
    forecasts: DataFrame, points: DataFrame, outlook: ForecastConfig
) -> DataFrame:
    """Compute band coverage and mean absolute error (MAE) for each step that has actuals.

    ``mean_error`` is the forecast MAE, and ``flat_error`` is the MAE of a historical-mean baseline.
    """
    elapsed = F.unix_micros("ts") - F.unix_micros("issued_at")
    step = to_micros(outlook.step)
    tolerance = to_micros(outlook.tolerance)
    first_step = F.greatest(F.ceil((elapsed - tolerance) / step), F.lit(1))
    last_step = F.least(F.floor((elapsed + tolerance) / step), F.lit(outlook.steps))
    distance_sort_key = F.struct(F.abs(elapsed - F.col("step_no") * step), "ts")
    actual = F.col("actual")
    is_within_band = band_breach_direction(
        actual, F.col("yhat_lower"), F.col("yhat_upper")
    ).isNull()
    return (
        _explode_issue_times(points, outlook)
        .filter((elapsed > 0) & (first_step <= last_step))
        .withColumn("step_no", F.explode(F.sequence(first_step, last_step)))
        .groupBy(*_FORECAST_KEY, "step_no")
        .agg(F.min_by("sample_value", distance_sort_key).alias("actual"))
        .join(forecasts, [*_FORECAST_KEY, "step_no"])
        .groupBy(F.col("step_no").cast("int").alias("step_no"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(is_within_band.cast("int")).alias("band_coverage"),
            F.avg(F.abs(actual - F.col("yhat"))).alias("mean_error"),
            F.avg(F.abs(actual - F.col("history_mean"))).alias("flat_error"),
        )
    )


def _explode_issue_times(points: DataFrame, outlook: ForecastConfig) -> DataFrame:
    issue_times = F.array_distinct(F.array(*map(instant, outlook.issued_at)))
    return points.withColumn("issued_at", F.explode(issue_times))


def _forecast_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    metric: str,
    outlook: ForecastConfig,
) -> tuple[DataFrame, DataFrame]:
    out_dir = output_dir(spark, out_dir)
    points = staged(get_metric_points(load(spark, data_dir, "metric_samples"), metric))
    [forecasts] = publish(
        out_dir, long_range_forecasts=compute_long_range_forecasts(points, outlook)
    )
    accuracy = evaluate_accuracy_by_horizon(forecasts, points, outlook)
    return forecasts.drop("history_mean"), *publish(
        out_dir, long_range_accuracy=accuracy
    )


def forecast_long_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = CPU_METRIC,
    outlook: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Forecast each series days ahead from trend and daily seasonality, with a widening 80% band.

    A series needs at least 48 samples spanning two days. Writes ``long_range_forecasts`` and, where
    actuals exist, each step's error and band coverage to ``long_range_accuracy``.
    """
    return _forecast_and_evaluate(spark, data_dir, out_dir, metric, outlook)[0]


def forecast_horizon_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = CPU_METRIC,
    outlook: ForecastConfig = ForecastConfig([AS_OF - timedelta(days=1)]),
) -> DataFrame:
    """Backtest long-range forecasts from past issue times and report accuracy by horizon."""
    return _forecast_and_evaluate(spark, data_dir, out_dir, metric, outlook)[1]
