"""Out-of-sample accuracy of the short-term forecast."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.functions.times import in_trailing_window
from fleetscope.operators.models import fit_trend
from fleetscope.operators.rolling import band_breach_direction
from fleetscope.plans.forecasts.trends import (
    METRIC_SERIES_KEY,
    extrapolate_trend,
    estimate_series_skew,
    get_metric_points,
)
from fleetscope.sources.tables import load
from fleetscope.validation import require


def backtest(
    samples: DataFrame,
    metric: str,
    as_of: datetime,
    holdout: timedelta,
    lookback: timedelta,
) -> DataFrame:
    """Fit each series on data before the trailing ``holdout`` window and evaluate on that window.

    ``mean_error`` is the forecast's mean absolute error (MAE), and ``naive_error`` is the MAE of a
    baseline that repeats the last observed value. ``band_coverage`` should be near 0.8.
    """
    train_df = samples.filter(in_trailing_window("ts", as_of - holdout, lookback))
    models = fit_trend(
        get_metric_points(train_df, metric),
        METRIC_SERIES_KEY,
        as_of - holdout,
        lookback,
    )
    holdout_df = samples.filter(in_trailing_window("ts", as_of, holdout))
    joined = estimate_series_skew(holdout_df, metric).look_up(
        get_metric_points(holdout_df, metric), models
    )
    actual = F.col("sample_value")
    is_within_band = band_breach_direction(
        actual, F.col("yhat_lower"), F.col("yhat_upper")
    ).isNull()
    return (
        extrapolate_trend(joined, F.unix_micros("ts") - F.unix_micros("last_ts"))
        .groupBy(*METRIC_SERIES_KEY, F.col("n_points").alias("n_train"))
        .agg(
            F.count("*").alias("n_held_out"),
            F.avg(F.abs(actual - F.col("yhat"))).alias("mean_error"),
            F.avg(F.abs(actual - F.col("last_value"))).alias("naive_error"),
            F.avg(is_within_band.cast("int")).alias("band_coverage"),
        )
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    metric: str = CPU_METRIC,
    as_of: datetime = AS_OF,
    holdout: timedelta = timedelta(hours=1),
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Backtest the forecast on each series' latest samples to assess its reliability."""
    require(
        {"holdout and lookback must be positive": min(holdout, lookback) > timedelta(0)}
    )
    return backtest(
        load(spark, data_dir, "metric_samples"), metric, as_of, holdout, lookback
    )
