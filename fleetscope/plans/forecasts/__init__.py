"""Server load forecasting and anomaly detection jobs."""

from fleetscope.plans.forecasts.accuracy import forecast_backtest
from fleetscope.plans.forecasts.anomalies import (
    band_anomalies,
    forecast_rolling_replay,
    seasonal_anomalies,
)
from fleetscope.plans.forecasts.outlook import (
    forecast_horizon_accuracy,
    forecast_long_range,
)
from fleetscope.plans.forecasts.trends import cpu_forecast_publish, forecast_series

__all__ = [
    "band_anomalies",
    "cpu_forecast_publish",
    "forecast_backtest",
    "forecast_horizon_accuracy",
    "forecast_long_range",
    "forecast_rolling_replay",
    "forecast_series",
    "seasonal_anomalies",
]
