"""Short-term forecasts from a trend that may change slope."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.functions.labels import quoted_label, series_text
from fleetscope.functions.times import MICROS_PER_SECOND, in_trailing_window, to_micros
from fleetscope.operators.models import fit_trend
from fleetscope.operators.ordered import Groups
from fleetscope.operators.rolling import BAND_COLUMNS, prediction_band
from fleetscope.operators.series import (
    repartition_by_series,
    distinct_points,
    with_labels,
)
from fleetscope.plans.metrics.ingest import (
    get_failed_responses,
    parse_responses,
    explode_response_points,
)
from fleetscope.sources.gauges import publish_gauges
from fleetscope.sources.landed import read_landed_files
from fleetscope.sources.store import publish
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import cached, output_dir
from fleetscope.validation import require, within

METRIC_SERIES_KEY = ["instance_id", "labels"]

_SAMPLE_ONE_IN = 100


def get_metric_points(samples: DataFrame, metric: str) -> DataFrame:
    """The distinct points of all series of one metric."""
    of_metric = repartition_by_series(
        samples.filter(F.col("metric") == metric), METRIC_SERIES_KEY
    )
    return distinct_points(of_metric, METRIC_SERIES_KEY)


def estimate_series_skew(samples: DataFrame, metric: str) -> Groups:
    """Whether one series dominates a metric. The labels of a few samples are enough to tell."""
    probe = samples.filter(F.col("metric") == metric).sample(1 / _SAMPLE_ONE_IN, seed=0)
    return Groups.measure(with_labels(probe), METRIC_SERIES_KEY, weight=_SAMPLE_ONE_IN)


def extrapolate_trend(fits: DataFrame, ahead_micros: Column) -> DataFrame:
    """Add the time ``ds`` that lies so far after a fit's last point, and the band for it."""
    centre = F.col("level") + F.col("slope") * (ahead_micros / MICROS_PER_SECOND)
    predicted_time = F.timestamp_micros(F.unix_micros("last_ts") + ahead_micros)
    return fits.withColumns(
        {"ds": predicted_time, **prediction_band(centre, F.col("sigma"))}
    )


def unpivot_band_to_gauges(forecasts: DataFrame, metric: str) -> DataFrame:
    """Three rows per forecast: ``gauge`` is the metric's name with ``_yhat`` and so on appended.

    Load cannot be negative, so ``gauge_value`` is floored at 0. It is not capped.
    """
    gauges = [
        F.struct(
            F.lit(f"{metric}_{name}").alias("gauge"),
            F.greatest(F.nanvl(name, F.lit(0.0)), F.lit(0.0)).alias("gauge_value"),
        )
        for name in BAND_COLUMNS
    ]
    return forecasts.select("*", F.inline(F.array(*gauges))).drop(*BAND_COLUMNS)


def forecast_instance_gauges(
    samples: DataFrame,
    metric: str,
    as_of: datetime,
    lookback: timedelta,
    horizon: timedelta,
) -> DataFrame:
    """The three gauges of each ``sql_instance``, for the time ``horizon`` after its last point."""
    instance = F.try_element_at("label_map", F.lit("sql_instance"))
    named = samples.filter((F.col("metric") == metric) & instance.isNotNull())
    points = distinct_points(
        named.withColumn("sql_instance", instance), ["sql_instance"]
    )
    fits = fit_trend(points, ["sql_instance"], as_of, lookback)
    gauges = unpivot_band_to_gauges(
        extrapolate_trend(fits, F.lit(to_micros(horizon))), metric
    )
    return gauges.select("sql_instance", "gauge", "ds", "n_points", "gauge_value")


def forecast_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = CPU_METRIC,
    as_of: datetime = AS_OF,
    lookback: timedelta = timedelta(days=1),
    steps: int = 30,
    step: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Predict the next steps of every series with an 80% band, from its recent history."""
    require(
        {
            "lookback must be positive": lookback > timedelta(0),
            "step must be positive": step > timedelta(0),
            **within("steps", steps, 1),
        }
    )
    recent = load(spark, data_dir, "metric_samples").filter(
        in_trailing_window("ts", as_of, lookback)
    )
    points = get_metric_points(recent, metric)
    fits = fit_trend(points, METRIC_SERIES_KEY, as_of, lookback)
    stepped = fits.withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return extrapolate_trend(
        stepped, F.col("step_no").cast("bigint") * to_micros(step)
    ).select(*METRIC_SERIES_KEY, "step_no", "ds", "n_points", *BAND_COLUMNS)


def cpu_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metric: str = CPU_METRIC,
    as_of: datetime = AS_OF,
    lookback: timedelta = timedelta(days=1),
    horizon: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Forecast each instance's load from saved metric replies and publish the band as gauges.

    Replaces the table ``forecasts`` and the text export ``forecast_gauges``, and writes
    unreadable replies to ``rejected_replies``.
    """
    require(
        {
            "lookback must be positive": lookback > timedelta(0),
            "horizon must not be negative": horizon >= timedelta(0),
        }
    )
    out_dir = output_dir(spark, out_dir)
    with cached(
        parse_responses(read_landed_files(spark, data_dir, "series_json"))
    ) as replies:
        gauges = forecast_instance_gauges(
            explode_response_points(replies), metric, as_of, lookback, horizon
        )
        forecasts, _ = publish(
            out_dir, forecasts=gauges, rejected_replies=get_failed_responses(replies)
        )
    name = series_text(
        "gauge", quoted_label(F.lit("sql_instance"), F.col("sql_instance"))
    )
    publish_gauges(
        forecasts.withColumn("series_text", name), f"{out_dir}/forecast_gauges"
    )
    return forecasts
