"""Time series for the fleet dashboard: CPU, waits and I/O.

Rates are computed per series before aggregation, so that a reset of one counter is not mistaken
for a reset of all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC, IO_METRICS, WAIT_METRICS
from fleetscope.functions.labels import label, labels_hash
from fleetscope.functions.names import matches_full_regex
from fleetscope.operators.placement import repartition_by_placement
from fleetscope.operators.series import (
    TimeGrid,
    distinct_points,
    instant_rate,
    latest_at_steps,
    mean_rate,
)
from fleetscope.sources.tables import load
from fleetscope.validation import require

_SERIES_KEY = ["label_set", "instance_id", "metric"]


@dataclass(frozen=True)
class DashboardView:
    """A dashboard's time range (``span`` up to ``end``), step and instance filter.

    ``instances`` is a regular expression that must match the entire ``sql_instance`` label. If it
    is omitted, every instance with a non-empty name is included.
    """

    end: datetime = AS_OF
    span: timedelta = timedelta(hours=12)
    step: timedelta = timedelta(minutes=1)
    instances: str | None = None

    def __post_init__(self) -> None:
        require(
            {
                "span must be positive": self.span > timedelta(0),
                "step must be positive": self.step > timedelta(0),
            }
        )

    @property
    def grid(self) -> TimeGrid:
        """The timestamps at which the series are evaluated."""
        return TimeGrid(self.step, self.end - self.span, self.end)


def query_gauge_series(
    samples: DataFrame, view: DashboardView, metric: str, tolerance: timedelta
) -> DataFrame:
    """Return a gauge's mean ``value`` per instance and step, over series with a recent sample."""
    group_cols = ["sql_instance"]
    points = _select_points(samples, view, [metric], group_cols, tolerance)
    aligned = latest_at_steps(points, _SERIES_KEY + group_cols, view.grid, tolerance)
    return _aggregate_by_step(aligned, group_cols, F.avg("sample_value").alias("value"))


def query_wait_rates(
    samples: DataFrame, view: DashboardView, window: timedelta
) -> DataFrame:
    """Average the instant rates of signal and resource waits per instance, wait type and step."""
    group_cols = ["sql_instance", "wait_type"]
    points = _select_points(samples, view, WAIT_METRICS, group_cols, window)
    rates = instant_rate(points, _SERIES_KEY + group_cols, view.grid, window)
    return _aggregate_by_step(
        rates, [*group_cols, "metric"], F.avg("rate").alias("wait_ms_per_sec")
    )


def query_io_rates(
    samples: DataFrame, view: DashboardView, window: timedelta
) -> DataFrame:
    """Sum the bytes read and written per second across files, per instance, database and step."""
    group_cols = ["sql_instance", "database_name"]
    points = _select_points(samples, view, IO_METRICS, group_cols, window)
    rates = mean_rate(points, _SERIES_KEY + group_cols, view.grid, window)
    return _aggregate_by_step(
        rates, [*group_cols, "metric"], F.sum("rate").alias("bytes_per_sec")
    )


def _select_points(
    samples: DataFrame,
    view: DashboardView,
    metrics: Sequence[str],
    group_cols: list[str],
    lookback: timedelta,
) -> DataFrame:
    instance = F.col("sql_instance")
    instance_filter = (
        instance != ""
        if view.instances is None
        else matches_full_regex(instance, view.instances)
    )
    labelled = (
        view.grid.in_reach(samples, lookback)
        .withColumns({name: label("label_map", name) for name in group_cols})
        .filter(F.col("metric").isin(*metrics) & instance_filter)
        .withColumn("label_set", labels_hash("label_map"))
    )
    return distinct_points(
        repartition_by_placement(labelled, _SERIES_KEY + group_cols),
        _SERIES_KEY + group_cols,
    )


def _aggregate_by_step(
    series: DataFrame, group_cols: list[str], agg_expr: Column
) -> DataFrame:
    return series.groupBy(*group_cols, "step_ts").agg(
        agg_expr, F.count("*").alias("n_series")
    )


def dashboard_cpu_panel(
    spark: SparkSession,
    data_dir: str,
    view: DashboardView = DashboardView(instances=".+"),
    tolerance: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute CPU usage per instance, forward-filling each sample for at most ``tolerance``."""
    cpu_series = query_gauge_series(
        load(spark, data_dir, "metric_samples"), view, CPU_METRIC, tolerance
    )
    return cpu_series.withColumnRenamed("value", "cpu_pct")


def dashboard_wait_panel(
    spark: SparkSession,
    data_dir: str,
    view: DashboardView = DashboardView(),
    window: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute the wait rates of every instance from the last two samples within ``window``."""
    return query_wait_rates(load(spark, data_dir, "metric_samples"), view, window)


def dashboard_io_panel(
    spark: SparkSession,
    data_dir: str,
    view: DashboardView = DashboardView(),
    window: timedelta = timedelta(minutes=2),
) -> DataFrame:
    """Compute the read and write throughput of every database, averaged over ``window``."""
    return query_io_rates(load(spark, data_dir, "metric_samples"), view, window)
