"""Custom dashboard panels that select series, compute values or rates, and aggregate by label."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.functions.labels import label
from fleetscope.operators.placement import repartition_by_placement
from fleetscope.operators.series import (
    TimeGrid,
    distinct_points,
    instant_rate,
    latest_at_steps,
    mean_rate,
)
from fleetscope.plans.metrics.label_index import (
    METRIC_NAME_LABEL,
    SERIES_KEY,
    LabelMatcher,
    SeriesIndex,
    series_hash,
)
from fleetscope.sources.tables import load, table_path
from fleetscope.sources.workspace import output_dir, staged
from fleetscope.validation import one_of, require

# Functions that evaluate a series at each step, with their default lookback windows.
SERIES_FUNCTIONS = {
    "value": (latest_at_steps, timedelta(minutes=5)),
    "instant_rate": (instant_rate, timedelta(minutes=15)),
    "mean_rate": (mean_rate, timedelta(minutes=2)),
}
AGGREGATES = {
    "mean": F.avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev_pop,
}

# Pushing down more metrics would prune little of the scan, so filtering is left to the join.
_MAX_PUSHDOWN_METRICS = 100
_LINE_KEY = ["selection", "group_labels"]


@dataclass(frozen=True)
class Panel:
    """A dashboard panel with one line per group of the series that satisfy all ``matchers``.

    Attributes:
        reading: The function applied to each series. ``value`` is the latest sample,
            ``instant_rate`` is the rate between the last two samples, and ``mean_rate`` is the
            rate over all samples in the window. Both rates handle counter resets.
        aggregate: The aggregation per group: ``mean``, ``sum``, ``min``, ``max`` or ``stddev``.
        by: The labels to group by.
        window: The lookback window. Defaults to 5 minutes for ``value``, 15 for ``instant_rate``
            and 2 for ``mean_rate``.
    """

    name: str
    matchers: Sequence[LabelMatcher]
    reading: str = "value"
    aggregate: str = "mean"
    by: Sequence[str] = ()
    window: timedelta | None = None

    def __post_init__(self) -> None:
        require(
            {
                "a panel needs a name": self.name,
                "by must list labels, each once": not isinstance(self.by, str)
                and len(set(self.by) - {""}) == len(self.by),
                "window must be positive": self.window is None
                or self.window > timedelta(0),
            }
            | one_of("reading", self.reading, SERIES_FUNCTIONS)
            | one_of("aggregate", self.aggregate, AGGREGATES)
        )

    @property
    def method(self) -> tuple[str, timedelta]:
        """The series function name and window. Panels with the same pair share a sample scan."""
        return self.reading, self.window or SERIES_FUNCTIONS[self.reading][1]


PANELS = (
    Panel("fleet_cpu", [LabelMatcher(METRIC_NAME_LABEL, "=", CPU_METRIC)]),
    Panel(
        "site_peak",
        [
            LabelMatcher(METRIC_NAME_LABEL, "=~", ".*_process_cpu"),
            LabelMatcher("sql_instance", "!~", ".*:(RPT|Edge2)"),
        ],
        aggregate="max",
        by=["host"],
    ),
    Panel(
        "waits",
        [
            LabelMatcher(METRIC_NAME_LABEL, "=~", "sqlserver_waitstats_.*"),
            LabelMatcher("wait_type", "!=", "CPU_YIELD"),
        ],
        reading="instant_rate",
        aggregate="sum",
        by=[METRIC_NAME_LABEL, "wait_type"],
    ),
    Panel(
        "data_io",
        [
            LabelMatcher(METRIC_NAME_LABEL, "=~", ".*_io_(read|write)_bytes"),
            LabelMatcher("logical_filename", "=~", "(rows_.*)?"),
            LabelMatcher("host", "!=", ""),
        ],
        reading="mean_rate",
        aggregate="sum",
        by=["database_name"],
    ),
)


def panel_lines(
    samples: DataFrame, index: SeriesIndex, panels: Sequence[Panel], grid: TimeGrid
) -> DataFrame:
    """Compute ``panel_value`` and the contributing ``n_series`` per panel, group and step.

    ``group_labels`` holds the group's comma-separated ``label=value`` pairs, in ``by`` order.
    """
    matched_series = index.select({i: panel.matchers for i, panel in enumerate(panels)})
    group_labels = _per_panel([_group_labels(panel.by) for panel in panels])
    derived_columns = {
        "group_labels": group_labels,
        "metric": label("label_map", METRIC_NAME_LABEL),
    }
    panel_series = staged(matched_series.withColumns(derived_columns).drop("label_map"))

    def evaluate_series(function_name: str, window: timedelta) -> DataFrame:
        panel_ids = [
            i
            for i, panel in enumerate(panels)
            if panel.method == (function_name, window)
        ]
        series = panel_series.filter(F.col("selection").isin(panel_ids))
        keys = SERIES_KEY + _LINE_KEY
        keyed_samples = samples.filter(_pushdown_filter(series)).withColumn(
            "series_hash", series_hash()
        )
        matched_samples = grid.in_reach(keyed_samples, window).join(
            series.select(keys), SERIES_KEY
        )
        points = distinct_points(repartition_by_placement(matched_samples, keys), keys)
        step_values = SERIES_FUNCTIONS[function_name][0](points, keys, grid, window)
        return step_values.select(
            *_LINE_KEY, "step_ts", F.col(step_values.columns[-1]).alias("reading")
        )

    evaluated_series = [
        evaluate_series(*method)
        for method in dict.fromkeys(panel.method for panel in panels)
    ]
    panel_value = _per_panel(
        [AGGREGATES[panel.aggregate]("reading") for panel in panels]
    )
    return (
        reduce(DataFrame.union, evaluated_series)
        .groupBy(*_LINE_KEY, "step_ts")
        .agg(panel_value.alias("panel_value"), F.count("*").alias("n_series"))
        .select(_per_panel([F.lit(panel.name) for panel in panels]).alias("panel"), "*")
        .drop("selection")
    )


def _per_panel(values: Sequence[Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("selection") == i, value) for i, value in enumerate(values)]
    )


def _group_labels(by: Sequence[str]) -> Column:
    return F.concat_ws(
        ",", *[F.concat(F.lit(f"{name}="), label("label_map", name)) for name in by]
    )


def _pushdown_filter(series: DataFrame) -> Column:
    """Build a pushdown predicate on metric and instance ID that covers the given series."""
    instance_ranges = series.groupBy("metric").agg(
        F.min("instance_id"), F.max("instance_id")
    )
    range_rows = instance_ranges.head(_MAX_PUSHDOWN_METRICS + 1)
    if not 0 < len(range_rows) <= _MAX_PUSHDOWN_METRICS:
        return F.lit(bool(range_rows))
    metrics, min_ids, max_ids = zip(*range_rows)
    return F.col("metric").isin(*metrics) & F.col("instance_id").between(
        min(min_ids), max(max_ids)
    )


def _current_index(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> SeriesIndex:
    index = SeriesIndex(spark, f"{output_dir(spark, out_dir)}/series_index")
    index.update(table_path(data_dir, "metric_samples"))
    return index


def series_aggregate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    panels: Sequence[Panel] = PANELS,
    as_of: datetime = AS_OF,
    span: timedelta = timedelta(hours=12),
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Evaluate custom panels by selecting series with label matchers and aggregating by label.

    Panels are evaluated at every multiple of ``step`` in the ``span`` ending at ``as_of``. The
    persisted ``series_index`` is first updated with any sample files not yet indexed.
    """
    names = {panel.name for panel in panels}
    require(
        {
            "give one or more panels with different names": 0
            < len(names)
            == len(panels),
            "span and step must be positive": min(span, step) > timedelta(0),
        }
        | {
            f"{panel.name}: {matcher.value} is no regular expression": False
            for panel in panels
            for matcher in panel.matchers
            if not matcher.is_well_formed(spark)
        }
    )
    index = _current_index(spark, data_dir, out_dir)
    grid = TimeGrid(step, as_of - span, as_of)
    return panel_lines(load(spark, data_dir, "metric_samples"), index, panels, grid)


def label_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count values and series per label in the persisted index to find high-cardinality labels."""
    postings = _current_index(spark, data_dir, out_dir).postings.read()
    return (
        postings.groupBy("label", "value")
        .count()
        .groupBy("label")
        .agg(
            F.count("*").alias("n_values"),
            F.sum("count").alias("n_series"),
            F.min(F.struct(-F.col("count"), "value"))["value"].alias("commonest_value"),
            F.max("count").alias("commonest_n_series"),
        )
    )
