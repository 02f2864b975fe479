"""Windowed aggregations over streaming samples, emitted once each window is finalized.

The jobs see only finalized, deduplicated samples, so a sample that arrives too late is rejected with
a reason. State between batches is one row per open window, or one window's worth of points.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.defaults import IO_METRICS
from fleetscope.functions.times import instant, seconds_between, shift_timestamp
from fleetscope.operators.series import SERIES_KEY_COLUMNS, counter_increase
from fleetscope.sources.store import SHARD_BY_THOUSAND, GrowingTable
from fleetscope.sources.workspace import run_concurrently
from fleetscope.streaming.carried import StateTable
from fleetscope.streaming.feeds import Feed, format_interval
from fleetscope.streaming.metrics import FinalizedBatch, for_each_finalized_batch
from fleetscope.streaming.sinks import Sink
from fleetscope.validation import require

_TIMESTAMP_PRECISION = timedelta(microseconds=1)

_SERIES_SCHEMA = "instance_id bigint, metric string, labels string"
_POINT_SCHEMA = f"{_SERIES_SCHEMA}, ts timestamp, sample_value double"
_WINDOW_SCHEMA = f"{_SERIES_SCHEMA}, window_start timestamp, n_points bigint"
_SUMMARY_SCHEMA = f"{_WINDOW_SCHEMA}, total double, max_value double, last_ts timestamp, last_value double"


def rollups_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of point count, mean, maximum and last value per series and closed window."""
    schema = f"{_WINDOW_SCHEMA}, mean_value double, max_value double, last_value double"
    return GrowingTable(
        spark, f"{out_dir}/metric_rollups", schema, shelf_width=SHARD_BY_THOUSAND
    )


def rates_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of point count and rate per counter and closed window."""
    schema = (
        f"{_SERIES_SCHEMA}, window_end timestamp, n_points bigint, bytes_per_sec double"
    )
    return GrowingTable(
        spark, f"{out_dir}/io_rates", schema, shelf_width=SHARD_BY_THOUSAND
    )


def window_summaries(
    points: DataFrame, prev_summaries: DataFrame, resolution: timedelta
) -> DataFrame:
    """Merge new points into ``prev_summaries``, per series and clock-aligned tumbling window."""
    point_summaries = points.select(
        *SERIES_KEY_COLUMNS,
        F.window("ts", format_interval(resolution))["start"].alias("window_start"),
        F.lit(1).alias("n_points"),
        F.col("ts").alias("last_ts"),
        *[
            F.col("sample_value").alias(name)
            for name in ("total", "max_value", "last_value")
        ],
    )
    return (
        prev_summaries.unionByName(point_summaries)
        .groupBy(*SERIES_KEY_COLUMNS, "window_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("total").alias("total"),
            F.max("max_value").alias("max_value"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("last_value", "last_ts").alias("last_value"),
        )
    )


def sliding_rates(points: DataFrame, window: timedelta, step: timedelta) -> DataFrame:
    """Compute each counter's reset-aware rate over ``(window_end - window, window_end]`` per step.

    Detecting resets requires ordered points, so they are collected into one row per series and window.
    """
    values = F.col("points.sample_value")
    times = F.col("points.ts")
    n_points = F.size("points")
    increases = F.zip_with(
        F.slice(values, 1, n_points - 1),
        F.slice(values, 2, n_points - 1),
        counter_increase,
    )
    total_increase = F.aggregate(increases, F.lit(0.0), lambda acc, x: acc + x)
    # Spark windows are start-inclusive. Shift the timestamps to make these end-inclusive instead.
    return (
        points.withColumn("just_before", shift_timestamp("ts", -_TIMESTAMP_PRECISION))
        .groupBy(
            *SERIES_KEY_COLUMNS,
            F.window("just_before", format_interval(window), format_interval(step)),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "sample_value"))).alias("points")
        )
        .filter(n_points >= 2)
        .select(
            *SERIES_KEY_COLUMNS,
            F.col("window.end").alias("window_end"),
            n_points.cast("bigint").alias("n_points"),
            (total_increase / seconds_between(times[0], F.element_at(times, -1))).alias(
                "bytes_per_sec"
            ),
        )
    )


def start_rollup(
    samples: Feed, sink: Sink, resolution: timedelta = timedelta(minutes=30)
) -> list[StreamingQuery]:
    """Append every series' mean, maximum and last value per window to ``metric_rollups``.

    Late and invalid samples go to ``rejected_samples``, with the reason.
    """

    def process_batch(finalized: FinalizedBatch) -> None:
        state = StateTable(finalized.batch, sink.path("open_windows"), _SUMMARY_SCHEMA)
        layout = _validate_layout(state, f"windows of {resolution}")
        summaries = window_summaries(finalized.rows, state.earlier(), resolution)
        is_closed = _is_finalized(
            shift_timestamp("window_start", resolution - _TIMESTAMP_PRECISION),
            finalized,
        )
        mean = F.col("total") / F.col("n_points")
        closed_windows = (
            summaries.filter(is_closed)
            .withColumn("mean_value", mean)
            .drop("total", "last_ts")
        )
        spark = closed_windows.sparkSession
        steps = [
            partial(
                rollups_table(spark, sink.out_dir).add,
                finalized.batch.part,
                closed_windows,
            ),
            partial(state.replace, summaries.filter(~is_closed), layout),
        ]
        run_concurrently(spark, steps)

    return [
        for_each_finalized_batch(
            samples, sink, "metric_rollups", process_batch, _max_per_timestamp
        )
    ]


def start_io_rates(
    samples: Feed,
    sink: Sink,
    window: timedelta = timedelta(minutes=2),
    step: timedelta = timedelta(minutes=1),
) -> list[StreamingQuery]:
    """Append every file's bytes read and written per second to ``io_rates``.

    Late and invalid samples of these counters go to ``rejected_samples``, with the reason.
    """

    def process_batch(finalized: FinalizedBatch) -> None:
        state = StateTable(finalized.batch, sink.path("recent_points"), _POINT_SCHEMA)
        layout = _validate_layout(state, f"windows of {window} every {step}")
        points = state.earlier().unionByName(finalized.rows)
        window_end = F.col("window_end")
        is_newly_closed = (window_end > instant(finalized.after)) & _is_finalized(
            window_end, finalized
        )
        closed_windows = sliding_rates(points, window, step).filter(is_newly_closed)
        retained_points = points.filter(
            ~_is_finalized(shift_timestamp("ts", window), finalized)
        )
        spark = closed_windows.sparkSession
        steps = [
            partial(
                rates_table(spark, sink.out_dir).add,
                finalized.batch.part,
                closed_windows,
            ),
            partial(state.replace, retained_points, layout),
        ]
        run_concurrently(spark, steps)

    counters = replace(
        samples, rows=samples.rows.filter(F.col("metric").isin(*IO_METRICS))
    )
    return [
        for_each_finalized_batch(
            counters, sink, "io_rates", process_batch, _max_per_timestamp
        )
    ]


def _max_per_timestamp(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    return samples.groupBy(*keys, "ts").agg(F.max("sample_value").alias("sample_value"))


def _is_finalized(event_time: Column, finalized: FinalizedBatch) -> Column:
    return F.lit(finalized.has_ended) | (event_time <= instant(finalized.through))


def _validate_layout(state: StateTable, layout: str) -> str:
    """Check that the window layout matches the one the stored state was built with, and return it."""
    stored_layout = state.earlier_note() or layout
    require({f"the job was started with {stored_layout}": stored_layout == layout})
    return layout
