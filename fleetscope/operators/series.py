"""Time series on a regular grid: as-of alignment and counter rates.

Operators take *points*: one row per series and ``ts`` with a finite ``sample_value``, as produced
by ``distinct_points``. They partition by time block, replicating only the required overlap from
the previous block, so a long or high-frequency series can be distributed across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import format_labels
from fleetscope.functions.numbers import is_finite
from fleetscope.functions.times import (
    MICROS_PER_SECOND,
    floor_micros,
    instant,
    to_micros,
)
from fleetscope.operators.placement import Placement, sample_for_placement
from fleetscope.validation import require

SERIES_KEY_COLUMNS = ["instance_id", "metric", "labels"]

# Block width as a multiple of the lookback, so one point in this many is replicated.
_LOOKBACKS_PER_BLOCK = 8


@dataclass(frozen=True)
class TimeGrid:
    """Timestamps at multiples of ``step`` since the Unix epoch, within ``(start, end]``."""

    step: timedelta
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        require({"step must be positive": self.step > timedelta(0)})

    def steps(self, first: Column, last: Column) -> Column:
        """Return the grid timestamps in ``[first, last]``, all in microseconds, or null if none."""
        if self.start is not None:
            first = F.greatest(first, F.lit(to_micros(self.start) + 1))
        if self.end is not None:
            last = F.least(last, F.lit(to_micros(self.end)))
        first = floor_micros(first - 1, self.step) + to_micros(self.step)
        return F.when(
            first <= last, F.sequence(first, last, F.lit(to_micros(self.step)))
        )

    def in_reach(self, points: DataFrame, lookback: timedelta) -> DataFrame:
        """Filter points to ``(start - lookback, end]`` in a way that allows predicate pushdown."""
        if self.start is not None:
            points = points.filter(F.col("ts") > instant(self.start - lookback))
        if self.end is not None:
            points = points.filter(F.col("ts") <= instant(self.end))
        return points


def with_labels(samples: DataFrame) -> DataFrame:
    """Add ``labels``, a canonical string for the label map that is independent of entry order."""
    return samples.withColumn("labels", format_labels("label_map"))


def repartition_by_series(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``labels`` and repartition to a bounded size, by series if each fits in one task."""
    return Placement.estimate(with_labels(sample_for_placement(samples)), keys).place(
        with_labels(samples)
    )


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a finite value."""
    return samples.filter(is_finite(F.col("sample_value")))


def distinct_points(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum finite value."""
    return (
        filter_finite_samples(samples)
        .groupBy(*keys, "ts")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def counter_increase(previous: Column, current: Column) -> Column:
    """Return a counter's increase, treating a decrease as a reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)


def latest_at_steps(
    points: DataFrame, keys: Sequence[str], grid: TimeGrid, tolerance: timedelta
) -> DataFrame:
    """Return each series' latest point as of each ``step_ts``, if at most ``tolerance`` old."""
    valid_through = F.least(F.col("_next_at") - 1, F.col("_at") + to_micros(tolerance))
    return _explode_to_steps(
        _with_neighbours(points, keys, grid, tolerance), grid, valid_through
    ).select(
        *keys, "step_ts", F.timestamp_micros("_at").alias("sample_ts"), "sample_value"
    )


def instant_rate(
    points: DataFrame, keys: Sequence[str], grid: TimeGrid, window: timedelta
) -> DataFrame:
    """Compute the per-second ``rate`` between a counter's last two points at each ``step_ts``.

    Both points must lie in ``(step_ts - window, step_ts]``.
    """
    valid_through = (
        F.least(F.col("_next_at"), F.col("_previous_at") + to_micros(window)) - 1
    )
    rate = F.col("_increase") / (F.col("_elapsed") / MICROS_PER_SECOND)
    return _explode_to_steps(
        _with_counter_increases(points, keys, grid, window), grid, valid_through
    ).select(*keys, "step_ts", rate.alias("rate"))


def mean_rate(
    points: DataFrame, keys: Sequence[str], grid: TimeGrid, window: timedelta
) -> DataFrame:
    """Compute a counter's per-second ``rate`` over ``(step_ts - window, step_ts]`` at each step.

    The rate is the increase from the first to the last point in the window, divided by the time
    between them. A window with fewer than two points produces no row.
    """
    valid_through = F.col("_previous_at") + to_micros(window) - 1
    rate = F.sum("_increase") / (F.sum("_elapsed") / MICROS_PER_SECOND)
    return (
        _explode_to_steps(
            _with_counter_increases(points, keys, grid, window), grid, valid_through
        )
        .groupBy(*keys, "_block", "step_ts")
        .agg(rate.alias("rate"))
        .drop("_block")
    )


def _with_neighbours(
    points: DataFrame, keys: Sequence[str], grid: TimeGrid, lookback: timedelta
) -> DataFrame:
    """Replicate each point to every block whose lookback covers it, and add lag and lead columns."""
    require({"the look-back must not be negative": lookback >= timedelta(0)})
    width = _LOOKBACKS_PER_BLOCK * max(lookback, grid.step)
    ts_micros = F.unix_micros("ts")
    blocks = F.sequence(
        floor_micros(ts_micros, width),
        floor_micros(ts_micros + to_micros(lookback), width),
        F.lit(to_micros(width)),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    return (
        grid.in_reach(points, lookback)
        .select(
            *keys,
            ts_micros.alias("_at"),
            "sample_value",
            F.explode(blocks).alias("_block")
        )
        .withColumns(
            {
                "_previous_at": F.lag("_at").over(block_window),
                "_previous_value": F.lag("sample_value").over(block_window),
                "_next_at": F.lead("_at").over(block_window),
            }
        )
        .withColumn("_block_end", F.col("_block") + to_micros(width))
    )


def _with_counter_increases(
    points: DataFrame, keys: Sequence[str], grid: TimeGrid, window: timedelta
) -> DataFrame:
    pairs = _with_neighbours(points, keys, grid, window).filter(
        "_previous_at IS NOT NULL"
    )
    return pairs.withColumns(
        {
            "_increase": counter_increase(
                F.col("_previous_value"), F.col("sample_value")
            ),
            "_elapsed": F.col("_at") - F.col("_previous_at"),
        }
    )


def _explode_to_steps(
    df: DataFrame, grid: TimeGrid, valid_through: Column
) -> DataFrame:
    """Explode each row to the grid steps of its block that lie in ``[_at, valid_through]``."""
    steps = grid.steps(
        F.greatest("_at", "_block"), F.least(valid_through, F.col("_block_end") - 1)
    )
    return df.withColumn("_step", F.explode(steps)).withColumn(
        "step_ts", F.timestamp_micros("_step")
    )
