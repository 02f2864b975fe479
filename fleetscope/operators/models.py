"""Per-series additive models for short-term, day-ahead and long-range forecasts.

The models follow Taylor and Letham, "Forecasting at Scale", The American Statistician 72(1),
2018, with ridge regression in place of the Bayesian fit for reproducibility. Spark first aggregates
each series into a bounded number of time buckets holding the sufficient statistics for least
squares (counts, means and centred sums). Only these buckets are passed to the solver, regardless
of the series' length or sampling rate.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.times import (
    EPOCH,
    MICROS_PER_SECOND,
    in_trailing_window,
    instant,
    to_micros,
)
from fleetscope.kernels import outlook, regression
from fleetscope.operators.ordered import Groups
from fleetscope.operators.placement import Placement, sample_for_placement
from fleetscope.sources.workspace import checkpointed

_N_TIME_BUCKETS = 288
_DAY = timedelta(days=1)
_MIN_CYCLE_POINTS = 48
_STEP_COLUMNS = ["step_no", "ds", "centre", "sigma"]


def fit_trend(
    points: DataFrame, keys: Sequence[str], as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Fit a piecewise-linear trend and daily seasonality to each series with 3+ recent points.

    Returns ``n_points``, ``last_ts``, ``last_value``, the fitted ``level`` and per-second ``slope``
    at ``last_ts``, and ``sigma``, the predictive standard deviation. Buckets and changepoints are
    spaced over each series' own time span, so all series share the same model structure.
    """
    partitioned, placement = _with_progress(
        points.where(in_trailing_window("ts", as_of, lookback)), keys
    )
    return _solve_trends(
        _aggregate_time_buckets(
            partitioned, placement, as_of, F.floor(F.col("progress") * _N_TIME_BUCKETS)
        ),
        keys,
        as_of,
    )


def fit_trend_to_sums(
    sums: DataFrame, keys: Sequence[str], as_of: datetime, n_tasks: int | None = None
) -> DataFrame:
    """Like ``fit_trend``, but use ``block_sums`` rows as the buckets. ``last_value`` is a mean."""
    size = F.col("size")
    moments = regression.Cells(
        n=size.cast("double"),
        x=(F.col("home") - to_micros(as_of) + F.col("mean_x")) / MICROS_PER_SECOND,
        y=F.col("mean_y"),
        sxx=size * F.col("var_x") / MICROS_PER_SECOND**2,
        sxy=size * F.col("covar") / MICROS_PER_SECOND,
        syy=size * F.col("var_y"),
        phase=F.pmod(F.col("home") + F.col("mean_x"), F.lit(to_micros(_DAY)))
        / to_micros(_DAY),
    )
    buckets = sums.withColumns(
        {
            "cell": F.col("first_ts"),
            "moments": F.array(*moments),
            "n_points": size,
            "last_value": F.col("mean_y"),
        }
    )
    return _solve_trends(
        _collect_buckets_by_series(buckets, keys, n_tasks), keys, as_of
    )


def predict_daily_cycle(
    points: DataFrame,
    series: Groups,
    train_until: datetime,
    min_points: int = _MIN_CYCLE_POINTS,
) -> DataFrame:
    """Fit a linear trend and daily seasonality through ``train_until`` and predict later points.

    Seasonality can only be separated from the trend once it has repeated, so a series needs at
    least ``min_points`` points spanning two days. Adds ``n_train``, ``prediction`` and ``sigma``.
    """
    keys, phase = series.keys, _phase_of_day()
    train_points = points.where(F.col("ts") <= instant(train_until))
    placement = Placement.estimate(sample_for_placement(train_points), keys)
    buckets = _aggregate_time_buckets(
        placement.place(train_points),
        placement,
        train_until,
        F.floor(phase * _N_TIME_BUCKETS),
    )
    solve_udf = F.pandas_udf(
        regression.solve_daily_cycles, "weights array<double>, sigma double"
    )
    models = (
        buckets.where(_has_enough_history(min_points))
        .select(
            *keys, F.col("n_points").alias("n_train"), solve_udf("cells").alias("fit")
        )
        .select(*keys, "n_train", "fit.*")
    )
    angles = [2 * math.pi * harmonic * phase for harmonic in regression.HARMONICS]
    terms = [
        F.lit(1.0),
        _seconds_after(train_until),
        *map(F.sin, angles),
        *map(F.cos, angles),
    ]
    prediction = sum(F.col("weights")[i] * term for i, term in enumerate(terms))
    forecast_points = series.look_up(
        points.where(F.col("ts") > instant(train_until)), models
    )
    return forecast_points.withColumn("prediction", prediction).drop("weights")


def predict_far_ahead(
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    step: timedelta,
    n_steps: int,
) -> DataFrame:
    """Forecast ``n_steps`` steps after the timestamp in ``start_col``, which must be in ``keys``.

    Fits daily seasonality and a trend that allows level shifts and slope changes. As with
    ``predict_daily_cycle``, a series needs at least 48 points spanning two days.

    Returns ``n_points`` and ``history_mean``, and for each ``step_no`` the timestamp ``ds``, the
    point forecast ``centre`` and the predictive standard deviation ``sigma``.
    """
    segment = F.least(
        F.floor(F.col("progress") * outlook.N_SEGMENTS), F.lit(outlook.N_SEGMENTS - 1)
    )
    bucket_id = segment * _N_TIME_BUCKETS + F.floor(_phase_of_day() * _N_TIME_BUCKETS)
    step_numbers = F.sequence(F.lit(1).cast("bigint"), F.lit(n_steps))
    origin = F.unix_micros(start_col)
    forecast_times = F.transform(
        step_numbers, lambda n: F.timestamp_micros(origin + n * to_micros(step))
    )
    to_epoch_seconds = partial(_seconds_after, EPOCH)
    solve_udf = F.pandas_udf(outlook.solve_outlooks, outlook.FORECAST_SCHEMA)
    partitioned, placement = _with_progress(points, keys)
    return (
        _aggregate_time_buckets(partitioned, placement, EPOCH, bucket_id)
        .where(_has_enough_history(_MIN_CYCLE_POINTS))
        .withColumn("ds", forecast_times)
        .withColumn("seconds", F.transform("ds", lambda ds: to_epoch_seconds(ds)))
        .withColumn(
            "fit",
            solve_udf(
                "cells",
                to_epoch_seconds("first_ts"),
                to_epoch_seconds("last_ts"),
                "seconds",
            ),
        )
        .select(
            *keys,
            "n_points",
            step_numbers.cast("array<int>").alias("step_no"),
            "ds",
            "fit.*"
        )
        .select(
            *keys, "n_points", "history_mean", F.inline(F.arrays_zip(*_STEP_COLUMNS))
        )
    )


def _with_progress(
    points: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Placement]:
    """Add ``progress``, the timestamp normalized to [0, 1] within each series.

    Series with only one distinct timestamp are dropped. Returns the points in partitions of
    bounded size, along with the ``Placement`` that describes the partitioning.
    """
    ts_micros = F.unix_micros("ts")
    first = F.col("first")
    last = F.col("last")
    placement = Placement.for_sizes(
        points.groupBy(*keys).agg(F.count("*").alias("n_rows")), keys
    )
    if placement.keeps_groups_whole:
        window = Window.partitionBy(*keys)
        bounds = {
            "first": F.min(ts_micros).over(window),
            "last": F.max(ts_micros).over(window),
        }
        partitioned = (
            placement.place(points.dropna(subset=keys))
            .withColumns(bounds)
            .where(first < last)
        )
    else:
        spans = points.groupBy(*keys).agg(
            F.min(ts_micros).alias("first"), F.max(ts_micros).alias("last")
        )
        # Joining against a checkpoint lets Spark split skewed partitions caused by a large series.
        partitioned = placement.place(
            points.join(checkpointed(spans.where(first < last)), list(keys))
        )
    return (
        partitioned.withColumn("progress", (ts_micros - first) / (last - first)),
        placement,
    )


def _has_enough_history(min_points: int) -> Column:
    spans_two_days = F.unix_micros("last_ts") - F.unix_micros("first_ts") >= to_micros(
        2 * _DAY
    )
    return (F.col("n_points") >= min_points) & spans_two_days


def _solve_trends(series: DataFrame, keys: Sequence[str], as_of: datetime) -> DataFrame:
    solve_udf = F.pandas_udf(
        regression.solve_trends, "level double, slope double, sigma double"
    )
    span = _seconds_after(as_of, "first_ts"), _seconds_after(as_of, "last_ts")
    return (
        series.where("n_points >= 3")
        .withColumn("fit", solve_udf("cells", *span))
        .select(*keys, "n_points", "last_ts", "last_value", "fit.*")
    )


def _aggregate_time_buckets(
    points: DataFrame, placement: Placement, origin: datetime, bucket_id: Column
) -> DataFrame:
    """Return one row per series, with ``cells`` flattened in the ``regression.Cells`` layout."""
    x = _seconds_after(origin)
    y = F.col("sample_value")
    count = F.count("*")
    moments = regression.Cells(
        n=count.cast("double"),
        x=F.avg(x),
        y=F.avg(y),
        sxx=F.var_pop(x) * count,
        sxy=F.covar_pop(x, y) * count,
        syy=F.var_pop(y) * count,
        phase=F.avg(_phase_of_day()),
    )
    buckets = points.groupBy(*placement.keys, bucket_id.alias("cell")).agg(
        F.array(*moments).alias("moments"),
        count.alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by(y, "ts").alias("last_value"),
    )
    return _collect_buckets_by_series(buckets, placement.keys, placement.n_tasks)


def _collect_buckets_by_series(
    buckets: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    sorted_buckets = F.sort_array(F.collect_list(F.struct("cell", "moments")))
    # Buckets are small but expensive to fit, so data size must not determine the partition count.
    return (
        buckets.repartition(
            n_tasks or buckets.sparkSession.sparkContext.defaultParallelism, *keys
        )
        .groupBy(*keys)
        .agg(
            F.flatten(sorted_buckets["moments"]).alias("cells"),
            F.sum("n_points").alias("n_points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("last_value", "last_ts").alias("last_value"),
        )
    )


def _seconds_after(origin: datetime, ts: Column | str = "ts") -> Column:
    return (F.unix_micros(ts) - to_micros(origin)) / MICROS_PER_SECOND


def _phase_of_day() -> Column:
    return F.pmod(F.unix_micros("ts"), F.lit(to_micros(_DAY))) / to_micros(_DAY)
