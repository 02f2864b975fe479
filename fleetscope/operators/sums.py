"""Regression statistics per series and time block, mergeable without the raw points.

Each row holds the block start (``home``) in microseconds, the point count (``size``), ``first_ts``,
``last_ts``, and the means, variances and covariance of time ``x`` and value ``y``. Time is measured
in microseconds from ``home``. The sums are centred, so they stay numerically stable across repeated
merges and remain exactly zero for a constant series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.times import to_micros

BLOCK_SUMS_SCHEMA = """
    home bigint, size bigint, first_ts timestamp, last_ts timestamp, mean_x double, mean_y double,
    var_x double, covar double, var_y double
"""


def block_sums(
    points: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    latest_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each clock-aligned block to ``BLOCK_SUMS_SCHEMA`` plus its last point's ``latest_columns``."""
    offset_expr = f"pmod(unix_micros(ts), {to_micros(width)})"
    agg_exprs = [
        "count(*) AS size",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "avg(x) AS mean_x",
        # Clamp to [min, max] so that rounding error cannot shift the mean of identical values.
        "least(greatest(avg(y), min(y)), max(y)) AS mean_y",
        "var_pop(x) AS var_x",
        "covar_pop(x, y) AS covar",
        "var_pop(y) AS var_y",
        *[f"max_by({name}, ts) AS {name}" for name in latest_columns],
    ]
    return (
        points.selectExpr(
            "*",
            f"{offset_expr} AS x",
            "sample_value AS y",
            f"unix_micros(ts) - {offset_expr} AS home",
        )
        .groupBy(*keys, "home")
        .agg(*map(F.expr, agg_exprs))
    )


def merged_sums(
    sums: DataFrame, keys: Sequence[str], latest_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates into one row per block, matching ``block_sums`` over their raw points."""
    block_window = f"OVER (PARTITION BY {', '.join(keys)}, home)"
    mean_exprs = [
        f"least(greatest(sum(size * mean_{v}) {block_window} / sum(size) {block_window}, min(mean_{v}) {block_window}),"
        f" max(mean_{v}) {block_window}) AS {v}"
        for v in "xy"
    ]
    agg_exprs = [
        "sum(size) AS size",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "min(x) AS mean_x",
        "min(y) AS mean_y",
        "sum(size * (var_x + dx * dx)) / sum(size) AS var_x",
        "sum(size * (covar + dx * dy)) / sum(size) AS covar",
        "sum(size * (var_y + dy * dy)) / sum(size) AS var_y",
        *[f"max_by({name}, last_ts) AS {name}" for name in latest_columns],
    ]
    return (
        sums.selectExpr("*", *mean_exprs)
        .selectExpr("*", "mean_x - x AS dx", "mean_y - y AS dy")
        .groupBy(*keys, "home")
        .agg(*map(F.expr, agg_exprs))
    )
