"""Forecast bands for every point of a series, using rolling linear regression.

A sliding window frame would refit each point's whole history. Instead, the lookback is split into
time blocks, and a point's sums combine three segments: the start of its own block, the preceding
full blocks, and the end of the block in which its lookback begins. The cost is linear and no
window partition holds more than two blocks of a series. Since values are never subtracted from
the sums, an outlier leaves no rounding error once it is outside the lookback.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.times import floor_micros, floor_time, to_micros
from fleetscope.operators.sums import block_sums
from fleetscope.validation import require

# Half-width of the central 80% interval of a normal distribution, in standard deviations.
BAND_SIGMAS = 1.2816
BAND_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]

# Floating-point tolerance: differences this small count as neither load nor an anomaly.
EPSILON = 1e-6

_N_BLOCKS = 8
# A residual below this fraction of the variation is treated as rounding error in an exact fit.
_EXACT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class RollingModel:
    """Rolling regression settings: lookback, forecast horizon and maximum age of a valid band."""

    lookback: timedelta = timedelta(days=1)
    horizon: timedelta = timedelta(seconds=30)
    max_band_age: timedelta = timedelta(minutes=15)

    def __post_init__(self) -> None:
        is_valid_lookback = (
            self.lookback > timedelta(0) and not self.lookback.microseconds
        )
        require(
            {
                "lookback must be a positive number of seconds": is_valid_lookback,
                "horizon must not be negative": self.horizon >= timedelta(0),
                "max_band_age must be positive": self.max_band_age > timedelta(0),
            }
        )


@dataclass(frozen=True)
class HistorySummary:
    """Pre-aggregated history up to ``after``, for incremental fits in ``(after, through]``.

    Attributes:
        sums: The history's ``block_sums``, with a block ``width`` that evenly divides the lookback.
        edge: Raw points of the boundary blocks, in which the lookbacks of the new fits begin.
    """

    sums: DataFrame
    edge: DataFrame
    width: timedelta
    after: datetime
    through: datetime


def prediction_band(prediction: Column, sigma: Column) -> dict[str, Column]:
    """Return the prediction and the lower and upper bounds of its 80% band."""
    margin = BAND_SIGMAS * sigma
    return {
        "yhat": prediction,
        "yhat_lower": prediction - margin,
        "yhat_upper": prediction + margin,
    }


def band_breach_direction(actual: Column, lower: Column, upper: Column) -> Column:
    """Return ``below`` or ``above`` for a value outside the band; otherwise null."""
    return first_matching_condition(
        {"below": lower - actual > EPSILON, "above": actual - upper > EPSILON}
    )


def with_rolling_bands(
    points: DataFrame,
    keys: Sequence[str],
    model: RollingModel,
    history: HistorySummary | None = None,
) -> DataFrame:
    """Add a forecast band to each point, fitted as of that point's timestamp.

    ``n_points`` counts the points in ``(ts - lookback, ts]``. With at least three, ``yhat`` is
    their least-squares prediction at ``ts + horizon``; otherwise the band is null. Load cannot be
    negative, so all three values are clipped at 0.
    """
    segments = _pieces(points, keys, model.lookback, history)
    fits = (
        _trailing_sums(segments, keys)
        .selectExpr(
            "*",
            "xx - x * x / n AS sxx",
            "xy - x * y / n AS sxy",
            "yy - y * y / n AS syy",
        )
        .selectExpr("*", "CASE WHEN n >= 3 THEN try_divide(sxy, sxx) END AS slope")
        .selectExpr("*", "syy - slope * sxy AS residual")
        .selectExpr(
            *keys,
            "timestamp_micros(until) AS ts",
            "mean_y AS sample_value",
            "n AS n_points",
            f"origin_y + y / n + slope * (dx + {to_micros(model.horizon)} - x / n) AS centre",
            f"if(residual > {_EXACT_FIT_TOLERANCE} * yy, sqrt(try_divide(residual, n - 2)), 0) AS sigma",
        )
    )
    clipped_band = {
        name: F.when(value < EPSILON, 0.0).otherwise(value)
        for name, value in prediction_band(F.col("centre"), F.col("sigma")).items()
    }
    return fits.withColumns(clipped_band).drop("centre", "sigma")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], value: Column, max_age: timedelta
) -> DataFrame:
    """Add an ``earlier`` column with the series' latest non-null ``value`` strictly before each row.

    The column is a struct of ``ts`` and ``value``, or null if there is no value within ``max_age``.
    Rows at the end of each time block are replicated into the next block.
    """
    ts_micros = F.unix_micros("ts")
    width = _N_BLOCKS * max_age
    source_block = floor_micros(ts_micros, width)
    blocks = F.sequence(
        source_block,
        floor_micros(ts_micros + to_micros(max_age), width),
        F.lit(to_micros(width)),
    )
    window = Window.partitionBy(*keys, "_block").orderBy("ts")
    timestamped = F.when(value.isNotNull(), F.struct("ts", value.alias("value")))
    previous = F.last(timestamped, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_fresh = ts_micros - F.unix_micros("earlier.ts") <= to_micros(max_age)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumn("earlier", previous)
        .filter(F.col("_block") == source_block)
        .withColumn("earlier", F.when(is_fresh, F.col("earlier")))
        .drop("_block")
    )


def _pieces(
    points: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    history: HistorySummary | None,
) -> DataFrame:
    """Build, for each ``block``, all segments that can fall in the lookback of one of its points.

    A segment summarizes a single point or a full block as a count, means and centred sums, with time
    in microseconds from the start of ``block``. A block's own points enter the lookback at their
    ``until`` time, whereas segments from earlier blocks expire at theirs.
    """
    block_duration = history.width if history else lookback / _N_BLOCKS
    lookback_micros = to_micros(lookback)
    width_micros = to_micros(block_duration)
    point_segments = _replicate_points_to_blocks(
        points, keys, width_micros, [0, lookback_micros]
    )
    sums = block_sums(points, keys, block_duration)
    next_block = F.col("home") + width_micros
    last_covering_block = F.col("home") + lookback_micros - width_micros
    if not history:
        return point_segments.unionByName(
            _replicate_block_sums(
                sums, keys, width_micros, next_block, last_covering_block
            )
        )

    first_block = F.greatest(
        "home", F.lit(to_micros(floor_time(history.after, block_duration)))
    )
    last_block = F.least(last_covering_block, F.lit(to_micros(history.through)))
    return (
        point_segments.filter(F.col("block") <= to_micros(history.through))
        .unionByName(
            _replicate_block_sums(sums, keys, width_micros, next_block, last_block)
        )
        .unionByName(
            _replicate_block_sums(
                history.sums, keys, width_micros, first_block, last_block
            )
        )
        .unionByName(
            _replicate_points_to_blocks(
                history.edge, keys, width_micros, [lookback_micros]
            )
        )
    )


def _replicate_points_to_blocks(
    points: DataFrame, keys: Sequence[str], width_micros: int, offsets: list[int]
) -> DataFrame:
    """Replicate each point as a segment of the blocks ``offsets`` microseconds after its own."""
    return (
        points.selectExpr("*", f"pmod(unix_micros(ts), {width_micros}) AS x")
        .withColumn("delay", F.explode(F.lit(offsets)))
        .selectExpr(
            *keys,
            "unix_micros(ts) - x + delay AS block",
            "delay = 0 AS is_own",
            "unix_micros(ts) + delay AS until",
            "1 AS size",
            "x - delay AS mean_x",
            "sample_value AS mean_y",
            "0 AS var_x",
            "0 AS covar",
            "0 AS var_y",
        )
    )


def _replicate_block_sums(
    sums: DataFrame,
    keys: Sequence[str],
    width_micros: int,
    first_block: Column,
    last_block: Column,
) -> DataFrame:
    """Replicate each block's sums as a segment of ``first_block`` through ``last_block``."""
    blocks = F.when(
        first_block <= last_block,
        F.sequence(first_block, last_block, F.lit(width_micros)),
    )
    return sums.withColumn("block", F.explode(blocks)).selectExpr(
        *keys,
        "block",
        "false AS is_own",
        f"block + {width_micros} AS until",
        "size",
        "mean_x - (block - home) AS mean_x",
        "mean_y",
        "var_x",
        "covar",
        "var_y",
    )


def _trailing_sums(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum 1, x, y, xx, xy and yy over the lookback of each ``is_own`` point.

    Values are relative to the block's first own point. It lies in the lookback of all the
    others, which keeps the sums small and makes those of a constant series exactly zero.
    """
    partition_keys = ", ".join([*keys, "block"])
    asc_window, desc_window = (
        f"OVER (PARTITION BY block_hash, {partition_keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
        for order in ("until, is_own", "until DESC, is_own DESC")
    )
    terms = {
        "n": "size",
        "x": "size * dx",
        "y": "size * dy",
        "xx": "size * (var_x + dx * dx)",
        "xy": "size * (covar + dx * dy)",
        "yy": "size * (var_y + dy * dy)",
    }
    lookback_sum_exprs = [
        f"sum(if(is_own, {term}, 0)) {asc_window} + sum(if(is_own, 0, {term})) {desc_window} AS {name}"
        for name, term in terms.items()
    ]
    # Sort by the hash first so that most comparisons can skip the series labels.
    return (
        segments.selectExpr("*", f"xxhash64({partition_keys}) AS block_hash")
        .selectExpr(
            "*",
            f"first(if(is_own, mean_x, NULL)) IGNORE NULLS {asc_window} AS origin_x",
            f"first(if(is_own, mean_y, NULL)) IGNORE NULLS {asc_window} AS origin_y",
        )
        .selectExpr("*", "mean_x - origin_x AS dx", "mean_y - origin_y AS dy")
        .selectExpr("*", *lookback_sum_exprs)
        .filter("is_own")
    )
