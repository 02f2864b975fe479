"""Skew-aware row numbers, previous values, running aggregates and lookup joins.

A regular window sorts each group in one task, which becomes a straggler when one server or
database holds a large share of a table. ``Groups`` measures skew first and uses a regular window
if there is none. Otherwise, it range-partitions the rows into even slices, runs the window per
slice, and merges in the aggregate of the group's preceding slices. Both paths return the same rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetscope.sources.workspace import checkpointed

# Session config: partitions with at most this many rows are too small to be worth splitting.
SPLIT_ABOVE_ROWS_SETTING = "spark.fleetscope.splitAboveRows"
_DEFAULT_SPLIT_ABOVE_ROWS = 100_000
_BUCKETS_PER_TASK = 16
_SLICES_PER_TASK = 4

_SLICE = "_slice"
_POSITION = "_position"
_SALT = "_salt"


@dataclass(frozen=True)
class Running:
    """A running aggregate over the ordered rows of a group.

    Attributes:
        within: Builds the running value from a window over one slice of the group.
        summary: Partial aggregate of a whole slice.
        fold: Aggregates the summaries of the preceding slices.
        merge: Combines ``within`` and ``fold``; the latter is null in a group's first slice.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def row_number() -> Running:
    """Return the 1-based row number within the group, as a bigint."""
    return Running(
        lambda w: F.row_number().over(w).cast("bigint"),
        F.count("*"),
        F.sum,
        _add_offset,
    )


def running_count(condition: Column) -> Running:
    """Count the rows matching ``condition``, up to and including the current row."""
    match_count = F.count_if(condition)
    return Running(
        lambda w: match_count.over(_running_frame(w)), match_count, F.sum, _add_offset
    )


def running_sum(value: Column) -> Running:
    """Sum ``value``, which must not be null, up to and including the current row."""
    return Running(
        lambda w: F.sum(value).over(_running_frame(w)), F.sum(value), F.sum, _add_offset
    )


def running_max(value: Column) -> Running:
    """Return the maximum value up to and including the current row."""
    return Running(
        lambda w: F.max(value).over(_running_frame(w)), F.max(value), F.max, F.greatest
    )


def running_min(value: Column) -> Running:
    """Return the minimum value up to and including the current row."""
    return Running(
        lambda w: F.min(value).over(_running_frame(w)), F.min(value), F.min, F.least
    )


def preceding_min(value: Column) -> Running:
    """Return the minimum value before the current row."""
    return Running(
        lambda w: F.min(value).over(_preceding_frame(w)), F.min(value), F.min, F.least
    )


def preceding_max(value: Column) -> Running:
    """Return the maximum value before the current row."""
    return Running(
        lambda w: F.max(value).over(_preceding_frame(w)),
        F.max(value),
        F.max,
        F.greatest,
    )


def preceding_last(value: Column) -> Running:
    """Return the last non-null value before the current row."""
    summary = F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION)))
    return Running(
        lambda w: _last_non_null(value).over(_preceding_frame(w)),
        summary,
        _last_non_null,
        F.coalesce,
    )


@dataclass(frozen=True)
class Groups:
    """Grouping keys and their skew statistics.

    Attributes:
        keys: The grouping columns.
        n_buckets: The number of hash buckets used to measure skew.
        overloads: Size of each bucket too large for one task, as a multiple of the average bucket.
    """

    keys: tuple[str, ...]
    n_buckets: int = 1
    overloads: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ) -> "Groups":
        """Detect groups that exceed one task's share of rows, in one pass over a few columns.

        ``rows`` may be a cheaper proxy for the data to be grouped, such as its source table;
        ``weight`` is then the number of rows that each proxy row represents.
        """
        n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(rows)
        bucket_counts = rows.groupBy(_hash_bucket(keys, n_buckets)).agg(
            F.sum(F.lit(weight))
        )
        sizes = {bucket: size for bucket, size in bucket_counts.collect() if size}
        avg_size = sum(sizes.values()) / n_buckets
        min_threshold = rows.sparkSession.conf.get(
            SPLIT_ABOVE_ROWS_SETTING, str(_DEFAULT_SPLIT_ABOVE_ROWS)
        )
        skew_threshold = max(int(min_threshold), _BUCKETS_PER_TASK * avg_size)
        skew_factors = {
            b: math.ceil(size / avg_size)
            for b, size in sizes.items()
            if size > skew_threshold
        }
        return cls(tuple(keys), n_buckets, skew_factors)

    @classmethod
    def small(cls, keys: Sequence[str]) -> "Groups":
        """Create groups that are known to fit in one task, skipping skew detection."""
        return cls(tuple(keys))

    def split_by(self, *keys: str) -> "Groups":
        """Append columns to the grouping keys. The subgroups may be just as skewed."""
        return replace(self, keys=(*self.keys, *keys))

    def look_up(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``rows`` to a lookup table with one row per group.

        Spark's skew join optimization only applies if both sides come directly from a shuffle, and
        not, for example, if one is aggregated by the join keys, so skewed buckets are salted here.
        Only their lookup rows are replicated, which at most roughly doubles ``lookup_df``.
        """
        if not self.overloads:
            return rows.join(lookup_df, list(self.keys), how)
        skew_factors = F.map_from_arrays(
            F.lit([*self.overloads]), F.lit([*self.overloads.values()])
        )
        n_salts = F.coalesce(
            F.try_element_at(skew_factors, _hash_bucket(self.keys, self.n_buckets)),
            F.lit(1),
        )
        salted = rows.withColumn(_SALT, F.pmod(F.hash(*rows.columns), n_salts))
        replicated = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self.keys, _SALT], how).drop(_SALT)

    def scan(
        self, rows: DataFrame, order: Sequence[Column | str], **values: Running
    ) -> DataFrame:
        """Add a column for each named running aggregate, sorting each group by ``order``."""
        if self.overloads:
            return self._scan_in_slices(rows, order, values)
        window = self._window(order)
        return rows.withColumns(
            {name: value.within(window) for name, value in values.items()}
        )

    def numbered(
        self, rows: DataFrame, order: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Add the 1-based row number within each group as the int column ``name``."""
        if not self.overloads:
            return rows.withColumn(name, F.row_number().over(self._window(order)))
        numbered_df = self._scan_in_slices(rows, order, {name: row_number()})
        return numbered_df.withColumn(name, F.col(name).cast("int"))

    def _window(self, order: Sequence[Column | str]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)

    def _scan_in_slices(
        self, rows: DataFrame, order: Sequence[Column | str], values: dict[str, Running]
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to keep them identical in both uses below.
        sliced = checkpointed(
            rows.repartitionByRange(
                _SLICES_PER_TASK * get_shuffle_partitions(rows), *self.keys, *order
            )
            .sortWithinPartitions(*self.keys, *order)
            .withColumn(_SLICE, F.spark_partition_id())
            .withColumn(_POSITION, F.monotonically_increasing_id())
        )
        join_key = F.struct(_SLICE, *self.keys)
        preceding_slices = _preceding_frame(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        prefix_aggs = [
            v.fold(F.col(name)).over(preceding_slices).alias(name)
            for name, v in values.items()
        ]
        # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
        prefix_df = (
            sliced.groupBy(_SLICE, *self.keys)
            .agg(*[value.summary.alias(name) for name, value in values.items()])
            .select(
                join_key.alias("_piece"),
                F.struct(*prefix_aggs).alias("_earlier"),
                F.count("*").over(preceding_slices).alias("_n_earlier"),
            )
            .filter("_n_earlier > 0")
        )
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(_POSITION)
        return (
            sliced.withColumns(
                {name: value.within(slice_window) for name, value in values.items()}
            )
            .join(F.broadcast(prefix_df), join_key == F.col("_piece"), "left")
            .withColumns(
                {
                    name: v.merge(F.col(name), F.col("_earlier")[name])
                    for name, v in values.items()
                }
            )
            .drop(_SLICE, _POSITION, *prefix_df.columns)
        )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(n_buckets))


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_offset(within: Column, earlier: Column) -> Column:
    return within + F.coalesce(earlier, F.lit(0))
