"""Partition sizing by row count, for per-group processing.

Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or
aggregate narrow rows, and it shuffles again for each new grouping. A ``Placement`` derives the
partition count from the row count. If every group fits in one task, it partitions by the group
keys, so that all later aggregates and windows within a group reuse one shuffle. Otherwise each of
those steps shuffles by its own finer-grained keys. Both paths return the same rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import session_with

# Session config: target average number of rows per task.
ROWS_PER_TASK_SETTING = "spark.fleetscope.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000
# Partition by key only if no group exceeds this multiple of the target rows per task.
_MAX_GROUP_SIZE_FACTOR = 5
# Minimum fraction of the target rows per task that justifies writing one file per partition.
_MIN_FILE_SIZE_RATIO = 0.25
_SAMPLE_ONE_IN = 100
# Scan tasks only feed a shuffle, so they get this multiple of the target to avoid tiny shuffle blocks.
_SCAN_SIZE_FACTOR = 2
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class Placement:
    """A partitioning plan: the task count, and whether each ``keys`` group fits in one task."""

    keys: tuple[str, ...]
    n_tasks: int
    keeps_groups_whole: bool
    fills_files: bool = False

    @classmethod
    def for_sizes(
        cls, group_sizes: DataFrame, keys: Sequence[str], min_tasks: int | None = None
    ) -> "Placement":
        """Build a plan from each group's ``n_rows``. ``min_tasks`` defaults to one task per core."""
        spark = group_sizes.sparkSession
        rows_per_task = _get_rows_per_task(spark)
        total_rows, max_group_rows = (
            n or 0 for n in group_sizes.agg(F.sum("n_rows"), F.max("n_rows")).first()
        )
        min_partitions = min_tasks or spark.sparkContext.defaultParallelism
        n_tasks = max(min_partitions, math.ceil(total_rows / rows_per_task))
        fills_files = total_rows / n_tasks >= _MIN_FILE_SIZE_RATIO * rows_per_task
        return cls(
            tuple(keys),
            n_tasks,
            max_group_rows <= _MAX_GROUP_SIZE_FACTOR * rows_per_task,
            fills_files,
        )

    @classmethod
    def estimate(
        cls,
        sample_df: DataFrame,
        keys: Sequence[str],
        weight: Column | int = 1,
        min_tasks: int | None = None,
    ) -> "Placement":
        """Estimate a plan from ``sample_for_placement`` output; each row expands to ``weight`` rows."""
        n_rows = (F.sum(F.lit(weight)) * _SAMPLE_ONE_IN).alias("n_rows")
        return cls.for_sizes(
            sample_df.groupBy(F.xxhash64(*keys)).agg(n_rows), keys, min_tasks
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if every group fits in one task; otherwise return ``df`` unchanged."""
        return (
            df.repartition(self.n_tasks, *self.keys) if self.keeps_groups_whole else df
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by key if every group fits in one task; otherwise use round-robin."""
        return (
            self.gather(df) if self.keeps_groups_whole else df.repartition(self.n_tasks)
        )

    def for_writing(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files, unless the key-based partitions are large enough."""
        return (
            df if self.keeps_groups_whole and self.fills_files else df.hint("rebalance")
        )


def sample_for_placement(df: DataFrame) -> DataFrame:
    """Sample enough rows to estimate a ``Placement`` for the full DataFrame."""
    return df.sample(1 / _SAMPLE_ONE_IN, seed=0)


def repartition_by_placement(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Repartition ``df`` using a ``Placement`` estimated from a sample."""
    return Placement.estimate(sample_for_placement(df), keys, weight).place(df)


def create_scan_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session that splits file scans into enough partitions for ``n_rows`` rows.

    A default split of highly compressed files holds millions of rows, which causes shuffle spill.
    """
    rows_per_task = _get_rows_per_task(spark)
    n_tasks = math.ceil(n_rows / (_SCAN_SIZE_FACTOR * rows_per_task))
    current_min_tasks = int(
        spark.conf.get(_SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    if n_tasks <= current_min_tasks:
        return spark
    return session_with(
        spark, {_SCAN_TASKS_SETTING: n_tasks, ROWS_PER_TASK_SETTING: rows_per_task}
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
