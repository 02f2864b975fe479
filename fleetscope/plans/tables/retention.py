"""Purge stored history that is older than its retention period.

Tables are partitioned by day, so a purge drops whole partitions and rewrites at most the one that
contains the cutoff. It commits atomically and is recorded alongside the data, so an interruption
never loses rows that should be retained, and later sessions see the result. No files are deleted;
``unused_folders`` lists the directories that a cleanup job can remove.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.times import as_utc, instant, utc_date
from fleetscope.operators.comparison import compare_digests, find_missing_rows
from fleetscope.sources.store import PartitionedTable
from fleetscope.sources.tables import SCHEMAS, load
from fleetscope.sources.workspace import output_dir, run_concurrently
from fleetscope.validation import one_of, require, within


@dataclass(frozen=True)
class RetentionPolicy:
    """Rows of ``table`` are retained until ``time_column`` is more than ``days`` old."""

    table: str
    time_column: str
    days: float

    def __post_init__(self) -> None:
        require(
            {**one_of("table", self.table, SCHEMAS), **within("days", self.days, 0)}
        )


RETENTION_POLICIES = (
    RetentionPolicy("command_log", "start_time", 30),
    RetentionPolicy("backup_history", "start_time", 30),
    RetentionPolicy("metric_samples", "ts", 60),
)


def history_table(spark: SparkSession, out_dir: str, table: str) -> PartitionedTable:
    """Return the history table for a fleet table, partitioned by the UTC ``row_date``."""
    schema = f"{SCHEMAS[table]}, row_date date"
    return PartitionedTable(
        spark, f"{out_dir}/history/{table}", schema, partition_by=["row_date"]
    )


def insert_missing_rows(
    history: PartitionedTable, df: DataFrame, time_column: str
) -> None:
    """Insert the rows missing from ``history``, skipping those before the last purge cutoff.

    Only days whose digests differ are compared row by row.
    """
    df = df.withColumn("row_date", utc_date(time_column))
    if cutoff := _last_purge_cutoff(history):
        df = df.filter(F.col(time_column) >= instant(cutoff))
    if history.partitions():
        mismatched_df = compare_digests(history.read(), df, ["row_date"]).filter(
            "NOT is_verified"
        )
        days = [row.row_date for row in mismatched_df.filter("row_count > 0").collect()]
        if not days:
            return
        existing_df = history.read_partitions([str(day) for day in days])
        df = find_missing_rows(existing_df, df.filter(F.col("row_date").isin(days)))
    history.change(add=df)


def purge(history: PartitionedTable, time_column: str, cutoff: datetime) -> None:
    """Remove the rows before ``cutoff``."""
    cutoff = as_utc(cutoff)
    previous_cutoff = _last_purge_cutoff(history)
    if previous_cutoff and previous_cutoff >= cutoff:
        return
    cutoff_day, retained_df = str(cutoff.date()), None
    expired_days = {day for day in history.partitions() if day < cutoff_day}
    if cutoff.time() != time.min and cutoff_day in history.partitions():
        expired_days.add(cutoff_day)
        is_retained = F.col(time_column) >= instant(cutoff)
        retained_df = history.read_partitions([cutoff_day]).filter(is_retained)
    history.change(add=retained_df, drop=expired_days, purged_before=cutoff.isoformat())


def _last_purge_cutoff(history: PartitionedTable) -> datetime | None:
    purged_before = history.note("purged_before")
    return datetime.fromisoformat(purged_before) if purged_before else None


def purge_report(
    before_df: DataFrame, after_df: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Report each day's row counts before and after a purge, and its oldest retained timestamp."""
    before_counts_df = before_df.groupBy("row_date").count()
    after_stats_df = after_df.groupBy("row_date").agg(
        F.count("*").alias("n_kept"), F.min(policy.time_column).alias("oldest_kept")
    )
    return before_counts_df.join(after_stats_df, "row_date", "left").select(
        F.lit(policy.table).alias("table_name"),
        "row_date",
        F.col("count").alias("rows_before"),
        F.coalesce("n_kept", F.lit(0)).alias("rows_after"),
        "oldest_kept",
    )


def history_retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retentions: Sequence[RetentionPolicy] = RETENTION_POLICIES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Purge the stored command log, backup history and metrics, and report daily row counts.

    Each run first inserts new source rows into the tables in ``history``. The source tables are
    never modified.
    """
    tables = {policy.table for policy in retentions}
    require({"give each table one retention": 0 < len(tables) == len(retentions)})
    out_dir = output_dir(spark, out_dir)

    def load_and_purge(policy: RetentionPolicy) -> DataFrame:
        history = history_table(spark, out_dir, policy.table)
        insert_missing_rows(
            history, load(spark, data_dir, policy.table), policy.time_column
        )
        before_df = history.read()
        purge(history, policy.time_column, as_of - timedelta(days=policy.days))
        return purge_report(before_df, history.read(), policy)

    reports = run_concurrently(
        spark, [partial(load_and_purge, policy) for policy in retentions]
    )
    return reduce(DataFrame.union, reports)
