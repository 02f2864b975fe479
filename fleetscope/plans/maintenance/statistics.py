"""Detect stale optimizer statistics and plan their updates."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import (
    build_clause,
    null_if_names_missing,
    qualified_object_name,
    build_statement,
)
from fleetscope.functions.lists import find_first
from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.names import bracketed
from fleetscope.plans.maintenance import targets
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.plans.maintenance.targets import OBJECT_KEY
from fleetscope.sources.tables import load
from fleetscope.validation import one_of, require, within

SCOPES = ("ALL", "INDEX", "COLUMNS")

_COUNT_COLUMNS = ["row_count", "modification_counter"]
_FINDING_COLUMNS = [
    "stats_id",
    "partition_number",
    "stats_name",
    *_COUNT_COLUMNS,
    "reason",
]


@dataclass(frozen=True)
class StatisticsPolicy:
    """Criteria for updating statistics. Without a modification filter, all in scope are updated.

    Attributes:
        scope: Index statistics (``INDEX``), column statistics (``COLUMNS``) or both (``ALL``).
        modification_percent: Update once this percentage of rows has been modified. Large tables
            take too long to reach it, so ``sqrt(1000 * rows)`` modifications also qualify.
        only_modified: Update after any modification, instead of using a threshold.
        sample_percent: The percentage of the table to sample; by default the server decides.
        include_shipped: Whether to include vendor-shipped objects.
    """

    scope: str = "ALL"
    modification_percent: int | None = 10
    only_modified: bool = False
    sample_percent: int | None = None
    include_shipped: bool = False

    def __post_init__(self) -> None:
        has_both_filters = self.only_modified and self.modification_percent is not None
        require(
            {
                **one_of("scope", self.scope, SCOPES),
                **within("modification_percent", self.modification_percent, 1, 100),
                **within("sample_percent", self.sample_percent, 1, 100),
                "only_modified and modification_percent exclude each other": not has_both_filters,
            }
        )


def plan_statistics_updates(objects: DataFrame, policy: StatisticsPolicy) -> DataFrame:
    """Return one row, with its command, per stale statistic in ``targets.get_database_objects``.

    Incremental statistics are evaluated and updated per partition.
    """
    partitions = F.when(
        F.col("is_incremental"),
        targets.partition_stats_for_statistic(F.col("stats_id")),
    )
    partition = F.col("partition")
    counts = {
        c: F.when(partition.isNull(), F.col(c)).otherwise(partition[c])
        for c in _COUNT_COLUMNS
    }
    extended_info = targets.extended_info(
        RowCount=F.col("row_count"), ModificationCounter=F.col("modification_counter")
    )
    return (
        targets.filter_tables_and_views(objects, policy.include_shipped)
        .select(
            "*",
            F.inline(
                F.filter("stats_list", lambda stats: _in_scope(stats, policy.scope))
            ),
        )
        .withColumn("partition", F.explode_outer(partitions))
        .withColumns({"partition_number": partition.partition_number, **counts})
        .withColumn("reason", _update_reason(policy))
        .filter("reason IS NOT NULL")
        .select(
            *OBJECT_KEY,
            "schema_name",
            "object_name",
            "object_type",
            *_FINDING_COLUMNS,
            F.col("stats_name").alias("statistics_name"),
            extended_info.alias("extended_info"),
            F.lit("UPDATE_STATISTICS").alias("command_type"),
            _build_command(policy).alias("command"),
        )
    )


def _in_scope(stats: Column, scope: str) -> Column:
    index = find_first("index_list", lambda entry: entry.index_id == stats.stats_id)
    is_columnstore = index.index_type.isin(
        targets.CLUSTERED_COLUMNSTORE, targets.COLUMNSTORE
    )
    is_index_stat = targets.is_live(index) & ~is_columnstore
    is_column_stat = index.isNull()
    return {
        "INDEX": is_index_stat,
        "COLUMNS": is_column_stat,
        "ALL": is_column_stat | is_index_stat,
    }[scope]


def _lacks_modification_counter() -> Column:
    """Check for a memory-optimized table on an older server, which has no modification counter."""
    is_legacy = (F.col("major_version") < 13) & ~F.col("edition").isin(
        *targets.CLOUD_EDITIONS
    )
    return F.col("is_memory_optimized") & is_legacy


def _update_reason(policy: StatisticsPolicy) -> Column:
    n_rows, n_changes = (F.col(name).cast("decimal(19, 0)") for name in _COUNT_COLUMNS)
    if policy.modification_percent is not None:
        conditions = {
            "percent": (n_rows > 0)
            & (n_changes * 100 >= n_rows * policy.modification_percent),
            "square_root": (n_changes > 0) & (n_changes * n_changes >= n_rows * 1000),
        }
    elif policy.only_modified:
        conditions = {"modified": n_changes > 0}
    else:
        conditions = {"always": F.lit(True)}
    return first_matching_condition(
        {**conditions, "memory_optimized": _lacks_modification_counter()}
    )


def _build_command(policy: StatisticsPolicy) -> Column:
    sample_option = policy.sample_percent and f"SAMPLE {policy.sample_percent} PERCENT"
    options = F.coalesce(
        F.concat(F.lit("RESAMPLE ON PARTITIONS ("), "partition_number", F.lit(")")),
        F.when(_lacks_modification_counter(), "RESAMPLE, NORECOMPUTE"),
        F.lit(sample_option),
    )
    name = bracketed("stats_name")
    command = build_statement(
        "UPDATE STATISTICS",
        qualified_object_name(),
        name,
        build_clause("WITH %s", options),
    )
    return null_if_names_missing(command, "stats_name")


def statistics_update_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: StatisticsPolicy = StatisticsPolicy(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan updates for stale statistics in user databases.

    Writes ``statistics_plan`` and logs its commands in ``command_log`` as not executed.
    """
    objects = targets.get_database_objects(
        load(spark, data_dir, "db_objects"),
        targets.filter_writable_user_databases(load(spark, data_dir, "db_catalog")),
        load(spark, data_dir, "fleet_servers"),
    )
    journal = Journal.open(spark, out_dir, "statistics", as_of, data_dir, policy)
    return journal.record(plan_statistics_updates(objects, policy)).select(
        *OBJECT_KEY, *_FINDING_COLUMNS
    )
