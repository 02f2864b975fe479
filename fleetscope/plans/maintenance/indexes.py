"""Plan the defragmentation action for each index partition."""

from collections.abc import Sequence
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
from fleetscope.functions.lists import typed_literal
from fleetscope.functions.logic import is_true
from fleetscope.functions.names import bracketed
from fleetscope.operators.columns import with_computed
from fleetscope.plans.maintenance import targets
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.plans.maintenance.targets import OBJECT_KEY, FragmentationThresholds
from fleetscope.sources.tables import load
from fleetscope.validation import require, within

REORGANIZE = "INDEX_REORGANIZE"
REBUILD_ONLINE = "INDEX_REBUILD_ONLINE"
REBUILD_OFFLINE = "INDEX_REBUILD_OFFLINE"
ACTIONS = (REORGANIZE, REBUILD_ONLINE, REBUILD_OFFLINE)

_DECISION_COLUMNS = [
    "partition_number",
    "fragmentation",
    "page_count",
    "index_action",
    "max_dop",
]


@dataclass(frozen=True)
class IndexPolicy:
    """Thresholds and options for index defragmentation.

    Attributes:
        low, medium, high: Actions for each fragmentation class, in order of preference. The first
            one the index supports is used. If all three are equal, classification is skipped.
        levels: Thresholds between the fragmentation classes.
        min_pages, max_pages: Partitions with a page count outside this range are skipped.
        max_dop: Maximum degree of parallelism for a rebuild.
        fill_factor: Page fill percentage for a rebuild.
        sort_in_tempdb: Whether a rebuild sorts in ``tempdb``.
        include_shipped: Whether to include objects shipped with SQL Server.
    """

    low: Sequence[str] = ()
    medium: Sequence[str] = (REORGANIZE, REBUILD_ONLINE, REBUILD_OFFLINE)
    high: Sequence[str] = (REBUILD_ONLINE, REBUILD_OFFLINE)
    levels: FragmentationThresholds = FragmentationThresholds()
    min_pages: int = 1000
    max_pages: int | None = None
    max_dop: int | None = None
    fill_factor: int | None = None
    sort_in_tempdb: bool = False
    include_shipped: bool = False

    def __post_init__(self) -> None:
        actions = {*self.low, *self.medium, *self.high}
        require(
            {
                f"actions must be among {', '.join(ACTIONS)}": actions <= set(ACTIONS),
                **within("min_pages", self.min_pages, 0),
                **within("max_pages", self.max_pages, self.min_pages),
                **within("max_dop", self.max_dop, 0, 64),
                **within("fill_factor", self.fill_factor, 1, 100),
            }
        )


def allowed_actions() -> Column:
    """Return the array of actions supported by the row's index and server."""
    index_type = F.col("index_type")
    version = F.col("major_version")
    is_alterable = ~F.col("on_read_only_filegroup") & ~is_true("is_memory_optimized")
    is_clustered = index_type == targets.CLUSTERED
    has_new_lob = F.col("has_new_lob")
    online_rebuild_blockers = [
        ~F.col("edition").isin(targets.ENTERPRISE_EDITION, *targets.CLOUD_EDITIONS),
        ~index_type.isin(targets.CLUSTERED, targets.NONCLUSTERED),
        is_clustered & F.col("has_legacy_lob"),
        is_clustered & has_new_lob & F.col("has_filestream"),
        F.when(version < 11, has_new_lob).otherwise(F.col("has_columnstore")),
        F.col("is_partitioned") & (version < 12),
    ]
    can_reorganize = F.col("allow_page_locks") | (
        index_type == targets.CLUSTERED_COLUMNSTORE
    )
    actions = F.array(
        F.when(can_reorganize, REORGANIZE),
        F.when(~F.greatest(*online_rebuild_blockers), REBUILD_ONLINE),
        F.lit(REBUILD_OFFLINE),
    )
    return F.when(is_alterable, F.array_compact(actions)).otherwise(F.array())


def choose_action(policy: IndexPolicy) -> Column:
    """Return the action for the row's partition, or null. A paused rebuild is always resumed."""
    actions_by_class = {
        "Low": [*policy.low],
        "Medium": [*policy.medium],
        "High": [*policy.high],
    }
    if (
        actions_by_class["Low"]
        == actions_by_class["Medium"]
        == actions_by_class["High"]
    ):
        fragmentation_class = F.lit("Low")
    else:
        fragmentation_class = policy.levels.classify(F.col("fragmentation"))
    preferences = typed_literal(actions_by_class, "map<string, array<string>>")[
        fragmentation_class
    ]
    preferred_action = F.get(F.array_intersect(preferences, allowed_actions()), 0)
    in_size_range = (
        F.col("page_count") >= policy.min_pages if policy.min_pages else F.lit(True)
    )
    if policy.max_pages is not None:
        in_size_range &= F.col("page_count") <= policy.max_pages
    return F.when(F.col("is_paused"), REBUILD_ONLINE).when(
        in_size_range, preferred_action
    )


def plan_index_actions(objects: DataFrame, policy: IndexPolicy) -> DataFrame:
    """Return one row per index partition that needs maintenance, with its command.

    ``objects`` is the output of ``targets.get_database_objects``.
    """
    indexes = targets.get_active_indexes(
        targets.filter_tables_and_views(objects, policy.include_shipped)
    ).filter(F.col("index_type") <= targets.CLUSTERED_COLUMNSTORE)
    partitions = targets.summarize_partitions(
        targets.physical_stats_for_index(F.col("index_id"))
    )
    # A parallel online rebuild without page locks does not reduce fragmentation.
    must_be_serial = (F.col("index_action") == REBUILD_ONLINE) & ~F.col(
        "allow_page_locks"
    )
    return (
        with_computed(indexes, "partitions", partitions)
        .withColumn("is_partitioned", F.array_size("partitions") > 1)
        .select("*", F.inline("partitions"))
        .transform(with_computed, "index_action", choose_action(policy))
        .filter("index_action IS NOT NULL")
        .withColumn("max_dop", F.when(must_be_serial, 1).otherwise(policy.max_dop))
        .select(
            *OBJECT_KEY,
            "schema_name",
            "object_name",
            "object_type",
            "index_id",
            "index_name",
            "index_type",
            "is_paused",
            "is_partitioned",
            *_DECISION_COLUMNS,
            targets.fragmentation_info().alias("extended_info"),
            F.lit("ALTER_INDEX").alias("command_type"),
            _build_command(policy).alias("command"),
        )
    )


def _build_command(policy: IndexPolicy) -> Column:
    action = F.col("index_action")
    is_row_store = F.col("index_type") <= targets.SPATIAL
    partition = F.when(
        F.col("is_partitioned"), F.concat(F.lit("PARTITION = "), "partition_number")
    )
    sets_fill_factor = (
        is_row_store & ~F.col("is_partitioned") & (policy.fill_factor is not None)
    )
    options = build_clause(
        "WITH (%s)",
        F.when(action == REBUILD_ONLINE, "ONLINE = ON"),
        F.concat(F.lit("MAXDOP = "), "max_dop"),
        F.when(sets_fill_factor, f"FILLFACTOR = {policy.fill_factor}"),
        F.when(is_row_store & policy.sort_in_tempdb, "SORT_IN_TEMPDB = ON"),
    )
    action_clause = (
        F.when(F.col("is_paused"), "RESUME")
        .when(action == REORGANIZE, build_statement("REORGANIZE", partition))
        .otherwise(build_statement("REBUILD", partition, options))
    )
    command = build_statement(
        "ALTER INDEX",
        bracketed("index_name"),
        "ON",
        qualified_object_name(),
        action_clause,
    )
    return null_if_names_missing(command, "index_name")


def index_optimize_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: IndexPolicy = IndexPolicy(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan a reorganize or rebuild for every fragmented index partition in user databases.

    Writes ``index_plan`` and logs its commands in ``command_log`` as not executed.
    """
    objects = targets.get_database_objects(
        load(spark, data_dir, "db_objects"),
        targets.filter_writable_user_databases(load(spark, data_dir, "db_catalog")),
        load(spark, data_dir, "fleet_servers"),
    )
    journal = Journal.open(spark, out_dir, "index", as_of, data_dir, policy)
    return journal.record(plan_index_actions(objects, policy)).select(
        *OBJECT_KEY, "index_id", *_DECISION_COLUMNS
    )
