"""Entry point for planning a full maintenance window from each server's selectors."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import is_url, build_statement
from fleetscope.functions.lists import length
from fleetscope.functions.names import quote_string_literal
from fleetscope.functions.templates import extract_placeholders
from fleetscope.functions.times import instant
from fleetscope.operators.ordered import Groups
from fleetscope.plans.backups import paths, planning
from fleetscope.plans.backups.history import compute_backup_expiry
from fleetscope.plans.backups.paths import PathTemplates
from fleetscope.plans.backups.planning import BackupPolicy
from fleetscope.plans.maintenance import (
    databases,
    indexes,
    integrity,
    selectors,
    targets,
)
from fleetscope.plans.maintenance.command_log import get_last_successful_checks
from fleetscope.plans.maintenance.indexes import IndexPolicy
from fleetscope.plans.maintenance.integrity import IntegrityPolicy, plan_database_checks
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.plans.maintenance.statistics import (
    StatisticsPolicy,
    plan_statistics_updates,
)
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import run_concurrently
from fleetscope.validation import one_of, require

DEFAULT_TASKS = ("integrity", "index", "statistics", "backup", "cleanup")
TASKS = (*DEFAULT_TASKS, "filegroup_check", "table_check")
ORDERS = ("selector_asc", *integrity.ORDERS)

_COMMAND_SCHEMA = """
    instance_id bigint, task string, database_name string, schema_name string, object_name string,
    object_type string, index_name string, index_type int, statistics_name string,
    partition_number int, is_paused boolean, rule_position int, extended_info string,
    command_type string, command string
"""
_WITHIN_DATABASE_ORDER = [
    "item_position",
    "schema_name",
    "object_name",
    "index_type",
    "index_name",
    "statistics_name",
    "partition_number",
    "command",
]


@dataclass(frozen=True)
class MaintenanceOptions:
    """The tasks and policies for a maintenance run.

    Attributes:
        tasks: The tasks to plan, in execution order for each server.
        order: The sort order of a server's databases within a task; defaults to selector order.
        backup_kind: The type of backup to take.
        change_backup_type: Fall back to a differential or full backup if that type is not possible.
    """

    tasks: Sequence[str] = DEFAULT_TASKS
    order: str = "selector_asc"
    backup_kind: str = "DIFF"
    change_backup_type: bool = True
    backup: BackupPolicy = BackupPolicy()
    templates: PathTemplates = PathTemplates()
    integrity: IntegrityPolicy = IntegrityPolicy()
    index: IndexPolicy = IndexPolicy()
    statistics: StatisticsPolicy = StatisticsPolicy()

    def __post_init__(self) -> None:
        has_valid_tasks = self.tasks and len(set(self.tasks) & set(TASKS)) == len(
            self.tasks
        )
        placeholders = extract_placeholders(
            self.templates.directory + self.templates.file_name
        )
        require(
            {
                f"tasks must be distinct and among {', '.join(TASKS)}": has_valid_tasks,
                **one_of("order", self.order, ORDERS),
                **one_of(
                    "backup_kind",
                    self.backup_kind,
                    planning.DATA_KINDS + planning.LOG_KINDS,
                ),
                "paths must hold {database} and {file_number}, or backups would share files": (
                    {"database", "file_number"} <= placeholders
                ),
            }
        )


def select_databases(servers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return databases matching the database or group selector, with the lowest rule position."""
    by_name, by_group = (
        select(servers, catalog).select(*DATABASE_KEY, "rule_position")
        for select in (databases.selected_by_name, databases.selected_by_group)
    )
    min_position = F.min("rule_position").alias("rule_position")
    positions = by_name.union(by_group).groupBy(DATABASE_KEY).agg(min_position)
    return databases.candidates(catalog).join(positions, DATABASE_KEY)


def setup_problems(
    servers: DataFrame, catalog: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Report problems with each server's selectors, backup directories and database names."""
    selector_types = (selectors.DATABASES, selectors.GROUPS, selectors.INDEXES)
    invalid_selectors = selectors.find_invalid_selectors(servers, *selector_types)
    unknown_databases = databases.find_unknown_database_names(servers, catalog)
    invalid_stripes = paths.get_server_layouts(servers).filter(
        "stripe_problem IS NOT NULL"
    )
    problems = [
        invalid_selectors.select(
            "instance_id", F.concat(F.lit("invalid_"), "selector_name"), "selector"
        ),
        unknown_databases.select(
            "instance_id", F.lit("unknown_databases"), "name_list"
        ),
        invalid_stripes.select(
            "instance_id", F.lit("invalid_stripes"), "stripe_problem"
        ),
        collisions.select(
            "instance_id", F.concat(F.lit("file_name_"), "problem"), "name_list"
        ),
    ]
    return reduce(DataFrame.union, problems).toDF("instance_id", "problem", "detail")


def backup_commands(
    chosen: DataFrame,
    servers: DataFrame,
    history: DataFrame,
    options: MaintenanceOptions,
    as_of: datetime,
) -> DataFrame:
    """Build commands for due backups, striped and mirrored across each server's directories."""
    requests = chosen.withColumn("requested_type", F.lit(options.backup_kind))
    kind = F.col("requested_type")
    if options.change_backup_type:
        requests = planning.escalate_backup_type(requests, history, options.backup)
        kind = F.col("chosen_type")
    due_backups = requests.filter(
        planning.skip_reason(kind, options.backup, as_of).isNull()
    ).join(
        paths.get_server_layouts(servers).filter("stripe_problem IS NULL"),
        "instance_id",
    )
    type_name = F.when(kind.isin(*planning.LOG_KINDS), "LOG").when(
        kind == "DIFF", "DIFF"
    )
    with_metadata = due_backups.withColumns(
        {
            "tokens": paths.name_tokens(),
            "type_name": type_name.otherwise("FULL"),
            "is_copy_only": kind.isin(*planning.COPY_ONLY_KINDS),
            "start_time": instant(as_of),
            "sides": F.filter(
                F.array("backup_dirs", "mirror_dirs"), lambda dirs: length(dirs) > 0
            ),
        }
    )
    max_base_length = F.array_max(
        F.transform(F.flatten("sides"), lambda base_dir: F.length(base_dir))
    )
    with_names = paths.with_backup_names(
        with_metadata, options.templates, max_base_length, F.col("n_files")
    )
    return with_names.withColumns(
        planning.backup_command(kind, _backup_paths_by_mirror(), options.backup)
    )


def _backup_paths_by_mirror() -> Column:
    """Build arrays of ``n_files`` paths: one for the primary directories, one for any mirrors."""
    n_files = F.col("n_files")

    def build_paths(directories: Column) -> Column:
        def build_path(file_number: Column) -> Column:
            base_dir = paths.stripe_directory(directories, file_number)
            return paths.backup_path(base_dir, file_number, n_files, is_url(base_dir))

        return F.transform(F.sequence(F.lit(1), n_files), build_path)

    return F.transform("sides", build_paths)


def cleanup_commands(
    chosen: DataFrame, servers: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Build delete commands for disk files that contain only expired backups of selected databases.

    Files in an object store are left to its own lifecycle rules.
    """
    path = F.col("file_path")
    expired = compute_backup_expiry(history, chosen, servers, as_of).filter(
        F.col("is_expired") & ~is_url(path)
    )
    backup_counts = history.groupBy(path).agg(
        F.count_distinct("backup_id").alias("n_backups")
    )
    owner = F.min(F.struct(*DATABASE_KEY)).alias("owner")
    return (
        expired.groupBy(path)
        .agg(owner, F.count("*").alias("n_backups"))
        .join(backup_counts, ["file_path", "n_backups"])
        .select(
            "owner.*",
            F.lit("DELETE_BACKUP").alias("command_type"),
            build_statement(
                "EXECUTE master.dbo.xp_delete_file 0,", quote_string_literal(path)
            ).alias("command"),
        )
    )


def partial_check_commands(
    parts: str,
    table: Callable[[str], DataFrame],
    chosen: DataFrame,
    policy: IntegrityPolicy,
) -> DataFrame:
    """Plan checks for the ``db_filegroups`` or ``db_objects`` matching each server's selector."""
    servers = integrity.with_check_selectors(
        table("fleet_servers"), table("check_policies")
    )
    checkable = integrity.filter_checkable_databases(chosen, servers, policy)
    eligible = table(parts).join(checkable, DATABASE_KEY, "left_semi")
    if parts == "db_filegroups":
        return integrity.plan_filegroup_checks(eligible, servers, policy)
    with_rules = eligible.join(selectors.OBJECTS.per_server(servers), "instance_id")
    return integrity.plan_table_checks(with_rules, F.col("rules"), policy)


def index_commands(
    objects: DataFrame, servers: DataFrame, policy: IndexPolicy
) -> DataFrame:
    """Plan maintenance for the indexes matching each server's index selector."""
    actions = indexes.plan_index_actions(objects, policy)
    return targets.filter_by_index_selector(actions, servers, "index_name")


def statistics_commands(
    objects: DataFrame, servers: DataFrame, policy: StatisticsPolicy
) -> DataFrame:
    """Plan updates for the statistics matching each server's index selector."""
    updates = plan_statistics_updates(objects, policy)
    return targets.filter_by_index_selector(updates, servers, "stats_name")


def exclude_rebuilt_statistics(updates: DataFrame, actions: DataFrame) -> DataFrame:
    """Exclude statistics of unpartitioned indexes being rebuilt, since the rebuild updates them."""
    rebuilt = actions.filter(
        (F.col("index_action") != indexes.REORGANIZE) & ~F.col("is_partitioned")
    )
    rebuilt_stats = rebuilt.withColumnRenamed("index_id", "stats_id")
    return updates.join(rebuilt_stats, [*targets.OBJECT_KEY, "stats_id"], "left_anti")


def union_in_run_order(
    commands: Mapping[str, DataFrame], chosen: DataFrame, options: MaintenanceOptions
) -> DataFrame:
    """Union all tasks' commands and number them per server by task, database, rule and object."""
    schema = StructType.fromDDL(_COMMAND_SCHEMA)
    task_dfs = [
        df.withColumn("task", F.lit(task)).to(schema) for task, df in commands.items()
    ]
    all_commands = reduce(DataFrame.union, task_dfs).withColumnRenamed(
        "rule_position", "item_position"
    )
    sort_keys = [
        F.array_position(F.lit(list(options.tasks)), F.col("task")),
        *databases.sort_order(options.order),
        F.desc("is_paused"),
        *_WITHIN_DATABASE_ORDER,
    ]
    db_sort_values = chosen.select(
        *DATABASE_KEY, "rule_position", "last_good_check", *databases.SIZE_COLUMNS
    )
    return (
        Groups.measure(all_commands, ["instance_id"])
        .numbered(
            all_commands.join(db_sort_values, DATABASE_KEY), sort_keys, "run_order"
        )
        .select("run_order", *all_commands.columns)
    )


def maintenance_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: MaintenanceOptions = MaintenanceOptions(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan every server's checks, index maintenance, backups and cleanup as ordered commands.

    Writes ``maintenance_databases``, ``maintenance_problems``, one ``maintenance_<task>`` table
    per task, ``maintenance_plan`` and ``command_log``. A rerun with the same options skips
    completed steps. A problem on a server excludes only the affected commands.
    """
    load_table = partial(load, spark, data_dir)
    servers = load_table("fleet_servers")
    catalog = load_table("db_catalog")
    journal = Journal.open(spark, out_dir, "maintenance", as_of, data_dir, options)
    selected_dbs = journal.keep(
        "maintenance_databases", select_databases(servers, catalog)
    )
    objects = targets.get_database_objects(
        load_table("db_objects"),
        targets.filter_writable_databases(selected_dbs),
        servers,
    )
    with_positions = catalog.join(
        selected_dbs.select(*DATABASE_KEY, "rule_position"), DATABASE_KEY, "left"
    )
    collisions = databases.find_name_collisions(
        with_positions, F.col("rule_position").isNotNull()
    )
    collision_free_dbs = selected_dbs.withColumn(
        "safe_name", databases.file_safe_name()
    ).join(collisions, ["instance_id", "safe_name"], "left_anti")
    history = load_table("backup_history")
    command_log = load_table("command_log")
    steps = {
        "problems": partial(setup_problems, servers, catalog, collisions),
        "integrity": partial(
            plan_database_checks, selected_dbs, servers, command_log, options.integrity
        ),
        "index": partial(index_commands, objects, servers, options.index),
        "statistics": partial(
            statistics_commands, objects, servers, options.statistics
        ),
        "backup": partial(
            backup_commands, collision_free_dbs, servers, history, options, as_of
        ),
        "cleanup": partial(cleanup_commands, selected_dbs, servers, history, as_of),
        **{
            task: partial(
                partial_check_commands,
                table_name,
                load_table,
                selected_dbs,
                options.integrity,
            )
            for task, table_name in [
                ("filegroup_check", "db_filegroups"),
                ("table_check", "db_objects"),
            ]
        },
    }

    def run_step(name: str) -> DataFrame:
        return journal.keep(f"maintenance_{name}", steps[name]())

    *task_plans, _ = run_concurrently(
        spark, [partial(run_step, s) for s in (*options.tasks, "problems")]
    )
    commands = dict(zip(options.tasks, task_plans))
    if {"index", "statistics"} <= commands.keys():
        commands["statistics"] = exclude_rebuilt_statistics(
            commands["statistics"], commands["index"]
        )
    with_last_check = selected_dbs.join(
        get_last_successful_checks(command_log), DATABASE_KEY, "left"
    )
    return journal.record(
        union_in_run_order(commands, with_last_check, options)
    ).select(
        "instance_id", "run_order", "task", "database_name", "command_type", "command"
    )
