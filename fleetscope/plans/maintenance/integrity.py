"""Plan integrity checks at the database, filegroup and table level."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import (
    build_clause,
    null_if_names_missing,
    qualified_object_name,
    build_statement,
)
from fleetscope.functions.lists import length
from fleetscope.functions.logic import is_true
from fleetscope.functions.names import bracketed, quote_string_literal
from fleetscope.operators.ordered import Groups
from fleetscope.plans.maintenance import databases, targets
from fleetscope.plans.maintenance.command_log import (
    INTEGRITY_CHECK,
    get_last_successful_checks,
)
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.plans.maintenance.selectors import (
    FILEGROUPS,
    OBJECTS,
    find_invalid_selectors,
    selected,
    selected_position,
)
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import run_concurrently
from fleetscope.validation import one_of, require, within

REPLICAS = ("ALL", "PRIMARY", "SECONDARY", "PREFERRED_BACKUP_REPLICA")
ORDERS = ("last_check_asc", "last_check_desc", *databases.ORDERS)

_MEMORY_OPTIMIZED_TYPE = "FX"


@dataclass(frozen=True)
class IntegrityPolicy:
    """Scope and options for integrity checks.

    Attributes:
        replicas: Which replicas of a replicated database to check.
        updateability: Which databases to check: ``READ_ONLY``, ``READ_WRITE`` or ``ALL``.
        physical_only: Check page structure only, which is much faster.
        extended_logical_checks: Also check indexed views and XML and spatial indexes.
        skip_indexes: Skip nonclustered indexes.
        max_dop: Maximum degree of parallelism for a check.
        structure_only: Run only the database's allocation and catalog checks. These are fast
            and cover what table-level checks leave out.
    """

    replicas: str = "ALL"
    updateability: str = "ALL"
    physical_only: bool = False
    extended_logical_checks: bool = False
    skip_indexes: bool = False
    max_dop: int | None = None
    structure_only: bool = False

    def __post_init__(self) -> None:
        has_conflicting_options = self.physical_only and self.extended_logical_checks
        require(
            {
                **one_of("replicas", self.replicas, REPLICAS),
                **one_of("updateability", self.updateability, databases.UPDATEABILITY),
                **within("max_dop", self.max_dop, 0, 64),
                "physical_only and extended_logical_checks exclude each other": not has_conflicting_options,
            }
        )


def filter_checkable_databases(
    candidates: DataFrame, servers: DataFrame, policy: IntegrityPolicy
) -> DataFrame:
    """Return the databases that can be checked now. Secondary replicas need Enterprise Edition."""
    role = F.col("replica_role")
    is_readable = (role == "PRIMARY") | (F.col("edition") == targets.ENTERPRISE_EDITION)
    matches_replica_policy = {
        "ALL": F.lit(True),
        "PRIMARY": role == "PRIMARY",
        "SECONDARY": role == "SECONDARY",
        "PREFERRED_BACKUP_REPLICA": F.col("is_preferred_replica"),
    }[policy.replicas]
    return candidates.join(
        servers.select("instance_id", "edition"), "instance_id"
    ).filter(
        databases.is_online()
        & databases.is_accessible()
        & databases.has_updateability(policy.updateability)
        & (role.isNull() | (is_readable & matches_replica_policy))
    )


def plan_database_checks(
    candidates: DataFrame,
    servers: DataFrame,
    command_log: DataFrame,
    policy: IntegrityPolicy,
) -> DataFrame:
    """Return the checkable databases with their ``last_good_check`` and DBCC command."""
    quoted_name = bracketed("database_name")
    if policy.structure_only:
        statements = [
            build_clause(f"DBCC {check} (%s)", quoted_name)
            for check in ("CHECKALLOC", "CHECKCATALOG")
        ]
        command_type = "DBCC_CHECKALLOC"
        command = F.concat_ws("; ", *statements)
    else:
        command_type = INTEGRITY_CHECK
        command = _build_command("DBCC CHECKDB", quoted_name, policy)
    return (
        filter_checkable_databases(candidates, servers, policy)
        .join(get_last_successful_checks(command_log), DATABASE_KEY, "left")
        .withColumns({"command_type": F.lit(command_type), "command": command})
    )


def plan_table_checks(
    objects: DataFrame, rules: Column, policy: IntegrityPolicy
) -> DataFrame:
    """Plan checks for the tables and indexed views matching the ``database.schema.object`` rules.

    Memory-optimized tables are skipped because they have no pages to check.
    """
    has_pages = (F.col("object_type") == "U") | (length("index_list") > 0)
    on_disk = targets.filter_tables_and_views(objects, include_shipped=True).filter(
        has_pages & ~is_true("is_memory_optimized")
    )
    with_rules = on_disk.withColumn("rules", rules)
    command = _build_command(
        "DBCC CHECKTABLE", quote_string_literal(qualified_object_name()), policy
    )
    return selected(with_rules, selected_position(targets.OBJECT_NAME_COLUMNS)).select(
        *targets.OBJECT_KEY,
        "schema_name",
        "object_name",
        "object_type",
        "rule_position",
        F.lit("DBCC_CHECKTABLE").alias("command_type"),
        null_if_names_missing(command).alias("command"),
    )


def with_check_selectors(servers: DataFrame, policies: DataFrame) -> DataFrame:
    """Add each server's filegroup and object selectors, which are null if it has no policy."""
    return servers.join(policies, "instance_id", "left")


def plan_filegroup_checks(
    filegroups: DataFrame, servers: DataFrame, policy: IntegrityPolicy
) -> DataFrame:
    """Plan checks for on-disk filegroups matching their server's ``database.filegroup`` rules."""
    on_disk = filegroups.filter(F.col("filegroup_type") != _MEMORY_OPTIMIZED_TYPE)
    with_rules = on_disk.join(FILEGROUPS.per_server(servers), "instance_id")
    quoted_name = quote_string_literal(F.col("filegroup_name"))
    command = _build_command(
        "DBCC CHECKFILEGROUP", quoted_name, policy, can_check_values=False
    )
    return selected(
        with_rules, selected_position(["database_name", "filegroup_name"])
    ).select(
        "filegroup_id",
        *DATABASE_KEY,
        "filegroup_name",
        "rule_position",
        F.lit("DBCC_CHECKFILEGROUP").alias("command_type"),
        build_statement(
            build_clause("USE %s;", bracketed("database_name")), command
        ).alias("command"),
    )


def find_unknown_filegroup_names(
    servers: DataFrame, catalog: DataFrame, filegroups: DataFrame
) -> DataFrame:
    """Find non-wildcard names in valid filegroup selectors that do not exist on their server.

    ``filegroup_name`` is null where the database itself is missing.
    """

    def with_lowercase_key(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumn("folded", F.array(*map(F.lower, columns)))

    def find_missing_names(
        referenced: DataFrame, existing: DataFrame, *columns: str
    ) -> DataFrame:
        literal_rules = with_lowercase_key(
            referenced.filter(~F.concat(*columns).contains("%")), *columns
        )
        missing = literal_rules.join(
            with_lowercase_key(existing, *columns),
            ["instance_id", "folded"],
            "left_anti",
        )
        return missing.select("instance_id", *columns).distinct()

    rules = FILEGROUPS.per_server(servers).select("instance_id", F.inline("rules"))
    referenced = rules.withColumns(
        {"database_name": F.get("patterns", 0), "filegroup_name": F.get("patterns", 1)}
    )
    missing_databases = find_missing_names(referenced, catalog, "database_name")
    missing_filegroups = find_missing_names(
        referenced, filegroups, "database_name", "filegroup_name"
    )
    return missing_filegroups.join(
        missing_databases, DATABASE_KEY, "left_anti"
    ).unionByName(missing_databases, allowMissingColumns=True)


def _build_command(
    dbcc_command: str,
    target: Column,
    policy: IntegrityPolicy,
    can_check_values: bool = True,
) -> Column:
    options = build_clause(
        "WITH %s",
        "NO_INFOMSGS",
        "PHYSICAL_ONLY" if policy.physical_only else None,
        "DATA_PURITY" if can_check_values and not policy.physical_only else None,
        "EXTENDED_LOGICAL_CHECKS" if policy.extended_logical_checks else None,
        f"MAXDOP = {policy.max_dop}" if policy.max_dop is not None else None,
    )
    arguments = build_clause("(%s)", target, "NOINDEX" if policy.skip_indexes else None)
    return build_statement(dbcc_command, arguments, options)


def integrity_check_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: IntegrityPolicy = IntegrityPolicy(),
    order: str = "last_check_asc",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan integrity checks for eligible databases, by default oldest ``last_good_check`` first.

    Writes ``integrity_plan`` and logs its commands in ``command_log`` as not executed.
    """
    require(one_of("order", order, ORDERS))
    catalog = load(spark, data_dir, "db_catalog")
    checks = plan_database_checks(
        databases.candidates(catalog),
        load(spark, data_dir, "fleet_servers"),
        load(spark, data_dir, "command_log"),
        policy,
    ).select(
        *DATABASE_KEY,
        *databases.SIZE_COLUMNS,
        "last_good_check",
        "command_type",
        "command",
    )
    by_server = Groups.measure(catalog, ["instance_id"])
    plan = by_server.numbered(checks, databases.sort_order(order), "run_order")
    journal = Journal.open(spark, out_dir, "integrity", as_of, data_dir, policy, order)
    return journal.record(plan).select(*DATABASE_KEY, "last_good_check", "run_order")


def table_check_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selector: str | None = None,
    policy: IntegrityPolicy = IntegrityPolicy(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan table-level integrity checks for databases too large to check in one night.

    Uses each server's object selector unless ``selector`` overrides it for the whole fleet.
    Writes ``table_check_plan`` and ``invalid_object_selectors``, and logs the commands in
    ``command_log`` as not executed.
    """
    rules = (
        F.col("rules") if selector is None else OBJECTS.constant_rules(spark, selector)
    )
    load_table = partial(load, spark, data_dir)
    servers = with_check_selectors(
        load_table("fleet_servers"), load_table("check_policies")
    )
    eligible_databases = filter_checkable_databases(
        databases.candidates(load_table("db_catalog")), servers, policy
    )
    objects = load_table("db_objects")
    eligible_objects = objects.join(eligible_databases, DATABASE_KEY, "left_semi")
    with_rules = eligible_objects.join(OBJECTS.per_server(servers), "instance_id")
    checks = plan_table_checks(with_rules, rules, policy)
    sort_columns = ["rule_position", "schema_name", "object_name", "object_id"]
    plan = Groups.measure(objects, DATABASE_KEY).numbered(
        checks, sort_columns, "run_order"
    )
    journal = Journal.open(
        spark, out_dir, "table_check", as_of, data_dir, selector, policy
    )
    journal.keep("invalid_object_selectors", find_invalid_selectors(servers, OBJECTS))
    return journal.record(plan).select(
        *targets.OBJECT_KEY, "schema_name", "object_name", "run_order"
    )


def filegroup_check_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: IntegrityPolicy = IntegrityPolicy(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan filegroup-level integrity checks according to each server's filegroup selector.

    Writes ``filegroup_check_plan``, ``invalid_filegroup_selectors`` and ``unknown_filegroups``, and
    logs the commands in ``command_log`` as not executed.
    """
    load_table = partial(load, spark, data_dir)
    servers = with_check_selectors(
        load_table("fleet_servers"), load_table("check_policies")
    )
    catalog = load_table("db_catalog")
    filegroups = load_table("db_filegroups")
    eligible_databases = filter_checkable_databases(
        databases.candidates(catalog), servers, policy
    )
    checks = plan_filegroup_checks(
        filegroups.join(eligible_databases, DATABASE_KEY, "left_semi"), servers, policy
    )
    sort_columns = ["database_name", "rule_position", "filegroup_name", "filegroup_id"]
    plan = Groups.measure(filegroups, ["instance_id"]).numbered(
        checks, sort_columns, "run_order"
    )

    journal = Journal.open(spark, out_dir, "filegroup_check", as_of, data_dir, policy)
    reports = {
        "invalid_filegroup_selectors": find_invalid_selectors(servers, FILEGROUPS),
        "unknown_filegroups": find_unknown_filegroup_names(
            servers, catalog, filegroups
        ),
    }
    report_writers = [partial(journal.keep, name, df) for name, df in reports.items()]
    stored_plan, *_ = run_concurrently(
        spark, [partial(journal.record, plan), *report_writers]
    )
    return stored_plan.select(
        "filegroup_id", *DATABASE_KEY, "filegroup_name", "rule_position", "run_order"
    )
