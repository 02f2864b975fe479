"""Select and order databases for maintenance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.db_files import data_pages
from fleetscope.functions.logic import is_true
from fleetscope.functions.names import format_identifier_list, sanitize_file_name
from fleetscope.operators.ordered import Groups
from fleetscope.plans.maintenance.selectors import (
    DATABASES,
    GROUPS,
    find_invalid_selectors,
    selected,
    selected_position,
)
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load

UPDATEABILITY = ("ALL", "READ_ONLY", "READ_WRITE")
ORDERS = ("name_asc", "name_desc", "size_asc", "size_desc", "log_asc", "log_desc")
SIZE_COLUMNS = ["data_pages", "log_mb_since_backup"]

_SORT_COLUMNS = {
    "name": "database_name",
    "size": "data_pages",
    "log": "log_mb_since_backup",
    "last_check": "last_good_check",
    "selector": "rule_position",
}


def candidates(catalog: DataFrame) -> DataFrame:
    """Return all databases except ``tempdb`` and snapshots, with their size as ``data_pages``."""
    maintainable = catalog.filter("database_name != 'tempdb' AND NOT is_snapshot")
    return maintainable.withColumn("data_pages", data_pages())


def is_online() -> Column:
    """Return whether the database is online, treating a null state as false."""
    return F.col("state_desc").eqNullSafe("ONLINE")


def is_accessible() -> Column:
    """Return true if no other session holds the database in single-user mode, false if unknown."""
    return is_true(F.col("is_accessible") | (F.col("user_access") != "SINGLE_USER"))


def has_updateability(updateability: str) -> Column:
    """Return whether the database matches the ``READ_ONLY``, ``READ_WRITE`` or ``ALL`` filter."""
    if updateability == "ALL":
        return F.lit(True)
    return F.col("is_read_only").eqNullSafe(updateability == "READ_ONLY")


def file_safe_name() -> Column:
    """Return the database name sanitized and uppercased for case-insensitive file systems."""
    return F.upper(sanitize_file_name("database_name"))


def sort_order(order: str) -> list[Column]:
    """Build the sort expressions for ``<key>_asc`` or ``<key>_desc``.

    Nulls sort as the lowest value, and ties are broken by database name.
    """
    sort_key, _, direction = order.rpartition("_")
    column = F.col(_SORT_COLUMNS[sort_key])
    return [
        column.asc() if direction == "asc" else column.desc(),
        F.asc("database_name"),
    ]


def parse_database_rules(servers: DataFrame) -> DataFrame:
    """Parse each server's database selector into one row per rule, including invalid selectors."""
    parsed = servers.select("instance_id", DATABASES.rules().alias("rules"))
    with_validity = parsed.withColumn("selector_valid", DATABASES.is_valid("rules"))
    return with_validity.select("*", F.inline("rules")).select(
        "instance_id",
        "rule_position",
        "is_include",
        "rule_scope",
        F.col("patterns")[0].alias("pattern"),
        "selector_valid",
    )


def selected_by_name(servers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows matching their server's database selector, with ``rule_position``."""

    def in_scope(scope: Column) -> Column:
        return (
            F.when(scope == "system", F.col("is_system"))
            .when(scope == "user", ~F.col("is_system"))
            .when(scope == "replicated", F.col("group_name").isNotNull())
            .otherwise(True)
        )

    with_rules = candidates(catalog).join(DATABASES.per_server(servers), "instance_id")
    return selected(with_rules, selected_position(["database_name"], in_scope))


def selected_by_group(servers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows whose replica group matches their server's group selector."""
    groups = servers.withColumn("rules", GROUPS.valid_rules()).select(
        "instance_id",
        "rules",
        F.explode(F.array_distinct("replicas.group_name")).alias("group_name"),
    )
    selected_groups = selected(groups, selected_position(["group_name"]))
    return candidates(catalog).join(selected_groups, ["instance_id", "group_name"])


def find_unknown_database_names(servers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each server's non-wildcard selector names that match no database, ignoring case."""
    literal_rules = (
        parse_database_rules(servers)
        .filter((F.col("pattern") != "") & ~F.col("pattern").contains("%"))
        .withColumn("folded", F.lower("pattern"))
    )
    existing = candidates(catalog).withColumn("folded", F.lower("database_name"))
    distinct_names = F.collect_set("pattern")
    return (
        literal_rules.join(existing, ["instance_id", "folded"], "left_anti")
        .groupBy("instance_id")
        .agg(
            F.size(distinct_names).cast("bigint").alias("n_names"),
            format_identifier_list(distinct_names).alias("name_list"),
        )
    )


def find_name_collisions(catalog: DataFrame, is_selected: Column) -> DataFrame:
    """Find selected databases whose file-safe name is ``empty`` or not unique (``clash``)."""
    is_empty = F.col("safe_name") == ""
    return (
        candidates(catalog)
        .withColumn("safe_name", file_safe_name())
        .filter(is_selected | ~is_empty)
        .groupBy("instance_id", "safe_name")
        .agg(
            F.count("*").alias("n_databases"),
            F.bool_or(is_selected).alias("any_selected"),
            F.collect_list("database_name").alias("names"),
        )
        .filter(F.col("any_selected") & (is_empty | (F.col("n_databases") > 1)))
        .select(
            "instance_id",
            "safe_name",
            F.when(is_empty, "empty").otherwise("clash").alias("problem"),
            "n_databases",
            format_identifier_list(F.col("names")).alias("name_list"),
        )
    )


def rank_databases(catalog: DataFrame) -> DataFrame:
    """Rank databases within each server by name, size (ascending and descending) and log growth."""
    orders = {
        "by_name": "name_asc",
        "by_size_asc": "size_asc",
        "by_size_desc": "size_desc",
        "by_log_desc": "log_desc",
    }
    by_server = Groups.measure(catalog, ["instance_id"])
    databases = candidates(catalog).select(
        *DATABASE_KEY, "data_pages", "log_mb_since_backup"
    )
    for column, order in orders.items():
        databases = by_server.numbered(databases, sort_order(order), column)
    return databases.drop("log_mb_since_backup")


def selector_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parsed rules of each server's user-defined database selector."""
    return parse_database_rules(load(spark, data_dir, "fleet_servers"))


def database_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each server's database selector and order the selected databases by rule position.

    Invalid selectors match nothing and are written to ``invalid_database_selectors``.
    """
    servers = load(spark, data_dir, "fleet_servers")
    catalog = load(spark, data_dir, "db_catalog")
    invalid_selectors = find_invalid_selectors(servers, DATABASES)
    publish(out_dir, invalid_database_selectors=invalid_selectors)
    selected_databases = selected_by_name(servers, catalog).select(
        *DATABASE_KEY, "rule_position"
    )
    by_server = Groups.measure(catalog, ["instance_id"])
    return by_server.numbered(
        selected_databases, ["rule_position", "database_name"], "run_order"
    )


def group_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases in the replica groups that match each server's group selector."""
    servers = load(spark, data_dir, "fleet_servers")
    catalog = load(spark, data_dir, "db_catalog")
    return selected_by_group(servers, catalog).select(
        *DATABASE_KEY, "group_name", "rule_position"
    )


def unknown_selector_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report databases that a selector references but that do not exist on its server."""
    return find_unknown_database_names(
        load(spark, data_dir, "fleet_servers"), load(spark, data_dir, "db_catalog")
    )


def database_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user databases whose backup file names would be empty or collide with another's."""
    return find_name_collisions(
        load(spark, data_dir, "db_catalog"), ~F.col("is_system")
    )


def database_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each server's databases for maintenance by name, by size and by log growth."""
    return rank_databases(load(spark, data_dir, "db_catalog"))
