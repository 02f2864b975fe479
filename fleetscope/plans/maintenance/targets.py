"""Index maintenance targets: indexes, their partitions, and statistics.

These are stored as array columns on each object's row, so matching them requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.lists import find_first, group_by_field, any_match, array_sum
from fleetscope.functions.logic import first_matching_condition
from fleetscope.operators.ordered import Groups
from fleetscope.plans.maintenance.selectors import (
    INDEXES,
    find_invalid_selectors,
    selected,
    selected_position,
)
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.validation import require

OBJECT_KEY = [*DATABASE_KEY, "object_id"]
OBJECT_NAME_COLUMNS = ["database_name", "schema_name", "object_name"]

# Values of index_type. Type 0, the heap, is not an index.
CLUSTERED, NONCLUSTERED, XML, SPATIAL, CLUSTERED_COLUMNSTORE, COLUMNSTORE, HASH = range(
    1, 8
)

# Values of a server's edition.
ENTERPRISE_EDITION = 3
CLOUD_EDITIONS = (5, 8)


@dataclass(frozen=True)
class FragmentationThresholds:
    """Inclusive lower bounds, in percent, for medium and high fragmentation."""

    medium: float = 5
    high: float = 30

    def __post_init__(self) -> None:
        require(
            {
                "levels must satisfy 0 < medium < high < 100": 0
                < self.medium
                < self.high
                < 100
            }
        )

    def classify(self, percent: Column) -> Column:
        """Classify fragmentation as ``High``, ``Medium`` or ``Low``; null if it is unknown."""
        return first_matching_condition(
            {
                "High": percent >= self.high,
                "Medium": percent >= self.medium,
                "Low": percent < self.medium,
            }
        )


def filter_tables_and_views(
    objects: DataFrame, include_shipped: bool = False
) -> DataFrame:
    """Filter to tables and views, excluding vendor-shipped objects by default."""
    return objects.filter(
        F.col("object_type").isin("U", "V") & (~F.col("is_shipped") | include_shipped)
    )


def filter_writable_user_databases(catalog: DataFrame) -> DataFrame:
    """Filter to online, writable user databases, excluding snapshots."""
    return filter_writable_databases(
        catalog.filter("NOT is_system AND NOT is_snapshot")
    )


def filter_writable_databases(databases: DataFrame) -> DataFrame:
    """Filter to databases that are known to be online and not read-only."""
    return databases.filter("state_desc = 'ONLINE' AND NOT is_read_only")


def get_database_objects(
    objects: DataFrame, databases: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return the objects in ``databases`` with their server's ``major_version`` and ``edition``."""
    versions = servers.select("instance_id", "major_version", "edition")
    return objects.join(
        databases.select(DATABASE_KEY).join(versions, "instance_id"), DATABASE_KEY
    )


def is_live(index: Column) -> Column:
    """Check whether an ``index_list`` entry is active: not a heap, disabled or hypothetical."""
    return (
        index.index_type.between(CLUSTERED, HASH)
        & ~index.is_disabled
        & ~index.is_hypothetical
    )


def get_active_indexes(objects: DataFrame) -> DataFrame:
    """Return one row per active index, with its struct fields expanded into columns."""
    return objects.select("*", F.inline(F.filter("index_list", is_live)))


def summarize_partitions(entries: Column) -> Column:
    """Aggregate one index's ``physical_stats`` into an array with one struct per partition.

    ``fragmentation`` is the maximum, and ``page_count`` the sum, over in-row leaf-level entries.
    """

    def summarize(partition: Column) -> Column:
        leaf_entries = F.filter(partition, _is_leaf)
        return F.struct(
            partition[0].partition_number.alias("partition_number"),
            F.array_max(leaf_entries.fragmentation).alias("fragmentation"),
            array_sum(leaf_entries.page_count).alias("page_count"),
        )

    return F.transform(group_by_field(entries, "partition_number"), summarize)


def physical_stats_for_index(index_id: Column) -> Column:
    """Return the row's ``physical_stats`` entries for the given index."""
    return F.filter("physical_stats", lambda entry: entry.index_id == index_id)


def partition_stats_for_statistic(stats_id: Column) -> Column:
    """Return the row's ``partition_stats`` entries for the given statistic."""
    return F.filter("partition_stats", lambda entry: entry.stats_id == stats_id)


def extended_info(**metrics: Column) -> Column:
    """Build the command log's XML detail, one element per non-null metric; null if all are null."""
    elements = [
        F.concat(F.lit(f"<{name}>"), value.cast("string"), F.lit(f"</{name}>"))
        for name, value in metrics.items()
    ]
    content = F.nullif(F.concat_ws("", *elements), F.lit(""))
    return F.concat(F.lit("<ExtendedInfo>"), content, F.lit("</ExtendedInfo>"))


def fragmentation_info() -> Column:
    """Build the XML detail with a partition's page count and fragmentation."""
    rounded_percent = F.col("fragmentation").try_cast("decimal(38, 2)")
    return extended_info(PageCount=F.col("page_count"), Fragmentation=rounded_percent)


def fragmentation(objects: DataFrame, thresholds: FragmentationThresholds) -> DataFrame:
    """Compute and classify fragmentation for each index partition with an in-row leaf level."""
    entries_by_index = group_by_field(F.filter("physical_stats", _is_leaf), "index_id")
    return (
        objects.select(*OBJECT_KEY, F.explode(entries_by_index).alias("entries"))
        .withColumn("index_id", F.col("entries")[0].index_id)
        .select(
            *OBJECT_KEY, "index_id", F.inline(summarize_partitions(F.col("entries")))
        )
        .withColumn("fragmentation_class", thresholds.classify(F.col("fragmentation")))
        .withColumn("extended_info", fragmentation_info())
    )


def list_maintenance_targets(objects: DataFrame) -> DataFrame:
    """Return one row per partition of each active ``index`` and each non-index ``statistic``."""

    def build_target(
        kind: str, target_id: Column, name: Column, stats: Column, partitions: Column
    ) -> Column:
        return F.struct(
            target_id.alias("target_id"),
            F.lit(kind).alias("target_kind"),
            name.alias("target_name"),
            stats.stats_name.alias("stats_name"),
            F.array_distinct(partitions.partition_number).alias("partitions"),
        )

    def build_index_target(index: Column) -> Column:
        stats = find_first("stats_list", lambda s: s.stats_id == index.index_id)
        partitions = physical_stats_for_index(index.index_id)
        return build_target(
            "index", index.index_id, index.index_name, stats, partitions
        )

    def build_stats_target(stats: Column) -> Column:
        partitions = partition_stats_for_statistic(stats.stats_id)
        return build_target(
            "statistic", stats.stats_id, stats.stats_name, stats, partitions
        )

    column_stats = F.filter(
        "stats_list",
        lambda s: ~any_match("index_list", lambda i: i.index_id == s.stats_id),
    )
    target_arrays = F.array(
        F.transform(F.filter("index_list", is_live), build_index_target),
        F.transform(column_stats, build_stats_target),
    )
    n_partitions = F.array_size("partitions")
    partition_count = F.when(
        (F.col("target_kind") == "index") & (n_partitions > 0), n_partitions
    )
    return (
        filter_tables_and_views(objects)
        .select(*OBJECT_KEY, F.inline(F.flatten(F.array_compact(target_arrays))))
        .withColumn("partition_count", partition_count)
        .select(
            *OBJECT_KEY,
            "target_id",
            F.explode_outer("partitions").alias("partition_number"),
            "target_kind",
            "target_name",
            "stats_name",
            "partition_count",
        )
    )


def filter_by_index_selector(
    df: DataFrame, servers: DataFrame, name_col: Column | str
) -> DataFrame:
    """Filter to the indexes or statistics that match their server's index selector."""
    with_rules = df.join(INDEXES.per_server(servers), "instance_id")
    return selected(with_rules, selected_position([*OBJECT_NAME_COLUMNS, name_col]))


def rank_selected_indexes(objects: DataFrame, servers: DataFrame) -> DataFrame:
    """Rank the selected indexes per database. Paused rebuilds go first as they hold disk space."""
    sort_keys = [
        "rule_position",
        "schema_name",
        "object_name",
        "index_type",
        "index_name",
        "object_id",
        "index_id",
    ]
    indexes = get_active_indexes(filter_tables_and_views(objects))
    selected_indexes = filter_by_index_selector(indexes, servers, "index_name")
    projected = selected_indexes.select(*DATABASE_KEY, "is_paused", *sort_keys)
    return (
        Groups.measure(objects, DATABASE_KEY, F.array_size("index_list.index_id"))
        .numbered(projected, [F.desc("is_paused"), *sort_keys], "run_order")
        .select(*OBJECT_KEY, "index_id", "index_name", "rule_position", "run_order")
    )


def _is_leaf(entry: Column) -> Column:
    return (entry.alloc_unit_type == "IN_ROW_DATA") & (entry.index_level == 0)


def index_fragmentation(
    spark: SparkSession,
    data_dir: str,
    levels: FragmentationThresholds = FragmentationThresholds(),
) -> DataFrame:
    """Compute and classify the fragmentation of every index partition."""
    return fragmentation(load(spark, data_dir, "db_objects"), levels)


def maintenance_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexes and statistics eligible for index maintenance, by partition."""
    return list_maintenance_targets(load(spark, data_dir, "db_objects"))


def index_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each server's ``database.schema.object.index`` rules and rank the selected indexes.

    Servers with an invalid selector select nothing and are reported in ``invalid_index_selectors``.
    """
    servers = load(spark, data_dir, "fleet_servers")
    invalid = find_invalid_selectors(servers, INDEXES)
    publish(out_dir, invalid_index_selectors=invalid)
    return rank_selected_indexes(load(spark, data_dir, "db_objects"), servers)
