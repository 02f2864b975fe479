"""Reports on the volume inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.names import matches_wildcard
from fleetscope.operators.ordered import Groups
from fleetscope.operators.ranking import top_k
from fleetscope.plans.storage.performance import (
    LATENCY_COLUMNS,
    OPERATION_COLUMNS,
    latest_volume_samples,
)
from fleetscope.sources.tables import load

VOLUME_COLUMNS = ["volume_id", "array_name", "volume_name"]


def largest_volumes(volumes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` volumes by physical space used."""
    volume_sizes = volumes.select(*VOLUME_COLUMNS, "space_info.*").filter(
        "total_physical IS NOT NULL"
    )
    ranked = top_k(
        volume_sizes, [], [F.desc("total_physical"), "volume_id"], k, "size_rank"
    )
    return ranked.select("size_rank", *volume_sizes.columns)


def low_reduction_volumes(
    volumes: DataFrame, name_wildcard: str, max_reduction: float
) -> DataFrame:
    """Rank matching volumes with data reduction of at most ``max_reduction``, lowest first per array."""
    matched = volumes.select(
        *VOLUME_COLUMNS, "space_info.data_reduction", "space_info.total_physical"
    ).filter(
        (F.col("data_reduction") <= max_reduction)
        & matches_wildcard("volume_name", name_wildcard)
    )
    array_groups = Groups.measure(volumes, ["array_name"])
    return array_groups.numbered(matched, ["data_reduction", "volume_id"], "array_rank")


def tagged_volumes(
    volumes: DataFrame, perf: DataFrame, namespace: str, tag_key: str
) -> DataFrame:
    """Return space usage and the latest performance sample, if any, for volumes with the given tag."""
    tagged = (
        volumes.select("volume_id", "volume_name", "space_info", F.inline("tag_list"))
        .filter((F.col("namespace") == namespace) & (F.col("tag_key") == tag_key))
        .select("volume_id", "volume_name", "tag_value", "space_info.*")
    )
    latest_samples = latest_volume_samples(perf).select(
        F.col("resource_id").alias("volume_id"),
        "ts",
        *OPERATION_COLUMNS,
        *LATENCY_COLUMNS
    )
    return tagged.join(latest_samples, "volume_id", "left")


def top_volumes_by_space(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the volumes that occupy the most physical space in the fleet."""
    return largest_volumes(load(spark, data_dir, "storage_volumes"), k)


def poor_reduction_volumes(
    spark: SparkSession,
    data_dir: str,
    name_wildcard: str = "*data*",
    max_reduction: float = 4.0,
) -> DataFrame:
    """Find data volumes that compress and deduplicate poorly, as is typical of encrypted databases."""
    return low_reduction_volumes(
        load(spark, data_dir, "storage_volumes"), name_wildcard, max_reduction
    )


def tagged_volume_report(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "fleet",
    tag_key: str = "SqlInstance",
) -> DataFrame:
    """Report space usage and current performance for volumes tagged with a database server."""
    volumes = load(spark, data_dir, "storage_volumes")
    return tagged_volumes(
        volumes, load(spark, data_dir, "storage_perf"), namespace, tag_key
    )
