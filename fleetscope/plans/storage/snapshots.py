"""Reports on storage snapshot expiry, replication and dependent backups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.logic import is_true
from fleetscope.functions.names import piece
from fleetscope.functions.numbers import int_div
from fleetscope.functions.times import instant, to_micros, parse_utc
from fleetscope.operators.ordered import Groups
from fleetscope.operators.ranking import top_k
from fleetscope.sources.landed import (
    validate_json,
    latest_listing_items,
    read_landed_files,
    parse_listing_items,
    quarantine_rows,
    flag_problems,
)
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import checkpointed
from fleetscope.validation import require

# The name SQL Server uses for a default (unnamed) instance.
DEFAULT_INSTANCE = "MSSQLSERVER"

_SNAPSHOT_ITEM_SCHEMA = """
    id: string, name: string, source: struct<name: string>, suffix: string, created: string
"""
_TRANSFER_ITEM_SCHEMA = "name: string, progress: double, completed: string"


def current_snapshots(listings: DataFrame) -> DataFrame:
    """Keep the first item per id in each array's latest listing, flagging invalid ``created`` times."""
    items = latest_listing_items(listings, _SNAPSHOT_ITEM_SCHEMA).filter(
        "item.id IS NOT NULL"
    )
    keyed_items = items.withColumn("snapshot_id", F.col("item.id"))
    deduplicated = top_k(
        keyed_items, ["origin", "snapshot_id"], ["item_no"], 1, "mention"
    )
    parsed = deduplicated.withColumn("created", parse_utc(F.col("item.created")))
    return flag_problems(
        parsed, {"unreadable time": F.col("created").isNull()}, F.to_json("item")
    )


def expired_snapshots(
    snapshots: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return the snapshots known to be older than ``max_age``, ranked oldest first per array."""
    age_days = int_div(
        to_micros(as_of) - F.unix_micros("created"), to_micros(timedelta(days=1))
    )
    expired = snapshots.filter(F.col("created") < instant(as_of - max_age)).select(
        F.col("origin").alias("array_name"),
        "snapshot_id",
        F.col("item.name").alias("snapshot_name"),
        F.col("item.source.name").alias("source_name"),
        "item.suffix",
        "created",
        age_days.cast("int").alias("age_days"),
    )
    # An array's snapshots come from one file, so each group already fits in a single task.
    array_groups = Groups.small(["array_name"])
    return array_groups.numbered(expired, ["created", "snapshot_id"], "expiry_order")


def transfer_completion(polls: DataFrame) -> DataFrame:
    """Return the poll count, latest progress and first observed completion per array and snapshot.

    A transfer is complete when its progress is 1 and it has a completion time.
    """
    sort_key = F.struct("landed_at", "landing_id", "item_no")
    completed_at = F.when(
        F.col("item.progress") == 1, parse_utc(F.col("item.completed"))
    )
    completion = F.struct(
        F.col("landed_at").alias("first_complete_poll"),
        completed_at.alias("completed_at"),
    )
    return (
        parse_listing_items(polls, _TRANSFER_ITEM_SCHEMA)
        .filter("item.name IS NOT NULL")
        .groupBy(
            F.col("origin").alias("array_name"),
            F.col("item.name").alias("snapshot_name"),
        )
        .agg(
            F.count_distinct("landed_at").alias("n_polls"),
            F.max_by("item.progress", sort_key).alias("last_progress"),
            F.min_by(completion, F.when(completed_at.isNotNull(), sort_key)).alias(
                "completion"
            ),
        )
        .select(
            "array_name", "snapshot_name", "n_polls", "last_progress", "completion.*"
        )
    )


def snapshot_backups(
    history: DataFrame, servers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each snapshot backup's host, array and snapshot, and whether the array still lists it."""
    backups = history.filter("is_snapshot").select(
        "backup_id",
        *DATABASE_KEY,
        piece("media_description", "|", 1).alias("snapshot_name"),
        piece("media_description", "|", 2).alias("array_name"),
    )
    hosts = servers.select(
        "instance_id",
        piece("full_name", "\\", 1).alias("host_name"),
        F.coalesce(piece("full_name", "\\", 2), F.lit(DEFAULT_INSTANCE)).alias(
            "instance_name"
        ),
    )
    listed_snapshots = latest_listing_items(listings, "name: string").select(
        F.col("origin").alias("array_name"),
        F.col("item.name").alias("snapshot_name"),
        F.lit(True).alias("is_listed"),
    )
    # The join key can be skewed: all backups without a description fall into one group.
    snapshot_groups = Groups.measure(backups, ["array_name", "snapshot_name"])
    backups_with_hosts = backups.distinct().join(hosts, "instance_id", "left")
    return snapshot_groups.look_up(
        backups_with_hosts, listed_snapshots.distinct(), "left"
    ).select(
        "backup_id",
        "database_name",
        "host_name",
        "instance_name",
        "snapshot_name",
        "array_name",
        is_true("is_listed").alias("snapshot_exists"),
    )


def snapshot_expiry_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    max_age: timedelta = timedelta(days=30),
) -> DataFrame:
    """List each array's snapshots older than ``max_age``, oldest first, without deleting them.

    Writes ``expired_snapshots`` and ``rejected_snapshots``.
    """
    require({"max_age must not be negative": max_age >= timedelta(0)})
    listings = read_landed_files(spark, data_dir, "snapshot_json")
    snapshots = checkpointed(current_snapshots(listings))
    expired, _ = publish(
        out_dir,
        expired_snapshots=expired_snapshots(snapshots, as_of, max_age),
        rejected_snapshots=quarantine_rows(validate_json(listings)).union(
            quarantine_rows(snapshots)
        ),
    )
    return expired


def snapshot_transfer_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each snapshot's replication to another array was first reported complete."""
    return transfer_completion(read_landed_files(spark, data_dir, "transfer_json"))


def snapshot_backup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the storage snapshot for each snapshot backup and check whether it still exists."""
    return snapshot_backups(
        load(spark, data_dir, "backup_history"),
        load(spark, data_dir, "fleet_servers"),
        read_landed_files(spark, data_dir, "snapshot_json"),
    )
