"""Report replica health, commit lag and outages from polled replica states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.times import second_boundaries_between, seconds_between
from fleetscope.operators.ordered import Groups, preceding_last
from fleetscope.sources.tables import load

REPLICA_KEY = ["group_id", "replica_id"]
POLLED_STATE_KEY = ["instance_id", "ts", "replica_id", "group_database_id"]

_REPLICA_SETTING_COLUMNS = [
    "availability_mode",
    "failover_mode",
    "endpoint_url",
    "session_timeout",
]
_HEALTH_COLUMNS = [
    "is_local",
    "is_primary_replica",
    "is_commit_participant",
    "sync_state",
    "sync_health",
]
_PROGRESS_COLUMNS = [
    "last_sent_time",
    "last_received_time",
    "last_hardened_time",
    "last_redone_time",
    "last_commit_time",
    "last_commit_lsn",
]
_QUEUE_COLUMNS = [
    "log_send_queue_size",
    "log_send_rate",
    "redo_queue_size",
    "redo_rate",
]


def hosted_replicas(servers: DataFrame) -> DataFrame:
    """Explode servers into one row per replica, with the server name as ``replica_server``."""
    return servers.select(
        F.col("full_name").alias("replica_server"), F.inline("replicas")
    )


def replica_status(states: DataFrame, servers: DataFrame) -> DataFrame:
    """Join each polled state to its replica's server and settings, dropping unmatched states."""
    polls = states.select(
        *POLLED_STATE_KEY,
        "group_id",
        "database_name",
        *_HEALTH_COLUMNS,
        *_PROGRESS_COLUMNS,
        *_QUEUE_COLUMNS,
    )
    return (
        polls.distinct()
        .join(hosted_replicas(servers), REPLICA_KEY)
        .select(
            *POLLED_STATE_KEY,
            "replica_server",
            "database_name",
            *_REPLICA_SETTING_COLUMNS,
            *_HEALTH_COLUMNS,
            *_PROGRESS_COLUMNS,
            *_QUEUE_COLUMNS,
        )
    )


def commit_lag(states: DataFrame, servers: DataFrame) -> DataFrame:
    """Compute commit lag by joining each remote state to the primary's state in the same poll.

    ``secs_behind`` counts whole-second boundaries, and is 0 when either commit time is null.
    """
    join_keys = ["instance_id", "ts", "group_id", "group_database_id"]
    commit_time = F.col("last_commit_time")
    remote_states = states.filter("NOT is_local").select(
        *join_keys,
        "replica_id",
        "database_name",
        commit_time.alias("secondary_commit_time"),
    )
    primary_states = states.filter("is_primary_replica").select(
        *join_keys,
        F.col("replica_id").alias("primary_replica_id"),
        commit_time.alias("primary_commit_time"),
    )
    lag_seconds = second_boundaries_between(
        "secondary_commit_time", "primary_commit_time"
    )
    return (
        remote_states.distinct()
        .join(primary_states.distinct(), join_keys)
        .join(hosted_replicas(servers), REPLICA_KEY)
        .select(
            *POLLED_STATE_KEY,
            "primary_replica_id",
            "replica_server",
            "database_name",
            "primary_commit_time",
            "secondary_commit_time",
            F.coalesce(lag_seconds, F.lit(0)).alias("secs_behind"),
        )
    )


def outage_episodes(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive ``NOT SYNCHRONIZING`` polls of a replica's database.

    The polls during an outage and the recovery poll share the same preceding healthy poll, so
    its timestamp serves as the episode's grouping key.
    """
    partition_keys = ["instance_id", "replica_id", "group_database_id"]
    ts, is_down = F.col("ts"), F.col("is_down")
    polls = states.select(
        *partition_keys,
        "ts",
        "log_send_queue_size",
        F.col("sync_state").eqNullSafe("NOT SYNCHRONIZING").alias("is_down"),
    )
    return (
        Groups.measure(states, partition_keys)
        .scan(
            polls.distinct(), ["ts"], last_healthy=preceding_last(F.when(~is_down, ts))
        )
        .groupBy(*partition_keys, "last_healthy")
        .agg(
            F.min(F.when(is_down, ts)).alias("started_at"),
            F.max(F.when(is_down, ts)).alias("last_down_at"),
            F.count_if(is_down).alias("n_polls"),
            F.max(F.when(~is_down, ts)).alias("recovered_at"),
            F.max(F.when(~is_down, F.col("log_send_queue_size"))).alias("backlog_kb"),
        )
        .filter("n_polls > 0")
        .withColumn("outage_sec", seconds_between("started_at", "recovered_at"))
        .drop("last_healthy")
    )


def replica_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the role, modes, health, log progress and queues of every replica at every poll."""
    states = load(spark, data_dir, "replica_states")
    return replica_status(states, load(spark, data_dir, "fleet_servers"))


def replica_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many seconds of commits a failover to each remote replica would lose."""
    states = load(spark, data_dir, "replica_states")
    return commit_lag(states, load(spark, data_dir, "fleet_servers"))


def replica_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List replica outages with their duration and the send backlog at recovery."""
    return outage_episodes(load(spark, data_dir, "replica_states"))
