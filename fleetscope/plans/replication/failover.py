"""Assess the current failover readiness of each secondary replica."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.times import in_trailing_window
from fleetscope.plans.replication.status import REPLICA_KEY, hosted_replicas
from fleetscope.sources.tables import load
from fleetscope.validation import require

_QUEUE_COLUMNS = {"unsent_kb": "log_send_queue_size", "redo_kb": "redo_queue_size"}


def failover_options(
    states: DataFrame, servers: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return the lagging database count and available ``failover`` type for each secondary.

    Only the primary knows what a secondary has not received, so the current primary's latest poll
    within ``max_age`` is authoritative. A group's databases are those reported by any server in
    that window. A database is lagging unless that poll reports it as synchronized and the replica
    has not reported otherwise since. A backlog is null unless every database's queue size is known.

    A group fails over as a unit. Failover without data loss requires synchronous commit and no
    lagging databases, and is ``automatic`` or ``manual`` as configured. Otherwise it must be
    ``forced``. The type is ``unknown`` if the replica is missing from the poll.
    """
    recent_states = states.filter(in_trailing_window("ts", as_of, max_age))
    primary_polls = _latest_primary_polls(recent_states, servers)
    n_behind = F.col("n_databases") - F.coalesce("n_ready", F.lit(0))
    is_synchronous = F.col("availability_mode").eqNullSafe("SYNCHRONOUS_COMMIT")
    failover_type = first_matching_condition(
        {
            "unknown": F.col("reported_at").isNull(),
            "forced": ~is_synchronous | (n_behind > 0),
            "automatic": F.col("failover_mode") == "AUTOMATIC",
            "manual": F.lit(True),
        }
    )

    def get_total_if_complete(name: str) -> Column:
        return F.when(
            F.col(name)["n_known"] == F.col("n_databases"), F.col(name)["total"]
        )

    return (
        hosted_replicas(servers)
        .filter("replica_role = 'SECONDARY'")
        .join(primary_polls, "group_id", "left")
        .join(
            _summarise_replica_states(recent_states.join(primary_polls, "group_id")),
            REPLICA_KEY,
            "left",
        )
        .select(
            "replica_server",
            "group_name",
            *REPLICA_KEY,
            "reported_at",
            "n_databases",
            n_behind.alias("n_behind"),
            *[get_total_if_complete(name).alias(name) for name in _QUEUE_COLUMNS],
            failover_type.alias("failover"),
        )
    )


def _latest_primary_polls(recent_states: DataFrame, servers: DataFrame) -> DataFrame:
    """Return each group's database count and latest primary ``poll`` (timestamp and server)."""
    primary_replicas = servers.select("instance_id", F.inline("replicas")).filter(
        "replica_role = 'PRIMARY'"
    )
    primary_flags = primary_replicas.select(
        "instance_id", "group_id", F.lit(True).alias("from_primary")
    )
    return (
        recent_states.join(primary_flags, ["instance_id", "group_id"], "left")
        .groupBy("group_id")
        .agg(
            F.count_distinct("group_database_id").alias("n_databases"),
            F.max(F.when(F.col("from_primary"), F.struct("ts", "instance_id"))).alias(
                "poll"
            ),
        )
    )


def _summarise_replica_states(states: DataFrame) -> DataFrame:
    """Aggregate database readiness and queue sizes per replica in the latest primary poll."""
    in_primary_poll = (F.struct("ts", "instance_id") == F.col("poll")) & ~F.col(
        "is_local"
    )
    is_local_since_poll = F.col("is_local") & (F.col("ts") >= F.col("poll.ts"))
    is_synchronized = F.col("sync_state").eqNullSafe("SYNCHRONIZED")
    queue_aggs = [
        F.struct(F.sum(q).alias("total"), F.count(q).alias("n_known")).alias(q)
        for q in _QUEUE_COLUMNS
    ]
    return (
        states.filter(in_primary_poll | is_local_since_poll)
        .groupBy(*REPLICA_KEY, "group_database_id")
        .agg(
            F.max(F.when(in_primary_poll, F.col("ts"))).alias("reported_at"),
            F.bool_and(is_synchronized).alias("is_ready"),
            *[
                F.max(F.when(in_primary_poll, F.col(size))).alias(name)
                for name, size in _QUEUE_COLUMNS.items()
            ],
        )
        .filter("reported_at IS NOT NULL")
        .groupBy(REPLICA_KEY)
        .agg(
            F.max("reported_at").alias("reported_at"),
            F.count_if("is_ready").alias("n_ready"),
            *queue_aggs,
        )
    )


def failover_readiness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_age: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Report which secondaries are ready for failover without data loss, and their backlogs."""
    require({"max_age must be positive": max_age > timedelta(0)})
    states = load(spark, data_dir, "replica_states")
    return failover_options(
        states, load(spark, data_dir, "fleet_servers"), as_of, max_age
    )
