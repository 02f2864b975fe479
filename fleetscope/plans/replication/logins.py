"""Compare logins and jobs across replicas, since these server-level objects are not replicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.store import publish
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import checkpointed

PAIR_KEY = ["primary_instance_id", "secondary_instance_id"]


def failover_pairs(servers: DataFrame) -> DataFrame:
    """Return distinct primary-secondary server pairs that share a group, excluding self-pairs."""
    replicas = servers.select("instance_id", F.inline("replicas"))

    def select_hosts(role: str, id_alias: str) -> DataFrame:
        role_replicas = replicas.filter(F.col("replica_role") == role)
        return role_replicas.select("group_id", F.col("instance_id").alias(id_alias))

    return (
        select_hosts("PRIMARY", "primary_instance_id")
        .join(select_hosts("SECONDARY", "secondary_instance_id"), "group_id")
        .filter("primary_instance_id != secondary_instance_id")
        .select(PAIR_KEY)
        .distinct()
    )


def server_objects(servers: DataFrame) -> DataFrame:
    """Return two rows of lowercase ``names`` per server, one for logins and one for jobs."""
    logins = F.filter("members", lambda member: member.kind == "login")["name"]
    names_by_kind = F.create_map(
        F.lit("login"), logins, F.lit("job"), F.col("agent_jobs.name")
    )
    objects = servers.select(
        "instance_id", F.explode(names_by_kind).alias("object_kind", "names")
    )
    return objects.withColumn(
        "names", F.coalesce(F.transform("names", F.lower), F.array())
    )


def object_differences(servers: DataFrame) -> DataFrame:
    """Classify each login and job as ``missing``, ``extra`` or ``both`` for each failover pair."""
    objects = server_objects(servers)
    primaries = objects.toDF("primary_instance_id", "object_kind", "on_primary")
    secondaries = objects.toDF("secondary_instance_id", "object_kind", "on_secondary")
    names_by_presence = F.create_map(
        F.lit("missing"),
        F.array_except("on_primary", "on_secondary"),
        F.lit("extra"),
        F.array_except("on_secondary", "on_primary"),
        F.lit("both"),
        F.array_intersect("on_primary", "on_secondary"),
    )
    return (
        failover_pairs(servers)
        .join(primaries, "primary_instance_id")
        .join(secondaries, ["secondary_instance_id", "object_kind"])
        .select(
            *PAIR_KEY,
            "object_kind",
            F.explode(names_by_presence).alias("presence", "names")
        )
        .select(
            *PAIR_KEY,
            "object_kind",
            F.explode("names").alias("object_name"),
            "presence"
        )
    )


def replica_login_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare logins and jobs between each primary and its secondaries.

    Writes ``objects_to_copy``, which lists the objects each secondary needs before a failover.
    """
    differences = checkpointed(
        object_differences(load(spark, data_dir, "fleet_servers"))
    )
    missing = differences.filter("presence = 'missing'").drop("presence")
    publish(out_dir, objects_to_copy=missing)
    return differences
