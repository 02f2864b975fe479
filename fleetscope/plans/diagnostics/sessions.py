"""Client connections and authentication schemes for each server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.tables import load


def join_connections_to_sessions(captures: DataFrame) -> DataFrame:
    """Join each connection to its session. Session ids are scoped to a single capture."""
    connections = captures.select(
        "capture_id",
        "instance_id",
        F.posexplode("connections").alias("i", "connection"),
    ).select(
        "capture_id",
        "instance_id",
        (F.col("i") + 1).alias("connection_no"),
        "connection.*",
    )
    sessions = captures.select("capture_id", F.inline("sessions"))
    return connections.join(sessions, ["capture_id", "session_id"]).select(
        "capture_id",
        "connection_no",
        "instance_id",
        "session_id",
        "host_name",
        "auth_scheme",
    )


def session_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the client host and authentication scheme of every connection."""
    return join_connections_to_sessions(load(spark, data_dir, "server_captures"))
