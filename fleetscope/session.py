"""Spark session configuration for the jobs. Job results do not depend on any of these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One server may account for much of a table, so handling join skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site for every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default codegen cache holds, so the next
    # batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every AQE stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "fleetscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a copy of the session with ``settings`` applied, leaving the original unaffected."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session
