"""Installation checks for required procedures, drives, jobs and trace flags."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.lists import any_match, typed_literal
from fleetscope.functions.times import instant
from fleetscope.plans.compliance.standard import Requirements
from fleetscope.sources.store import publish
from fleetscope.sources.tables import load

ITEM_KEY = ["instance_id", "item_kind", "item_name"]


def audit_installed_items(servers: DataFrame, required: Requirements) -> DataFrame:
    """Return ``missing`` required items and ``unapproved`` trace flags for each server."""
    tokens = F.transform(
        F.split(F.coalesce("trace_flags", F.lit("")), ","), lambda x: F.trim(x)
    )
    flags = F.array_remove(tokens, "")
    is_present = (
        F.when(F.col("item_kind") == "job", any_match("agent_jobs", _is_required_job))
        .when(F.col("item_kind") == "flag", F.array_contains(flags, F.col("item_name")))
        .otherwise(_is_installed())
    )
    expected = _expand_required_items(
        servers, required, ["procedure", "drive", "job", "flag"]
    )
    missing = expected.filter(~is_present)
    unapproved = servers.select(
        "instance_id",
        F.lit("flag").alias("item_kind"),
        F.explode(
            F.array_except(
                flags, typed_literal(list(required.trace_flags), "array<string>")
            )
        ),
    )
    return missing.select(*ITEM_KEY, F.lit("missing").alias("finding")).union(
        unapproved.withColumn("finding", F.lit("unapproved"))
    )


def check_required_jobs(
    servers: DataFrame, required: Requirements, as_of: datetime
) -> DataFrame:
    """Return the last success and ``pass``/``fail``/``skip`` result per server and required job."""
    return _expand_required_items(servers, required, ["job"]).select(
        "instance_id",
        F.col("item_name").alias("required_job"),
        _last_success_time().alias("last_success"),
        _job_result(as_of - required.job_period).alias("result"),
    )


def installation_checks(
    servers: DataFrame, required: Requirements, as_of: datetime
) -> DataFrame:
    """Return the ``result`` of every drive, procedure and job check for each server."""
    result = (
        F.when(F.col("item_kind") == "job", _job_result(as_of - required.job_period))
        .when(_is_installed(), "pass")
        .otherwise("fail")
    )
    checks = _expand_required_items(servers, required, ["drive", "procedure", "job"])
    return checks.select(*ITEM_KEY, result.alias("result"))


def summarize_readiness(checks: DataFrame) -> DataFrame:
    """Count check results per server. A server is ready if no checks failed."""
    counts = {"n_passed": "pass", "n_failed": "fail", "n_skipped": "skip"}
    return (
        checks.groupBy("instance_id")
        .agg(
            *[
                F.count_if(F.col("result") == r).cast("int").alias(n)
                for n, r in counts.items()
            ]
        )
        .withColumn("is_ready", F.col("n_failed") == 0)
    )


def _expand_required_items(
    servers: DataFrame, required: Requirements, kinds: Sequence[str]
) -> DataFrame:
    """Return one row per server and item of the given kinds that its version requires."""
    version_limits = {
        "procedure": dict.fromkeys(required.procedures),
        "drive": dict.fromkeys(required.drives),
        "job": dict.fromkeys(required.jobs),
        "flag": required.trace_flags,
    }
    items = [
        {"item_kind": kind, "item_name": name, "below_version": version}
        for kind in kinds
        for name, version in version_limits[kind].items()
    ]
    items_schema = (
        "array<struct<item_kind: string, item_name: string, below_version: int>>"
    )
    return servers.select("*", F.inline(typed_literal(items, items_schema))).filter(
        "below_version IS NULL OR major_version < below_version"
    )


def _is_installed() -> Column:
    kind = F.col("item_kind")
    name = F.lower("item_name")
    return any_match(
        "members", lambda m: (F.lower(m["name"]) == name) & (F.lower(m.kind) == kind)
    )


def _is_required_job(job: Column) -> Column:
    return job.enabled & F.lower(job["name"]).endswith(F.lower("item_name"))


def _last_success_time() -> Column:
    successful_jobs = F.filter(
        "agent_jobs",
        lambda job: _is_required_job(job)
        & (F.lower(job.last_run_outcome) == "succeeded"),
    )
    return F.array_max(successful_jobs["last_run_date"])


def _job_result(cutoff: datetime) -> Column:
    return (
        F.when(F.col("install_date") >= instant(cutoff), "skip")
        .when(_last_success_time() >= instant(cutoff), "pass")
        .otherwise("fail")
    )


def membership_checks(
    spark: SparkSession, data_dir: str, required: Requirements = Requirements()
) -> DataFrame:
    """List each server's missing procedures, jobs, drives and trace flags, and unapproved flags."""
    return audit_installed_items(load(spark, data_dir, "fleet_servers"), required)


def job_freshness(
    spark: SparkSession,
    data_dir: str,
    required: Requirements = Requirements(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check that every required maintenance job has succeeded recently on every server."""
    return check_required_jobs(load(spark, data_dir, "fleet_servers"), required, as_of)


def install_readiness_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    required: Requirements = Requirements(),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Mark servers as ready for release if they have no failed installation checks.

    Writes the individual check results to ``installation_checks``.
    """
    checks = installation_checks(
        load(spark, data_dir, "fleet_servers"), required, as_of
    )
    [published_checks] = publish(out_dir, installation_checks=checks)
    return summarize_readiness(published_checks)
