"""Rule-based audits of server settings and configuration drift detection."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.lists import find_first, any_match, typed_literal
from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.names import matches_full_regex
from fleetscope.plans.compliance.standard import (
    DEFAULT_SETTINGS,
    SETTING_RULES,
    SettingRule,
)
from fleetscope.sources.store import publish
from fleetscope.sources.tables import load

_RULES_SCHEMA = """
    array<struct<
        setting_name: string, comparison: string, accepted: array<string>,
        or_recommended: boolean, fields: array<string>>>
"""


def audit_settings(servers: DataFrame, rules: Sequence[SettingRule]) -> DataFrame:
    """Return one result per server, rule and field. Missing settings are reported as failures."""
    value = F.when(
        F.col("field") == "running", F.col("setting.running_value")
    ).otherwise(F.col("setting.configured_value"))
    recommended = F.when(F.col("or_recommended"), F.trim("setting.recommended_value"))
    targets = F.array_append("accepted", recommended)
    passed = any_match(
        targets, lambda target: _compare(F.col("comparison"), F.col("observed"), target)
    )
    return (
        servers.select(
            "instance_id",
            "settings",
            F.inline(typed_literal([*map(asdict, rules)], _RULES_SCHEMA)),
        )
        .withColumn("setting", _find_setting(F.col("setting_name")))
        .withColumn("field", F.explode("fields"))
        .withColumn("observed", F.trim(value))
        .select(
            "instance_id", "setting_name", "field", "observed", passed.alias("passed")
        )
    )


def desired_state(servers: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return each server's desired and actual settings. Declared values override the defaults."""
    default_map = typed_literal(dict(defaults), "map<string, string>")
    merged = F.map_zip_with(
        default_map,
        "declared",
        lambda _, default, override: F.coalesce(override, default),
    )
    desired = F.explode(F.coalesce(merged, default_map)).alias(
        "setting_name", "desired_value"
    )
    return (
        servers.select("instance_id", "settings", desired)
        .filter("desired_value IS NOT NULL")
        .withColumn(
            "actual_value", _find_setting(F.col("setting_name"))["configured_value"]
        )
        .drop("settings")
    )


def find_drifted_settings(state: DataFrame) -> DataFrame:
    """Return settings that are ``missing`` or ``different``, ignoring case and padding spaces."""
    drift = first_matching_condition(
        {
            "missing": F.col("actual_value").isNull(),
            "different": F.lower(F.trim("actual_value"))
            != F.lower(F.trim("desired_value")),
        }
    )
    return state.withColumn("drift", drift).filter("drift IS NOT NULL")


def _find_setting(name: Column) -> Column:
    return find_first("settings", lambda setting: setting["name"] == name)


def _compare(comparison: Column, observed: Column, target: Column) -> Column:
    return (
        F.when(comparison == "equals", F.lower(observed) == F.lower(target))
        .when(comparison == "at_least", _is_at_most(target, observed))
        .when(comparison == "at_most", _is_at_most(observed, target))
        .when(comparison == "matches", matches_full_regex(observed, target))
    )


def _is_at_most(left: Column, right: Column) -> Column:
    """Compare two strings as integers (exact up to 38 digits); null if either is not an integer."""
    comparisons = [
        left.try_cast(dtype) <= right.try_cast(dtype)
        for dtype in ("decimal(38, 0)", "double")
    ]
    int_pattern = r"\A-?\d+\z"
    return F.when(
        left.rlike(int_pattern) & right.rlike(int_pattern), F.coalesce(*comparisons)
    )


def post_install_audit(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[SettingRule] = SETTING_RULES,
    servers: Sequence[str] | None = None,
) -> DataFrame:
    """Audit settings against rules and recommended values, optionally only for ``servers``."""
    servers_df = load(spark, data_dir, "fleet_servers")
    if servers is not None:
        servers_df = servers_df.filter(F.col("full_name").isin(list(servers)))
    return audit_settings(servers_df, rules)


def config_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    defaults: Mapping[str, str] = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the settings that have drifted from each server's desired state.

    Writes every server's resolved settings to ``desired_state``.
    """
    state = desired_state(load(spark, data_dir, "fleet_servers"), defaults)
    [published_state] = publish(out_dir, desired_state=state)
    return find_drifted_settings(published_state)
