"""Tests for the compliance checks."""

import pytest

from fleetscope.plans import compliance
from fleetscope.plans.compliance.standard import Requirements, SettingRule
from fleetscope.validation import InvalidOptions
from tests.builders import at, read_versioned_table, values


def test_reports_missing_and_unapproved_trace_flags_on_old_versions(spark, data_dir):
    input_dir = data_dir(
        fleet_servers=[{"major_version": 12, "trace_flags": "3226, 834"}]
    )
    flags = compliance.membership_checks(spark, input_dir).filter("item_kind = 'flag'")
    assert values(flags, "item_name", "finding") == [
        ("1117", "missing"),
        ("1118", "missing"),
        ("834", "unapproved"),
    ]


def test_audit_accepts_custom_rules_and_server_filter(spark, data_dir):
    servers = [
        {
            "instance_id": n,
            "full_name": f"h{n}",
            "settings": [{"name": "Size", "running_value": value}],
        }
        for n, value in enumerate([str(2**63), str(2**63 + 1), "9" * 50, None, "0"])
    ]
    rules = [SettingRule("Size", "at_least", [str(2**63 + 1)], fields=["running"])]
    input_dir = data_dir(fleet_servers=servers)
    audit = compliance.post_install_audit(
        spark, input_dir, rules, ["h0", "h1", "h2", "h3"]
    )
    assert values(audit, "instance_id", "passed") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_rule_requires_known_comparison_and_value():
    with pytest.raises(InvalidOptions) as exc_info:
        SettingRule("Size", "roughly")
    assert len(exc_info.value.problems) == 2


def test_declared_settings_override_defaults(spark, data_dir, out_dir):
    server = {
        "declared": {"a": "ON", "b": None, "c": "3"},
        "settings": [
            {"name": "a", "configured_value": " on "},
            {"name": "b", "configured_value": "0"},
        ],
    }
    input_dir = data_dir(fleet_servers=[server])
    drift = compliance.config_drift_report(
        spark, input_dir, out_dir, {"a": "off", "b": "2"}
    )
    assert values(drift, "setting_name", "drift") == [
        ("b", "different"),
        ("c", "missing"),
    ]
    desired_state = read_versioned_table(spark, out_dir, "desired_state")
    assert values(desired_state, "setting_name", "desired_value") == [
        ("a", "ON"),
        ("b", "2"),
        ("c", "3"),
    ]


def test_new_server_is_ready_before_its_jobs_have_run(spark, data_dir, out_dir):
    servers = [
        {
            "instance_id": days,
            "install_date": at(days=-days),
            "members": [{"kind": "drive", "name": "c"}],
        }
        for days in (7, 8)
    ]
    requirements = Requirements(procedures=[], drives=["C"], jobs=["Cleanup"])
    readiness = compliance.install_readiness_gate(
        spark, data_dir(fleet_servers=servers), out_dir, requirements
    )
    assert values(readiness, *readiness.columns) == [
        (7, 1, 0, 1, True),
        (8, 1, 1, 0, False),
    ]
    checks = read_versioned_table(spark, out_dir, "installation_checks")
    assert values(checks, "result") == ["fail", "pass", "pass", "skip"]


def test_missing_system_database_fails_its_checks(spark, data_dir):
    def make_tempdb(instance_id, *files):
        fields = ("file_type", "physical_name", "size_pages")
        db_files = [dict(zip(fields, file)) for file in files]
        return {
            "instance_id": instance_id,
            "database_name": "tempdb",
            "db_files": db_files,
        }

    catalog = [
        make_tempdb(1, (0, "/data/1", 8), (0, "T:/2", 8), (1, "T:/log", 3)),
        {"database_name": "model", "recovery_model": "simple"},
        make_tempdb(2, (0, None, 8), (0, "T:/2", 9), (1, "c:/log", 8)),
        {"instance_id": 2, "database_name": "MODEL", "recovery_model": "SIMPLE"},
    ]
    input_dir = data_dir(
        fleet_servers=[{"instance_id": n} for n in (1, 2)], db_catalog=catalog
    )
    audit = compliance.system_database_audit(spark, input_dir, servers=["host"])
    assert values(
        audit, "instance_id", "check_name", "database_found", "observed", "passed"
    ) == [
        (1, "model_simple_recovery", True, "simple", True),
        (1, "tempdb_equal_data_files", True, "1", True),
        (1, "tempdb_off_system_drive", True, "0", True),
        (2, "model_simple_recovery", False, None, False),
        (2, "tempdb_equal_data_files", True, "2", False),
        (2, "tempdb_off_system_drive", True, "2", False),
    ]
