"""Query plan tests for predicate pushdown, column pruning and shuffle-free row-level jobs."""

import re

import pytest

from fleetscope.jobs import BATCH_JOBS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        BATCH_JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "pushed", "not_read"),
    [
        (
            "dashboard_io_panel",
            ["In(metric", "GreaterThan(ts", "LessThanOrEqual(ts"],
            "received_at",
        ),
        ("forecast_series", ["EqualTo(metric", "GreaterThan(ts"], "received_at"),
        ("hot_periods", ["GreaterThanOrEqual(ts", "LessThan(ts"], "bytes_per_read"),
        ("replica_catchup_report", ["In(counter_name"], "agent_jobs"),
        ("service_endpoints", ["EqualTo(kind,service_json)"], "instance_id"),
        (
            "poor_reduction_volumes",
            ["LessThanOrEqual(space_info.data_reduction"],
            "tag_list",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, job, pushed, not_read
):
    plan = plan_of(job)
    filters = " ".join(re.findall("PushedFilters: (.*)", plan))
    assert [predicate for predicate in pushed if predicate not in filters] == []
    assert not_read not in " ".join(re.findall("ReadSchema: (.*)", plan))


@pytest.mark.parametrize(
    "job",
    [
        "data_file_balance",
        "database_space",
        "index_fragmentation",
        "job_freshness",
        "maintenance_targets",
        "membership_checks",
        "post_install_audit",
        "selector_rules",
    ],
)
def test_no_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_global_top_k_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_volumes_by_space")
