"""Tests for the CLI and option parsing."""

import json
import uuid
from datetime import timedelta

import pytest

from fleetscope import cli
from fleetscope.jobs import BATCH_JOBS, STREAMING_JOBS
from fleetscope.options import parse_options
from fleetscope.plans.compliance.standard import Requirements
from fleetscope.streaming.replication import deltas_table
from tests.builders import (
    at,
    index,
    leaf_stats,
    read_versioned_table,
    reading,
    sample,
    values,
    write_rows,
)


@pytest.fixture
def main(spark, monkeypatch):
    """Return the CLI entry point, patched to use the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return cli.main


def test_every_job_is_listed_and_described(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(BATCH_JOBS) + len(
        STREAMING_JOBS
    )
    assert cli.main(["describe", "log_search"]) == 0
    assert "lookback = 7 days" in capsys.readouterr().out
    assert cli.main(["describe", "maintenance_run"]) == 0
    assert "options.index.levels.high = 30" in capsys.readouterr().out


def test_options_are_coerced_to_declared_types():
    raw_options = {
        "as_of": "2024-04-01T02:00+02:00",
        "required": {"jobs": "x", "job_period": "1.5d"},
    }
    assert parse_options(BATCH_JOBS["job_freshness"], raw_options) == {
        "as_of": at(),
        "required": Requirements(jobs=("x",), job_period=timedelta(hours=36)),
    }


def test_all_invalid_options_are_reported_before_session_starts(capsys):
    settings = ["--set=policy.min_pages=-1", "--set=as_of=noon", "--set=colour=red"]
    assert cli.main(["run", "index_optimize_job", "--data=nowhere", *settings]) == 2
    assert len(capsys.readouterr().err.splitlines()) == 1 + len(settings)


def test_job_runs_with_config_file_and_writes_result(
    spark, main, data_dir, tmp_path, out_dir
):
    table = {"index_list": [index()], "physical_stats": [leaf_stats(1, 50, pages=10)]}
    input_dir = data_dir(fleet_servers=[{}], db_catalog=[{}], db_objects=[table])
    config = tmp_path / "policy.json"
    config.write_text(
        json.dumps({"policy": {"high": ["INDEX_REORGANIZE"], "min_pages": 500}})
    )
    arguments = [f"--data={input_dir}", f"--out={out_dir}", f"--config={config}"]

    assert (
        main(["run", "index_optimize_job", *arguments, "--set=policy.min_pages=5"]) == 0
    )
    result = read_versioned_table(spark, out_dir, "results/index_optimize_job")
    assert values(result, "index_action") == ["INDEX_REORGANIZE"]


def test_stream_processes_input_files(spark, main, tmp_path, out_dir):
    readings = [reading(0, 0), reading(10, 50)]
    write_rows(tmp_path / "perf_counters" / "0.parquet", "perf_counters", readings)
    assert (
        main(["stream", "counter_delta", f"--inbox={tmp_path}", f"--out={out_dir}"])
        == 0
    )
    assert values(deltas_table(spark, out_dir).read(), "bytes_per_sec") == [5, None]


def test_draining_stream_emits_final_window(spark, main, tmp_path, out_dir):
    write_rows(
        tmp_path / "metric_samples" / "0.parquet", "metric_samples", [sample(0, 7)]
    )
    arguments = [
        "stream",
        "metric_rollup",
        f"--inbox={tmp_path}",
        f"--out={out_dir}",
        "--drain",
    ]
    assert main([*arguments, "--every=1m"]) == cli.INVALID_OPTIONS_EXIT
    assert main(arguments) == 0
    assert values(spark.read.parquet(f"{out_dir}/metric_rollups"), "last_value") == [7]


def test_scan_reads_configured_jdbc_sources(spark, main, out_dir):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    spark.range(3).coalesce(1).write.jdbc(f"{url};create=true", "items")
    source = {"name": "only", "url": url, "relation": "items", "slice_column": '"id"'}
    assert (
        main(["scan", f"--set=sources={json.dumps([source])}", f"--out={out_dir}"]) == 0
    )
    assert values(
        read_versioned_table(spark, out_dir, "results/database_scan"), "id"
    ) == [0, 1, 2]
