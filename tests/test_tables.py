"""Tests for table copies, rebalancing, catalog tables and retention purges."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetscope.operators.comparison import has_same_rows
from fleetscope.plans import tables
from fleetscope.plans.tables import retention
from fleetscope.plans.tables.copies import verify_command_log
from fleetscope.plans.tables.delimited import LANDED_SCHEMA, read_delimited
from fleetscope.plans.tables.named import WorkingTable
from fleetscope.plans.tables.retention import RetentionPolicy, history_table
from fleetscope.sources.catalog import get_or_create_database
from fleetscope.sources.store import VersionedTable
from fleetscope.sources.tables import load
from tests.builders import at, files, read_versioned_table, sample, values
from tests.comparison import assert_same_table


def test_copies_match_source_with_expected_compression_and_file_count(
    spark, dirty_dir, out_dir
):
    tables.table_copy_verified(spark, dirty_dir, out_dir, f"{out_dir}/far", n_files=3)
    source = load(spark, dirty_dir, "command_log").toArrow()
    for copy_path in ("command_log_primary", "far/command_log_mirror"):
        assert len(list(Path(out_dir, copy_path).rglob("*.zstd.parquet"))) == 3
        assert_same_table(
            read_versioned_table(spark, out_dir, copy_path).toArrow(), source
        )


def test_any_mismatch_fails_verification_for_affected_instance(spark, data_dir):
    def make_log(*rows):
        return load(
            spark, data_dir(command_log=[*rows, {"instance_id": 2}]), "command_log"
        )

    row = {"schema_name": "x"}
    copies = {
        "same": make_log(row, row),
        "lost": make_log(row),
        "all lost": make_log(),
        "added": make_log(row, row, row),
        "emptied": make_log(row, {**row, "error_message": ""}),
        "shifted": make_log(row, {"object_name": "x"}),
    }
    report = verify_command_log(make_log(row, row), copies)
    failed = values(report.filter("NOT is_verified"), "copy_name", "instance_id")
    assert failed == [(name, 1) for name in sorted(copies) if name != "same"]


def test_row_comparison_includes_nested_values(spark):
    def table(labels="map('a', 'b')", items="array('x', null)"):
        return spark.range(1).selectExpr(f"{labels} AS labels", f"{items} AS items")

    assert has_same_rows(table(), table())
    assert not has_same_rows(table(), table(labels="map('ab', '')"))
    assert not has_same_rows(table(), table(items="array(null, 'x')"))


@pytest.mark.parametrize("n_rows", [3, 1000])
def test_rebalance_distributes_duplicate_rows_evenly(spark, data_dir, out_dir, n_rows):
    input_dir = data_dir(metric_samples=[sample(0, 1)] * n_rows)
    report = tables.table_rebalance(spark, input_dir, out_dir, n_files=7)
    file_numbers, counts = zip(*values(report, "file_no", "row_count"))
    assert (
        file_numbers == tuple(range(1, 8))
        and sum(counts) == n_rows
        and max(counts) - min(counts) <= 1
    )


def test_rebalance_splits_compressible_data_by_row_count(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("fleetscope.plans.tables.copies.FILE_ROWS", 50)
    report = tables.table_rebalance(
        spark, data_dir(metric_samples=[sample(0, 1)] * 1000), out_dir
    )
    assert values(report, "file_no", "row_count") == [
        (file_no, 50) for file_no in range(1, 21)
    ]


def test_working_table_does_not_overwrite_existing_table(spark, out_dir):
    table_name = f"{get_or_create_database(spark, out_dir)}.numbers"
    table = WorkingTable(table_name, spark.range(2).selectExpr("id", "0 AS other"))
    with pytest.raises(AnalysisException):
        WorkingTable(table_name, spark.range(9))
    table.append(spark.range(1).selectExpr("7 AS other", "id"))
    assert values(table.read(), "id", "other") == [(0, 0), (0, 7), (1, 0)]
    table.empty()
    assert table.read().isEmpty() and table.read().columns == ["id", "other"]


def test_external_table_matches_direct_csv_read(spark, data_dir, out_dir):
    # The malformed records are synthetic test data.
    input_dir = data_dir(
        landed_files=files("csv_text", '1,"a,""b"""\r\n\n,\n2,"open\nx,y')
    )
    table_name = f"{get_or_create_database(spark, out_dir)}.greetings"
    tables.csv_external_table(spark, input_dir, out_dir, table_name)

    [csv_dir] = VersionedTable(spark, f"{out_dir}/delimited_files").live_folders()
    for df in (spark.table(table_name), read_delimited(spark, csv_dir, LANDED_SCHEMA)):
        assert values(df, "c1", "c2") == [(1, 'a,"b"'), (None, None)]
    assert values(
        read_versioned_table(spark, out_dir, "rejected_records"), "position"
    ) == [4, 5]


def test_purge_handles_intraday_cutoff_is_idempotent_and_ingests_new_rows(
    spark, data_dir, out_dir
):
    def run_purge(hours, as_of):
        input_dir = data_dir(metric_samples=[sample(hour * 3600, 1) for hour in hours])
        policies = [RetentionPolicy("metric_samples", "ts", 1)]
        report = tables.history_retention_purge(
            spark, input_dir, out_dir, policies, as_of
        )
        assert load(spark, input_dir, "metric_samples").count() == len(hours)
        rows = values(report, "row_date", "rows_before", "rows_after", "oldest_kept")
        return [row[1:] for row in rows]

    hours = [-30, -20, -18, -18, 5]
    yesterday = at(hours=-18)
    today = at(hours=5)
    assert run_purge(hours, at(hours=6)) == [
        (1, 0, None),
        (3, 2, yesterday),
        (1, 1, today),
    ]
    history = history_table(spark, out_dir, "metric_samples")
    assert values(history.read(), "ts") == [yesterday, yesterday, today]
    unused_partitions = sorted(Path(path).name for path in history.unused_folders())
    assert unused_partitions == ["row_date=2024-03-30", "row_date=2024-03-31"]

    paths_before_rerun = sorted(Path(out_dir).rglob("*"))
    assert run_purge(hours, at(hours=6)) == [(2, 2, yesterday), (1, 1, today)]
    assert sorted(Path(out_dir).rglob("*")) == paths_before_rerun
    assert run_purge([-30, 5, 5, 5, 6], at(hours=7)) == [(2, 0, None), (4, 4, today)]


def test_interrupted_purge_does_not_lose_unexpired_rows(
    spark, data_dir, out_dir, monkeypatch
):
    def get_history():
        return history_table(spark, out_dir, "metric_samples")

    def raise_interrupted(*_):
        raise InterruptedError

    timestamps = [at(hours=hours) for hours in (-30, -20, -10, 5)]
    input_dir = data_dir(metric_samples=[{"ts": ts} for ts in timestamps])
    retention.insert_missing_rows(
        get_history(), load(spark, input_dir, "metric_samples"), "ts"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish_note", raise_interrupted)
        retention.purge(get_history(), "ts", at(hours=-12))
    assert values(get_history().read(), "ts") == timestamps
    retention.purge(get_history(), "ts", at(hours=-12))
    assert values(get_history().read(), "ts") == timestamps[2:]
