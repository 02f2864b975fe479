"""Tests for tiered performance rollups and the time range queries that use them."""

import math

import pytest

from fleetscope.plans import storage
from fleetscope.plans.definitions import load_sql_definitions
from fleetscope.plans.storage.history import TimeRange, summaries_table
from fleetscope.sources.store import VersionedTable
from fleetscope.validation import InvalidOptions
from tests.builders import at, count_nonempty_partitions, values
from tests.comparison import assert_matches_sql, run_sql


def test_time_range_uses_coarsest_periods():
    periods = TimeRange("r", at(hours=-4.5), at(days=2, hours=5)).periods()
    tiers = [period.partition("_")[0] for period in periods]
    assert tiers == ["30m", "4h", "day", "day", "4h", "30m", "30m"]
    for start, end in [(at(), at()), (at(minutes=10), at(days=1))]:
        with pytest.raises(InvalidOptions):
            TimeRange("r", start, end)


def test_overlapping_interrupted_and_repeated_loads_count_samples_exactly_once(
    spark, dirty_dir, out_dir, stopped_at
):
    storage.storage_perf_history(
        spark, dirty_dir, out_dir, load_from=at(days=-3, minutes=10)
    )
    dirs_before = set(summaries_table(spark, out_dir).live_folders())
    with stopped_at(VersionedTable, "publish_note"):
        storage.storage_perf_history(spark, dirty_dir, out_dir)
    assert set(summaries_table(spark, out_dir).live_folders()) == dirs_before

    result_df = storage.storage_perf_history(spark, dirty_dir, out_dir)
    assert assert_matches_sql(
        result_df, load_sql_definitions()["storage_perf_history"], dirty_dir
    )
    assert all(
        "perf_summaries" in file and "seen" not in file
        for file in result_df.inputFiles()
    )
    dirs_after = set(summaries_table(spark, out_dir).live_folders())
    start = int(at(days=-3).timestamp())
    replaced_partitions = {path.rpartition("=")[2] for path in dirs_before - dirs_after}
    assert replaced_partitions == {f"30m_{start}", f"4h_{start}", f"day_{start}"}

    storage.storage_perf_history(spark, dirty_dir, out_dir)
    assert set(summaries_table(spark, out_dir).live_folders()) == dirs_after


def test_percentile_relative_error_is_within_one_percent(spark, sample_dir):
    exact_sql = """
        SELECT array_name, kind, resource_id, list_sort(list(usec_per_read_op)) AS latencies
        FROM (SELECT DISTINCT * FROM storage_perf)
        WHERE reads_per_sec > 0 AND usec_per_read_op IS NOT NULL
        GROUP BY array_name, kind, ROLLUP (resource_id)
    """
    ranges = [TimeRange("always", at(days=-400), at(days=400))]
    rows = storage.storage_perf_history(spark, sample_dir, ranges=ranges).collect()
    rows_by_key = {row[1:4]: row for row in rows}
    for *group_key, latencies in map(
        dict.values, run_sql(exact_sql, sample_dir).to_pylist()
    ):
        expected = [
            latencies[math.ceil(len(latencies) * p / 100) - 1] for p in (50, 95)
        ]
        assert rows_by_key[tuple(group_key)][-2:] == pytest.approx(expected, rel=0.01)


def test_summary_size_is_bounded_and_sums_are_exact(spark, data_dir, out_dir):
    perf_rows = [
        {
            "ts": at(milliseconds=n),
            "reads_per_sec": 2**62,
            "usec_per_read_op": n - 15_000,
        }
        for n in range(20_000)
    ]
    ranges = [TimeRange("r", at(), at(minutes=30))]
    result_df = storage.storage_perf_history(
        spark, data_dir(storage_perf=perf_rows), out_dir, ranges
    )
    stats = values(result_df, "mean_reads_per_sec", "p50_read_usec", "p95_read_usec")
    assert (
        stats
        == [(2**62, pytest.approx(-5001, rel=0.01), pytest.approx(3999, rel=0.01))] * 2
    )
    assert (
        summaries_table(spark, out_dir)
        .read()
        .filter("size(latencies) > 1000")
        .isEmpty()
    )


def test_range_query_partition_count_scales_with_bin_count(
    spark, data_dir, out_dir, small_tasks
):
    resources = [
        {"array_name": f"a{n}", "resource_id": f"v{n}"} for n in range(small_tasks // 8)
    ]
    perf_rows = [
        {**resource, "ts": at(seconds=n), "reads_per_sec": 1, "usec_per_read_op": 2**n}
        for resource in resources
        for n in range(8)
    ]
    ranges = [TimeRange("r", at(), at(minutes=30))]
    result_df = storage.storage_perf_history(
        spark, data_dir(storage_perf=perf_rows), out_dir, ranges
    )
    stats = values(result_df, "n_samples", "p50_read_usec")
    assert stats == [(8, pytest.approx(8, rel=0.01))] * 2 * len(resources)
    assert (
        count_nonempty_partitions(result_df) > 2 * spark.sparkContext.defaultParallelism
    )
