"""Tests for metric rates, ingestion, export and cardinality estimation."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetscope.defaults import IO_METRICS, WAIT_METRICS
from fleetscope.plans import metrics
from fleetscope.plans.metrics.dashboard import DashboardView
from fleetscope.plans.metrics.series import daily_cardinality
from fleetscope.sources.gauges import read_gauges
from fleetscope.sources.gauges import gauge_files
from tests.builders import (
    read_growing_table,
    at,
    files,
    count_nonempty_partitions,
    read_versioned_table,
    sample,
    values,
)
from tests.comparison import assert_matches_sql

ONE_STEP = DashboardView(end=at(seconds=60), span=timedelta(minutes=1))


@pytest.mark.parametrize(
    ("window", "mean", "instant"),
    [(90, [1.5], [1.0]), (60, [1.0], [1.0]), (30, [], [])],
)
def test_rates_handle_counter_reset(spark, data_dir, window, mean, instant):
    input_dir = data_dir(
        metric_samples=[
            sample(second, value, metric=metric)
            for metric in (IO_METRICS[0], WAIT_METRICS[0])
            for second, value in [(0, 100), (30, 160), (60, 30)]
        ]
    )
    options = {"view": ONE_STEP, "window": timedelta(seconds=window)}
    assert (
        values(metrics.dashboard_io_panel(spark, input_dir, **options), "bytes_per_sec")
        == mean
    )
    waits_df = metrics.dashboard_wait_panel(spark, input_dir, **options)
    assert values(waits_df, "wait_ms_per_sec") == instant


def test_instance_pattern_requires_full_label_match(spark, data_dir):
    samples = [
        sample(0, 1, label_map={"sql_instance": name}) for name in ("a", "ab", "b")
    ]
    input_dir = data_dir(metric_samples=[*samples, sample(0, 1, label_map=None)])
    panel_df = metrics.dashboard_cpu_panel(
        spark, input_dir, DashboardView(instances="a|b|")
    )
    assert values(panel_df, "sql_instance") == ["", "a", "b"]


def test_incremental_archive_load_skips_loaded_files(spark, data_dir, out_dir):
    # The malformed lines are synthetic.
    archive = files(
        "scrape_text", "# note\nup 1\nbroken", 'up{a="1",a="2"} 1', "up 2\nup 2"
    )
    metrics.scrape_archive_load(spark, data_dir(landed_files=archive[:2]), out_dir)
    loaded_df = metrics.scrape_archive_load(
        spark, data_dir(landed_files=archive), out_dir
    )
    assert values(loaded_df, "landing_id", "line_no") == [(1, 2), (3, 1), (3, 2)]
    rejected_df = read_growing_table(spark, out_dir, "rejected_scrape_lines")
    assert values(rejected_df, "landing_id", "position", "reason") == [
        (1, 3, "not a sample"),
        (2, 1, "repeated label"),
    ]


def test_invalid_responses_are_quarantined(spark, data_dir, out_dir):
    valid = {
        "data": {
            "result": [
                {"metric": {"__name__": "m"}, "values": [[1711929600.0005, "1"]]}
            ]
        }
    }
    # The invalid responses are synthetic.
    responses = files(
        "series_json", valid, '{"data": {', None, {"status": "error", "error": "busy"}
    )
    points_df = metrics.series_json_ingest(
        spark, data_dir(landed_files=responses), out_dir
    )
    assert values(points_df, "metric", "labels", "ts") == [
        ("m", "", at(milliseconds=1))
    ]
    assert values(
        read_versioned_table(spark, out_dir, "rejected_replies"), "landing_id", "reason"
    ) == [
        (2, "not valid JSON"),
        (3, "empty body"),
        (4, "error reply"),
    ]


def test_gauge_export_overwrites_previous_and_uses_exposition_format(
    spark, data_dir, out_dir
):
    metrics.gauge_export(
        spark, data_dir(metric_samples=[sample(0, 1, metric="old")]), out_dir
    )
    new_sample = sample(0, 0.1 + 0.2, metric="m", label_map={"b": 'say "x"\n', "a": ""})
    metrics.gauge_export(spark, data_dir(metric_samples=[new_sample]), out_dir)

    series = 'm{instance_id="1",a="",b="say \\"x\\"\\n"}'
    gauges_df = read_gauges(spark, f"{out_dir}/gauges")
    assert values(gauges_df, "series_text", "gauge_value") == [(series, 0.1 + 0.2)]
    [export_dir] = gauge_files(spark, f"{out_dir}/gauges").live_folders()
    assert (
        "".join(f.read_text() for f in Path(export_dir).glob("*.txt"))
        == f"{series} {0.1 + 0.2}\n"
    )


def test_low_cardinality_estimates_are_exact(spark, dirty_dir):
    exact_sql = """
        SELECT metric, ts::DATE AS sample_date, count(*) AS n_rows,
               count(DISTINCT (instance_id, coalesce(list_sort(map_entries(label_map)), [])))
                   AS approx_series,
               count(DISTINCT instance_id) AS approx_instances
        FROM metric_samples GROUP BY ALL
    """
    assert_matches_sql(
        metrics.series_cardinality_estimate(spark, dirty_dir), exact_sql, dirty_dir
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    samples_df = spark.range(120_000).select(
        (F.col("id") % 40_000).alias("instance_id"),
        F.lit("m").alias("metric"),
        F.create_map(F.lit("file"), F.col("id").cast("string")).alias("label_map"),
        F.lit(at()).alias("ts"),
    )
    estimates = values(
        daily_cardinality(samples_df.coalesce(1)), "approx_series", "approx_instances"
    )
    assert estimates[0] == pytest.approx((120_000, 40_000), rel=0.03)
    with_duplicates_df = daily_cardinality(samples_df.union(samples_df))
    assert values(with_duplicates_df, "approx_series", "approx_instances") == estimates


def test_asof_grid_partition_count_scales_with_sample_count(
    spark, data_dir, small_tasks
):
    servers = range(small_tasks // 2)
    samples = [
        sample(0, value, instance_id=server) for server in servers for value in (1, 2)
    ]
    grid_df = metrics.series_asof_grid(spark, data_dir(metric_samples=samples))
    assert values(grid_df, "instance_id", "step_ts", "sample_value") == [
        (server, at(minutes=minute), 2) for server in servers for minute in (0, 2, 4)
    ]
    assert (
        count_nonempty_partitions(grid_df) > 2 * spark.sparkContext.defaultParallelism
    )
