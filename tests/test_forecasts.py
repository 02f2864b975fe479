"""Tests that forecast models recover synthetic patterns and predict held-out samples."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetscope.defaults import CPU_METRIC
from fleetscope.operators.placement import ROWS_PER_TASK_SETTING
from fleetscope.operators.rolling import BAND_COLUMNS, RollingModel
from fleetscope.operators.series import with_labels
from fleetscope.plans import forecasts
from fleetscope.plans.forecasts.outlook import (
    ForecastConfig,
    compute_long_range_forecasts,
)
from fleetscope.sources.gauges import read_gauges
from fleetscope.sources.tables import load
from tests.builders import (
    at,
    files,
    count_nonempty_partitions,
    read_versioned_table,
    sample,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql

DAY = 86_400


def series(server, value_fn, days=1.0, every=300, noise=0.0):
    """Generate samples of ``value_fn(seconds)`` up to the as-of time."""
    rng = random.Random(server)
    seconds = range(every - int(days * DAY), 1, every)
    return [
        sample(s, value_fn(s) + rng.gauss(0, noise), instance_id=server)
        for s in seconds
    ]


def wave(phase):
    return lambda s: 50 + 25 * math.sin(2 * math.pi * s / DAY + phase) + 2 * s / DAY


def test_extrapolates_constant_and_linear_series(spark, data_dir):
    def linear_trend(s):
        return 7 - s / 3

    samples = [*series(1, lambda s: 37.3), *series(2, linear_trend)]
    samples += [sample(s, linear_trend(s), instance_id=3) for s in (-2, -1, 0)]
    samples += [sample(s, 1, instance_id=4) for s in (-DAY, -1, 0, 0, 1)]
    forecast_df = forecasts.forecast_series(spark, data_dir(metric_samples=samples))

    rows = values(forecast_df, "instance_id", "step_no", "ds", *BAND_COLUMNS)
    assert [row[:3] for row in rows] == [
        (i, n, at(seconds=n)) for i in (1, 2, 3) for n in range(1, 31)
    ]
    for server, step, _, *band in rows:
        assert band == pytest.approx(
            [37.3 if server == 1 else linear_trend(step)] * 3, abs=1e-3
        )


def test_short_noisy_series_has_negligible_trend(spark, data_dir):
    samples = [sample(30 * (n - 4), y) for n, y in enumerate([30, 52, 27, 55, 36])]
    forecast_df = forecasts.forecast_series(spark, data_dir(metric_samples=samples))
    assert values(forecast_df, "yhat") == pytest.approx([40] * 30, abs=1)


def test_fits_changepoints_in_short_and_closely_spaced_series(spark, data_dir):
    series_specs = [(5, 3600), (7, 3600), (8, 3600), (29, 10)]
    samples = [
        sample(-interval * n, 10 + 60 * abs(2 * n / (count - 1) - 1), instance_id=count)
        for count, interval in series_specs
        for n in range(count)
    ]
    forecast_df = forecasts.forecast_series(
        spark, data_dir(metric_samples=samples), steps=1
    )
    assert values(forecast_df, "yhat") == pytest.approx(
        [70] * len(series_specs), abs=1.5
    )


def test_forecast_follows_trend_after_changepoint(spark, data_dir):
    samples = series(1, lambda s: max(10, 70 + s / 360), noise=1)
    forecast_df = forecasts.forecast_series(
        spark, data_dir(metric_samples=samples), steps=1
    )
    assert values(forecast_df, "yhat") == pytest.approx([70], abs=1)


def test_trend_predicts_held_out_samples_with_calibrated_intervals(spark, data_dir):
    servers = range(120)
    samples = [
        row for server in servers for row in series(server, wave(server), noise=3)
    ]
    step = timedelta(minutes=5)
    input_dir = data_dir(metric_samples=samples)
    forecast_df = forecasts.forecast_series(
        spark, input_dir, as_of=at() - step, steps=1, step=step
    )

    bands = [band for _, *band in values(forecast_df, "instance_id", *BAND_COLUMNS)]
    held_out = [row["sample_value"] for row in samples if row["ts"] == at()]
    assert (
        statistics.mean(
            abs(band[0] - wave(server)(0)) for server, band in zip(servers, bands)
        )
        < 1.2
    )
    assert (
        0.7
        < statistics.mean(band[1] <= y <= band[2] for y, band in zip(held_out, bands))
        < 0.9
    )


def test_forecast_ignores_other_series_future_samples_and_row_order(spark, data_dir):
    samples = series(1, wave(1), noise=3)
    extra_samples = [
        sample(1, 999),
        sample(0, math.nan),
        sample(0, -9),
        *series(2, wave(2)),
    ]
    expected_df = forecasts.forecast_series(spark, data_dir(metric_samples=samples))
    actual_df = forecasts.forecast_series(
        spark, data_dir(metric_samples=extra_samples + samples[::-1] + samples)
    )
    assert_same_table(
        actual_df.where("instance_id = 1").toArrow(), expected_df.toArrow()
    )


def test_fits_daily_seasonality_and_flags_spike(spark, data_dir):
    spike = sample(-3600, 150)
    short_series = series(3, wave(3), days=2.9)
    samples = [
        *series(1, wave(1), 4, noise=2),
        spike,
        *series(2, lambda s: 1 / 3, 4),
        *short_series,
    ]
    scored_df = forecasts.seasonal_anomalies(spark, data_dir(metric_samples=samples))

    assert set(
        values(scored_df.where("instance_id > 1"), "instance_id", "is_anomaly")
    ) == {(2, False)}
    rows = values(scored_df.where("instance_id = 1"), "ts", "yhat", "is_anomaly")
    assert len(rows) == DAY // 300
    assert (
        max(abs(yhat - wave(1)((ts - at()).total_seconds())) for ts, yhat, _ in rows)
        < 1
    )
    anomaly_times = [ts for ts, _, is_anomaly in rows if is_anomaly]
    assert spike["ts"] in anomaly_times and 0.12 < len(anomaly_times) / len(rows) < 0.28


@pytest.mark.parametrize(
    "job", [forecasts.forecast_series, forecasts.seasonal_anomalies]
)
def test_intervals_are_finite_and_ordered_on_dirty_samples(
    spark, dirty_dir, split_groups, job
):
    bands = values(job(spark, dirty_dir), "yhat_lower", "yhat", "yhat_upper")
    assert bands and all(
        -math.inf < lower <= yhat <= upper < math.inf for lower, yhat, upper in bands
    )


POINTS_SQL = f"""
    SELECT instance_id, ts, max(sample_value) AS actual, coalesce(array_to_string(
        [e.key || '=' || e.value FOR e IN list_sort(map_entries(label_map))], ','), '') AS labels
    FROM metric_samples WHERE metric = '{CPU_METRIC}' AND isfinite(sample_value) GROUP BY ALL
"""


def test_forecasts_all_series_with_at_least_three_recent_points(spark, dirty_dir):
    expected_sql = f"""
        SELECT instance_id, labels, max(ts) + INTERVAL 1 SECOND AS ds, count(*) AS n_points
        FROM ({POINTS_SQL}) WHERE ts > '2024-03-31' AND ts <= '2024-04-01'
        GROUP BY ALL HAVING n_points >= 3
    """
    forecast_df = forecasts.forecast_series(spark, dirty_dir, steps=1)
    assert assert_matches_sql(
        forecast_df.drop("step_no", *BAND_COLUMNS), expected_sql, dirty_dir
    )


def test_scores_all_held_out_samples_given_enough_training_data(
    spark, dirty_dir, split_groups
):
    expected_sql = f"""
        WITH trained AS (
            SELECT instance_id, labels, count(*) AS n_train FROM ({POINTS_SQL}) WHERE ts <= '2024-03-31'
            GROUP BY ALL HAVING n_train >= 48 AND max(ts) - min(ts) >= INTERVAL 48 HOUR
        )
        SELECT instance_id, labels, ts, n_train, actual
        FROM ({POINTS_SQL}) JOIN trained USING (instance_id, labels) WHERE ts > '2024-03-31'
    """
    scored_df = forecasts.seasonal_anomalies(spark, dirty_dir)
    assert assert_matches_sql(
        scored_df.drop("is_anomaly", *BAND_COLUMNS), expected_sql, dirty_dir
    )


def test_trend_tracks_latest_load_better_than_daily_mean(spark, sample_dir):
    means_sql = f"""
        SELECT instance_id, labels, avg(actual) AS day, list_avg(max_by(actual, ts, 3)) AS latest
        FROM ({POINTS_SQL}) WHERE ts > '2024-03-31' AND ts <= '2024-04-01' GROUP BY ALL
    """
    forecast_pdf = (
        forecasts.forecast_series(spark, sample_dir).where("step_no = 30").toPandas()
    )
    joined_pdf = forecast_pdf.merge(run_sql(means_sql, sample_dir).to_pandas())
    assert (joined_pdf.yhat - joined_pdf.latest).abs().sum() < (
        joined_pdf.day - joined_pdf.latest
    ).abs().sum() / 2


def test_seasonal_model_beats_mean_baseline_with_bounded_anomaly_rate(
    spark, sample_dir
):
    means_sql = f"""
        SELECT instance_id, labels, avg(actual) AS usual FROM ({POINTS_SQL})
        WHERE ts <= '2024-03-31' GROUP BY ALL
    """
    scored_df = forecasts.seasonal_anomalies(spark, sample_dir)
    joined_pdf = scored_df.toPandas().merge(run_sql(means_sql, sample_dir).to_pandas())
    assert (joined_pdf.yhat - joined_pdf.actual).abs().mean() < (
        joined_pdf.usual - joined_pdf.actual
    ).abs().mean()
    assert scored_df.agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0] < 0.35


def test_rolling_fit_is_unaffected_by_outlier_outside_lookback(spark, data_dir):
    samples = [sample(-4000, 1e15), *[sample(s, 37.3) for s in range(-3900, 1, 60)]]
    model = RollingModel(lookback=timedelta(hours=1))
    replay_df = forecasts.forecast_rolling_replay(
        spark, data_dir(metric_samples=samples), model=model
    )
    assert values(replay_df, "issued_at", "n_points", *BAND_COLUMNS)[-1] == (
        at(),
        60,
        37.3,
        37.3,
        37.3,
    )


def query_response(**value_fns):
    results = [
        {
            "metric": {"__name__": CPU_METRIC, "sql_instance": name},
            "values": [
                [at(seconds=s).timestamp(), str(value_fn(s))] for s in (-60, -30, 0)
            ],
        }
        for name, value_fn in value_fns.items()
    ]
    return {"data": {"result": results}}


def test_published_gauges_are_floored_but_not_capped(spark, data_dir, out_dir):
    body = query_response(rising=lambda s: 100 + s, falling=lambda s: -s)
    # The error page is synthetic test data.
    input_dir = data_dir(landed_files=files("series_json", body, body, "<p>down</p>"))
    gauges_df = forecasts.cpu_forecast_publish(spark, input_dir, out_dir)

    assert set(values(gauges_df, "ds", "n_points")) == {(at(seconds=30), 3)}
    actual = dict(
        values(
            read_gauges(spark, f"{out_dir}/forecast_gauges"),
            "series_text",
            "gauge_value",
        )
    )
    expected = {
        f'{CPU_METRIC}_{bound}{{sql_instance="{name}"}}': value
        for bound in BAND_COLUMNS
        for name, value in {"rising": 130, "falling": 0}.items()
    }
    assert actual == pytest.approx(expected, abs=1e-3)
    assert values(
        read_versioned_table(spark, out_dir, "rejected_replies"), "landing_id"
    ) == [3]

    assert forecasts.cpu_forecast_publish(spark, data_dir(), out_dir).isEmpty()
    assert read_gauges(spark, f"{out_dir}/forecast_gauges").isEmpty()


def test_backtest_scores_only_held_out_samples(spark, data_dir):
    samples = [sample(s, s / 60) for s in (-240, -180, -120, -60)] + [
        sample(0, 10),
        sample(1, 99),
    ]
    input_dir = data_dir(
        metric_samples=[
            *samples,
            *samples,
            sample(-30, None),
            sample(0, 1, instance_id=2),
        ]
    )
    scores_df = forecasts.forecast_backtest(
        spark, input_dir, holdout=timedelta(minutes=2)
    )
    [row] = values(
        scores_df, "n_train", "n_held_out", "mean_error", "naive_error", "band_coverage"
    )
    assert row == pytest.approx((3, 2, 5, 6.5, 0.5))


def test_forecast_beats_naive_baseline_on_sample_fleet(spark, sample_dir):
    scores_df = forecasts.forecast_backtest(spark, sample_dir)
    mean_error, naive_error, coverage = (
        scores_df.groupBy().avg("mean_error", "naive_error", "band_coverage").first()
    )
    assert mean_error < naive_error and 0.7 < coverage < 0.95


def test_long_range_forecast_extrapolates_seasonality_and_trend(spark, data_dir):
    def piecewise_trend(s):
        return 40 + 12 * abs(s / DAY + 2)

    value_fns = {1: lambda s: 37.3, 2: wave(2), 3: piecewise_trend, 4: wave(4)}
    samples = [
        row for server in (1, 2, 3) for row in series(server, value_fns[server], days=4)
    ]
    samples += series(4, wave(4), days=40, every=1800)
    short_series = series(5, wave(5), days=2) + series(6, wave(6), days=3, every=5600)
    future_samples = [sample(1, 1000, instance_id=2)]
    input_dir = data_dir(metric_samples=samples + short_series + future_samples)
    config = ForecastConfig([at()], step=timedelta(hours=2), steps=36)
    rows = (
        forecasts.forecast_long_range(spark, input_dir, outlook=config)
        .toArrow()
        .to_pylist()
    )

    assert sorted((row["instance_id"], row["step_no"], row["ds"]) for row in rows) == [
        (server, n, at(hours=2 * n)) for server in value_fns for n in range(1, 37)
    ]
    for row in rows:
        expected = value_fns[row["instance_id"]](7200 * row["step_no"])
        assert row["yhat"] == pytest.approx(expected, abs=0.1)
        assert row["yhat_lower"] <= row["yhat"] <= row["yhat_upper"]


def test_business_hours_seasonality_does_not_bias_trend(spark, data_dir):
    def business_hours_load(s):
        return 60 if 8.5 <= s % DAY / 3600 < 16.5 else 20

    samples = [
        row for days in (3, 4, 8) for row in series(days, business_hours_load, days)
    ]
    config = ForecastConfig([at()], step=timedelta(hours=6), steps=12)
    input_dir = data_dir(metric_samples=samples)
    forecast_df = forecasts.forecast_long_range(spark, input_dir, outlook=config)
    for step, predicted in values(forecast_df, "step_no", "yhat"):
        assert predicted == pytest.approx(business_hours_load(step * 6 * 3600), abs=3)


def test_long_range_intervals_widen_and_cover_most_held_out_samples(
    spark, sample_dir, out_dir
):
    forecast_df = forecasts.forecast_long_range(spark, sample_dir, out_dir)
    totals_df = forecast_df.groupBy("step_no").agg(
        F.expr("sum(yhat_upper - yhat_lower) AS width")
    )
    widths = [width for _, width in values(totals_df, "step_no", "width")]
    assert all(later > earlier for earlier, later in zip(widths, widths[24:]))

    steps = (
        read_versioned_table(spark, out_dir, "long_range_accuracy")
        .orderBy("step_no")
        .collect()
    )
    assert [step.step_no for step in steps] == list(range(1, 25))
    for bucket in (steps[start : start + 6] for start in range(0, 24, 6)):
        assert 0.7 <= statistics.mean(step.band_coverage for step in bucket) <= 0.9
        assert sum(step.mean_error for step in bucket) < sum(
            step.flat_error for step in bucket
        )


def test_horizon_accuracy_uses_nearest_sample_within_tolerance(spark, data_dir):
    held_out = [
        sample(3590, 10),
        sample(3620, 99),
        sample(7500, 14),
        sample(10_800 + 301, 99),
    ]
    input_dir = data_dir(
        metric_samples=series(1, lambda s: 10, days=3, every=1800) + held_out
    )
    accuracy_df = forecasts.forecast_horizon_accuracy(
        spark, input_dir, outlook=ForecastConfig([at()])
    )
    assert values(accuracy_df, "step_no", "n_pairs", "band_coverage", "mean_error") == [
        (1, 1, 1, pytest.approx(0, abs=1e-6)),
        (2, 1, 0, pytest.approx(4)),
    ]


def test_long_range_partition_count_scales_with_input_size(
    spark, data_dir, small_tasks
):
    servers = range(small_tasks // 216)
    samples = [
        row for server in servers for row in series(server, wave(server), 3, 1200)
    ]
    points_df = with_labels(
        load(spark, data_dir(metric_samples=samples), "metric_samples")
    )
    forecast_df = compute_long_range_forecasts(
        points_df, ForecastConfig([at()], steps=1)
    )
    assert (
        count_nonempty_partitions(forecast_df)
        > 2 * spark.sparkContext.defaultParallelism
    )


def test_splitting_series_across_tasks_does_not_change_forecast(
    spark, data_dir, small_tasks
):
    samples = [
        *series(1, wave(1), 3, 100, noise=2),
        *series(2, wave(2), 3, 1200, noise=2),
    ]
    points_df = with_labels(
        load(spark, data_dir(metric_samples=samples), "metric_samples")
    )
    split_result = compute_long_range_forecasts(
        points_df, ForecastConfig([at()])
    ).toArrow()
    spark.conf.set(ROWS_PER_TASK_SETTING, len(samples))
    assert_same_table(
        split_result,
        compute_long_range_forecasts(points_df, ForecastConfig([at()])).toArrow(),
    )
    assert len(split_result) == 2 * 72
