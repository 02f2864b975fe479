"""Tests for streaming jobs under restarts, duplicate delivery, late data and clock skew."""

import itertools
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetscope.defaults import CPU_METRIC, IO_METRICS
from fleetscope.functions.times import instant
from fleetscope.jobs import STREAMING_JOBS
from fleetscope.operators.placement import Placement
from fleetscope.operators.rolling import BAND_COLUMNS, RollingModel, with_rolling_bands
from fleetscope.operators.sums import block_sums, merged_sums
from fleetscope.plans.forecasts.trends import METRIC_SERIES_KEY, get_metric_points
from fleetscope.sources.gauges import read_gauges
from fleetscope.sources.store import SHARD_BY_DAY, SHARD_BY_THOUSAND, GrowingTable
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import staged
from fleetscope.streaming import carried, forecasts, metrics, replication, windows
from fleetscope.streaming.history import N_BLOCKS, History, read_block_sums
from fleetscope.streaming.sinks import Batch, Sink, await_all
from fleetscope.validation import InvalidOptions
from tests.builders import (
    at,
    count_nonempty_partitions,
    reading,
    sample,
    shuffle_keys,
    values,
    write_rows,
)
from tests.comparison import assert_same_table

# A row at this offset advances the watermark past all earlier rows but is not finalized itself.
LATER_OFFSET_SECONDS = 7200
LATE_ARRIVAL_MESSAGE = "landed after its time was settled"


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Write one input file per feed, then run a job until it has processed all available data."""
    file_ids = itertools.count()

    def run(job_name, *rows_per_feed, **options):
        job = STREAMING_JOBS[job_name]
        input_dir = tmp_path / "inbox"
        for table, rows in zip(job.feeds, rows_per_feed, strict=True):
            write_rows(input_dir / table / f"{next(file_ids)}.parquet", table, rows)
        await_all(
            job.launch(
                spark, str(input_dir), Sink(out_dir, state_partitions=2), **options
            )
        )

    return run


@pytest.fixture
def drain(spark, tmp_path, out_dir):
    """Signal end of input to a job so that it flushes all buffered rows."""
    sink = Sink(out_dir, state_partitions=2)
    return lambda job_name: STREAMING_JOBS[job_name].run(
        spark, str(tmp_path / "inbox"), sink, drain=True
    )


@pytest.fixture
def shuffles_behind(deliver, monkeypatch):
    """Run two micro-batches of a job and return the shuffle keys used to compute a given table."""

    def run(job_name, table_name):
        observed_keys = set()
        original_add = GrowingTable.add

        def spy_add(self, part, rows, note=None):
            if self.root.endswith(table_name):
                observed_keys.update(shuffle_keys(rows))
            return original_add(self, part, rows, note)

        monkeypatch.setattr(GrowingTable, "add", spy_add)
        model = RollingModel(lookback=timedelta(hours=1))
        for seconds in (
            range(0, LATER_OFFSET_SECONDS, 60),
            range(LATER_OFFSET_SECONDS, 2 * LATER_OFFSET_SECONDS, 60),
        ):
            samples = [sample(s, s, instance_id=n) for s in seconds for n in (1, 2)]
            deliver(job_name, samples, model=model)
        return observed_keys

    return run


def make_state_record(seconds):
    return {
        "ts": at(seconds=seconds),
        "received_at": at(seconds=seconds),
        "redo_queue_size": 10,
    }


def test_each_sample_is_collected_exactly_once(spark, deliver, out_dir):
    first_batch = [
        sample(0, 1, delay=5),
        sample(0, 2, delay=5),
        sample(30, math.nan),
        sample(660, 4),
    ]
    deliver("collect", [*first_batch, sample(10**6, 8, delay=-(10**6), instance_id=2)])
    second_batch = [
        sample(60, 3, delay=600),
        sample(59, 9, delay=601),
        sample(660, 9, delay=1),
    ]
    deliver("collect", [*second_batch, sample(LATER_OFFSET_SECONDS, 0)])
    deliver("collect", first_batch[:2] + second_batch[:1])

    collected_df = metrics.collected_table(spark, out_dir).read()
    assert values(collected_df, "ts", "sample_value") == [
        (at(), 2),
        (at(minutes=1), 3),
        (at(minutes=11), 4),
    ]
    assert {
        partition.name for partition in Path(out_dir, "samples").rglob("day=*")
    } == {"day=2024-04-01"}
    reasons = values(metrics.rejected_table(spark, out_dir).read(), "reason")
    assert reasons == ["landed after its time was settled"] * 3 + [
        "late",
        "no finite value",
    ]


def test_out_of_order_rows_are_not_lost_and_drain_flushes_buffered_rows(
    spark, deliver, tmp_path, out_dir
):
    deliver("collect", [sample(60 * minute, 1) for minute in range(31)])
    deliver(
        "collect",
        [sample(s, 2, delay=1) for s in (30, 1199.999, 1199.9995, 1200, 1230)],
    )
    STREAMING_JOBS["collect"].run(
        spark, str(tmp_path / "inbox"), Sink(out_dir), drain=True
    )

    collected_rows = values(
        metrics.collected_table(spark, out_dir).read(), "sample_value", "ts"
    )
    on_time_rows = [(2, at(seconds=s)) for s in (1199.9995, 1230)]
    assert (
        collected_rows
        == [(1, at(minutes=minute)) for minute in range(31)] + on_time_rows
    )
    rejected_timestamps = values(metrics.rejected_table(spark, out_dir).read(), "ts")
    assert rejected_timestamps == [at(seconds=30), at(seconds=1199.999)]


def test_backlog_directory_count_stays_bounded(spark, out_dir, monkeypatch):
    monkeypatch.setattr(carried, "BACKLOG_PARTS", 3)
    for batch_id in sorted([*range(11), 3, 4]):
        batch_df = spark.range(batch_id, batch_id + 1)
        retention_filter = F.col("id") >= batch_id - 4
        backlog_df = carried.Backlog(
            Batch(batch_df, batch_id), out_dir, "id bigint"
        ).add(batch_df, retention_filter)
        assert values(backlog_df, "id") == list(
            range(max(batch_id // 3 * 3 - 4, 0), batch_id + 1)
        )
        assert len({Path(file).parent for file in backlog_df.inputFiles()}) <= 3
        assert len(carried.state_parts(spark, out_dir, "id bigint").live_folders()) <= 4


def test_incremental_refits_match_full_fit_with_bounded_reads(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(carried, "BACKLOG_PARTS", 3)
    rng = random.Random(1)
    model = RollingModel(lookback=timedelta(minutes=N_BLOCKS))
    samples = [
        sample(s, rng.gauss(50, 9) + 1e6 * (s == 100)) for s in range(0, 5000, 10)
    ]
    samples += [
        sample(s, 0.1, instance_id=2) for s in range(0, 5000, 70) if not 500 < s < 1600
    ]
    samples_df = load(spark, data_dir(metric_samples=samples), "metric_samples")
    points_df = staged(get_metric_points(samples_df, CPU_METRIC))

    def make_history(
        batch_id: int, start: float, end: float, model: RollingModel
    ) -> tuple:
        start, end = at(seconds=start), at(seconds=end)
        batch_df = points_df.filter(
            (F.col("ts") > instant(start)) & (F.col("ts") <= instant(end))
        )
        finalized = metrics.FinalizedBatch(
            Batch(batch_df, batch_id), start, end, batch_df, batch_df.limit(0), None
        )
        return History(finalized, out_dir, model, model.max_band_age), batch_df

    # Cover boundaries that are mid-block, at a block start, repeated, and over a lookback apart.
    boundaries = [-1, 15, 120, 190, 700, 1225, 1260, 1260, 1310, 4100, 4990]
    scores = []
    for batch_id, (start, end) in enumerate(itertools.pairwise(boundaries)):
        for _ in range(1 + (batch_id == 5)):
            history, batch_df = make_history(batch_id, start, end, model)
            bands_df = staged(history.bands(batch_df))
            history.extend(bands_df)
        scores.append(
            forecasts.score(
                history.after_last_points(bands_df), model.max_band_age
            ).toArrow()
        )
        if 1225 <= start < end <= 1310:
            assert spark.read.parquet(*history.edge().inputFiles()).count() < 25

    expected_df = forecasts.score(
        with_rolling_bands(points_df, METRIC_SERIES_KEY, model), model.max_band_age
    )
    assert_same_table(
        pa.concat_tables(scores).flatten(), expected_df.toArrow().flatten()
    )
    assert read_block_sums(spark, out_dir).count() <= 2 * N_BLOCKS
    for name, shard_width in {
        "sums": SHARD_BY_THOUSAND,
        "open_block": SHARD_BY_THOUSAND,
        "closed_blocks": SHARD_BY_DAY,
    }.items():
        assert (
            len(
                GrowingTable(
                    spark, f"{out_dir}/{name}", shelf_width=shard_width
                ).live_folders()
            )
            <= 4
        )
    with pytest.raises(InvalidOptions, match="started with a lookback"):
        make_history(len(scores), 4990, 5000, RollingModel())


def test_large_batch_keeps_its_partitioning_and_closed_block_sums_are_not_remerged(
    spark, data_dir, out_dir, small_tasks, monkeypatch
):
    merge_start_times = []

    def spy_merged_sums(sums_df, *columns):
        merge_start_times.append(values(sums_df, "first_ts")[0])
        return merged_sums(sums_df, *columns)

    monkeypatch.setattr("fleetscope.streaming.history.merged_sums", spy_merged_sums)
    model = RollingModel(lookback=timedelta(minutes=N_BLOCKS))
    n_series = small_tasks // 100
    samples = [
        sample(s, s % 7, instance_id=n)
        for n in range(n_series)
        for s in range(0, 1000, 10)
    ]
    samples_df = load(spark, data_dir(metric_samples=samples), "metric_samples")
    points_df = staged(get_metric_points(samples_df, CPU_METRIC))

    boundaries = [at(seconds=s) for s in (-1, 500, 990)]
    for batch_id, (start, end) in enumerate(itertools.pairwise(boundaries)):
        batch_df = points_df.filter(
            (F.col("ts") > instant(start)) & (F.col("ts") <= instant(end))
        )
        sizes_df = batch_df.groupBy(METRIC_SERIES_KEY).agg(F.count("*").alias("n_rows"))
        placement = Placement.for_sizes(sizes_df, METRIC_SERIES_KEY)
        finalized = metrics.FinalizedBatch(
            Batch(batch_df, batch_id),
            start,
            end,
            batch_df,
            batch_df.limit(0),
            None,
            placement=placement,
        )
        history = History(finalized, out_dir, model, model.max_band_age)
        history.extend(history.bands(placement.gather(batch_df)))

    closed_blocks_df = spark.read.parquet(f"{out_dir}/closed_blocks").filter(
        F.col("ts") > instant(start)
    )
    file_names = values(
        closed_blocks_df.select("instance_id", "_metadata.file_name").distinct(),
        "file_name",
    )
    assert (len(file_names), len(set(file_names))) == (
        n_series,
        count_nonempty_partitions(placement.gather(batch_df)),
    )
    assert merge_start_times == [at(), at(minutes=8)]
    bands_df = with_rolling_bands(points_df, METRIC_SERIES_KEY, model)
    expected_df = block_sums(
        bands_df, METRIC_SERIES_KEY, timedelta(minutes=1), BAND_COLUMNS
    )
    assert_same_table(read_block_sums(spark, out_dir).toArrow(), expected_df.toArrow())


def test_window_state_persists_across_restarts(spark, deliver, out_dir):
    deliver("metric_rollup", [sample(1500, 1), sample(1799, 2), sample(1800, 50)])
    deliver(
        "metric_rollup", [sample(1500, 10, delay=400), sample(LATER_OFFSET_SECONDS, 0)]
    )
    rollups_df = windows.rollups_table(spark, out_dir).read()
    assert values(
        rollups_df, "window_start", "n_points", "mean_value", "max_value", "last_value"
    ) == [
        (at(), 2, 6, 10, 2),
        (at(minutes=30), 1, 50, 50, 50),
    ]


def test_sliding_rate_window_includes_end_and_excludes_start(spark, deliver, out_dir):
    io_fields = {"metric": IO_METRICS[0]}
    deliver("io_rate", [sample(0, 100, **io_fields), sample(60, 30, **io_fields)])
    deliver(
        "io_rate",
        [
            sample(30, 160, delay=90, **io_fields),
            sample(LATER_OFFSET_SECONDS, 0, **io_fields),
        ],
    )
    rates_df = windows.rates_table(spark, out_dir).read()
    assert values(rates_df, "window_end", "n_points", "bytes_per_sec") == [
        (at(minutes=1), 3, 1.5),
        (at(minutes=2), 2, 1.0),
    ]


def test_rollup_rejects_late_rows_and_recovers_from_interruption(
    spark, deliver, drain, out_dir, stopped_at
):
    deliver("metric_rollup", [sample(0, 1), sample(1900, 2), sample(2700, 3)])
    with stopped_at(carried.StateTable, "replace"):
        deliver("metric_rollup", [sample(30, 9), sample(2000, 9), sample(2200, 7)])
    drain("metric_rollup")
    deliver("metric_rollup", [sample(2800, 9)])

    rollups_df = windows.rollups_table(spark, out_dir).read()
    assert values(rollups_df, "n_points", "mean_value", "max_value", "last_value") == [
        (1, 1, 1, 1),
        (3, 4, 7, 3),
    ]
    rejected_rows = values(
        metrics.rejected_table(spark, out_dir).read(), "ts", "reason"
    )
    assert rejected_rows == [
        (at(seconds=s), LATE_ARRIVAL_MESSAGE) for s in (30, 2000, 2800)
    ]
    with pytest.raises(Exception, match="started with windows of 0:30:00"):
        deliver(
            "metric_rollup",
            [sample(LATER_OFFSET_SECONDS, 0)],
            resolution=timedelta(minutes=5),
        )


def test_rate_spans_batches_and_rejects_late_rows(spark, deliver, drain, out_dir):
    io_fields = {"metric": IO_METRICS[0]}
    deliver("io_rate", [sample(s, s, **io_fields) for s in (0, 30, 60, 670)])
    deliver(
        "io_rate",
        [sample(45, 0, **io_fields), sample(45, 0), sample(90, 150, **io_fields)],
    )
    drain("io_rate")

    rates_df = windows.rates_table(spark, out_dir).read()
    assert values(rates_df, "window_end", "n_points", "bytes_per_sec") == [
        (at(minutes=1), 3, 1.0),
        (at(minutes=2), 3, 2.0),
    ]
    rejected_rows = values(
        metrics.rejected_table(spark, out_dir).read(), "ts", "reason"
    )
    assert rejected_rows == [(at(seconds=45), LATE_ARRIVAL_MESSAGE)]


def test_counter_state_persists_across_restarts_and_expires_when_idle(
    spark, deliver, out_dir
):
    large_value = 2**62
    idle_readings = [reading(0, 0, database_name=f"idle{n}") for n in range(9)]
    deliver(
        "counter_delta",
        [reading(0, large_value), reading(120, large_value + 1), *idle_readings],
    )
    deliver(
        "counter_delta",
        [
            reading(60, 5, delay=100),
            reading(120, large_value + 1),
            reading(720, large_value),
        ],
    )
    deliver(
        "counter_delta",
        [reading(1321, 7), reading(1400, 8, delay=601), idle_readings[0]],
    )

    deltas_df = (
        replication.deltas_table(spark, out_dir).read().filter("database_name = 'app'")
    )
    assert values(deltas_df, "ts", "delta_bytes") == [
        (at(), None),
        (at(seconds=120), 1),
        (at(seconds=720), -1),
        (at(seconds=1321), None),
    ]
    assert values(replication.last_readings(spark, out_dir), "cntr_value") == [7]
    reasons = values(
        replication.rejected_readings_table(spark, out_dir).read(), "reason"
    )
    assert reasons == ["landed after its time was settled", "late"]


def test_skewed_counter_deltas_are_correct_across_splits(spark, data_dir, split_groups):
    # Every third reading arrives out of order, after its successor.
    rows = [reading(s, s * s, delay=2 * (s % 3 == 0)) for s in range(1, 300)] * 2
    readings_df = load(spark, data_dir(perf_counters=rows), "perf_counters")
    last_reading_df = (
        readings_df.filter("cntr_value = 4").drop("received_at").distinct()
    )
    accepted_seconds = [s for s in range(2, 300) if s % 3]
    assert values(
        replication.counter_deltas(readings_df, last_reading_df), "ts", "delta_bytes"
    ) == [
        (at(seconds=s), s * s - prev * prev)
        for prev, s in itertools.pairwise(accepted_seconds)
    ]


def test_replica_state_is_buffered_for_delayed_previous_reading(
    spark, deliver, out_dir
):
    deliver(
        "replica_catchup",
        [make_state_record(0), make_state_record(120)],
        [reading(0, 0), reading(120, 180 * 1024)],
    )
    deliver(
        "replica_catchup",
        [make_state_record(LATER_OFFSET_SECONDS)],
        [reading(60, 0, delay=300), reading(LATER_OFFSET_SECONDS, 0)],
    )
    catchup_df = replication.catchup_table(spark, out_dir).read()
    assert values(catchup_df, "ts", "redo_kb_per_sec", "redo_latency_sec") == [
        (at(minutes=2), 3, 3.33)
    ]


def test_slower_feed_watermark_determines_rejected_polls(
    spark, deliver, drain, out_dir
):
    readings = [
        reading(s, 1024 * s) for s in (0, 60, 120, 300, 780, LATER_OFFSET_SECONDS)
    ]
    deliver(
        "replica_catchup",
        [make_state_record(60), make_state_record(60), make_state_record(780)],
        readings,
    )
    deliver(
        "replica_catchup",
        [make_state_record(120), make_state_record(300)],
        [reading(30, 0)],
    )
    drain("replica_catchup")

    catchup_df = replication.catchup_table(spark, out_dir).read()
    assert values(catchup_df, "ts", "redo_kb_per_sec") == [
        (at(seconds=s), 1) for s in (60, 300, 780)
    ]
    assert values(
        replication.rejected_polls_table(spark, out_dir).read(), "feed", "ts", "reason"
    ) == [
        ("perf_counters", at(seconds=30), LATE_ARRIVAL_MESSAGE),
        ("replica_states", at(seconds=120), LATE_ARRIVAL_MESSAGE),
    ]


def test_scoring_recovers_from_interruption_between_output_writes(
    spark, deliver, out_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    idle_samples = [sample(s, 5, instance_id=2) for s in (0, 30, 60)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(forecasts, "publish_gauges", raise_interrupted)
        deliver(
            "forecast_scoring",
            [*idle_samples, *[sample(s, 20) for s in (0, 30, 60, 900)]],
        )
    resent_samples = [sample(930, 20), sample(930, 90, delay=5)]
    deliver(
        "forecast_scoring",
        [
            *resent_samples,
            sample(1831, 20),
            sample(LATER_OFFSET_SECONDS, 0),
            sample(1, 20),
        ],
    )
    rejected_rows = values(
        metrics.rejected_table(spark, out_dir).read(), "ts", "reason"
    )
    assert rejected_rows == [(at(seconds=1), "landed after its time was settled")]

    scores_df = forecasts.scores_table(spark, out_dir).read().filter("instance_id = 1")
    anomaly_results = [
        row[1:] for row in values(scores_df, "ts", "yhat_upper", "is_anomaly")
    ]
    assert anomaly_results == [(None, None)] * 3 + [
        (20, False),
        (20, True),
        (None, None),
    ]
    gauges = dict(
        values(
            read_gauges(spark, f"{out_dir}/forecast_gauges"),
            "series_text",
            "gauge_value",
        )
    )
    assert len(gauges) == 6
    assert gauges[f'{CPU_METRIC}_yhat{{instance_id="2",sql_instance="a"}}'] == 5
    assert gauges[f'{CPU_METRIC}_yhat_upper{{instance_id="1",sql_instance="a"}}'] > 20


def test_scoring_shuffles_only_by_series_key(shuffles_behind):
    assert shuffles_behind("forecast_scoring", "forecast_scores") == {
        tuple(METRIC_SERIES_KEY)
    }


def test_merging_stored_sums_shuffles_only_by_series_key(shuffles_behind):
    assert shuffles_behind("forecast_scoring", "sums") == {tuple(METRIC_SERIES_KEY)}


def test_monitoring_loop_refits_once_per_minute_and_expires_old_parts(
    spark, deliver, out_dir
):
    hour = timedelta(hours=1)
    options = {"model": RollingModel(lookback=hour / 2), "retention": hour}
    deliver(
        "monitoring_loop", [sample(s, s) for s in (0, 30, 60, 90, 120, 675)], **options
    )
    gauge_values = values(
        read_gauges(spark, f"{out_dir}/forecast_gauges"), "gauge_value"
    )
    assert gauge_values == pytest.approx([705] * 3, abs=0.01)
    deliver(
        "monitoring_loop", [sample(LATER_OFFSET_SECONDS, 1, metric="up")], **options
    )
    retained_df = forecasts.retained_samples(spark, out_dir, hour)
    predictions_df = retained_df.filter(retained_df.metric == f"{CPU_METRIC}_yhat")
    assert values(predictions_df, "sample_value") == pytest.approx([90, 150, 705])
    assert retained_df.count() == 6 + 3 * 3

    deliver("monitoring_loop", [sample(2 * LATER_OFFSET_SECONDS, 0)], **options)
    store = forecasts.metric_store(spark, out_dir)
    assert values(store.read(), "metric") == ["up"]
    assert len(store.unused_folders()) == 2


def test_monitoring_loop_shuffles_only_by_series_key(shuffles_behind):
    assert shuffles_behind("monitoring_loop", "metric_store") == {
        tuple(METRIC_SERIES_KEY)
    }


def test_running_job_picks_up_new_files_and_preserves_session_config(
    spark, tmp_path, out_dir
):
    write_rows(
        tmp_path / "perf_counters" / "0.parquet", "perf_counters", [reading(0, 0)]
    )
    sink = Sink(out_dir, every=timedelta(milliseconds=100), state_partitions=1)
    [query] = STREAMING_JOBS["counter_delta"].launch(spark, str(tmp_path), sink)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        query.processAllAvailable()
        # Write to a hidden file and rename it, so the job never reads a partial file.
        hidden_path = tmp_path / "perf_counters" / ".1.parquet"
        write_rows(hidden_path, "perf_counters", [reading(10, 50)])
        hidden_path.rename(hidden_path.with_name("1.parquet"))
        # The first call may return based on a directory listing started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(replication.deltas_table(spark, out_dir).read(), "bytes_per_sec") == [
        5,
        None,
    ]
