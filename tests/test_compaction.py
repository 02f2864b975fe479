"""Tests for compacting closed daily partitions, including interruptions and concurrent writes."""

import math
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.functions.times import instant, utc_date
from fleetscope.plans import metrics
from fleetscope.sources import samples
from fleetscope.sources.samples import SampleStore
from fleetscope.sources.store import VersionedTable, numbered_part_name
from tests.builders import at, values

TODAY = date(2024, 4, 1)


@pytest.fixture
def store(spark, out_dir):
    return SampleStore(spark, out_dir)


def collect(
    store: SampleStore, part_number: int, ids: range, day_offsets: list[int]
) -> None:
    """Append a part with `ids` as sample values, dated round-robin `day_offsets` days ago."""
    days_ago = F.lit(day_offsets)[(F.col("id") % len(day_offsets)).cast("int")]
    ts = F.timestamp_seconds(
        F.unix_seconds(instant(at())) - 86_400 * days_ago + F.col("id")
    )
    df = store.parts.spark.range(ids.start, ids.stop, numPartitions=2).select(
        (F.col("id") % 7 == 0).cast("bigint").alias("instance_id"),
        F.lit("up").alias("metric"),
        F.lit(["", "a=Z", "a=é", "a=z", ""])[(F.col("id") % 5).cast("int")].alias(
            "labels"
        ),
        ts.alias("ts"),
        F.col("id").cast("double").alias("sample_value"),
        ts.alias("received_at"),
        utc_date(ts).alias("day"),
    )
    store.parts.add(numbered_part_name(part_number), df)


def files_for_day(store: SampleStore, day: str) -> list[Path]:
    paths = [Path(uri.removeprefix("file://")) for uri in store.read().inputFiles()]
    return sorted(path for path in paths if path.parent.name == f"day={day}")


def test_closed_partitions_are_compacted_into_sorted_files(spark, store, out_dir):
    for number in range(3):
        collect(
            store,
            number,
            range(5000 * number, 5000 * (number + 1)),
            [0, 2, 1, 1, 1, 1, 1, 1],
        )
    rows_before = values(store.read(), *store.read().columns)
    today_files = files_for_day(store, str(TODAY))
    report = metrics.metric_store_compaction(spark, out_dir, max_rows=1000).collect()

    assert values(store.read(), *store.read().columns) == rows_before
    assert files_for_day(store, str(TODAY)) == today_files
    expected = {}
    for day in ("2024-03-30", "2024-03-31"):
        files = [pq.read_table(file).to_pylist() for file in files_for_day(store, day)]
        rows = [
            (*tuple(row.values())[:4], n)
            for n, file in enumerate(files, 1)
            for row in file
        ]
        assert rows == sorted(rows) and max(map(len, files)) <= 1000
        assert len(files) <= 2 * math.ceil(len(rows) / 1000)
        for *series, _, number in rows:
            expected.setdefault((day, *series), []).append(number)
    assert {
        (str(row.sample_date), *row[1:4]): (
            row.n_samples,
            row.first_file,
            row.last_file,
        )
        for row in report
        if row.is_closed
    } == {
        key: (len(file_nums), file_nums[0], file_nums[-1])
        for key, file_nums in expected.items()
    }
    assert {row.first_file for row in report if not row.is_closed} == {None}

    uncommitted_dir = Path(store.parts.live_folders()[-1]).with_name(
        f"write={numbered_part_name(3)}~x"
    )
    uncommitted_dir.mkdir()
    unused_dirs = store.unused_folders()
    assert len(unused_dirs) == 3 * 2 and not any(
        str(TODAY) in path for path in unused_dirs
    )
    assert store.compact(TODAY, 1000) == []
    assert store.compact(TODAY, 50_000) == ["2024-03-30", "2024-03-31"]
    assert len(files_for_day(store, "2024-03-31")) == 1 and store.read().count() == len(
        rows_before
    )


def test_rows_per_read_task_stay_bounded_for_large_partitions(
    spark, store, small_tasks, monkeypatch
):
    rows_per_task = []
    original_sort = samples._in_sorted_ranges

    def sort_spy(rows, *sizes):
        rows_per_task.extend(
            values(rows.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_sort(rows, *sizes)

    monkeypatch.setattr(samples, "_in_sorted_ranges", sort_spy)
    n_rows = 2 * small_tasks
    rows_per_part = small_tasks // spark.sparkContext.defaultParallelism
    for part_number, start in enumerate(range(0, n_rows, rows_per_part)):
        collect(store, part_number, range(start, start + rows_per_part), [30])
    store.compact(TODAY, 1000)

    assert sum(rows_per_task) == n_rows and max(rows_per_task) <= rows_per_part
    assert values(store.read_with_files().dropna(), "sample_value") == list(
        range(n_rows)
    )


def test_interruptions_and_concurrent_writes_do_not_lose_or_duplicate_rows(
    store, stopped_at, monkeypatch
):
    assert store.compact(TODAY, 1000) == [] and store.read().isEmpty()
    collect(store, 0, range(30), [0, 1, 2])
    for failure_point in [
        (samples, "require_same_rows"),
        (VersionedTable, "publish_note"),
    ]:
        with stopped_at(*failure_point):
            store.compact(TODAY, 1000)
        assert values(store.read(), "sample_value") == list(range(30))

    snapshot = store.read()
    with monkeypatch.context() as patch:
        patch.setattr(
            samples,
            "require_same_rows",
            lambda *_, **__: collect(store, 1, range(30, 40), [0, 1]),
        )
        assert store.compact(TODAY, 1000) == ["2024-03-30", "2024-03-31"]
    assert values(snapshot, "sample_value") == list(range(30))
    assert values(store.read(), "sample_value") == list(range(40))

    assert store.compact(date(2024, 4, 2), 1000) == ["2024-03-31", "2024-04-01"]
    collect(store, 2, range(40, 45), [2])
    assert values(store.read(), "sample_value") == list(range(45))
    assert len(files_for_day(store, "2024-03-31")) == 1


def test_retention_expires_compacted_and_uncompacted_partitions(
    spark, store, out_dir, stopped_at
):
    collect(store, 0, range(8), [0, 1, 2, 3])
    store.compact(date(2024, 3, 30), 1000)
    collect(store, 1, range(8, 10), [3, 4])
    with stopped_at(VersionedTable, "publish_note"):
        store.expire(TODAY)
    assert values(store.read(), "sample_value") == list(range(10))

    metrics.metric_store_compaction(spark, out_dir, retention=timedelta(hours=36))
    assert values(store.read(), "sample_value") == [0, 1, 2, 4, 5, 6]
    expired_dirs = {str(path) for path in Path(out_dir).rglob("day=2024-03-2?")}
    assert len(expired_dirs) == 4 and expired_dirs <= set(store.unused_folders())
    assert store.expire(date(2024, 3, 30)) == []

    collect(store, 2, range(10, 12), [3, 0])
    assert store.expire(date(2024, 3, 30)) == ["2024-03-29"]
    assert values(store.read(), "sample_value") == [0, 1, 2, 4, 5, 6, 11]
