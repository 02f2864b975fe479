"""Tests for inventory updates, snapshot expiry and performance reports. Malformed files are synthetic."""

import bisect
from datetime import timedelta

from fleetscope.plans import storage
from tests.builders import read_growing_table, at, files, read_versioned_table, values
from tests.comparison import run_sql


def test_refresh_upserts_into_existing_inventory(spark, data_dir, out_dir):
    volumes = [
        {"volume_id": "a"},
        {"volume_id": "b", "space_info": {"total_physical": 5}},
    ]
    first_batch = files(
        "volume_json", {"items": [{"id": "b", "name": "new"}, {"name": "lost"}]}, "{"
    )
    storage.volume_inventory_refresh(
        spark, data_dir(storage_volumes=volumes, landed_files=first_batch), out_dir
    )
    rejected_df = read_growing_table(spark, out_dir, "rejected_volume_listings")
    assert values(rejected_df, "landing_id", "reason") == [
        (1, "no id"),
        (2, "not valid JSON"),
    ]

    input_dir = data_dir(
        landed_files=files("volume_json", {"items": [{"id": "c"}]}, first_id=3)
    )
    for _ in range(2):
        inventory_df = storage.volume_inventory_refresh(spark, input_dir, out_dir)
        assert values(inventory_df, "volume_id", "volume_name", "total_physical") == [
            ("a", "data", None),
            ("b", "new", None),
            ("c", None, None),
        ]


def test_tag_requests_apply_in_order_and_are_idempotent(spark, data_dir, out_dir):
    def make_request(action, *ids):
        return {
            "action": action,
            "namespace": "n",
            "key": "k",
            "value": "v",
            "resource_ids": ids,
        }

    requests = [
        make_request("set", "a", "b", "gone"),
        make_request("remove", "a"),
        make_request("rename", "b"),
    ]
    input_dir = data_dir(
        storage_volumes=[{"volume_id": "a"}, {"volume_id": "b"}],
        landed_files=files("tag_json", *requests, {"action": "set", "namespace": "n"}),
    )
    for _ in range(2):
        tags_df = storage.volume_tag_apply(spark, input_dir, out_dir)
        assert values(tags_df, "volume_id", "tag_value") == [("b", "v")]
    rejected_df = read_growing_table(spark, out_dir, "rejected_tag_requests")
    assert values(rejected_df, "landing_id", "reason") == [
        (3, "unknown action"),
        (4, "no key"),
    ]


def test_snapshot_with_invalid_timestamp_never_expires(spark, data_dir, out_dir):
    timestamps = {
        "edge": "2024-03-02T00:00:00Z",
        "old": "2024-03-01T23:59:59Z",
        "undated": "long ago",
    }
    payload = {
        "items": [
            {"id": name, "created": created} for name, created in timestamps.items()
        ]
    }
    input_dir = data_dir(landed_files=files("snapshot_json", payload, '{"items": ['))
    storage.snapshot_expiry_job(spark, input_dir, out_dir)
    expired_df = read_versioned_table(spark, out_dir, "expired_snapshots")
    assert values(expired_df, "snapshot_id", "age_days") == [("old", 30)]
    rejected_df = read_versioned_table(spark, out_dir, "rejected_snapshots")
    assert values(rejected_df, "landing_id", "reason") == [
        (1, "unreadable time"),
        (2, "not valid JSON"),
    ]


def test_hot_periods_applies_time_range_resolution_and_name_filter(spark, data_dir):
    perf_rows = [{"ts": at(seconds=s), "reads_per_sec": s} for s in (-1, 0, 20, 30, 60)]
    perf_rows.append(
        {"resource_id": "w", "resource_name": "other", "ts": at(), "reads_per_sec": 999}
    )
    hot_periods_df = storage.hot_periods(
        spark,
        data_dir(storage_perf=perf_rows),
        at(),
        at(minutes=1),
        timedelta(seconds=30),
        "V*",
    )
    assert values(hot_periods_df, "hot_rank", "bucket_start", "mean_value") == [
        (1, at(seconds=30), 30.0),
        (2, at(), 10.0),
    ]


def test_percentile_rank_error_is_within_one_percent(spark, sample_dir):
    exact_sql = """
        SELECT coalesce(array_name, '') AS name, list_sort(list(usec_per_read_op)) AS latencies
        FROM (SELECT DISTINCT * FROM storage_perf)
        WHERE kind = 'volume' AND reads_per_sec > 0 AND usec_per_read_op IS NOT NULL
        GROUP BY ROLLUP (array_name) ORDER BY name
    """
    groups = run_sql(exact_sql, sample_dir).to_pylist()
    report_df = storage.storage_latency_percentiles(spark, sample_dir)
    rows = values(
        report_df, "array_name", "row_scope", "n_samples", "p50", "p95", "p99"
    )
    for (name, scope, n, *estimates), group in zip(rows, groups, strict=True):
        latencies = group["latencies"]
        assert (name, scope, n) == (
            group["name"],
            "array" if name else "fleet",
            len(latencies),
        )
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = latencies.index(estimate) + 1
            max_rank = bisect.bisect_right(latencies, estimate)
            assert min_rank - 0.01 * n - 1 <= q * n <= max_rank + 0.01 * n + 1
