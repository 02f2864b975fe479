"""Tests for memory, disk and host diagnostics."""

import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fleetscope.kernels import sumsets
from fleetscope.plans import diagnostics
from fleetscope.plans.diagnostics.object_sums import compute_pair_sums
from fleetscope.sources.tables import load
from tests.builders import at, files, read_versioned_table, values


def test_write_size_is_zero_without_write_stalls(spark, data_dir):
    stats = {
        "database_name": "app",
        "file_id": 1,
        "num_of_reads": 4,
        "io_stall_read_ms": 10,
        "num_of_bytes_read": 4096,
        "num_of_writes": 2,
        "io_stall_write_ms": 0,
        "num_of_bytes_written": 1024,
        "io_stall": 10,
    }
    input_dir = data_dir(
        server_captures=[{"file_stats": [stats]}],
        db_catalog=[
            {"db_files": [{"file_id": 1, "physical_name": "/mnt/data/app.mdf"}]}
        ],
    )
    report_df = diagnostics.drive_latency_report(spark, input_dir)
    assert values(report_df, *report_df.columns) == [
        (1, "/m", 1, 2, 0, 1, 1024, 0, 853)
    ]
    by_folder_df = diagnostics.drive_latency_report(spark, input_dir, by_folder=True)
    assert values(by_folder_df, "drive") == ["/mnt/data"]


def test_stores_all_processes_and_rejects_malformed_lines(spark, data_dir, out_dir):
    listing = (
        "USER PID\nroot 1 0.5 9 a b c d e f init\r\n\ndb 2 7 1.0 a b c d e f sh  -c x"
    )
    input_dir = data_dir(
        landed_files=files("process_text", "old 9 99 99 a b c d e f x", listing, "")
    )
    top_df = diagnostics.fleet_top_processes(spark, input_dir, out_dir, k=1)
    assert values(top_df, "ranked_by", "command") == [
        ("cpu", "sh  -c x"),
        ("memory", "init"),
    ]
    assert values(read_versioned_table(spark, out_dir, "processes"), "host", "pid") == [
        ("origin", 1),
        ("origin", 2),
    ]
    rejected_df = read_versioned_table(spark, out_dir, "rejected_process_lines")
    assert values(rejected_df, "landing_id", "position", "content") == [
        (2, 1, "USER PID")
    ]


def test_search_terms_match_literally(spark, data_dir):
    log = "2024-03-31 10:00:00.000 100% (FULL)\n2024-03-31 11:00:00.000 100 full"
    input_dir = data_dir(landed_files=files("log_text", log))
    assert values(diagnostics.log_search(spark, input_dir, ["% (full"]), "line_no") == [
        1
    ]


def brute_force_pair_total(numbers):
    pairs = list(itertools.combinations(Counter(numbers).items(), 2))
    return sum((x + y) * n * m for (x, n), (y, m) in pairs) if pairs else None


@pytest.mark.parametrize("task_size", [1, 50, 10**6])
def test_pair_sums_match_brute_force_for_any_task_size(spark, data_dir, task_size):
    databases = {
        "one": [5],
        "two": [5, 6],
        "worked": [1, 2, 3],
        "dense": random.Random(0).sample(range(-8, 12), 11),
        "huge": [2**63 - n for n in (1, 2, 3, 5, 8)] + [-(2**63)],
    }
    objects = [
        {"database_name": name, "object_id": i}
        for name, ids in databases.items()
        for i in ids
    ]
    result_df = compute_pair_sums(
        load(spark, data_dir(db_objects=objects), "db_objects"), task_size
    )

    expected = []
    for name, ids in sorted(databases.items()):
        sums = [
            a + b + c for a, b, c in itertools.product(ids, repeat=3) if a < b and a < c
        ]
        expected.append(
            (name, brute_force_pair_total(ids), brute_force_pair_total(sums))
        )
    assert expected[-1] == ("worked", 12, 116)
    assert (
        values(result_df, "database_name", "pair_total", "expanded_total") == expected
    )


def test_sums_exceeding_batch_size_are_counted_in_multiple_passes(monkeypatch):
    monkeypatch.setattr(sumsets, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(sumsets, "SUMS_AT_ONCE", 7)
    ids = sorted(random.Random(1).sample(range(-30, 60), 20))
    counts = Counter(
        a + b + c for a, b, c in itertools.product(ids, repeat=3) if a < b and a < c
    )
    powers = [(0, 0), (0, 1), (1, 1), (1, 2)]
    expected = [sum(v**p * c**q for v, c in counts.items()) for p, q in powers]
    actual = sumsets.range_moments([np.array(ids)] * 3, range(3), [3] * 3)
    assert actual.map(int).sum().tolist() == expected


def test_range_moments_does_not_materialize_all_id_pairs():
    ids = np.arange(0, 4000 * 7, 7)
    tracemalloc.start()
    sumsets.range_moments([ids], [2000], [4000])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 << 20
