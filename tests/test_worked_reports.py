"""Tests for reports on small inputs, with expected results computed by hand rather than by SQL."""

import math

import pytest

from fleetscope.jobs import BATCH_JOBS
from tests.builders import at, files, index, leaf_stats, reading, sample, values


@pytest.fixture
def report(spark, data_dir):
    """Run a job on the given tables and return the sorted values of the space-separated columns."""

    def run(job_name, columns, **tables):
        return values(BATCH_JOBS[job_name](spark, data_dir(**tables)), *columns.split())

    return run


def rows(fields: str, *records: tuple) -> list[dict]:
    return [dict(zip(fields.split(), record, strict=True)) for record in records]


def test_sample_is_compared_with_previous_band_unless_stale(report):
    # The linear fit of 10, 13, 10 is constant at 11, with squared residuals 1 + 4 + 1.
    last_points = {1: (90, 15), 2: (90, 14), 3: (960, 7), 4: (961, 7)}
    samples = [
        sample(*point, instance_id=instance_id)
        for instance_id, last_point in last_points.items()
        for point in [(0, 10), (30, 13), (30, 2), (60, 10), last_point]
    ]
    upper_bound = pytest.approx(11 + 1.2816 * math.sqrt(6))
    actual = report(
        "band_anomalies",
        "instance_id issued_at yhat_upper side",
        metric_samples=samples,
    )
    assert actual == [
        (1, at(seconds=60), upper_bound, "above"),
        (3, at(seconds=60), upper_bound, "below"),
    ]


def test_asof_grid_forward_fills_for_five_minutes(report):
    samples = [
        sample(0, 1),
        sample(60, 2),
        sample(60, 3),
        sample(100, math.nan),
        sample(601, 4),
    ]
    expected_by_step = {0: 1, 120: 3, 240: 3, 360: 3, 720: 4, 840: 4}
    actual = report("series_asof_grid", "step_ts sample_value", metric_samples=samples)
    assert actual == [
        (at(seconds=step), value) for step, value in expected_by_step.items()
    ]


def test_summary_covers_twelve_hours_and_ignores_trailing_null(report):
    samples = [
        sample(-43_200, 99),
        sample(-43_199, 6),
        sample(-5, 1),
        sample(-5, 2),
        sample(0, None),
    ]
    columns = "n_points mean_value max_value last_ts last_value"
    assert report("series_summary", columns, metric_samples=samples) == [
        (2, 4, 6, at(seconds=-5), 2)
    ]


def test_label_values_count_distinct_servers_and_preserve_case(report):
    label_maps = [
        (1, {"k": "a", "e": ""}),
        (1, {"k": "a"}),
        (2, {"k": "a"}),
        (2, {"k": "A"}),
        (3, None),
    ]
    samples = rows("instance_id label_map", *label_maps)
    assert report(
        "label_values", "label_value n_instances", metric_samples=samples
    ) == [("A", 1), ("a", 2)]


def test_counter_reset_produces_negative_delta(report):
    counters = [
        reading(0, 0),
        reading(0.5, 1024),
        reading(0.5, 1024),
        reading(1024.5, 0),
    ]
    actual = report(
        "counter_delta", "elapsed_sec delta_bytes kb_per_sec", perf_counters=counters
    )
    assert actual == [(0.5, 1024, 2), (1024, -1024, -1 / 1024)]


def test_replica_state_is_reported_once_per_server_listing_the_replica(report):
    replicas = [{"group_id": "g", "replica_id": "r"}]
    servers = rows(
        "instance_id full_name replicas", (2, "b", replicas), (3, "c", replicas)
    )
    states = rows(
        "ts replica_id last_commit_lsn", *[(at(), name, 10**24 + 1) for name in "rrs"]
    )
    columns = "replica_server instance_id last_commit_lsn log_send_queue_size"
    actual = report(
        "replica_status_report", columns, fleet_servers=servers, replica_states=states
    )
    assert actual == [(name, 1, 10**24 + 1, None) for name in "bc"]


def test_damaged_and_future_backups_are_listed_but_do_not_reduce_exposure(report):
    history = rows(
        "backup_id backup_type finish_time is_damaged",
        *[(1, "D", at(hours=-9), False)] * 2,
        (2, "D", at(hours=-1), True),
        (3, "L", at(seconds=-90.9), False),
        (4, "L", at(seconds=1), False),
    )
    latest_backups = report(
        "last_backups", "last_full last_diff last_log n_backups", backup_history=history
    )
    assert latest_backups == [(at(hours=-1), None, at(seconds=1), 4)]

    outcomes = [(1, "DBCC_CHECKDB", 0), (2, "x", 5), (2, "x", 5), (3, "x", None)]
    command_log = rows("command_id command_type error_number", *outcomes)
    columns = "last_full exposure_sec last_good_check n_failed_commands"
    tables = {"db_catalog": [{}], "backup_history": history, "command_log": command_log}
    assert report("recovery_exposure", columns, **tables) == [
        (at(hours=-9), 90, at(), 1)
    ]


def test_connections_join_only_to_sessions_in_same_capture(report):
    connections = rows(
        "session_id auth_scheme", (None, "x"), (1, "NTLM"), (2, "y"), (1, None)
    )
    captures = [
        {
            "sessions": rows("session_id host_name", (1, "web"), (3, "idle")),
            "connections": connections,
        },
        {"capture_id": 2, "sessions": rows("session_id host_name", (2, "other"))},
    ]
    actual = report(
        "session_auth", "connection_no host_name auth_scheme", server_captures=captures
    )
    assert actual == [(2, "web", "NTLM"), (4, "web", None)]


def test_database_space_and_data_file_balance(report):
    db_files = rows(
        "file_id file_type size_pages used_pages allocated_pages modified_pages",
        (1, 0, 512, 384, 100, 30),
        (2, 0, 512, 128, 50, None),
        (3, 1, 64, 64, 50, 20),
    )
    catalog = [{"db_files": db_files}, {"database_name": "bare"}]
    space = report(
        "database_space",
        "n_data_files size_mb used_mb modified_pct is_uniform",
        db_catalog=catalog,
    )
    assert space == [(0, None, None, None, False), (2, 8, 4, 25, True)]
    balance = report(
        "data_file_balance", "file_id share_pct excess_mb", db_catalog=catalog
    )
    assert balance == [(1, 75, 1), (2, 25, -1)]


def test_volumes_are_ranked_by_data_reduction_and_by_size(report):
    def make_volume(volume_id, name, ratio, size=5):
        space = {"data_reduction": ratio, "total_physical": size}
        return {"volume_id": volume_id, "volume_name": name, "space_info": space}

    volumes = [
        make_volume("a", "my-DATA", 4.0),
        make_volume("B", "data", 4.0),
        make_volume("c", "data", 1.0, None),
    ]
    volumes += [
        make_volume("d", "dáta", 1.0),
        make_volume("e", "data", 4.01),
        make_volume("z", "data", None, 6),
    ]
    reduction_ranking = report(
        "poor_reduction_volumes", "array_rank volume_id", storage_volumes=volumes
    )
    assert reduction_ranking == list(enumerate("cBa", 1))
    volumes += [make_volume(volume_id, "log", None) for volume_id in "fghijk"]
    size_ranking = report(
        "top_volumes_by_space", "size_rank volume_id", storage_volumes=volumes
    )
    assert size_ranking == list(enumerate("zBadefghij", 1))


def test_storage_perf_rollup_iops_ranking_and_tagged_volume_report(report):
    perf = rows(
        "resource_id kind ts reads_per_sec writes_per_sec",
        *[("v", "volume", at(), 90, None)] * 2,
        ("v", "volume", at(seconds=1799), 0, 4),
        ("v", "volume", at(seconds=1800), None, 7),
        ("w", "volume", at(), 5, 3),
        ("x", "host", at(), 99, 99),
    )
    columns = (
        "resource_id bucket_start n_samples mean_reads_per_sec mean_writes_per_sec"
    )
    assert report("storage_perf_rollup", columns, storage_perf=perf)[:2] == [
        ("v", at(), 2, 45, 4),
        ("v", at(minutes=30), 1, None, 7),
    ]
    iops_ranking = report(
        "top_volumes_by_iops", "iops_rank resource_id ios_per_sec", storage_perf=perf
    )
    assert iops_ranking == [(1, "w", 8), (2, "v", 7)]

    tag_keys = {"v": "SqlInstance", "w": "sqlinstance", "x": "SqlInstance"}
    volumes = [
        {"volume_id": volume_id, "tag_list": rows("namespace tag_key", ("fleet", key))}
        for volume_id, key in tag_keys.items()
    ]
    columns = "volume_id reads_per_sec writes_per_sec"
    tagged_volumes = report(
        "tagged_volume_report", columns, storage_volumes=volumes, storage_perf=perf
    )
    assert tagged_volumes == [("v", None, 7), ("x", None, None)]


def test_snapshot_exists_only_if_in_latest_array_listing(report):
    history = rows(
        "backup_id instance_id is_snapshot media_description",
        (1, 1, True, "new|origin|extra"),
        (2, 1, True, "old|origin"),
        (3, 9, True, "new|"),
        (4, 1, False, "new|origin"),
    )
    listings = files(
        "snapshot_json", *[{"items": [{"name": name}]} for name in ("old", "new")]
    )
    columns = "backup_id host_name instance_name array_name snapshot_exists"
    tables = {
        "backup_history": history,
        "fleet_servers": [{}],
        "landed_files": listings,
    }
    assert report("snapshot_backup_lookup", columns, **tables) == [
        (1, "host", "MSSQLSERVER", "origin", True),
        (2, "host", "MSSQLSERVER", "origin", False),
        (3, None, None, None, False),
    ]


def test_transfer_completes_at_first_poll_with_full_progress_and_valid_timestamp(
    report,
):
    polls = [
        (1, "2024-02-30T00:00:00Z"),
        (1, "2024-04-01T00:00:00Z"),
        (1, "2024-04-02T00:00:00Z"),
        (0.5, None),
    ]
    payloads = [
        {"items": rows("name progress completed", ("s", *poll))} for poll in polls
    ]
    columns = "n_polls last_progress first_complete_poll completed_at"
    actual = report(
        "snapshot_transfer_completion",
        columns,
        landed_files=files("transfer_json", *payloads),
    )
    assert actual == [(4, 0.5, at(minutes=2), at())]


def test_revisions_are_compared_in_numeric_order(report):
    specs = {
        10: {"image": "B", "env": {"new": "", "gone": None, "same": "1"}},
        9: {"image": "b", "env": {"gone": "x", "same": "1"}},
    }
    items = [
        {"metadata": {"name": "d", "revision": n}, "spec": spec}
        for n, spec in specs.items()
    ]
    columns = "setting_name previous_revision change_kind old_value new_value"
    listing = files("deployment_json", {"items": items})
    assert report("deployment_revision_changes", columns, landed_files=listing) == [
        ("env.gone", 9, "removed", "x", None),
        ("env.new", 9, "added", None, ""),
        ("image", 9, "changed", "b", "B"),
    ]


def test_json_with_trailing_data_does_not_replace_last_valid_listing(report):
    web_service = {
        "metadata": {"name": "web"},
        "spec": {"clusterIP": "None", "ports": [{"port": 80}, {"port": 443}]},
        "status": {"loadBalancer": {"ingress": [{"ip": "first"}, {"ip": "last"}]}},
    }
    # The malformed payloads are synthetic.
    malformed = [
        '{"items":[]}' + suffix for suffix in (',"kind":"List"', ",1", "]", ',"1"] x')
    ]
    listings = files(
        "service_json",
        {"items": [web_service, {"metadata": {"name": "bare"}}]},
        *malformed,
    )
    columns = "service_name port_no port cluster_ip external_ip"
    assert report("service_endpoints", columns, landed_files=listings) == [
        ("bare", 0, None, None, None),
        ("web", 1, 80, "None", "last"),
        ("web", 2, 443, "None", "last"),
    ]


def test_job_freshness_requires_enabled_job_with_success_in_past_week(report):
    jobs = rows(
        "name enabled last_run_outcome last_run_date",
        ("DBA - commandlog cleanup", True, "Succeeded", at(days=-7)),
        ("DatabaseIntegrityCheck - SYSTEM_DATABASES", False, "Succeeded", at()),
        (
            "DatabaseIntegrityCheck - USER_DATABASES",
            True,
            "Succeeded",
            at(days=-7, seconds=-1),
        ),
    )
    servers = [{"agent_jobs": jobs}, {"instance_id": 2, "install_date": at(days=-7)}]
    actual = report(
        "job_freshness", "instance_id required_job result", fleet_servers=servers
    )
    assert [result for *_, result in actual] == ["pass"] + ["fail"] * 3 + ["skip"] * 4


def test_reports_database_names_with_empty_or_colliding_file_names(report):
    names = [
        ("q/a]", False),
        ("QA] ", True),
        ("??", False),
        ("*", True),
        ("m", True),
        ("M", True),
    ]
    columns = "safe_name problem n_databases name_list"
    actual = report(
        "database_name_collisions",
        columns,
        db_catalog=rows("database_name is_system", *names),
    )
    assert actual == [("", "empty", 1, "[??]"), ("QA]", "clash", 2, "[QA]] ], [q/a]]]")]


def test_work_order_treats_null_sizes_as_smallest_and_breaks_ties_by_name(report):
    db_files = rows("file_type size_pages", (0, 8))
    catalog = rows(
        "database_name db_files log_mb_since_backup",
        ("a", db_files, 1.0),
        ("b", None, 2.0),
        ("Z", db_files, None),
        ("tempdb", db_files, 9.0),
    )
    columns = "database_name by_name by_size_asc by_size_desc by_log_desc"
    actual = report("database_work_order", columns, db_catalog=catalog)
    assert actual == [("Z", 1, 2, 1, 3), ("a", 2, 3, 2, 2), ("b", 3, 1, 3, 1)]


def test_fragmentation_is_max_of_leaf_level_stats_per_partition(report):
    stats = [
        leaf_stats(1, 5, 10),
        leaf_stats(1, 0.5, 10),
        {**leaf_stats(1, 99), "index_level": 1},
        leaf_stats(2, None, 7),
    ]
    columns = "index_id fragmentation_class extended_info"
    format_info = "<ExtendedInfo><PageCount>{}</PageCount>{}</ExtendedInfo>".format
    assert report(
        "index_fragmentation", columns, db_objects=[{"physical_stats": stats}]
    ) == [
        (1, "Medium", format_info(20, "<Fragmentation>5.00</Fragmentation>")),
        (2, None, format_info(7, "")),
    ]


def test_maintenance_targets_exclude_disabled_index_and_its_statistic(report):
    table = {
        "index_list": [index(1), index(2, is_disabled=True), index(3)],
        "physical_stats": [leaf_stats(1, 0, partition=n) for n in (1, 2, 2)],
        "stats_list": rows("stats_id stats_name", (1, "s1"), (2, "s2"), (4, "s4")),
    }
    columns = "target_id partition_number target_kind stats_name partition_count"
    assert report("maintenance_targets", columns, db_objects=[table]) == [
        (1, 1, "index", "s1", 2),
        (1, 2, "index", "s1", 2),
        (3, None, "index", None, None),
        (4, None, "statistic", "s4", None),
    ]


def test_handwritten_selector_is_parsed_and_validated(report):
    servers = [{"database_selector": "user_databases,\r\n -[x]]y] ,APP,,a%,tempdb"}]
    columns = "rule_position is_include rule_scope pattern selector_valid"
    assert report("selector_rules", columns, fleet_servers=servers)[:4] == [
        (1, True, "user", "%", False),
        (2, False, "name", "x]y", False),
        (3, True, "name", "APP", False),
        (4, True, "name", "", False),
    ]
    tables = {"fleet_servers": servers, "db_catalog": [{}, {"database_name": "tempdb"}]}
    assert report("unknown_selector_names", "name_list", **tables) == [
        "[tempdb], [x]]y]"
    ]
