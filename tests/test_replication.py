"""Tests for replica catch-up times, commit lag, outages and failover readiness."""

from fleetscope.plans import replication
from fleetscope.plans.replication.catchup import COUNTER_NAMES
from tests.builders import at, read_versioned_table, reading, values

SERVER = {"replicas": [{"group_id": "g", "replica_id": name} for name in "rst"]}


def test_catchup_uses_measured_rates_for_local_replica_only(spark, data_dir):
    counters = [
        reading(second, value, counter_name=name)
        for name in COUNTER_NAMES.values()
        for second, value in [(0, 0), (1, 204_800), (2, 204_800), (4, 0)]
    ]
    states = [
        {"ts": at(seconds=second), "redo_queue_size": 500} for second in (0, 1, 2, 4)
    ]
    states.append(
        {
            "ts": at(seconds=2),
            "replica_id": "s",
            "is_local": False,
            "redo_queue_size": 9,
        }
    )
    input_dir = data_dir(
        fleet_servers=[SERVER], replica_states=states * 2, perf_counters=counters * 2
    )

    report_df = replication.replica_catchup_report(spark, input_dir)
    assert values(
        report_df, "replica_id", "ts", "redo_kb_per_sec", "redo_latency_sec", "stalled"
    ) == [
        ("r", at(seconds=1), 200.0, 2.5, False),
        ("r", at(seconds=2), 0.0, 500.0, True),
        ("r", at(seconds=4), -100.0, -5.0, False),
        ("s", at(seconds=2), 0.0, None, False),
    ]
    assert set(values(report_df, "send_latency_sec", "log_kb_per_sec")) == {
        (None, None)
    }


def test_commit_lag_counts_second_boundaries_and_is_zero_when_unknown(spark, data_dir):
    states = [
        {"ts": at(), "is_primary_replica": True, "last_commit_time": at(seconds=1.1)},
        {
            "ts": at(),
            "replica_id": "s",
            "is_local": False,
            "last_commit_time": at(seconds=0.9),
        },
        {"ts": at(), "replica_id": "t", "is_local": False},
    ]
    input_dir = data_dir(fleet_servers=[SERVER], replica_states=states)
    lag_df = replication.replica_commit_lag(spark, input_dir)
    assert values(lag_df, "replica_id", "secs_behind") == [("s", 1), ("t", 0)]


def test_outage_ends_on_null_state_but_not_on_missing_poll(spark, data_dir):
    down_state = "NOT SYNCHRONIZING"
    states = [
        {"ts": at(minutes=minute), "sync_state": state, "log_send_queue_size": minute}
        for minute, state in [
            (0, down_state),
            (5, down_state),
            (6, None),
            (7, "SYNCHRONIZED"),
            (8, down_state),
        ]
    ]
    outages_df = replication.replica_outage_episodes(
        spark, data_dir(replica_states=states)
    )
    assert values(outages_df, "started_at", "n_polls", "backlog_kb", "outage_sec") == [
        (at(), 2, 6, 360.0),
        (at(minutes=8), 1, None, None),
    ]


def test_login_sync_writes_objects_missing_from_secondary(spark, data_dir, out_dir):
    def make_server(instance_id, role, *logins):
        return {
            "instance_id": instance_id,
            "replicas": [
                {"group_id": "g", "replica_id": str(instance_id), "replica_role": role}
            ],
            "members": [{"kind": "login", "name": name} for name in logins],
        }

    servers = [
        make_server(1, "PRIMARY", "App", "etl"),
        make_server(2, "SECONDARY", "APP", "old"),
    ]
    result_df = replication.replica_login_sync(
        spark, data_dir(fleet_servers=servers), out_dir
    )
    assert values(result_df, "presence", "object_name") == [
        ("both", "app"),
        ("extra", "old"),
        ("missing", "etl"),
    ]
    to_copy_df = read_versioned_table(spark, out_dir, "objects_to_copy")
    assert values(to_copy_df, "secondary_instance_id", "object_name") == [(2, "etl")]


def test_safe_failover_requires_fresh_and_complete_primary_report(spark, data_dir):
    expected = {
        "ready": ("automatic", 2),
        "lagging": ("forced", None),
        "partial": ("forced", None),
        "objecting": ("forced", 2),
        "lost": ("unknown", None),
    }
    modes = {"availability_mode": "SYNCHRONOUS_COMMIT", "failover_mode": "AUTOMATIC"}
    secondary = {"group_id": "g", "replica_role": "SECONDARY", **modes}
    servers = [
        {
            "replicas": [
                {"group_id": "g", "replica_id": "main", "replica_role": "PRIMARY"}
            ]
        },
        {
            "instance_id": 2,
            "replicas": [{**secondary, "replica_id": name} for name in expected],
        },
    ]

    def make_states(replica_id, database_ids, **overrides):
        healthy = {
            "ts": at(),
            "is_local": False,
            "sync_state": "SYNCHRONIZED",
            "log_send_queue_size": 1,
        }
        return [
            {**healthy, "replica_id": replica_id, "group_database_id": db, **overrides}
            for db in database_ids
        ]

    states = [
        *make_states("ready", "dde"),
        *make_states("ready", "de", ts=at(minutes=-1), sync_state=None),
        *make_states("lagging", "d"),
        *make_states(
            "lagging", "e", sync_state="NOT SYNCHRONIZING", log_send_queue_size=None
        ),
        *make_states("partial", "d"),
        *make_states("objecting", "de"),
        *make_states(
            "objecting",
            "e",
            instance_id=2,
            is_local=True,
            sync_state="NOT SYNCHRONIZING",
        ),
        *make_states("lost", "de", ts=at(minutes=-1)),
        *make_states("lost", "de", instance_id=3),
    ]
    input_dir = data_dir(fleet_servers=servers, replica_states=states)
    readiness = values(
        replication.failover_readiness(spark, input_dir),
        "replica_id",
        "failover",
        "unsent_kb",
    )
    assert {row[0]: row[1:] for row in readiness} == expected
    stale_df = replication.failover_readiness(spark, input_dir, as_of=at(minutes=5))
    assert set(values(stale_df, "failover")) == {"unknown"}
