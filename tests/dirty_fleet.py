"""Random synthetic fleet data for tests, including deliberately malformed files.

Values are drawn from short lists of edge cases, so ties, nulls and duplicates are common. The
data is skewed: server 1 holds about half of all rows.
"""

import itertools
import json
import math
import random

from fleetscope.defaults import CPU_METRIC, IO_METRICS, WAIT_METRICS
from fleetscope.plans.compliance.standard import (
    DEFAULT_SETTINGS,
    SETTING_RULES,
    Requirements,
)
from fleetscope.plans.replication.catchup import COUNTER_NAMES
from tests.builders import INDEX_FLAGS, at

DATABASE_NAMES = [
    "master",
    "tempdb",
    "app",
    "App",
    "app_1",
    "appX1",
    "a.b",
    "x]y",
    "q/a",
    "qa ",
    "??",
    "é",
    "n" * 120,
]
DATABASE_ITEMS = [
    "%",
    "app%",
    "APP_1",
    "[a.b]",
    "[x]]y]",
    "É",
    "%\\%",
    "gone",
    "tempdb",
    "[",
    "",
    "[]",
    " app",
]
KEYWORDS = [
    "ALL_DATABASES",
    "system_databases",
    "USER_DATABASES",
    "Availability_Group_Databases",
]
INDEX_ITEMS = [
    "all_indexes",
    "app.%.%",
    "%.dbo.[t.1].%",
    "%.%.%.ix_1",
    "[x]]y].%.T_2",
    "a.b",
    "%..%",
]
FILEGROUP_ITEMS = [
    "all_filegroups",
    "app.%",
    "%.Primary",
    "%.[f.1]",
    "[x]]y].é",
    "%.%",
    "%.f.1",
]
FLAGS = [True, True, False, None]
DELAYS = [0, 5, 5, 90, 599, 600, 601, 4000, -30]
LSN = 10**24


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, options, most=4):
        """Sample up to ``most`` options without replacement, or occasionally return None."""
        options = list(options)
        count = self.randint(0, min(most, len(options)))
        return None if self.random() < 0.1 else self.sample(options, count)

    def each(self, options, factory, most=4):
        sampled = self.some(options, most)
        return sampled and [factory(option) for option in sampled]

    def mapping(self, keys, options):
        sampled = self.some(keys)
        return (
            None if sampled is None else {key: self.choice(options) for key in sampled}
        )

    def server(self):
        return self.pick(1, self.randint(1, 14))

    def database(self):
        return {
            "instance_id": self.server(),
            "database_name": self.pick("app", self.choice(DATABASE_NAMES)),
        }

    def repeated(self, rows, *key_cols):
        """Deduplicate rows by key, then append exact duplicates of a 20% sample."""
        unique_rows = list(
            {tuple(row[column] for column in key_cols): row for row in rows}.values()
        )
        return unique_rows + self.sample(unique_rows, len(unique_rows) // 5)

    def arrival(self, ts):
        return {"ts": ts, "received_at": ts + (at(seconds=self.choice(DELAYS)) - at())}

    def selector(self, items):
        sampled = self.some(items, 3)
        terms = [self.pick("", "", "-") + item for item in sampled or []]
        return None if sampled is None else self.pick(",", " , ", ",\r\n").join(terms)


def generate_dirty_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    database_keys = {(rng.server(), rng.choice(DATABASE_NAMES)) for _ in range(200)} | {
        (1, f"t{n}") for n in range(60)
    }
    object_keys = {(*rng.database().values(), rng.randint(-3, 14)) for _ in range(400)}
    return {
        "fleet_servers": [_server(rng, instance_id) for instance_id in range(1, 14)],
        "server_captures": [_capture(rng, capture_id) for capture_id in range(30)],
        "db_catalog": [_database(rng, *key) for key in sorted(database_keys)],
        "db_objects": [_object(rng, *key) for key in sorted(object_keys)],
        "replica_states": rng.repeated(
            [_state(rng) for _ in range(900)],
            "instance_id",
            "ts",
            "replica_id",
            "group_database_id",
        ),
        "perf_counters": rng.repeated(
            [_reading(rng) for _ in range(900)],
            "instance_id",
            "database_name",
            "counter_name",
            "ts",
        ),
        "metric_samples": [_sample(rng) for _ in range(4000)],
        "command_log": rng.repeated(
            [_command(rng) for _ in range(300)],
            "instance_id",
            "command_id",
            "record_type",
        ),
        "backup_history": rng.repeated(
            [_backup(rng, n) for n in range(700)], "backup_id"
        ),
        "storage_volumes": [_volume(rng, n) for n in range(30)],
        "storage_perf": rng.repeated(
            [_perf(rng) for _ in range(500)], "resource_id", "ts"
        ),
        "landed_files": [
            _file(rng, n, kind)
            for n, kind in enumerate(
                [*_ITEM_GENERATORS, *_LINES, *_DOC_GENERATORS] * 60
            )
        ],
        "db_filegroups": [
            {
                "filegroup_id": filegroup_id,
                **rng.database(),
                "filegroup_name": rng.pick("PRIMARY", "primary", "f.1", "É", "50%"),
                "filegroup_type": rng.pick("FG", "FG", "FD", "FX", None),
            }
            for filegroup_id in range(400)
        ],
        "check_policies": [
            {
                "instance_id": instance_id,
                "filegroup_selector": rng.selector(FILEGROUP_ITEMS),
                "object_selector": rng.selector(["ALL_OBJECTS", *INDEX_ITEMS[1:]]),
            }
            for instance_id in range(3, 15)
        ],
    }


def _server(rng: _RandomDataGenerator, instance_id: int) -> dict:
    requirements = Requirements()
    setting_values = [
        None,
        "",
        "1",
        " 1 ",
        "8",
        "-5",
        "+7",
        "1e9",
        "524288",
        "TRUE",
        "running",
        "a@b.org",
        "1\n",
    ]
    members = itertools.product(
        ["login", "drive", "Procedure"], ["c", "D", "indexoptimize", "É", "é "]
    )
    jobs = [
        *requirements.jobs,
        "x " + requirements.jobs[0].upper(),
        requirements.jobs[1] + " ",
    ] * 2
    directories = ["/a", "/b", "C:\\c", "", "/a"]
    return {
        "instance_id": instance_id,
        "full_name": f"host{instance_id}" + rng.pick("", "\\", "\\one", "\\one\\two"),
        "major_version": rng.randint(10, 14),
        "edition": rng.pick(2, 3, 3, 5, 8),
        "install_date": rng.pick(None, at(days=-7), at(days=-8)),
        "cluster_name": rng.pick(None, "", "c_"),
        "replicas": rng.each(
            "rst",
            lambda replica_id: {
                "replica_id": replica_id,
                "group_id": rng.pick("g", "h"),
                "group_name": rng.pick("ag_1", "AGx1"),
                "replica_role": rng.pick(
                    "PRIMARY", "SECONDARY", "SECONDARY", "primary", None
                ),
            },
        ),
        "settings": rng.each(
            [rule.setting_name for rule in SETTING_RULES],
            lambda name: {"name": name}
            | {
                f"{field}_value": rng.choice(setting_values)
                for field in ("configured", "running", "recommended")
            },
            most=14,
        ),
        "declared": rng.mapping([*DEFAULT_SETTINGS, "PowerPlan"], setting_values),
        "members": rng.each(
            [*members] * 2, lambda m: {"kind": m[0], "name": m[1]}, most=12
        ),
        "trace_flags": rng.pick(
            None, "", "3226", " 1117 ,,834,834", "1118,3226, 03226"
        ),
        "agent_jobs": rng.each(
            jobs,
            lambda name: {
                "name": name,
                "enabled": rng.choice(FLAGS),
                "last_run_outcome": rng.pick("Succeeded", "SUCCEEDED", "Failed", None),
                "last_run_date": rng.pick(None, at(days=-7), at(days=-8), at()),
            },
            most=10,
        ),
        "database_selector": (
            rng.selector(KEYWORDS * 3 + DATABASE_ITEMS)
            if instance_id > 1
            else "t1%,%,-[a.b]"
        ),
        "group_selector": rng.selector(
            ["all_availability_groups", "ag_1", "[agx1]", "%1", "%1", ""]
        ),
        "index_selector": (
            rng.selector(INDEX_ITEMS)
            if instance_id > 1
            else "%.%.%.ix_1,%.%.%,-%.%.[t.1]"
        ),
        "backup_dirs": rng.some(directories, 2) if instance_id > 1 else ["/a", "C:\\c"],
        "mirror_dirs": rng.some(directories, 2) if instance_id > 1 else ["/m", "/n"],
        "backup_files": rng.pick(None, None, 0, 2, 3, 64, 66) if instance_id > 1 else 4,
        "cleanup_hours": rng.pick(None, 0, 12, 14) if instance_id > 1 else 12,
    }


def _capture(rng: _RandomDataGenerator, capture_id: int) -> dict:
    def make_memory_node() -> str:
        sizes_xml = "".join(
            f"<{name}>{rng.pick('7', '-1', 'n/a', '1.5', '', '9' * 20)}</{name}>"
            for name in rng.some(["ReservedMemory", "AWEMemory", "AWEMemory"]) or []
        )
        return f'<MemoryNode id="{rng.randint(0, 9)}">{sizes_xml}</MemoryNode>'

    def make_ring_buffer_event(_) -> dict:
        monitor = rng.pick(
            "", "<ResourceMonitor><Notification>LOW</Notification></ResourceMonitor>"
        )
        content = monitor + make_memory_node() + rng.pick("", make_memory_node())
        xml = f'<Record id="{rng.pick(1, "x")}" type="t">{content}</Record>'
        return {
            "ring_buffer_type": rng.pick(
                *["RING_BUFFER_RESOURCE_MONITOR"] * 4, "other", None
            ),
            "ticks": rng.pick(None, 5, 10**9),
            "record": rng.pick(
                xml, xml, xml, xml[: rng.randrange(len(xml))], xml + "<", None
            ),
        }

    size_fields = [
        "pages",
        "virtual_memory_committed",
        "shared_memory_committed",
        "awe_allocated",
    ]
    counters = [
        "num_of_reads",
        "num_of_writes",
        "num_of_bytes_read",
        "num_of_bytes_written",
    ]
    counters += ["io_stall_read_ms", "io_stall_write_ms", "io_stall"]
    return {
        "capture_id": capture_id,
        "instance_id": rng.server(),
        "captured_at": at(hours=rng.randint(-2, 0)),
        "ms_ticks": rng.pick(None, 1000, 1000),
        "total_physical_memory_kb": rng.pick(None, 1023, 3 * 2**20 - 1),
        "memory_clerks": rng.each(
            range(9),
            lambda n: {"clerk_id": n}
            | {f"{s}_kb": rng.pick(*[0, 600] * 4, None) for s in size_fields},
            most=9,
        ),
        "buffer_pages": rng.each(
            range(600),
            lambda _: {
                "database_name": rng.pick("a", "A", None),
                "file_id": rng.pick(1, 1, 1, None),
            },
            most=600,
        ),
        "file_stats": rng.each(
            itertools.product(DATABASE_NAMES[:4], [1, 2]),
            lambda key: {"database_name": key[0], "file_id": key[1]}
            | {counter: rng.pick(0, 3, 10) for counter in counters},
        ),
        "ring_buffer": rng.each(range(9), make_ring_buffer_event, most=9),
        "sessions": rng.each(
            range(4), lambda n: {"session_id": n, "host_name": rng.pick("h", None)}
        ),
        "connections": rng.each(
            range(5), lambda _: {"session_id": rng.pick(None, 1, 2, 9)}
        ),
    }


def _database(rng: _RandomDataGenerator, instance_id: int, database_name: str) -> dict:
    page_columns = ["used_pages", "allocated_pages", "modified_pages"]
    return {
        "instance_id": instance_id,
        "database_name": database_name,
        "state_desc": rng.pick(*["ONLINE"] * 12, "online", None),
        "user_access": rng.pick("MULTI_USER", "MULTI_USER", "SINGLE_USER", None),
        "recovery_model": rng.pick(
            "FULL", "FULL", "BULK_LOGGED", "SIMPLE", "other", None
        ),
        "is_system": database_name in ("master", "tempdb"),
        "is_snapshot": rng.random() < 0.05,
        "is_accessible": rng.choice(FLAGS),
        "in_standby": rng.pick(*[False] * 8, True, None),
        "is_read_only": rng.pick(*[False] * 12, True, None),
        "group_name": rng.pick(None, None, "ag_1", "AGx1", ""),
        "replica_role": rng.pick("PRIMARY", "SECONDARY", None),
        "is_preferred_replica": rng.choice(FLAGS),
        "log_shipping_role": rng.pick(None, None, "PRIMARY", "SECONDARY"),
        "log_lsn": rng.pick(None, LSN, LSN),
        "differential_base_lsn": rng.pick(None, LSN, LSN + 1),
        "log_mb_since_backup": rng.pick(None, 0.0, 1023.9, 1024.0),
        "last_log_backup": rng.pick(
            None, at(seconds=-3600), at(seconds=-3599.5), at(seconds=-3599)
        ),
        "db_files": rng.each(
            [1, 2, 3],
            lambda file_id: {
                "file_id": file_id,
                "file_type": rng.pick(0, 0, 1),
                "physical_name": rng.pick("D:\\a", "d:\\a", "/var/a", "é", None),
                "size_pages": rng.pick(1, 128),
            }
            | {column: rng.pick(None, 0, 50, 100) for column in page_columns},
        ),
    }


def _object(
    rng: _RandomDataGenerator, instance_id: int, database_name: str, object_id: int
) -> dict:
    def make_counts() -> dict:
        return {
            "row_count": rng.pick(None, 0, 100, 10**6, 10**18),
            "modification_counter": rng.pick(None, 0, 9, 10, 31622, 31623, 10**16),
        }

    def make_physical_stats(_) -> dict:
        return {
            "index_id": rng.randint(1, 3),
            "partition_number": rng.pick(1, 1, 1, 2),
            "alloc_unit_type": rng.pick(*["IN_ROW_DATA"] * 4, "LOB_DATA"),
            "index_level": rng.pick(0, 0, 0, 1),
            "page_count": rng.pick(None, 500, 999, 1000, 1000),
            "fragmentation": rng.pick(None, 0.5, 4.99, 5.0, 29.996, 30.0),
        }

    def make_index(index_id: int) -> dict:
        return {
            "index_id": index_id,
            "index_name": rng.pick(None, "ix_1", "ixX1", "IX_1"),
            "index_type": rng.pick(1, 2, rng.randint(0, 8)),
            "allow_page_locks": rng.random() < 0.6,
        } | {
            flag: rng.random() < (0.3 if flag.startswith("has") else 0.08)
            for flag in INDEX_FLAGS
        }

    return {
        "instance_id": instance_id,
        "database_name": database_name,
        "object_id": object_id,
        "schema_name": rng.pick("dbo", "DBO", "s"),
        "object_name": rng.pick("t.1", "t_2", "tX2"),
        "object_type": rng.pick("U", "U", "U", "V", "P"),
        "is_shipped": rng.random() < 0.1,
        "is_memory_optimized": rng.pick(False, False, None, True),
        "index_list": rng.each([1, 2, 3], make_index),
        "physical_stats": rng.each(range(12), make_physical_stats, most=12),
        "stats_list": rng.each(
            range(1, 5),
            lambda n: {
                "stats_id": n,
                "stats_name": f"s{n}",
                "is_incremental": n % 2 == 0,
            }
            | make_counts(),
        ),
        "partition_stats": rng.each(
            itertools.product([2, 3, 4], [1, 2]),
            lambda key: {"stats_id": key[0], "partition_number": key[1]}
            | make_counts(),
        ),
    }


def _poll(rng: _RandomDataGenerator) -> dict:
    offset_seconds = rng.pick(
        0.25, 60, 61, 120, 720, 1321, 1380, 1500, 1800, 2400, 6000, 6060
    )
    return {
        "instance_id": rng.pick(1, 1, 1, rng.randint(2, 5)),
        "database_name": rng.pick(*["app"] * 9, "App"),
        **rng.arrival(at(seconds=offset_seconds - 7200 * rng.pick(1, 1, 2, 3))),
    }


def _state(rng: _RandomDataGenerator) -> dict:
    return _poll(rng) | {
        "group_id": rng.pick("g", "g", "h"),
        "replica_id": rng.pick("r", "r", "s", "t"),
        "group_database_id": rng.pick(*"dddde"),
        "is_local": rng.choice(FLAGS),
        "is_primary_replica": rng.pick(True, False, False, None),
        "sync_state": rng.pick(
            "NOT SYNCHRONIZING", "NOT SYNCHRONIZING", "SYNCHRONIZED", None
        ),
        "last_commit_time": rng.pick(None, at(seconds=0.9), at(seconds=1.1)),
        "last_commit_lsn": LSN + rng.randint(0, 9),
        "log_send_queue_size": rng.pick(None, 0, 499),
        "redo_queue_size": rng.pick(None, 0, 77),
    }


def _reading(rng: _RandomDataGenerator) -> dict:
    name = rng.pick(*COUNTER_NAMES.values(), COUNTER_NAMES["redo"], "other")
    return _poll(rng) | {
        "counter_name": name,
        "cntr_value": 2**60 + rng.pick(0, 0, 7919, 1_000_003),
    }


def _sample(rng: _RandomDataGenerator) -> dict:
    labels = rng.pick(
        None,
        {},
        {"sql_instance": ""},
        *[{"sql_instance": "a", "host": "h"}] * 4,
        {"host": "h", "sql_instance": "a"},
        {
            "sql_instance": "a",
            "wait_type": "w",
            "database_name": 'q"\\\n\r x',
            "a": "",
            "a1": ",",
        },
    )
    metric = rng.pick(*[CPU_METRIC] * 5, *IO_METRICS, *WAIT_METRICS)
    base_seconds = rng.pick(-60 * 24, -48, -24, -24, -12, -12, 0, 0) * 3600
    return {
        "instance_id": rng.pick(1, 1, 1, 2),
        "metric": metric,
        "label_map": labels,
        "sample_value": rng.pick(
            None, math.nan, math.inf, *[round(rng.uniform(-5, 99), 3)] * 20
        ),
        **rng.arrival(
            at(
                seconds=base_seconds
                + 30 * rng.randint(-40, 40)
                + rng.pick(0, 0, 0, 0.5)
            )
        ),
    }


def _command(rng: _RandomDataGenerator) -> dict:
    start_time = at(days=rng.pick(-31, -30, -1), seconds=rng.pick(-0.1, 0, 0.9))
    return rng.database() | {
        "command_id": rng.randint(1, 40),
        "record_type": rng.pick("start", "start", "end", "end", "END"),
        "command": rng.pick("", "a\r\nb", "😀"),
        "command_type": rng.pick("DBCC_CHECKDB", "ALTER_INDEX"),
        "start_time": start_time,
        "end_time": rng.pick(
            None, start_time, at(days=-30), at(days=-1, seconds=3661.1)
        ),
        "error_number": rng.pick(None, 0, 0, 50),
        "error_message": rng.pick(None, "", "failed"),
    }


def _backup(rng: _RandomDataGenerator, backup_id: int) -> dict:
    lsn_offset = rng.randint(0, 60)
    finish_time = at(hours=-16 + (lsn_offset + rng.randint(-4, 4)) // 5 / 2)
    return rng.database() | {
        "backup_id": backup_id,
        "backup_type": rng.pick(*"DDILLLLLF"),
        "start_time": rng.pick(
            finish_time, finish_time, finish_time, at(days=-30), at(days=-40)
        ),
        "finish_time": rng.pick(*[finish_time] * 12, None, at(days=-3650)),
        "first_lsn": rng.pick(
            *[LSN + lsn_offset - rng.pick(-1, 0, 1, 1, 1, 2)] * 12,
            LSN + lsn_offset - 9,
            None,
        ),
        "last_lsn": rng.pick(*[LSN + lsn_offset] * 12, None),
        "checkpoint_lsn": rng.pick(None, LSN, LSN + 1),
        "base_lsn": rng.pick(None, LSN, LSN + 1),
        "is_damaged": rng.pick(*[False] * 8, True, None),
        "is_snapshot": rng.pick(True, False, False, None),
        "size_bytes": rng.pick(None, 5),
        "file_path": rng.pick(
            None, "a.BAK", "a.bak\n", *[f"s3://b/{backup_id // 2}.bak", "x.trn"] * 5
        ),
        "media_description": rng.pick(
            None, "", "n1", "|o1", "n1|o1", "n2|o2|x", "n1 |o1"
        ),
    }


def _volume(rng: _RandomDataGenerator, volume_number: int) -> dict:
    space = {
        "total_physical": rng.pick(None, 1, 2),
        "data_reduction": rng.pick(None, 1.5, 4.0, 4.01),
    }
    return {
        "volume_id": f"v{volume_number}",
        "array_name": rng.pick("o1", "o1", "o1", "o2"),
        "volume_name": rng.pick("DATA", "x\ndata1", "data", "dáta", "log"),
        "listed_at": at(hours=rng.randint(-2, 1)),
        "space_info": rng.pick(space, space, space, None),
        "tag_list": rng.each(
            itertools.product(["fleet", "Fleet"], ["SqlInstance", "k"]),
            lambda tag: {
                "namespace": tag[0],
                "tag_key": tag[1],
                "tag_value": rng.pick(None, "", "x"),
            },
        ),
    }


def _perf(rng: _RandomDataGenerator) -> dict:
    metrics = [
        "reads_per_sec",
        "writes_per_sec",
        "read_bytes_per_sec",
        "usec_per_read_op",
    ]
    return {
        "resource_id": f"v{rng.randint(0, 35)}",
        "array_name": rng.pick("o1", "o2"),
        "kind": rng.pick("volume", "volume", "host", "Volume"),
        "resource_name": rng.pick("a", "B"),
        "ts": at(days=rng.pick(-3, -2), minutes=rng.pick(-1, 0, 10, 30, 31)),
    } | {metric: rng.pick(None, 0, 1, 2) for metric in metrics}


_TIMES = [
    None,
    "",
    "2024-03-02T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-01-01",
    "2024-01-01T24:00:00Z",
]
_TIMES += ["2024-03-01T23:59:59Z", "2023-12-31T00:00:00Z"] * 3
_LABEL_VALUES = [*"xxxxxxxxX", None]
_QUANTITIES = [
    None,
    "2",
    "2",
    "1900m",
    "1.9",
    "1.5Gi",
    "2G",
    "2000M",
    "2g",
    "-1",
    "lots",
    "",
]

_ITEM_GENERATORS = {
    "volume_json": lambda rng, n: {
        "id": rng.pick(None, f"v{rng.randint(20, 35)}"),
        "name": rng.pick(None, f"n{n}"),
        "space": rng.pick(
            None, {"total_physical": 2**62 + n}, {"data_reduction": n, "more": [1]}
        ),
    },
    "snapshot_json": lambda rng, n: {
        "id": rng.pick(None, "a", "B", f"s{n}"),
        "name": f"n{n}",
        "source": rng.pick(None, {"name": "s"}),
        "created": rng.choice(_TIMES),
    },
    "transfer_json": lambda rng, n: {
        "name": rng.pick(None, "a", f"n{n}"),
        "progress": rng.pick(None, 0.5, 1, 1.0),
        "completed": rng.choice(_TIMES),
    },
    "node_json": lambda rng, n: {
        "metadata": {"name": f"n{n}"},
        "status": {
            "allocatable": {
                "cpu": rng.choice(_QUANTITIES),
                "memory": rng.choice(_QUANTITIES),
            }
        },
    },
    "pod_json": lambda rng, n: {
        "metadata": {"name": f"p{n}", "labels": rng.mapping("ab", _LABEL_VALUES)}
    },
    "service_json": lambda rng, n: {
        "metadata": {"name": f"s{n}"},
        "spec": {
            "clusterIP": rng.pick(None, "None"),
            "selector": rng.mapping("ab", _LABEL_VALUES),
            "ports": rng.some([{"port": 1}, {"protocol": "TCP"}]),
        },
        "status": rng.pick(
            None,
            {"loadBalancer": {"ingress": rng.some([{"ip": "1"}, {"ip": "2"}, {}])}},
        ),
    },
    "deployment_json": lambda rng, n: {
        "metadata": {"name": f"d{n % 2}", "revision": 3 * n},
        "spec": {
            "image": rng.pick(None, "a", "A"),
            "env": rng.mapping(["image", "x"], [None, "", "1"]),
            "requests": rng.pick(
                None,
                {
                    "cpu": rng.pick(2, 0.5, *_QUANTITIES),
                    "memory": rng.choice(_QUANTITIES),
                },
            ),
        },
    },
}

_LINES = {
    "scrape_text": [
        *[
            "",
            "# note",
            " # note",
            "up 1",
            "up  1",
            "up 1 ",
            "9up 1",
            "a:b{} -.5e3 12",
            "up Inf",
        ],
        *[
            'm{b="x} 1 {",a="\\\\n\\n\\""} NaN',
            'm{a="1",a="2"} 1',
            'm{a="\\t"} 1',
            'm{a="1",} 1',
        ],
        *[
            'm{a1="c=\\"d\\",",a=""} +Inf 1711929600000',
            "up 1 17119296000000",
            "up 0x1",
            "up 1d",
        ],
    ],
    "log_text": [
        *[
            "",
            "  master",
            "2024-03-25 00:00:00.000 master",
            "2024-03-25 00:00:00.001 postMASTER ",
        ],
        *[
            "2024-03-32 00:00:00.000 tempdb",
            "2024-03-26 00:00:00.000 tempdb master\rmore",
        ],
        *[
            "2024-03-26 00:00:00.000master",
            "2024-03-26 00:00:00.000 other",
            "2024-03-26 00:00:00.000 ",
        ],
    ],
    "process_text": [
        *[
            "",
            "USER PID %CPU %MEM a b c d e f COMMAND",
            "u 1 1 1 a b c d e f",
            "u 1 .5 1 a b c d e f x",
        ],
        *[f" u\t{n % 3} {n % 2}.5 {n % 4} a b c d e f sh  -c {n}\t" for n in range(14)],
        "u " + "9" * 19 + " 1 1 a b c d e f x",
    ],
    "csv_text": [
        *[
            "",
            " ",
            ",",
            '"",""',
            "1,a",
            '"+1","a"',
            "1, a ",
            "1, ",
            '2,"a,""b"""',
            "2,C:\\",
            '2,"C:\\"',
        ],
        *[
            '3,"open',
            "3,a,b",
            "x,a",
            "1.5,a",
            " 1,a",
            "2147483648,a",
            "-2147483648,#",
            "4",
            "5,null",
        ],
        *['6,""""', '6," a "', "7," + "z" * 5000, '8,5" disk', "9,a\rb"],
    ],
}

_DOC_GENERATORS = {
    "tag_json": lambda rng: {
        "action": rng.pick("set", "set", "set", "remove", "SET", None),
        "namespace": rng.pick(*["fleet"] * 5, None),
        "key": rng.pick("k", "k", "SqlInstance", None),
        "value": rng.pick(None, "a", "b"),
        "resource_ids": rng.some(["v1", "v1", "v2", "v3", "V1", "gone"]),
    },
    "series_json": lambda rng: {
        "data": {
            "result": rng.each(
                range(3),
                lambda _: {
                    "metric": rng.mapping(
                        ["__name__", "a", "a1", "B"], [None, "", "x"]
                    ),
                    "values": rng.each(
                        [
                            "1",
                            "-1.5e3",
                            "NaN",
                            "+Inf",
                            "Infinity",
                            "nan",
                            "1f",
                            " 1",
                            "",
                        ],
                        lambda raw: [
                            rng.pick(1711929600, 1711929600.0006, 1711929599.9996),
                            raw,
                        ],
                    ),
                },
            )
        }
    },
}


def _file(rng: _RandomDataGenerator, landing_id: int, kind: str) -> dict:
    if kind in _LINES:
        body = rng.pick("\n", "\r\n").join(
            rng.choices(_LINES[kind], k=rng.randint(0, 25))
        )
    else:
        list_payload = kind in _ITEM_GENERATORS and {
            "items": rng.each(
                range(6), lambda n: _ITEM_GENERATORS[kind](rng, n), most=6
            )
        }
        valid_json = json.dumps(
            list_payload or _DOC_GENERATORS[kind](rng), indent=rng.pick(None, 1)
        )
        malformed_bodies = [
            valid_json[: rng.randrange(len(valid_json))],
            valid_json + ("}", ',"kind":"List"', ',"1"]')[landing_id % 3],
            valid_json + valid_json,
            valid_json.replace('"', "'"),
        ]
        body = rng.pick(
            *[valid_json] * 12, *malformed_bodies, "<p>down</p>", "{}", "[]", "null"
        )
    return {
        "landing_id": landing_id,
        "kind": kind,
        "origin": f"o{rng.pick(1, rng.randint(1, 9))}",
        "landed_at": at(hours=rng.randint(-2, 0)),
        "body": rng.pick(*[body] * 12, "", None),
    }
