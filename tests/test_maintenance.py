"""Tests for selectors, index and statistics policies, integrity checks and the command log."""

import itertools
from pathlib import Path

import pytest

from fleetscope.plans import maintenance
from fleetscope.plans.maintenance.command_log import (
    commands_table,
    get_command_outcomes,
)
from fleetscope.plans.maintenance.indexes import (
    REBUILD_OFFLINE,
    REBUILD_ONLINE,
    REORGANIZE,
    IndexPolicy,
)
from fleetscope.plans.maintenance.integrity import IntegrityPolicy
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.plans.maintenance.statistics import StatisticsPolicy
from fleetscope.plans.maintenance.targets import FragmentationThresholds
from fleetscope.validation import InvalidOptions
from tests.builders import (
    read_growing_table,
    at,
    index,
    leaf_stats,
    read_versioned_table,
    values,
    write_rows,
)


@pytest.fixture
def one_table(data_dir):
    """Return a factory that writes input data with one server, one database and one table."""
    return lambda **fields: data_dir(
        fleet_servers=[{}], db_catalog=[{}], db_objects=[fields]
    )


def logged_commands(spark, out_dir):
    return values(
        read_growing_table(spark, out_dir, "command_log").filter("record_type = 'end'"),
        "command",
    )


def test_exclusion_takes_precedence_and_invalid_selector_is_reported(
    spark, data_dir, out_dir
):
    selectors = {1: "-app_2, app%", 2: "app%,-app_2", 3: "app%,,"}
    input_dir = data_dir(
        fleet_servers=[
            {"instance_id": n, "database_selector": s} for n, s in selectors.items()
        ],
        db_catalog=[
            {"instance_id": n, "database_name": name}
            for n in selectors
            for name in ("app_1", "app_2", "appX2")
        ],
    )
    selected_df = maintenance.database_selection(spark, input_dir, out_dir)
    assert values(selected_df, "instance_id", "run_order", "database_name") == [
        (1, 1, "appX2"),
        (1, 2, "app_1"),
        (2, 1, "appX2"),
        (2, 2, "app_1"),
    ]
    assert values(
        read_versioned_table(spark, out_dir, "invalid_database_selectors"),
        "instance_id",
    ) == [3]


def test_index_selector_requires_three_or_four_part_names(spark, data_dir, out_dir):
    selectors = ["a.b", "a.b.c", "a.b.c.d", "a.b.c.d.e", "[a.b].c", None]
    servers = [
        {"instance_id": n, "index_selector": selector}
        for n, selector in enumerate(selectors)
    ]
    maintenance.index_selection(spark, data_dir(fleet_servers=servers), out_dir)
    assert values(
        read_versioned_table(spark, out_dir, "invalid_index_selectors"), "instance_id"
    ) == [0, 3, 4]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (IndexPolicy(), {2: REORGANIZE, 3: REBUILD_ONLINE}),
        (
            IndexPolicy(
                high=[REBUILD_OFFLINE],
                levels=FragmentationThresholds(10, 50),
                min_pages=0,
            ),
            {3: REORGANIZE, 4: REBUILD_OFFLINE},
        ),
        (IndexPolicy(*[[REORGANIZE]] * 3), dict.fromkeys([1, 2, 3, 5], REORGANIZE)),
        (IndexPolicy(min_pages=1, max_pages=999), {4: REBUILD_ONLINE}),
    ],
)
def test_index_action_depends_on_fragmentation_size_and_policy(
    spark, one_table, policy, expected
):
    input_dir = one_table(
        index_list=[index(index_id) for index_id in range(1, 6)],
        physical_stats=[
            leaf_stats(1, 4.9),
            leaf_stats(2, 5),
            leaf_stats(3, 30),
            leaf_stats(4, 90, 999),
            leaf_stats(5, None),
        ],
    )
    plan_df = maintenance.index_optimize_job(spark, input_dir, policy=policy)
    assert dict(values(plan_df, "index_id", "index_action")) == expected


def test_generates_alter_index_commands(spark, one_table, out_dir):
    input_dir = one_table(
        object_name="a]b",
        index_list=[
            index(1),
            index(2, allow_page_locks=False),
            index(3, is_paused=True),
        ],
        physical_stats=[
            leaf_stats(1, 0),
            leaf_stats(1, 10, partition=2),
            leaf_stats(2, 10),
            leaf_stats(3, 0),
        ],
    )
    maintenance.index_optimize_job(
        spark, input_dir, out_dir, IndexPolicy(max_dop=4, fill_factor=90)
    )
    table = "[app].[dbo].[a]]b]"
    assert logged_commands(spark, out_dir) == [
        f"ALTER INDEX [ix1] ON {table} REORGANIZE PARTITION = 2",
        f"ALTER INDEX [ix2] ON {table} REBUILD WITH (ONLINE = ON, MAXDOP = 1, FILLFACTOR = 90)",
        f"ALTER INDEX [ix3] ON {table} RESUME",
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (StatisticsPolicy(), {1: "percent", 2: "square_root"}),
        (StatisticsPolicy("INDEX", modification_percent=11), {1: "square_root"}),
        (
            StatisticsPolicy("COLUMNS", None, only_modified=True),
            {2: "modified", 3: "modified"},
        ),
        (StatisticsPolicy("COLUMNS", None), dict.fromkeys([2, 3, 4], "always")),
    ],
)
def test_detects_stale_statistics(spark, one_table, policy, expected):
    stats = [
        {
            "stats_id": n,
            "stats_name": f"s{n}",
            "row_count": 10**6,
            "modification_counter": changes,
        }
        for n, changes in enumerate([100_000, 31_623, 31_622, 0], 1)
    ]
    input_dir = one_table(index_list=[index(1)], stats_list=stats)
    plan_df = maintenance.statistics_update_job(spark, input_dir, policy=policy)
    assert dict(values(plan_df, "stats_id", "reason")) == expected


def test_integrity_checks_follow_policy(spark, data_dir, out_dir):
    catalog = [
        {"database_name": "alone"},
        {"database_name": "frozen", "is_read_only": True},
        {"database_name": "main", "replica_role": "PRIMARY"},
        {"database_name": "copy", "replica_role": "SECONDARY"},
    ]
    policy = IntegrityPolicy(
        "SECONDARY", "READ_WRITE", physical_only=True, skip_indexes=True
    )
    input_dir = data_dir(fleet_servers=[{}], db_catalog=catalog)
    plan_df = maintenance.integrity_check_job(
        spark, input_dir, out_dir, policy, order="name_desc"
    )
    assert values(plan_df, "run_order", "database_name") == [(1, "copy"), (2, "alone")]
    first_command = logged_commands(spark, out_dir)[0]
    assert (
        first_command
        == "DBCC CHECKDB ([alone], NOINDEX) WITH NO_INFOMSGS, PHYSICAL_ONLY"
    )


def test_structure_only_check_skips_tables(spark, one_table, out_dir):
    maintenance.integrity_check_job(
        spark, one_table(), out_dir, IntegrityPolicy(structure_only=True)
    )
    assert logged_commands(spark, out_dir) == [
        "DBCC CHECKALLOC ([app]); DBCC CHECKCATALOG ([app])"
    ]


def test_table_checks_follow_selector_order(spark, data_dir, out_dir):
    objects = [
        {"object_id": n, "object_name": name}
        for n, name in enumerate(["a", "b", "o'c"])
    ]
    input_dir = data_dir(fleet_servers=[{}], db_catalog=[{}], db_objects=objects)
    plan_df = maintenance.table_check_job(
        spark, input_dir, out_dir, "app.%.O'%, ALL_OBJECTS, -%.[dbo].b"
    )
    assert values(plan_df, "run_order", "object_name") == [(1, "o'c"), (2, "a")]
    assert logged_commands(spark, out_dir)[1].startswith(
        "DBCC CHECKTABLE (N'[app].[dbo].[o''c]')"
    )
    with pytest.raises(InvalidOptions):
        maintenance.table_check_job(spark, "no such folder", out_dir, "dbo.a")


def test_filegroup_checks_follow_per_server_selector_order(spark, data_dir, out_dir):
    filegroups = [
        ("a", "FG"),
        ("b", "FG"),
        ("Z.1", "FD"),
        ("memory", "FX"),
        ("unknown", None),
    ]
    selectors = {
        1: "APP.[z.1],\n all_filegroups, -%.b, app.lost, gone.x",
        2: "%.%, app",
    }
    servers = [{"instance_id": n} for n in (1, 2, 3)]
    input_dir = data_dir(
        fleet_servers=servers,
        db_catalog=servers,
        check_policies=[
            {"instance_id": n, "filegroup_selector": s} for n, s in selectors.items()
        ],
        db_filegroups=[
            {
                **server,
                "filegroup_id": n,
                "filegroup_name": name,
                "filegroup_type": filegroup_type,
            }
            for n, (server, (name, filegroup_type)) in enumerate(
                itertools.product(servers, filegroups)
            )
        ],
    )
    plan_df = maintenance.filegroup_check_job(spark, input_dir, out_dir)
    assert values(
        plan_df, "instance_id", "run_order", "filegroup_name", "rule_position"
    ) == [
        (1, 1, "Z.1", 1),
        (1, 2, "a", 2),
        (3, 1, "Z.1", 1),
        (3, 2, "a", 1),
        (3, 3, "b", 1),
    ]
    assert "USE [app]; DBCC CHECKFILEGROUP (N'b') WITH NO_INFOMSGS" in logged_commands(
        spark, out_dir
    )
    assert values(
        read_growing_table(spark, out_dir, "invalid_filegroup_selectors"), "instance_id"
    ) == [2]
    unknown_df = read_growing_table(spark, out_dir, "unknown_filegroups")
    assert values(unknown_df, "database_name", "filegroup_name") == [
        ("app", "lost"),
        ("gone", None),
    ]


def test_missing_catalog_name_generates_no_command(spark, data_dir, out_dir):
    fragmented = {"physical_stats": [leaf_stats(1, 50)]}
    objects = [
        {**fragmented, "index_list": [index(index_name=None)]},
        {**fragmented, "index_list": [index()], "object_id": 2, "schema_name": None},
    ]
    input_dir = data_dir(fleet_servers=[{}], db_catalog=[{}], db_objects=objects)
    maintenance.index_optimize_job(spark, input_dir, out_dir)
    plan_rows = values(
        read_growing_table(spark, out_dir, "index_plan"), "command", "problem"
    )
    assert plan_rows == [(None, "a name is missing from the catalog")] * 2
    assert logged_commands(spark, out_dir) == []


def test_plan_is_recomputed_when_input_changes(spark, one_table, out_dir):
    input_dir = one_table()
    assert maintenance.integrity_check_job(spark, input_dir, out_dir).count() == 1
    write_rows(
        Path(input_dir, "db_catalog.parquet"),
        "db_catalog",
        [{}, {"database_name": "new"}],
    )
    assert maintenance.integrity_check_job(spark, input_dir, out_dir).count() == 2


@pytest.mark.parametrize(
    "make",
    [
        lambda: IndexPolicy(medium=["INDEX_SHRINK"]),
        lambda: IndexPolicy(max_pages=10),
        lambda: FragmentationThresholds(30, 5),
        lambda: StatisticsPolicy(only_modified=True),
        lambda: StatisticsPolicy(scope="SOME"),
        lambda: IntegrityPolicy(physical_only=True, extended_logical_checks=True),
        lambda: maintenance.integrity_check_job(None, "no such folder", order="random"),
    ],
)
def test_invalid_options_fail_fast(make):
    with pytest.raises(InvalidOptions):
        make()


def test_rerun_after_interruption_logs_each_command_once(
    spark, one_table, out_dir, monkeypatch
):
    input_dir = one_table()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "_log_records", raise_interrupted)
        maintenance.integrity_check_job(spark, input_dir, out_dir)
    for _ in range(2):
        maintenance.integrity_check_job(spark, input_dir, out_dir)
    assert len(list(Path(out_dir, "integrity_plan").iterdir())) == 1
    assert values(
        get_command_outcomes(read_growing_table(spark, out_dir, "command_log")),
        "outcome",
    ) == ["Not Executed"]

    maintenance.integrity_check_job(spark, input_dir, out_dir, as_of=at(days=1))
    assert (
        get_command_outcomes(read_growing_table(spark, out_dir, "command_log")).count()
        == 2
    )


def test_merge_matches_orphaned_end_record_to_late_arriving_start(
    spark, data_dir, out_dir
):
    def merge(*records):
        log = [
            {"command_id": n, "record_type": record_type, "error_number": n}
            for n, record_type in records
        ]
        merged_df = maintenance.command_log_merge(
            spark, data_dir(command_log=log), out_dir
        )
        return values(merged_df, "command_id", "is_finished", "error_number")

    assert merge((1, "start"), (2, "end")) == [(1, False, None)]
    orphans_df = commands_table(spark, out_dir).read_partitions(["orphaned"])
    assert values(orphans_df, "command_id") == [2]
    assert merge((1, "end"), (2, "start")) == [(1, True, 1), (2, True, 2)]
    assert merge((1, "start")) == [(1, True, 1), (2, True, 2)]


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, data_dir, out_dir):
    def merge(command_id, days):
        command = {"command_id": command_id, "start_time": at(days=days)}
        log = [
            {**command, "record_type": record_type} for record_type in ("start", "end")
        ]
        maintenance.command_log_merge(spark, data_dir(command_log=log), out_dir)
        return commands_table(spark, out_dir).live_folders()

    [old_partition_dir] = merge(1, days=-1)
    # Deliberately corrupt this partition so that the merge fails if it reads it.
    for file in Path(old_partition_dir).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    assert merge(2, days=0)[:-1] == [old_partition_dir]
