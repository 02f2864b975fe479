"""End-to-end tests for planning a maintenance window through ``maintenance_run``."""

from pathlib import Path

import pytest

from fleetscope.plans import backups, maintenance
from fleetscope.plans.backups.paths import PathTemplates
from fleetscope.plans.maintenance_run import MaintenanceOptions, maintenance_run
from fleetscope.sources.tables import DATABASE_KEY
from fleetscope.validation import InvalidOptions
from tests.builders import read_growing_table, at, index, leaf_stats, values


def test_run_plans_and_logs_commands_idempotently(spark, data_dir, out_dir):
    server = {
        "database_selector": "app, q%, gone",
        "group_selector": "ALL_AVAILABILITY_GROUPS",
        "index_selector": "ALL_INDEXES, -%.%.%.ix3",
        "replicas": [{"replica_id": "r", "group_name": "g"}],
        "backup_dirs": ["/a"],
        "mirror_dirs": ["/m"],
        "backup_files": 2,
    }
    catalog = [
        {"differential_base_lsn": None},
        {"database_name": "copy", "group_name": "g", "replica_role": "SECONDARY"},
        *[{"database_name": name} for name in ("qa", "Q/A", "unlisted")],
        {"instance_id": 2},
    ]
    table = {
        "index_list": [index(1), index(2), index(3)],
        "physical_stats": [leaf_stats(1, 50), leaf_stats(2, 10), leaf_stats(3, 50)],
        "stats_list": [
            {
                "stats_id": n,
                "stats_name": f"ix{n}",
                "row_count": 9,
                "modification_counter": 9,
            }
            for n in (1, 2, 3)
        ],
    }
    servers = [server, {"instance_id": 2, "database_selector": "app,"}]
    input_dir = data_dir(fleet_servers=servers, db_catalog=catalog, db_objects=[table])
    options = MaintenanceOptions(
        templates=PathTemplates("{type}", "{database}_{file_number}.{extension}")
    )

    plan_rows = values(
        maintenance_run(spark, input_dir, out_dir, options), "run_order", "command"
    )
    check_commands = [
        f"DBCC CHECKDB ([{n}]) WITH NO_INFOMSGS, DATA_PURITY"
        for n in ("app", "copy", "Q/A", "qa")
    ]
    expected = [
        *check_commands,
        "ALTER INDEX [ix1] ON [app].[dbo].[orders] REBUILD WITH (ONLINE = ON)",
        "ALTER INDEX [ix2] ON [app].[dbo].[orders] REORGANIZE",
        "UPDATE STATISTICS [app].[dbo].[orders] [ix2]",
        "BACKUP DATABASE [app] TO DISK = N'/a/FULL/app_1.bak', DISK = N'/a/FULL/app_2.bak'"
        " MIRROR TO DISK = N'/m/FULL/app_1.bak', DISK = N'/m/FULL/app_2.bak'"
        " WITH COMPRESSION, CHECKSUM, FORMAT",
    ]
    assert plan_rows == list(enumerate(expected, 1))
    assert values(
        read_growing_table(spark, out_dir, "maintenance_problems"),
        "instance_id",
        "problem",
    ) == [
        (1, "file_name_clash"),
        (1, "unknown_databases"),
        (2, "invalid_database_selector"),
        (2, "invalid_stripes"),
    ]

    output_paths = sorted(Path(out_dir).rglob("*"))
    assert (
        values(
            maintenance_run(spark, input_dir, out_dir, options), "run_order", "command"
        )
        == plan_rows
    )
    assert sorted(Path(out_dir).rglob("*")) == output_paths
    assert read_growing_table(spark, out_dir, "command_log").count() == 2 * len(
        expected
    )


def test_run_handles_selector_order_url_backups_partial_checks_and_cleanup(
    spark, data_dir
):
    server = {
        "database_selector": "app",
        "index_selector": "app.dbo.z, app.dbo.a",
        "backup_dirs": ["s3://bucket/x"],
        "cleanup_hours": 24,
    }
    fragmented = {"index_list": [index()], "physical_stats": [leaf_stats(1, 10)]}
    backup_ages = [
        ("old.bak", 3),
        ("shared.bak", 3),
        ("shared.bak", 0),
        ("s3://bucket/old.bak", 3),
    ]
    input_dir = data_dir(
        fleet_servers=[server],
        db_catalog=[{}],
        db_objects=[
            {**fragmented, "object_id": n, "object_name": o} for n, o in enumerate("az")
        ],
        db_filegroups=[{"filegroup_id": 1, "filegroup_name": "f"}],
        check_policies=[{"object_selector": "%.%.z"}],
        backup_history=[
            {
                "backup_id": n,
                "backup_type": "D",
                "file_path": path,
                "finish_time": at(days=-days),
            }
            for n, (path, days) in enumerate(backup_ages)
        ],
    )
    options = MaintenanceOptions(
        ["index", "filegroup_check", "table_check", "backup", "cleanup"],
        order="last_check_asc",
        templates=PathTemplates("{type}", "{database}_{file_number}.{extension}"),
    )
    plan_rows = values(
        maintenance_run(spark, input_dir, options=options), "run_order", "command"
    )
    assert [command.partition(" WITH")[0] for _, command in plan_rows] == [
        "ALTER INDEX [ix1] ON [app].[dbo].[z] REORGANIZE",
        "ALTER INDEX [ix1] ON [app].[dbo].[a] REORGANIZE",
        "USE [app]; DBCC CHECKFILEGROUP (N'f')",
        "DBCC CHECKTABLE (N'[app].[dbo].[z]')",
        "BACKUP DATABASE [app] TO URL = N's3://bucket/x/DIFF/app.bak'",
        "EXECUTE master.dbo.xp_delete_file 0, N'old.bak'",
    ]


def test_run_is_consistent_with_standalone_jobs(spark, dirty_dir, split_groups):
    def get_database_keys(df):
        return set(values(df, *DATABASE_KEY))

    options = MaintenanceOptions(["backup", "integrity"], backup_kind="FULL")
    plan_df = maintenance_run(spark, dirty_dir, options=options)
    selected_keys = get_database_keys(maintenance.database_selection(spark, dirty_dir))
    selected_keys |= get_database_keys(maintenance.group_selection(spark, dirty_dir))

    integrity_keys = get_database_keys(
        maintenance.integrity_check_job(spark, dirty_dir)
    )
    assert (
        get_database_keys(plan_df.filter("task = 'integrity'"))
        == selected_keys & integrity_keys
    )
    due_keys = get_database_keys(
        backups.backup_data_job(spark, dirty_dir, kinds=["FULL"]).filter("is_due")
    )
    assert (
        set()
        < get_database_keys(plan_df.filter("task = 'backup'"))
        <= selected_keys & due_keys
    )
    run_order, tasks = zip(
        *values(plan_df.filter("instance_id = 1"), "run_order", "task")
    )
    assert list(run_order) == list(range(1, len(run_order) + 1)) and list(
        tasks
    ) == sorted(tasks)


def test_all_invalid_options_are_reported_together():
    with pytest.raises(InvalidOptions) as exc_info:
        MaintenanceOptions(
            ["shrink"], "random", "HALF", templates=PathTemplates("", "x.{extension}")
        )
    assert len(exc_info.value.problems) == 4
