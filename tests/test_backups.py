"""Tests for backup planning, file naming, retention and restores."""

import os
from datetime import timedelta

import pytest

from fleetscope.plans import backups
from fleetscope.plans.backups.paths import PathTemplates
from fleetscope.plans.backups.planning import BackupPolicy
from fleetscope.validation import InvalidOptions
from tests.builders import read_growing_table, at, read_versioned_table, values


def backup(number, backup_type, hours, lsns=(0, 0), **fields):
    return {
        "backup_id": number,
        "backup_type": backup_type,
        "start_time": at(hours=hours),
        "finish_time": at(hours=hours),
        "first_lsn": lsns[0],
        "last_lsn": lsns[1],
        "file_path": f"{number}.bak",
        **fields,
    }


def test_only_due_backups_are_scheduled_and_logged(spark, data_dir, out_dir):
    catalog = [
        {"database_name": "a", "state_desc": None},
        {"database_name": "b", "is_read_only": True},
        {"database_name": "c", "group_name": "g", "replica_role": "SECONDARY"},
    ]
    policy = BackupPolicy("READ_WRITE", override_preference=True, checksum=False)
    plan = backups.backup_data_job(
        spark, data_dir(db_catalog=catalog), out_dir, ["COPY_ONLY"], policy
    )
    assert values(plan, "database_name", "skip_reason", "run_order") == [
        ("a", "state", None),
        ("b", "updateability", None),
        ("c", None, 1),
    ]
    log = read_growing_table(spark, out_dir, "command_log")
    file = "c_COPY_ONLY_20240401_000000.bak"
    command = f"BACKUP DATABASE [c] TO DISK = N'{file}' WITH COPY_ONLY, COMPRESSION"
    assert values(log, "record_type", "error_number", "command") == [
        ("end", None, command),
        ("start", None, command),
    ]


def test_log_backup_is_skipped_only_if_log_is_small_and_recently_backed_up(
    spark, data_dir
):
    logs = {
        "big": (1024, 1),
        "old": (1, 3600),
        "quiet": (1023, 3599),
        "unknown": (None, 1),
    }
    input_dir = data_dir(
        db_catalog=[
            {
                "database_name": name,
                "log_mb_since_backup": mb,
                "last_log_backup": at(seconds=-age),
            }
            for name, (mb, age) in logs.items()
        ]
    )
    plan = backups.backup_log_job(spark, input_dir)
    assert dict(values(plan, "database_name", "run_order")) == {
        "big": 1,
        "old": 2,
        "unknown": 3,
        "quiet": None,
    }
    no_thresholds = BackupPolicy(min_log_mb=None, max_log_age=None)
    assert all(
        values(backups.backup_log_job(spark, input_dir, policy=no_thresholds), "is_due")
    )


def test_log_backup_falls_back_to_full_without_log_chain_or_base(spark, data_dir):
    input_dir = data_dir(db_catalog=[{"log_lsn": None, "differential_base_lsn": None}])
    decisions = backups.backup_type_decision(spark, input_dir)
    assert values(decisions, "chosen_type", "last_step") == [("FULL", 2)] * 2


@pytest.mark.parametrize(
    "make",
    [
        lambda: BackupPolicy(min_log_mb=None),
        lambda: BackupPolicy(full_from_percent=0),
        lambda: PathTemplates(directory="{file_number}"),
        lambda: PathTemplates(file_name="{database}.bak"),
        lambda: PathTemplates(file_name="{database?.{extension}"),
        lambda: backups.backup_data_job(None, "no such folder", kinds=["FULL", "LOG"]),
        lambda: backups.backup_log_job(None, "no such folder", order="last_check_asc"),
    ],
)
def test_invalid_options_fail_fast(make):
    with pytest.raises(InvalidOptions):
        make()


def test_log_backups_needed_for_restore_are_kept_past_retention(
    spark, data_dir, out_dir
):
    history = [backup(1, "L", -80), backup(2, "D", -72), backup(3, "L", -48)]
    history.append(backup(4, "L", -900, database_name="no_full"))
    input_dir = data_dir(
        fleet_servers=[{"cleanup_hours": 24}],
        db_catalog=[{}, {"database_name": "no_full"}],
        backup_history=history,
    )
    cutoffs = dict(
        values(
            backups.backup_file_cleanup(spark, input_dir, out_dir),
            "backup_id",
            "cutoff",
        )
    )
    assert cutoffs == {1: at(hours=-72), 2: at(hours=-24), 3: at(hours=-72), 4: None}
    assert values(
        read_versioned_table(spark, out_dir, "expired_backups"), "file_path"
    ) == ["1.bak", "2.bak"]


def test_directory_listing_filters_by_pattern_and_age(spark, tmp_path):
    for name, days in {
        "new.bak": 1,
        "deep/NEW.BAK": 1,
        "edge.bak": 2,
        "new.trn": 1,
    }.items():
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_text("abc")
        os.utime(file, (0, at(days=-days).timestamp()))
    listing = backups.backup_file_listing(
        spark, "", max_age=timedelta(days=2), folder=str(tmp_path)
    )
    assert values(listing, "file_name", "size_bytes") == [
        ("NEW.BAK", 3),
        ("new.bak", 3),
    ]


def test_custom_templates_omit_inapplicable_placeholders(spark, data_dir):
    input_dir = data_dir(
        fleet_servers=[{"backup_dirs": ["/b"]}],
        db_catalog=[{"database_name": "a__b:"}],
        backup_history=[backup(1, "L", 9.5, database_name="a__b:")],
    )
    templates = PathTemplates(
        "{cluster}/{server}${instance}/{year}-{month}",
        "{group}-{database}_{copy_only}_{hour}h{minute}.{extension}",
        log_extension="log",
    )
    manifest = backups.backup_manifest(spark, input_dir, templates)
    assert values(manifest, "backup_path") == ["/b/host/2024-04/a__b_09h30.log"]


def test_long_path_is_truncated_to_max_length(spark, data_dir):
    database = {"database_name": "n" * 128}
    input_dir = data_dir(
        fleet_servers=[{"backup_dirs": ["C:"]}],
        db_catalog=[database],
        backup_history=[backup(1, "D", 0, **database)],
    )
    [(path, is_shortened)] = values(
        backups.backup_manifest(spark, input_dir), "backup_path", "is_shortened"
    )
    assert (
        is_shortened
        and len(path) == 259
        and path.endswith("n..._FULL_20240401_000000.bak")
    )


def test_servers_with_invalid_stripe_settings_are_reported(spark, data_dir, out_dir):
    servers = [
        {"backup_dirs": ["a", "b"], "backup_files": 4},
        {"instance_id": 2, "backup_dirs": ["a", "b"], "backup_files": 3},
        {"instance_id": 3, "backup_dirs": ["a", "b"], "mirror_dirs": ["m"]},
        {"instance_id": 4},
    ]
    input_dir = data_dir(
        fleet_servers=servers, db_catalog=[{"instance_id": n} for n in range(1, 5)]
    )
    stripes = backups.backup_stripe_assignment(spark, input_dir, out_dir)
    assert values(stripes, "file_number", "directory_path") == list(
        enumerate("aabb", 1)
    )
    assert values(
        read_versioned_table(spark, out_dir, "invalid_stripe_settings"), "instance_id"
    ) == [2, 3, 4]


CHAIN = [
    backup(1, "D", 0, (90, 100)),
    backup(2, "L", 1, (90, 150)),
    backup(3, "L", 2, (160, 200)),
]


@pytest.mark.parametrize(
    ("n_backups", "hours", "steps", "status"),
    [
        (3, -1, [None], "no_full"),
        (3, 1, [1, 2], "complete"),
        (3, 1.5, [1, 2, 3], "gap"),
        (2, 2, [1, 2], "short"),
    ],
)
def test_restore_sequence_is_stored_in_step_order(
    spark, data_dir, out_dir, n_backups, hours, steps, status
):
    input_dir = data_dir(
        backup_history=[*CHAIN[:n_backups][::-1], backup(9, "D", 0, database_name="x")]
    )
    backups.restore_plan_job(spark, input_dir, out_dir, at(hours=hours), ["app"])
    plan_rows = read_versioned_table(spark, out_dir, "restore_plan").collect()
    assert [(row.backup_id, row.status) for row in plan_rows] == [
        (step, status) for step in steps
    ]


def test_log_chain_is_recoverable_up_to_first_gap(spark, data_dir):
    result = backups.log_chain_reach(spark, data_dir(backup_history=CHAIN))
    assert values(result, "reach_lsn", "n_logs", "recoverable_until", "is_broken") == [
        (150, 1, at(hours=1), True)
    ]


def test_restore_commands_stop_at_target_time(spark, data_dir, out_dir):
    history = [CHAIN[0], {**CHAIN[1], "file_path": "s3://b/o'c.trn"}]
    backups.restore_plan_job(
        spark, data_dir(backup_history=history), out_dir, at(minutes=30)
    )
    assert values(read_versioned_table(spark, out_dir, "restore_plan"), "command") == [
        "RESTORE DATABASE [app] FROM DISK = N'1.bak' WITH NORECOVERY",
        "RESTORE LOG [app] FROM URL = N's3://b/o''c.trn'"
        " WITH NORECOVERY, STOPAT = '2024-04-01T00:30:00.000'",
    ]


def test_verify_option_appends_restore_verifyonly(spark, data_dir, out_dir):
    backups.backup_log_job(
        spark, data_dir(db_catalog=[{}]), out_dir, policy=BackupPolicy(verify=True)
    )
    [command] = values(read_growing_table(spark, out_dir, "log_backup_plan"), "command")
    assert command.endswith(
        "; RESTORE VERIFYONLY FROM DISK = N'app_LOG_20240401_000000.trn'"
    )


def test_backup_file_names_are_unique_within_server(spark, data_dir, out_dir):
    names = ["qa", "q/a", "QA", "qa ", "??", "**", "n" * 300, "n" * 301]
    catalog = [{"database_name": name} for name in names]
    backups.backup_data_job(spark, data_dir(db_catalog=catalog), out_dir, ["FULL"])
    commands = values(read_growing_table(spark, out_dir, "data_backup_plan"), "command")
    files = {command.split("'")[1].lower() for command in commands}
    assert len(files) == len(names) and max(map(len, files)) < 259


def test_cutover_waits_resumes_and_blocks_on_lsn_gap(spark, data_dir, out_dir):
    def make_backup(number, backup_type, first_lsn, last_lsn, days, **fields):
        lsns = {
            "first_lsn": first_lsn,
            "last_lsn": last_lsn,
            "checkpoint_lsn": 5,
            "base_lsn": 5,
        }
        return {
            "backup_id": number,
            "backup_type": backup_type,
            "finish_time": at(days=days),
            **lsns,
            **fields,
        }

    def run_cutover(history, **options):
        input_dir = data_dir(backup_history=history * 2)
        steps = backups.restore_cutover_job(spark, input_dir, out_dir, **options)
        return values(steps, "step_no", "restore_action", "backup_id", "position_lsn")

    history = [
        make_backup(1, "D", 0, 10, days=-5),
        make_backup(2, "L", 0, 15, days=-2),
        make_backup(3, "I", 18, 20, days=-2),
        make_backup(4, "L", 15, 30, days=-1),
        make_backup(5, "L", 16, 25, days=-1),
        make_backup(6, "D", 0, 10, days=-1, database_name="young"),
    ]
    assert run_cutover(history, recover=False) == [
        (1, "restore", 3, 20),
        (2, "restore", 4, 30),
        (3, "wait", None, 30),
    ]
    resume_options = {"last_restored": f"{out_dir}/last_restored"}
    history.append(make_backup(7, "L", 30, 40, days=0))
    assert run_cutover(history, **resume_options) == [
        (1, "restore", 7, 40),
        (2, "recover", None, 40),
    ]
    assert values(
        read_versioned_table(spark, out_dir, "cutover_script"), "step_no", "command"
    ) == [
        (1, "RESTORE LOG [app] FROM DISK = N'f.bak' WITH NORECOVERY"),
        (2, "RESTORE DATABASE [app] WITH RECOVERY"),
    ]
    history.append(make_backup(8, "L", 41, 50, days=0))
    assert run_cutover(history, **resume_options) == [(1, "blocked", None, 40)]
    problems = values(
        read_versioned_table(spark, out_dir, "cutover_problems"),
        "database_name",
        "problem",
    )
    assert problems == [("app", "blocked"), ("young", "no_full")]
