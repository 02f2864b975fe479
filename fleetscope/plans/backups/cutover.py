"""Migration cutover: resume in-progress restores and bring the databases online.

A restore's state consists of its ``position``, the last log sequence number (LSN) restored, and
its ``base_lsn``, the checkpoint LSN that any subsequent differential backup must be based on.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import build_statement
from fleetscope.functions.names import bracketed
from fleetscope.functions.times import instant
from fleetscope.operators import ordered
from fleetscope.operators.ordered import Groups
from fleetscope.operators.ranking import latest
from fleetscope.plans.backups.history import DIFFERENTIAL, FULL, LOG, is_backup_type
from fleetscope.plans.backups.restore import (
    is_restorable,
    get_latest_base_backups,
    restore_command,
)
from fleetscope.sources.store import VersionedTable, publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import output_dir, staged

_STEP_COLUMNS = ["backup_id", "backup_type", "file_path"]
_LAST_RESTORED_SCHEMA = "instance_id bigint, database_name string, backup_id bigint"


def get_restores_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the restore state after the latest full backup and its latest differential at ``as_of``."""
    base_backups = get_latest_base_backups(
        history.filter(is_restorable() & (F.col("finish_time") <= instant(as_of)))
    )
    last_backup = F.element_at("base", -1)
    return base_backups.select(
        *DATABASE_KEY,
        "base_lsn",
        last_backup.last_lsn.alias("position"),
        last_backup.backup_id.alias("backup_id"),
    )


def get_restores_through_backup(
    history: DataFrame, last_restored: DataFrame
) -> DataFrame:
    """Return each database's restore state after its ``backup_id``. Only log backups can follow a log."""
    backups = history.filter(is_restorable()).join(
        last_restored, [*DATABASE_KEY, "backup_id"], "semi"
    )
    full_checkpoint_lsn = F.when(is_backup_type(FULL), F.col("checkpoint_lsn"))
    base_lsn = full_checkpoint_lsn.when(is_backup_type(DIFFERENTIAL), F.col("base_lsn"))
    return latest(backups, DATABASE_KEY, "last_lsn", "backup_id").select(
        *DATABASE_KEY,
        base_lsn.alias("base_lsn"),
        F.col("last_lsn").alias("position"),
        "backup_id",
    )


def plan_cutover_steps(
    history: DataFrame, restores: DataFrame, recover: bool = True
) -> DataFrame:
    """Return each database's pending backups in restore order, followed by one final step.

    The base's latest differential comes first if it advances the position, then every log backup
    that advances it further. The final ``restore_action`` is ``blocked`` if the log chain has a
    gap; otherwise it is ``recover``, or ``wait`` if the database should stay unrecovered.
    """
    backups = history.filter(is_restorable())
    database_groups = Groups.measure(history, DATABASE_KEY)
    start_positions = staged(_with_next_differential(backups, restores))
    logs = staged(_find_advancing_logs(backups, start_positions, database_groups))

    n_differential_steps = F.col("differential").isNotNull().cast("int")
    is_contiguous = F.col("n_gaps") == 0
    chain_status = logs.groupBy(DATABASE_KEY).agg(
        F.max(F.when(is_contiguous, F.col("step_no"))).alias("last_step"),
        F.max(F.when(is_contiguous, F.col("position_lsn"))).alias("last_position"),
        F.bool_or(~is_contiguous).alias("is_blocked"),
    )
    action = F.when(F.col("is_blocked"), "blocked").otherwise(
        "recover" if recover else "wait"
    )
    final_steps = start_positions.join(chain_status, DATABASE_KEY, "left").select(
        *DATABASE_KEY,
        (F.coalesce("last_step", n_differential_steps) + 1).alias("step_no"),
        action.alias("restore_action"),
        F.coalesce("last_position", "position").alias("position_lsn"),
    )
    differential_steps = start_positions.filter("differential IS NOT NULL").select(
        *DATABASE_KEY,
        F.lit(1).alias("step_no"),
        "differential.*",
        F.col("position").alias("position_lsn"),
    )
    return (
        differential_steps.unionByName(logs.filter(is_contiguous).drop("n_gaps"))
        .withColumn("restore_action", F.lit("restore"))
        .unionByName(final_steps, allowMissingColumns=True)
        .select(
            *DATABASE_KEY, "step_no", "restore_action", *_STEP_COLUMNS, "position_lsn"
        )
    )


def _with_next_differential(backups: DataFrame, restores: DataFrame) -> DataFrame:
    """Return each restore's next ``differential``, if any, and the ``position`` after applying it."""
    join_keys = [*DATABASE_KEY, "base_lsn"]
    latest_differentials = latest(
        backups.filter(is_backup_type(DIFFERENTIAL)),
        join_keys,
        "finish_time",
        "backup_id",
    )
    advances_position = F.col("last_lsn") > F.col("position")
    return (
        restores.drop("backup_id")
        .join(latest_differentials, join_keys, "left")
        .select(
            *DATABASE_KEY,
            F.when(advances_position, F.struct(_STEP_COLUMNS)).alias("differential"),
            F.greatest("position", "last_lsn").alias("position"),
        )
    )


def _find_advancing_logs(
    backups: DataFrame, start_positions: DataFrame, database_groups: Groups
) -> DataFrame:
    """Return the log backups that advance the highest LSN so far, with a running count of chain gaps."""
    order = ["first_lsn", "last_lsn", "backup_id"]
    logs = (
        backups.filter(is_backup_type(LOG))
        .select(*DATABASE_KEY, *_STEP_COLUMNS, "first_lsn", "last_lsn")
        .distinct()
    )
    pending_logs = database_groups.look_up(logs, start_positions).filter(
        "last_lsn > position"
    )
    previous_max_lsn = F.greatest("position", "reached")
    advancing_logs = database_groups.scan(
        pending_logs, order, reached=ordered.preceding_max(F.col("last_lsn"))
    ).filter(F.col("last_lsn") > previous_max_lsn)
    n_gaps = ordered.running_count(F.col("first_lsn") > previous_max_lsn)
    step_no = F.col("log_no") + F.col("differential").isNotNull().cast("int")
    return database_groups.scan(
        advancing_logs, order, log_no=ordered.row_number(), n_gaps=n_gaps
    ).select(
        *DATABASE_KEY,
        step_no.cast("int").alias("step_no"),
        *_STEP_COLUMNS,
        F.col("last_lsn").alias("position_lsn"),
        "n_gaps",
    )


def restore_cutover_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restored_at: datetime = AS_OF - timedelta(days=3),
    last_restored: str | None = None,
    database_names: Sequence[str] | None = None,
    recover: bool = True,
) -> DataFrame:
    """Generate a script that restores the pending backups and brings the databases online.

    The current restore state comes from the ``restored_at`` timestamp, or from ``last_restored``: a
    Parquet table with each database's last restored ``backup_id``. Writes ``cutover_script`` in
    step order, ``cutover_problems``, and ``last_restored`` as it will be after the script runs. With
    ``recover=False``, a later run can resume from that table without repeating a step.
    """
    history = load(spark, data_dir, "backup_history")
    if database_names is not None:
        history = history.filter(F.col("database_name").isin(list(database_names)))
    if last_restored is None:
        restores = staged(get_restores_as_of(history, restored_at))
    else:
        [path] = VersionedTable(spark, last_restored).live_folders() or [last_restored]
        last_backups = spark.read.schema(_LAST_RESTORED_SCHEMA).parquet(path)
        restores = staged(get_restores_through_backup(history, last_backups))

    action = F.col("restore_action")
    recovery_command = build_statement(
        "RESTORE DATABASE", bracketed("database_name"), "WITH RECOVERY"
    )
    command = F.when(action == "recover", recovery_command).otherwise(restore_command())
    steps = plan_cutover_steps(history, restores, recover).withColumn(
        "command", command
    )
    out_dir = output_dir(spark, out_dir)
    [script] = publish(out_dir, cutover_script=steps.orderBy(*DATABASE_KEY, "step_no"))

    blocked = script.filter(action == "blocked").select(
        *DATABASE_KEY, action.alias("problem")
    )
    not_started = (
        history.select(DATABASE_KEY)
        .distinct()
        .join(restores, DATABASE_KEY, "left_anti")
    )
    restored_backups = script.filter(action == "restore").unionByName(
        restores, allowMissingColumns=True
    )
    publish(
        out_dir,
        cutover_problems=blocked.union(
            not_started.withColumn("problem", F.lit("no_full"))
        ),
        last_restored=latest(restored_backups, DATABASE_KEY, "step_no").select(
            *DATABASE_KEY, "backup_id"
        ),
    )
    return script.drop("command")
