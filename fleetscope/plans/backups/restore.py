"""Restore sequences and log chains. Log sequence numbers (LSNs) link one backup to the next."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import build_clause, device, build_statement
from fleetscope.functions.logic import is_true, is_true_or_null
from fleetscope.functions.names import bracketed
from fleetscope.functions.times import as_utc, instant
from fleetscope.operators import ordered
from fleetscope.operators.ordered import Groups
from fleetscope.operators.ranking import latest
from fleetscope.plans.backups.history import DIFFERENTIAL, FULL, LOG, is_backup_type
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import checkpointed

_STEP_COLUMNS = [
    "backup_id",
    "backup_type",
    "file_path",
    "finish_time",
    "first_lsn",
    "last_lsn",
]


def plan_restore_sequences(history: DataFrame, target: datetime) -> DataFrame:
    """Return the ordered steps to restore each database to ``target``, with the chain's ``status``.

    A sequence consists of the latest full backup, its latest differential if any, and subsequent
    log backups up to and including the first to finish at or after the target. The status is
    ``gap`` if a log starts after the previous step's last LSN, and ``short`` if the sequence ends
    before the target. A database with no usable full backup gets a single ``no_full`` step 0.
    """
    finished_by_target = F.col("finish_time") <= instant(target)
    base_backups = get_latest_base_backups(
        history.filter(is_restorable() & finished_by_target)
    ).drop("base_lsn")
    all_logs = (
        history.filter(is_restorable() & is_backup_type(LOG))
        .select(*DATABASE_KEY, *_STEP_COLUMNS)
        .distinct()
    )
    by_database = Groups.measure(history, DATABASE_KEY)
    logs_after_base = (
        by_database.look_up(all_logs, base_backups)
        .filter(F.col("last_lsn") > F.element_at("base", -1).last_lsn)
        .drop("base")
    )
    reaches_target = F.col("finish_time") >= instant(target)
    # The type codes happen to sort in restore order.
    steps = by_database.scan(
        base_backups.select(*DATABASE_KEY, F.inline("base")).unionByName(
            logs_after_base
        ),
        ["backup_type", "first_lsn", "last_lsn", "backup_id"],
        step_no=ordered.row_number(),
        previous_lsn=ordered.preceding_last(F.col("last_lsn")),
        final_log=ordered.preceding_last(
            F.when(is_backup_type(LOG) & reaches_target, F.col("backup_id"))
        ),
    )
    has_gap = is_backup_type(LOG) & (F.col("first_lsn") > F.col("previous_lsn"))
    required_steps = checkpointed(
        steps.filter("final_log IS NULL").withColumn("gap_before", has_gap)
    )
    status = (
        F.when(F.bool_or("gap_before"), "gap")
        .when(F.max_by(reaches_target, "step_no"), "complete")
        .otherwise("short")
    )
    sequences = by_database.look_up(
        required_steps, required_steps.groupBy(DATABASE_KEY).agg(status.alias("status"))
    )
    has_full = F.bool_or(
        is_true(is_backup_type(FULL) & is_restorable() & finished_by_target)
    )
    without_full = (
        history.groupBy(DATABASE_KEY)
        .agg(has_full.alias("has_full"))
        .filter("NOT has_full")
    )
    output_columns = [
        F.col("step_no").cast("int"),
        "backup_id",
        "backup_type",
        "file_path",
        "gap_before",
    ]
    return sequences.select(*DATABASE_KEY, *output_columns, "status").unionByName(
        without_full.select(
            *DATABASE_KEY, F.lit(0).alias("step_no"), F.lit("no_full").alias("status")
        ),
        allowMissingColumns=True,
    )


def restore_command(target: datetime | None = None) -> Column:
    """Build the row's RESTORE command, using NORECOVERY so further backups can be applied."""
    stop_at = None
    if target:
        utc_time = (
            as_utc(target).replace(tzinfo=None).isoformat(timespec="milliseconds")
        )
        stop_at = F.when(is_backup_type(LOG), f"STOPAT = '{utc_time}'")
    command = build_statement(
        F.when(is_backup_type(LOG), "RESTORE LOG").otherwise("RESTORE DATABASE"),
        bracketed("database_name"),
        build_statement("FROM", device(F.col("file_path"))),
        build_clause("WITH %s", "NORECOVERY", stop_at),
    )
    return F.when(F.col("file_path").isNotNull(), command)


def compute_log_chain_coverage(history: DataFrame) -> DataFrame:
    """Compute how far each valid full backup can be rolled forward with an unbroken log chain.

    Scans in descending ``last_lsn`` order to avoid traversing each chain iteratively. A chain
    ends at any LSN not covered by a log backup with a higher ``last_lsn``, so each full backup
    can be rolled forward to the nearest chain end at or above its own ``last_lsn``.
    """
    backups = history.filter(_is_valid_backup() & is_backup_type(FULL, LOG))
    backups = backups.select(
        *DATABASE_KEY, *[c for c in _STEP_COLUMNS if c != "file_path"]
    ).distinct()
    is_log = is_backup_type(LOG)
    last_lsn = F.col("last_lsn")
    # Full backups sort first on ties, so any preceding log has a strictly higher last_lsn.
    lsn_desc_order = [last_lsn.desc(), "backup_type", "backup_id"]
    by_database = Groups.measure(history, DATABASE_KEY)

    coverage = by_database.scan(
        backups,
        lsn_desc_order,
        covered_from=ordered.preceding_min(_when_log_backup("first_lsn")),
        n_logs_above=ordered.running_count(is_log),
    )
    chain_end_lsn = F.when(is_true_or_null(F.col("covered_from") > last_lsn), last_lsn)
    chains = by_database.scan(
        coverage, lsn_desc_order, reach_lsn=ordered.running_min(chain_end_lsn)
    )
    return (
        by_database.split_by("reach_lsn")
        .scan(
            chains,
            lsn_desc_order,
            n_logs=ordered.running_count(is_log),
            last_log_finish=ordered.running_max(_when_log_backup("finish_time")),
        )
        .filter(is_backup_type(FULL))
        .select(
            "backup_id",
            *DATABASE_KEY,
            "reach_lsn",
            "n_logs",
            F.greatest("finish_time", "last_log_finish").alias("recoverable_until"),
            (F.col("n_logs_above") > F.col("n_logs")).alias("is_broken"),
        )
    )


def _is_valid_backup() -> Column:
    """Return whether a backup is known to be undamaged, has finished and has an LSN range."""
    has_lsn_range = F.col("first_lsn").isNotNull() & F.col("last_lsn").isNotNull()
    return ~F.col("is_damaged") & F.col("finish_time").isNotNull() & has_lsn_range


def is_restorable() -> Column:
    return _is_valid_backup() & F.col("file_path").isNotNull()


def _when_log_backup(column: str) -> Column:
    return F.when(is_backup_type(LOG), F.col(column))


def get_latest_base_backups(backups: DataFrame) -> DataFrame:
    """Return each database's latest full backup and its latest differential as a ``base`` array."""
    full_backups = latest(
        backups.filter(is_backup_type(FULL)), DATABASE_KEY, "finish_time", "backup_id"
    ).select(
        *DATABASE_KEY,
        F.col("checkpoint_lsn").alias("base_lsn"),
        F.struct(_STEP_COLUMNS).alias("full"),
    )
    join_keys = [*DATABASE_KEY, "base_lsn"]
    differentials = latest(
        backups.filter(is_backup_type(DIFFERENTIAL)),
        join_keys,
        "finish_time",
        "backup_id",
    )
    return full_backups.join(
        differentials.select(*join_keys, F.struct(_STEP_COLUMNS).alias("differential")),
        join_keys,
        "left",
    ).select(*join_keys, F.array_compact(F.array("full", "differential")).alias("base"))


def restore_plan_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: datetime = AS_OF - timedelta(hours=12),
    database_names: Sequence[str] | None = None,
) -> DataFrame:
    """Build a point-in-time restore plan for all databases, or only those in ``database_names``.

    Writes ``restore_plan``, sorted by database and step, with a command for each step. The
    commands assume the server's time zone is UTC.
    """
    history = load(spark, data_dir, "backup_history")
    if database_names is not None:
        history = history.filter(F.col("database_name").isin(list(database_names)))
    plan = plan_restore_sequences(history, target).withColumn(
        "command", restore_command(target)
    )
    [published_plan] = publish(
        out_dir, restore_plan=plan.orderBy(*DATABASE_KEY, "step_no")
    )
    return published_plan.drop("command")


def log_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest point to which each full backup can be rolled forward."""
    return compute_log_chain_coverage(load(spark, data_dir, "backup_history"))
