"""Backup planning: eligibility, backup type selection and run order."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.commands import build_clause, device, build_statement
from fleetscope.functions.lists import array_sum
from fleetscope.functions.logic import (
    first_matching_condition,
    is_true,
    is_true_or_null,
)
from fleetscope.functions.names import bracketed, unique_file_stem
from fleetscope.functions.times import as_utc, instant, second_boundaries_between
from fleetscope.operators.ordered import Groups, running_count
from fleetscope.plans.backups import history as backup_history
from fleetscope.plans.maintenance import databases
from fleetscope.plans.maintenance.journal import Journal
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.validation import one_of, require, within

DATA_KINDS = ("FULL", "DIFF", "COPY_ONLY")
LOG_KINDS = ("LOG", "COPY_ONLY_LOG")
COPY_ONLY_KINDS = ("COPY_ONLY", "COPY_ONLY_LOG")


@dataclass(frozen=True)
class BackupPolicy:
    """Backup eligibility rules and command options.

    Attributes:
        updateability: Which databases to back up: ``READ_ONLY``, ``READ_WRITE`` or ``ALL``.
        override_preference: Ignore the preferred backup replica setting.
        min_log_mb, max_log_age: Skip log backups until log growth or the age of the last log
            backup reaches its threshold. Set both to ``None`` to disable the thresholds.
        full_from_percent: Percentage of modified pages at which a differential is escalated to
            a full backup. Only applies where the backup type is allowed to change.
        compress, checksum: Backup command options.
        verify: Verify that the files are readable after each backup.
    """

    updateability: str = "ALL"
    override_preference: bool = False
    min_log_mb: float | None = 1024
    max_log_age: timedelta | None = timedelta(hours=1)
    full_from_percent: int | None = 50
    compress: bool = True
    checksum: bool = True
    verify: bool = False

    def __post_init__(self) -> None:
        max_age_seconds = (
            None if self.max_log_age is None else self.max_log_age.total_seconds()
        )
        both_or_neither = (self.min_log_mb is None) == (max_age_seconds is None)
        require(
            {
                **one_of("updateability", self.updateability, databases.UPDATEABILITY),
                **within("min_log_mb", self.min_log_mb, 0),
                **within("max_log_age", max_age_seconds, 0),
                **within("full_from_percent", self.full_from_percent, 1, 100),
                "min_log_mb and max_log_age go together": both_or_neither,
            }
        )


def skip_reason(kind: Column, policy: BackupPolicy, as_of: datetime) -> Column:
    """Return the first reason to skip this backup kind for a catalog row, or null if it is due.

    Databases with an unknown state, access mode or standby mode are skipped.
    """
    is_log = kind.isin(*LOG_KINDS)
    is_master = F.col("database_name") == "master"
    has_no_log_chain = (
        is_true_or_null(F.col("recovery_model") == "SIMPLE") | F.col("log_lsn").isNull()
    )
    is_unsupported = F.when(
        is_log, has_no_log_chain | (is_master & F.col("is_system"))
    ).when(kind == "DIFF", is_master | F.col("differential_base_lsn").isNull())
    # Replica preference applies only to these two kinds, as no others can run on a secondary.
    is_eligible_replica = F.when(
        kind.isin("COPY_ONLY", "LOG"),
        F.col("is_preferred_replica") | policy.override_preference,
    ).otherwise(F.col("replica_role") == "PRIMARY")
    reasons = {
        "state": ~databases.is_online(),
        "access": ~databases.is_accessible(),
        "standby": is_true_or_null("in_standby"),
        "type": is_unsupported,
        "replica": F.col("group_name").isNotNull() & ~is_true(is_eligible_replica),
        "log_shipping": is_log & (F.col("log_shipping_role") == "PRIMARY"),
        "updateability": ~databases.has_updateability(policy.updateability),
    }
    if policy.max_log_age is not None:
        age_seconds = second_boundaries_between("last_log_backup", instant(as_of))
        is_below_min_size = F.col("log_mb_since_backup") < policy.min_log_mb
        reasons["threshold"] = (
            is_log
            & is_below_min_size
            & (age_seconds < policy.max_log_age.total_seconds())
        )
    return first_matching_condition(reasons)


def escalate_backup_type(
    requests: DataFrame, history: DataFrame, policy: BackupPolicy
) -> DataFrame:
    """Add ``chosen_type`` and ``last_step`` by escalating each catalog row's ``requested_type``.

    1. A log backup without a log chain becomes a differential, which starts the chain.
    2. A differential with no base, or with too many modified pages, becomes a full backup.
    3. A differential based on a snapshot becomes a full backup, because a file restore cannot
       start from a snapshot.
    """
    snapshot_bases = (
        history.filter(
            backup_history.is_backup_type(backup_history.FULL) & F.col("is_snapshot")
        )
        .select(*DATABASE_KEY, F.col("checkpoint_lsn").alias("differential_base_lsn"))
        .distinct()
        .withColumn("base_is_snapshot", F.lit(True))
    )
    requested_type = F.col("requested_type")
    is_master = F.col("database_name") == "master"
    supports_log_backup = F.col("recovery_model").isin("FULL", "BULK_LOGGED")
    needs_chain = (
        (requested_type == "LOG")
        & supports_log_backup
        & F.col("log_lsn").isNull()
        & ~is_master
    )
    is_differential = (requested_type == "DIFF") | needs_chain
    needs_base = is_master | F.col("differential_base_lsn").isNull()
    if policy.full_from_percent is not None:
        modified_pages = array_sum(F.col("db_files.modified_pages"))
        allocated_pages = array_sum(F.col("db_files.allocated_pages"))
        needs_base |= (allocated_pages > 0) & (
            100 * modified_pages >= policy.full_from_percent * allocated_pages
        )
    escalation_step = (
        F.when(is_differential & needs_base, 2)
        .when(is_differential & F.col("base_is_snapshot"), 3)
        .when(needs_chain, 1)
        .otherwise(0)
    )
    escalated_type = F.when(F.col("last_step") > 1, "FULL").when(
        F.col("last_step") == 1, "DIFF"
    )
    return (
        requests.join(snapshot_bases, [*DATABASE_KEY, "differential_base_lsn"], "left")
        .withColumn("last_step", escalation_step)
        .withColumn("chosen_type", escalated_type.otherwise(requested_type))
    )


def backup_command(
    kind: Column, file_sets: Column, policy: BackupPolicy
) -> dict[str, Column]:
    """Build the ``command_type`` and ``command`` columns for backing up the row's database.

    ``file_sets`` contains the array of primary backup files, followed by one array per mirror.
    """

    def format_devices(files: Column) -> Column:
        return F.array_join(F.transform(files, device), ", ")

    destination = build_statement(
        "TO", F.array_join(F.transform(file_sets, format_devices), " MIRROR TO ")
    )
    object_type = F.when(kind.isin(*LOG_KINDS), "LOG").otherwise("DATABASE")
    options = build_clause(
        "WITH %s",
        F.when(kind == "DIFF", "DIFFERENTIAL"),
        F.when(kind.isin(*COPY_ONLY_KINDS), "COPY_ONLY"),
        "COMPRESSION" if policy.compress else None,
        "CHECKSUM" if policy.checksum else None,
        F.when(F.size(file_sets) > 1, "FORMAT"),
    )
    command = build_statement(
        "BACKUP", object_type, bracketed("database_name"), destination, options
    )
    if policy.verify:
        command = F.concat(
            command, F.lit("; RESTORE VERIFYONLY FROM "), format_devices(file_sets[0])
        )
    return {"command_type": F.concat(F.lit("BACKUP_"), object_type), "command": command}


def plan_backups(
    catalog: DataFrame,
    kinds: Sequence[str],
    policy: BackupPolicy,
    order: str,
    as_of: datetime,
) -> DataFrame:
    """Return one row per database and kind, with a ``run_order`` and command or a skip reason.

    Commands write to a file in the server's default backup directory.
    """
    kind = F.col("backup_kind")
    is_due = F.col("is_due")
    decisions = (
        databases.candidates(catalog)
        .withColumn("backup_kind", F.explode(F.lit(list(kinds))))
        .withColumn("skip_reason", skip_reason(kind, policy, as_of))
        .withColumn("is_due", F.col("skip_reason").isNull())
        .select(
            *DATABASE_KEY,
            *databases.SIZE_COLUMNS,
            "backup_kind",
            "is_due",
            "skip_reason",
        )
    )
    timestamp = F.lit(f"{as_utc(as_of):%Y%m%d_%H%M%S}")
    stem = F.concat_ws("_", unique_file_stem(F.col("database_name")), kind, timestamp)
    file_name = F.concat(stem, F.when(kind.isin(*LOG_KINDS), ".trn").otherwise(".bak"))
    command_columns = backup_command(kind, F.array(F.array(file_name)), policy)
    return (
        Groups.measure(decisions, ["instance_id", "backup_kind"])
        .scan(decisions, databases.sort_order(order), run_order=running_count(is_due))
        .withColumn("run_order", F.when(is_due, F.col("run_order").cast("int")))
        .withColumns(
            {name: F.when(is_due, column) for name, column in command_columns.items()}
        )
    )


def backup_data_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kinds: Sequence[str] = DATA_KINDS,
    policy: BackupPolicy = BackupPolicy(),
    order: str = "name_asc",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan full, differential and copy-only backups, with a reason for each skipped database.

    Writes ``data_backup_plan`` and logs its commands in ``command_log`` as not executed.
    """
    are_kinds_valid = kinds and len(set(kinds) & set(DATA_KINDS)) == len(kinds)
    require(
        {
            f"kinds must be distinct and among {', '.join(DATA_KINDS)}": are_kinds_valid,
            **one_of("order", order, databases.ORDERS),
        }
    )
    plan = plan_backups(
        load(spark, data_dir, "db_catalog"), kinds, policy, order, as_of
    )
    journal = Journal.open(
        spark, out_dir, "data_backup", as_of, data_dir, *kinds, policy, order
    )
    return journal.record(plan).select(
        *DATABASE_KEY, "backup_kind", "is_due", "skip_reason", "run_order"
    )


def backup_log_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = "LOG",
    policy: BackupPolicy = BackupPolicy(),
    order: str = "log_desc",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Plan log backups of all user databases, largest log first by default, with skip reasons.

    Writes ``log_backup_plan`` and logs its commands in ``command_log`` as not executed.
    """
    require(
        {**one_of("kind", kind, LOG_KINDS), **one_of("order", order, databases.ORDERS)}
    )
    user_databases = load(spark, data_dir, "db_catalog").filter("NOT is_system")
    plan = plan_backups(user_databases, [kind], policy, order, as_of)
    journal = Journal.open(
        spark, out_dir, "log_backup", as_of, data_dir, kind, policy, order
    )
    return journal.record(plan).select(
        *DATABASE_KEY, "is_due", "skip_reason", "run_order"
    )


def backup_type_decision(
    spark: SparkSession, data_dir: str, policy: BackupPolicy = BackupPolicy()
) -> DataFrame:
    """Report each database's backup type after escalating a log or differential request."""
    requests = databases.candidates(load(spark, data_dir, "db_catalog")).withColumn(
        "requested_type", F.explode(F.lit(["LOG", "DIFF"]))
    )
    decisions = escalate_backup_type(
        requests, load(spark, data_dir, "backup_history"), policy
    )
    return decisions.select(*DATABASE_KEY, "requested_type", "chosen_type", "last_step")
