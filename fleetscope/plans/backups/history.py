"""Backup history analysis: latest backups, backup files, retention and data loss exposure."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.logic import is_true
from fleetscope.functions.names import matches_wildcard
from fleetscope.functions.numbers import int_div
from fleetscope.functions.times import MICROS_PER_SECOND, instant, to_micros
from fleetscope.operators.ordered import Groups
from fleetscope.plans.maintenance.command_log import get_last_successful_checks
from fleetscope.plans.maintenance.databases import candidates
from fleetscope.sources.raw import list_files
from fleetscope.sources.store import publish
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import checkpointed

# Values of backup_type in the history.
FULL, DIFFERENTIAL, LOG = "D", "I", "L"


def is_backup_type(*backup_types: str) -> Column:
    """Return whether a history row has one of the given backup types."""
    return F.col("backup_type").isin(*backup_types)


def get_latest_backups(history: DataFrame) -> DataFrame:
    """Return each database's latest finish time per backup type, including damaged backups."""
    return history.groupBy(DATABASE_KEY).agg(
        _last_finish_time(FULL).alias("last_full"),
        _last_finish_time(DIFFERENTIAL).alias("last_diff"),
        _last_finish_time(LOG).alias("last_log"),
        F.count_distinct("backup_id").alias("n_backups"),
    )


def backup_files(
    history: DataFrame, wildcard: str, modified_after: datetime
) -> DataFrame:
    """Return the files that match ``wildcard`` and were last written after ``modified_after``.

    A file may contain multiple backups.
    """
    return (
        history.filter(matches_wildcard("file_path", wildcard))
        .select("file_path", "backup_id", "finish_time", "size_bytes")
        .distinct()
        .groupBy("file_path")
        .agg(
            F.substring_index("file_path", "/", -1).alias("file_name"),
            F.max("finish_time").alias("modified_at"),
            F.count("*").alias("n_backups"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .filter(F.col("modified_at") > instant(modified_after))
    )


def compute_backup_expiry(
    history: DataFrame, catalog: DataFrame, servers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each backup's retention ``cutoff`` and flag it as expired if it finished earlier.

    Log backups are retained back to the latest undamaged backup that a restore could start from.
    If there is none, or the server has no retention period, the cutoff is null and the backup
    does not expire.
    """
    cutoff_micros = to_micros(as_of) - F.col("cleanup_hours").cast(
        "bigint"
    ) * to_micros(timedelta(hours=1))
    policies = servers.select(
        "instance_id", F.timestamp_micros(cutoff_micros).alias("retained_from")
    )
    base_lsns = catalog.select(*DATABASE_KEY, "differential_base_lsn")
    has_older_base = F.col("base_lsn") < F.col("differential_base_lsn")
    by_database = Groups.measure(history, DATABASE_KEY)
    latest_undamaged = (
        history.filter("NOT is_damaged")
        .groupBy(*DATABASE_KEY, "backup_type", "base_lsn")
        .agg(F.max("start_time").alias("start_time"))
    )
    log_cutoffs = (
        by_database.look_up(latest_undamaged, base_lsns)
        .filter(is_backup_type(FULL, DIFFERENTIAL) | has_older_base)
        .groupBy(DATABASE_KEY)
        .agg(F.max("start_time").alias("logs_needed_from"))
    )
    retention_limits = base_lsns.join(policies, "instance_id").join(
        log_cutoffs, DATABASE_KEY, "left"
    )
    retained_from = F.col("retained_from")
    needed_from = F.col("logs_needed_from")
    cutoff = F.when(
        ~is_backup_type(LOG) | (retained_from <= needed_from), retained_from
    ).when(needed_from < retained_from, needed_from)
    backup_columns = [
        "backup_id",
        *DATABASE_KEY,
        "backup_type",
        "file_path",
        "finish_time",
    ]
    backups = (
        history.filter(is_backup_type(FULL, DIFFERENTIAL, LOG))
        .select(backup_columns)
        .distinct()
    )
    return (
        by_database.look_up(backups, retention_limits)
        .select(*backup_columns, cutoff.alias("cutoff"))
        .withColumn("is_expired", is_true(F.col("finish_time") < F.col("cutoff")))
    )


def compute_data_loss_exposure(
    catalog: DataFrame, history: DataFrame, command_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the seconds since each database's last undamaged backup, with maintenance metrics.

    Exposure is null for a database with no full backup, since it cannot be restored.
    """
    latest_backups = (
        history.filter(~F.col("is_damaged") & (F.col("finish_time") <= instant(as_of)))
        .groupBy(DATABASE_KEY)
        .agg(
            _last_finish_time(FULL).alias("last_full"),
            _last_finish_time(FULL, DIFFERENTIAL, LOG).alias("last_backup"),
        )
    )
    failure_counts = (
        command_log.filter("error_number != 0")
        .groupBy(DATABASE_KEY)
        .agg(F.count_distinct("command_id").alias("n_failed"))
    )
    exposure_seconds = int_div(
        to_micros(as_of) - F.unix_micros("last_backup"), MICROS_PER_SECOND
    )
    return (
        candidates(catalog)
        .join(latest_backups, DATABASE_KEY, "left")
        .join(get_last_successful_checks(command_log), DATABASE_KEY, "left")
        .join(failure_counts, DATABASE_KEY, "left")
        .select(
            *DATABASE_KEY,
            "last_full",
            "last_backup",
            F.when(F.col("last_full").isNotNull(), exposure_seconds).alias(
                "exposure_sec"
            ),
            "last_good_check",
            F.coalesce("n_failed", F.lit(0)).alias("n_failed_commands"),
        )
    )


def _last_finish_time(*backup_types: str) -> Column:
    return F.max(F.when(is_backup_type(*backup_types), F.col("finish_time")))


def last_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest full, differential and log backup of every database."""
    return get_latest_backups(load(spark, data_dir, "backup_history"))


def backup_file_listing(
    spark: SparkSession,
    data_dir: str,
    wildcard: str = "*.bak",
    as_of: datetime = AS_OF,
    max_age: timedelta = timedelta(days=3650),
    folder: str | None = None,
) -> DataFrame:
    """List the recent backup files whose path matches a wildcard, as candidates for a restore.

    Files are listed from ``folder`` if given, otherwise from the backup history. Files in
    ``folder`` are not opened, so their ``n_backups`` is null.
    """
    if folder is None:
        return backup_files(
            load(spark, data_dir, "backup_history"), wildcard, as_of - max_age
        )
    files = list_files(spark, folder, wildcard, as_of - max_age)
    null_backup_count = F.lit(None).cast("bigint").alias("n_backups")
    return files.select(
        "file_path", "file_name", "modified_at", null_backup_count, "size_bytes"
    )


def backup_file_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Flag expired backups, retaining any log backups still needed for a restore.

    Writes the expired backups and their paths to ``expired_backups``. No backup file is deleted.
    """
    history = load(spark, data_dir, "backup_history")
    catalog = load(spark, data_dir, "db_catalog")
    backups = checkpointed(
        compute_backup_expiry(
            history, catalog, load(spark, data_dir, "fleet_servers"), as_of
        )
    )
    expired = backups.filter("is_expired").drop("is_expired")
    publish(out_dir, expired_backups=expired)
    return backups.drop("file_path", "finish_time")


def recovery_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each database's data loss exposure, last successful check and failed command count."""
    return compute_data_loss_exposure(
        load(spark, data_dir, "db_catalog"),
        load(spark, data_dir, "backup_history"),
        load(spark, data_dir, "command_log"),
        as_of,
    )
