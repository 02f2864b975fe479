"""Jobs for backup scheduling, backup file locations and restore planning."""

from fleetscope.plans.backups.cutover import restore_cutover_job
from fleetscope.plans.backups.history import (
    backup_file_cleanup,
    backup_file_listing,
    last_backups,
    recovery_exposure,
)
from fleetscope.plans.backups.paths import backup_manifest, backup_stripe_assignment
from fleetscope.plans.backups.planning import (
    backup_data_job,
    backup_log_job,
    backup_type_decision,
)
from fleetscope.plans.backups.restore import log_chain_reach, restore_plan_job

__all__ = [
    "backup_data_job",
    "backup_file_cleanup",
    "backup_file_listing",
    "backup_log_job",
    "backup_manifest",
    "backup_stripe_assignment",
    "backup_type_decision",
    "last_backups",
    "log_chain_reach",
    "recovery_exposure",
    "restore_cutover_job",
    "restore_plan_job",
]
