"""Diagnostic jobs for server memory, disk I/O, CPU usage, logs and client connections."""

from fleetscope.plans.diagnostics.disks import (
    data_file_balance,
    database_space,
    drive_latency_report,
)
from fleetscope.plans.diagnostics.hosts import fleet_top_processes, log_search
from fleetscope.plans.diagnostics.log_archive import log_archive_job, log_archive_search
from fleetscope.plans.diagnostics.object_sums import object_pair_sum
from fleetscope.plans.diagnostics.sessions import session_auth

__all__ = [
    "data_file_balance",
    "database_space",
    "drive_latency_report",
    "fleet_top_processes",
    "log_archive_job",
    "log_archive_search",
    "log_search",
    "object_pair_sum",
    "session_auth",
]
