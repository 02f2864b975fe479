"""Compliance jobs that report deviations from the standard build without modifying any server."""

from fleetscope.plans.compliance.installation import (
    install_readiness_gate,
    job_freshness,
    membership_checks,
)
from fleetscope.plans.compliance.settings import config_drift_report, post_install_audit
from fleetscope.plans.compliance.system_databases import system_database_audit

__all__ = [
    "config_drift_report",
    "install_readiness_gate",
    "job_freshness",
    "membership_checks",
    "post_install_audit",
    "system_database_audit",
]
