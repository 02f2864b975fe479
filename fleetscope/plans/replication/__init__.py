"""Jobs that report replica health, replication lag and failover readiness."""

from fleetscope.plans.replication.catchup import counter_delta, replica_catchup_report
from fleetscope.plans.replication.failover import failover_readiness
from fleetscope.plans.replication.logins import replica_login_sync
from fleetscope.plans.replication.status import (
    replica_commit_lag,
    replica_outage_episodes,
    replica_status_report,
)

__all__ = [
    "counter_delta",
    "failover_readiness",
    "replica_catchup_report",
    "replica_commit_lag",
    "replica_login_sync",
    "replica_outage_episodes",
    "replica_status_report",
]
