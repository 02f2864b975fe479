"""Select and prioritize databases, indexes and statistics for maintenance."""

from fleetscope.plans.maintenance.command_log import command_log_merge, command_outcomes
from fleetscope.plans.maintenance.databases import (
    database_name_collisions,
    database_selection,
    database_work_order,
    group_selection,
    selector_rules,
    unknown_selector_names,
)
from fleetscope.plans.maintenance.indexes import index_optimize_job
from fleetscope.plans.maintenance.integrity import (
    filegroup_check_job,
    integrity_check_job,
    table_check_job,
)
from fleetscope.plans.maintenance.statistics import statistics_update_job
from fleetscope.plans.maintenance.targets import (
    index_fragmentation,
    index_selection,
    maintenance_targets,
)

__all__ = [
    "command_log_merge",
    "command_outcomes",
    "database_name_collisions",
    "database_selection",
    "database_work_order",
    "filegroup_check_job",
    "group_selection",
    "index_fragmentation",
    "index_optimize_job",
    "index_selection",
    "integrity_check_job",
    "maintenance_targets",
    "selector_rules",
    "statistics_update_job",
    "table_check_job",
    "unknown_selector_names",
]
