"""Jobs for volume capacity, performance and tagging, and for snapshot retention."""

from fleetscope.plans.storage.history import storage_perf_history
from fleetscope.plans.storage.inventory import (
    volume_change_feed,
    volume_inventory_refresh,
    volume_tag_apply,
)
from fleetscope.plans.storage.performance import (
    hot_periods,
    storage_latency_percentiles,
    storage_perf_rollup,
    top_volumes_by_iops,
)
from fleetscope.plans.storage.snapshots import (
    snapshot_backup_lookup,
    snapshot_expiry_job,
    snapshot_transfer_completion,
)
from fleetscope.plans.storage.volumes import (
    poor_reduction_volumes,
    tagged_volume_report,
    top_volumes_by_space,
)

__all__ = [
    "hot_periods",
    "poor_reduction_volumes",
    "snapshot_backup_lookup",
    "snapshot_expiry_job",
    "snapshot_transfer_completion",
    "storage_latency_percentiles",
    "storage_perf_history",
    "storage_perf_rollup",
    "tagged_volume_report",
    "top_volumes_by_iops",
    "top_volumes_by_space",
    "volume_change_feed",
    "volume_inventory_refresh",
    "volume_tag_apply",
]
