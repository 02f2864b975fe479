"""Services, pods and deployments of the container clusters that host database servers."""

from fleetscope.plans.clusters.deployments import (
    deployment_revision_changes,
    oversized_workloads,
)
from fleetscope.plans.clusters.extraction import resource_json_extract
from fleetscope.plans.clusters.services import label_selector_match, service_endpoints

__all__ = [
    "deployment_revision_changes",
    "label_selector_match",
    "oversized_workloads",
    "resource_json_extract",
    "service_endpoints",
]
