"""Tests for the container cluster jobs."""

from fleetscope.plans import clusters
from tests.builders import files, read_versioned_table, values


def test_resource_requests_must_fit_on_single_node(spark, data_dir, out_dir):
    nodes = [
        {
            "metadata": {"name": name},
            "status": {"allocatable": {"cpu": cpu, "memory": memory}},
        }
        for name, cpu, memory in [
            ("a", "1900m", "8Gi"),
            ("b", "8", "1Gi"),
            ("c", "many", "1Ti"),
        ]
    ]
    requests = {
        "exact": {"cpu": 1.9, "memory": "8192Mi"},
        "tiny": {"cpu": 0.0005},
        "both": {"cpu": 8, "memory": "8Gi"},
        "typo": {"cpu": 99, "memory": "8gb"},
    }
    deployments = [
        {"metadata": {"name": name, "revision": 1}, "spec": {"requests": request}}
        for name, request in requests.items()
    ]
    listings = files("node_json", {"items": nodes})
    listings += files("deployment_json", {"items": deployments}, first_id=2)

    oversized = clusters.oversized_workloads(
        spark, data_dir(landed_files=listings), out_dir
    )
    assert values(oversized, "deployment_name") == ["both"]
    rejected = read_versioned_table(spark, out_dir, "rejected_quantities")
    assert values(rejected, "landing_id", "position") == [(1, 3), (2, 4)]


def test_pod_must_match_all_selector_labels(spark, data_dir):
    selectors = {
        "both": {"app": "a", "tier": "db"},
        "empty": {},
        "unknown": {"tier": "db", "x": "y"},
    }
    pods = {
        "match": {"tier": "db", "app": "a", "z": "1"},
        "half": {"app": "a"},
        "other": {"tier": "db"},
    }
    service_items = [
        {"metadata": {"name": n}, "spec": {"selector": s}} for n, s in selectors.items()
    ]
    pod_items = [
        {"metadata": {"name": name, "labels": labels}} for name, labels in pods.items()
    ]
    listings = files("service_json", {"items": service_items})
    listings += files("pod_json", {"items": pod_items}, first_id=2)
    matches = clusters.label_selector_match(spark, data_dir(landed_files=listings))
    assert values(matches, "service_name", "pod_name", "n_terms") == [
        ("both", "match", 2)
    ]
