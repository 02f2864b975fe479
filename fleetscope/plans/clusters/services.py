"""Service endpoints and label selector matching between services and pods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.ranking import top_k
from fleetscope.plans.clusters.listings import load_cluster_objects

SERVICE_KEY = ["cluster_name", "service_name"]


def explode_endpoints(services: DataFrame) -> DataFrame:
    """Return one row per service and port, or one row with ``port_no`` 0 if it has no ports."""
    ingress = F.try_element_at("item.status.loadBalancer.ingress", F.lit(-1))
    return services.select(
        "*", F.posexplode_outer("item.spec.ports").alias("i", "entry")
    ).select(
        *SERVICE_KEY,
        F.coalesce(F.col("i") + 1, F.lit(0)).alias("port_no"),
        "entry.port",
        "entry.protocol",
        F.col("item.spec.clusterIP").alias("cluster_ip"),
        ingress["ip"].alias("external_ip"),
    )


def match_pods_to_services(services: DataFrame, pods: DataFrame) -> DataFrame:
    """Match each service to the pods with all its selector labels. Empty selectors match no pods.

    Candidates are joined on the selector's least frequent label only. Joining on every label would
    produce a Cartesian product of the services and pods that share a common label, such as tier.
    """
    label_key = ["cluster_name", "key", "value"]
    labels = "item.metadata.labels"
    selector = "item.spec.selector"
    pod_labels = pods.select("cluster_name", "pod_name", labels, F.explode(labels))
    selector_terms = services.select(*SERVICE_KEY, selector, F.explode(selector))
    term_counts = selector_terms.join(pod_labels.groupBy(label_key).count(), label_key)
    rarest_terms = top_k(term_counts, SERVICE_KEY, ["count", "key"], 1, "rarity")
    matches_selector = F.forall(
        F.map_entries("selector"),
        lambda term: F.try_element_at("labels", term.key) == term.value,
    )
    return (
        rarest_terms.join(pod_labels, label_key)
        .filter(matches_selector)
        .select(*SERVICE_KEY, "pod_name", F.size("selector").alias("n_terms"))
    )


def service_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IP addresses and ports of every cluster service."""
    return explode_endpoints(load_cluster_objects(spark, data_dir, "service"))


def label_selector_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pods that each service routes traffic to."""
    services = load_cluster_objects(spark, data_dir, "service")
    return match_pods_to_services(
        services, load_cluster_objects(spark, data_dir, "pod")
    )
