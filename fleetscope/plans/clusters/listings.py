"""Load each cluster's current objects from its latest parseable listing of each kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.landed import latest_listing_items, read_landed_files

_ITEM_SCHEMAS = {
    "node": """
        metadata: struct<name: string>,
        status: struct<allocatable: struct<cpu: variant, memory: variant>>
    """,
    "pod": "metadata: struct<name: string, labels: map<string, string>>",
    "service": """
        metadata: struct<name: string>,
        spec: struct<
            clusterIP: string, selector: map<string, string>,
            ports: array<struct<port: int, protocol: string>>>,
        status: struct<loadBalancer: struct<ingress: array<struct<ip: string>>>>
    """,
    "deployment": """
        metadata: struct<name: string, revision: int>,
        spec: struct<
            image: string, env: map<string, string>,
            requests: struct<cpu: variant, memory: variant>>
    """,
}


def load_cluster_objects(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load nodes, pods, services or deployments.

    The result includes the ``cluster_name``, ``<kind>_name`` and ``item`` columns.
    """
    items = latest_listing_items(
        read_landed_files(spark, data_dir, f"{kind}_json"), _ITEM_SCHEMAS[kind]
    )
    name_columns = {
        "cluster_name": F.col("origin"),
        f"{kind}_name": F.col("item.metadata.name"),
    }
    return items.withColumns(name_columns)
