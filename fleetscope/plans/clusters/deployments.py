"""Deployment revision diffs and detection of unschedulable deployments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.numbers import parse_quantity
from fleetscope.operators.columns import with_computed
from fleetscope.operators.ranking import latest
from fleetscope.plans.clusters.listings import load_cluster_objects
from fleetscope.sources.landed import accepted, quarantine_rows, flag_problems
from fleetscope.sources.store import publish
from fleetscope.sources.workspace import checkpointed

DEPLOYMENT_KEY = ["cluster_name", "deployment_name"]


def diff_revisions(deployments: DataFrame) -> DataFrame:
    """Return the image and environment settings that differ from the previous listed revision."""
    environment = F.transform_keys(
        "item.spec.env", lambda name, _: F.concat(F.lit("env."), name)
    )
    image = F.create_map(F.lit("image"), F.col("item.spec.image"))
    revisions = deployments.select(
        *DEPLOYMENT_KEY,
        "item.metadata.revision",
        F.coalesce(F.map_concat(image, environment), image).alias("settings"),
    )
    # A deployment's revisions come from one file, so each window partition already fits in a task.
    revision_window = Window.partitionBy(*DEPLOYMENT_KEY).orderBy("revision")
    setting_names = F.array_union(
        F.map_keys("settings"), F.map_keys("previous.settings")
    )
    old_value = F.try_element_at("previous.settings", "setting_name")
    new_value = F.try_element_at("settings", "setting_name")
    change_kind = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        revisions.withColumn(
            "previous", F.lag(F.struct("revision", "settings")).over(revision_window)
        )
        .withColumn("setting_name", F.explode(setting_names))
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            *DEPLOYMENT_KEY,
            "revision",
            "setting_name",
            F.col("previous.revision").alias("previous_revision"),
            change_kind.alias("change_kind"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
    )


def get_resource_requests(deployments: DataFrame) -> DataFrame:
    """Return the resource requests of each deployment's latest revision, defaulting to zero."""
    revisions = deployments.withColumn("revision", F.col("item.metadata.revision"))
    return _with_resource_size(
        latest(revisions, DEPLOYMENT_KEY, "revision"),
        "item.spec.requests",
        if_absent="0",
    )


def get_allocatable_resources(nodes: DataFrame) -> DataFrame:
    """Return each node's allocatable CPU and memory."""
    return _with_resource_size(nodes, "item.status.allocatable", if_absent=None)


def find_unschedulable_requests(
    requests: DataFrame, allocatable: DataFrame
) -> DataFrame:
    """Return requests that fit no single node in their cluster, ignoring unparseable rows."""
    node_sizes = accepted(allocatable).select("cluster_name", "size.*").distinct()
    fits_on_node = (
        (F.col("node.cluster_name") == F.col("request.cluster_name"))
        & (F.col("node.cpu") >= F.col("cpu_cores"))
        & (F.col("node.memory") >= F.col("memory_bytes"))
    )
    valid_requests = accepted(requests).select(
        *DEPLOYMENT_KEY,
        "revision",
        F.col("size.cpu").alias("cpu_cores"),
        F.col("size.memory").alias("memory_bytes"),
    )
    return valid_requests.alias("request").join(
        node_sizes.alias("node"), fits_on_node, "left_anti"
    )


def _with_resource_size(
    objects: DataFrame, resources_column: str, if_absent: str | None
) -> DataFrame:
    """Add a ``size`` struct (``cpu`` in cores, ``memory`` in bytes) and flag unparseable rows."""

    def parse_resource(name: str) -> Column:
        raw_quantity = F.coalesce(
            F.col(resources_column)[name].cast("string"), F.lit(if_absent)
        )
        return parse_quantity(raw_quantity).alias(name)

    parsed = with_computed(
        objects, "size", F.struct(parse_resource("cpu"), parse_resource("memory"))
    )
    is_unparseable = F.col("size.cpu").isNull() | F.col("size.memory").isNull()
    return flag_problems(
        parsed, {"unreadable quantity": is_unparseable}, F.to_json("item")
    ).drop("item")


def deployment_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings added, removed or changed by each revision of each deployment."""
    return diff_revisions(load_cluster_objects(spark, data_dir, "deployment"))


def oversized_workloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find deployments that would stay pending because no node has the requested CPU and memory.

    Writes rows with unparseable quantities to ``rejected_quantities``.
    """
    requests = checkpointed(
        get_resource_requests(load_cluster_objects(spark, data_dir, "deployment"))
    )
    allocatable = checkpointed(
        get_allocatable_resources(load_cluster_objects(spark, data_dir, "node"))
    )
    publish(
        out_dir,
        rejected_quantities=quarantine_rows(requests).union(
            quarantine_rows(allocatable)
        ),
    )
    return find_unschedulable_requests(requests, allocatable)
