"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.kernels.forest import point_at_local_roots
from fleetscope.sources.workspace import per_core, staged, staged_summary

_POINTER_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    The root itself has no row. The algorithm follows Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), sped up by merging within each partition. Pointers are only
    grouped by their source node, which has at most one per partition, so the root of a huge
    component never becomes a hot key.
    """
    pointers = _merge_within_partitions(edges.toDF("node", "root"))
    while True:
        pointers = staged(
            _merge_within_partitions(per_core(pointers.repartition("node")))
        )
        unconverged = staged_summary(_find_unconverged_nodes(pointers))
        if unconverged.isEmpty():
            return pointers
        pointers = pointers.join(unconverged, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )


def _merge_within_partitions(pointers: DataFrame) -> DataFrame:
    return pointers.mapInArrow(point_at_local_roots, _POINTER_SCHEMA)


def _find_unconverged_nodes(pointers: DataFrame) -> DataFrame:
    """Find nodes with several parents, or both a parent and a child, and their minimum root."""
    n_pointers = F.count_if(F.col("end") == F.col("node")).alias("n_pointers")
    return (
        pointers.withColumn("end", F.explode(F.array("node", "root")))
        .groupBy("end")
        .agg(F.min("root").alias("least"), n_pointers, F.count("*").alias("n_ends"))
        .filter("n_pointers > 0 and n_ends > 1")
        .select(F.col("end").alias("root"), "least")
    )
