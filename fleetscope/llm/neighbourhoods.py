"""Find connected components of documents linked within known neighbourhoods, without a self-join.

Each neighbourhood is partitioned into tiles of bounded size, and a task finds the links within a
tile. A few anchors are replicated to every tile of a large neighbourhood, which connects a cluster
of near-duplicates at linear cost. If several components remain, the documents outside the largest
are compared with all others, again in tiles. No link is missed, and documents already known to be
connected are not compared.

*Members* are rows of ``hub`` (the neighbourhood id), ``doc_id``, and ``load`` (the document's
contribution to a tile's size).
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.kernels.tiles import LINK_SCHEMA
from fleetscope.sources.workspace import staged, staged_summary

_N_ANCHORS = 32
_MERGE_OVERLAP_THRESHOLD = 0.75


@dataclass(frozen=True)
class TilingConfig:
    """Settings for sizing tiles and finding the links within them.

    Attributes:
        payload: Rows of ``doc_id`` and any other columns that ``link_tile`` needs.
        link_tile: Maps payload rows, with their current ``component_id``, to ``LINK_SCHEMA`` rows.
        capacity: The approximate maximum load per tile.
    """

    payload: DataFrame
    link_tile: Callable[[pa.Table], pa.Table]
    capacity: int

    def n_tiles(self, load: Column) -> Column:
        """Return the number of tiles needed for ``load``."""
        return F.ceil(load / self.capacity)


def connect(
    members: DataFrame, tiling: TilingConfig, known_links: DataFrame | None = None
) -> DataFrame:
    """Return the ``connected_components`` of links within neighbourhoods plus ``known_links``."""
    members = staged_summary(members)
    n_docs = F.count("*").alias("n_docs")
    n_tiles = tiling.n_tiles(F.sum("load")).alias("n_tiles")
    hub_sizes = staged_summary(members.groupBy("hub").agg(n_docs, n_tiles))
    tile_links = _find_tile_links(
        _assign_anchor_tiles(members.join(hub_sizes, "hub")), tiling
    )
    components = connected_components(
        tile_links if known_links is None else known_links.union(tile_links)
    )

    multi_tile_hubs = hub_sizes.filter("n_tiles > 1")
    if multi_tile_hubs.isEmpty():
        return components
    labelled = with_component_id(
        members.join(multi_tile_hubs, "hub", "left_semi"), components
    )
    return connected_components(
        components.union(
            _find_tile_links(_assign_cross_component_tiles(labelled, tiling), tiling)
        )
    )


def merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge each neighbourhood into a larger one that already contains most of its members.

    A large cluster of near-duplicates produces many overlapping neighbourhoods. Without this step,
    the number of tiles that a document is replicated to would grow with the size of its cluster.
    """
    members = staged_summary(members)
    largest_hubs = (
        members.join(staged_summary(members.groupBy("hub").count()), "hub")
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", "hub"))["hub"].alias("home"))
    )
    merge_targets = (
        members.join(largest_hubs, "doc_id")
        .groupBy("hub", "home")
        .count()
        .groupBy("hub")
        .agg(
            F.max(F.struct("count", "home")).alias("usual"),
            F.sum("count").alias("n_docs"),
        )
        .filter(F.col("usual.count") >= _MERGE_OVERLAP_THRESHOLD * F.col("n_docs"))
        .select("hub", "usual.home")
    )
    return (
        members.join(staged_summary(merge_targets), "hub", "left")
        .groupBy(F.coalesce("home", "hub").alias("hub"), "doc_id")
        .agg(F.max("load").alias("load"))
    )


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum id in a document's component, defaulting to its own id."""
    labelled = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _assign_anchor_tiles(members: DataFrame) -> DataFrame:
    """Add ``tiles``: one tile per member, or all the neighbourhood's tiles for sampled anchors."""
    member_hash = F.xxhash64("hub", "doc_id")
    n_tiles = F.col("n_tiles")
    n_anchors = F.least(F.lit(_N_ANCHORS), F.ceil(F.col("n_docs") / n_tiles / 2))
    is_anchor = F.pmod(F.xxhash64(member_hash), F.col("n_docs")) < n_anchors
    all_tiles = F.sequence(F.lit(0), n_tiles - 1)
    hashed_tile = F.array(F.pmod(member_hash, n_tiles))
    tiles = F.when(is_anchor | (F.col("doc_id") == F.col("hub")), all_tiles).otherwise(
        hashed_tile
    )
    return members.withColumns({"component_id": F.col("doc_id"), "tiles": tiles})


def _assign_cross_component_tiles(
    members: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Assign ``tiles`` so that any two members of different components share a tile.

    At least one of the two is outside the neighbourhood's largest component. The tiles form a grid:
    every member is assigned a column, and those outside the largest component also a row.
    """
    total_load = F.sum("load")
    load_outside_largest = F.sum("load") - F.max("load")
    grids = (
        members.groupBy("hub", "component_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("hub")
        .agg(
            F.max(F.struct("load", "component_id"))["component_id"].alias("largest"),
            tiling.n_tiles(load_outside_largest).alias("n_rows"),
            tiling.n_tiles(total_load).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row_start = F.pmod(F.xxhash64("doc_id"), n_rows) * n_columns
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(
        F.pmod(F.xxhash64("doc_id"), n_columns), n_rows * n_columns - 1, n_columns
    )
    is_outside_largest = F.col("component_id") != F.col("largest")
    tiles = F.when(
        is_outside_largest, F.array_union(row_tiles, column_tiles)
    ).otherwise(column_tiles)
    return members.join(staged_summary(grids), "hub").withColumn("tiles", tiles)


def _find_tile_links(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Replicate each member's payload to its tiles, and find the links in each tile.

    The links are staged, as a task with a second Python step would start a second worker.
    """
    return staged(
        members.select("hub", "doc_id", "component_id", "tiles")
        .join(tiling.payload, "doc_id")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
        .groupBy("hub", "tile")
        .applyInArrow(tiling.link_tile, LINK_SCHEMA)
    )
