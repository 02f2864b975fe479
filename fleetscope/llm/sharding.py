"""Dividing a corpus into shards of equal bytes and similar metadata, with a k-d tree.

Level by level, every node is cut along its widest dimension at the byte-weighted median, or just
beside it where the node has an odd number of shards to fill. The medians are found by histograms
that close in on them, so rows are neither sorted nor moved while the tree grows, and only the cuts
are collected. Only SQL functions run.

Equal texts form a group, whatever its size: they share one place and lie side by side along every
dimension, so only a cut that falls among them can part them.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetscope.functions.lists import typed_literal
from fleetscope.llm.expressions import null_to_empty, unique_column_name
from fleetscope.llm.numbering import with_shuffled_row_number
from fleetscope.sources.workspace import per_core, staged
from fleetscope.validation import require, within

RECORD_OVERHEAD_BYTES = 16

# A row's key along a dimension is its scaled coordinate, followed by bits that break ties: first
# from the hash of its text, then from that of its id.
_MAX_COORDINATE = 2**20 - 1
_TEXT_BITS = 23
_ID_BITS = 20
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_ID_MASK = 2**_ID_BITS - 1
_HISTOGRAM_BITS = 12
# A median is sought until it is known within this share of its node's bytes.
_BALANCE_TOLERANCE = 0.0005


@dataclass(frozen=True)
class ShardingConfig:
    """How to divide a corpus. Give either ``n_shards`` or ``target_bytes``.

    Attributes:
        dimensions: Metadata columns or expressions. Numbers are scaled to the corpus' range, with
            null and NaN lowest. Other values, null among them, are categories placed by hash.
        slack: A cut that would fall among equal texts steps aside to the nearer end of their group,
            by at most this share of a shard or half the largest document.
    """

    dimensions: Sequence[Column | str]
    n_shards: int | None = None
    target_bytes: int | None = None
    slack: float = 0.025

    def __post_init__(self):
        require(
            {
                "at least one dimension is needed": len(self.dimensions),
                "give either n_shards or target_bytes": (self.n_shards is None)
                != (self.target_bytes is None),
            }
            | within("n_shards", self.n_shards, 1)
            | within("target_bytes", self.target_bytes, 1)
            | within("slack", self.slack, 0, 0.5)
        )


@dataclass(frozen=True)
class _Split:
    """Rows of a node whose key along ``axis`` exceeds ``key`` move on by ``n_left`` shards."""

    axis: int
    key: int
    n_left: int


@dataclass(frozen=True)
class _MedianSearch:
    """The median lies ``wanted`` bytes into the keys from ``low`` to ``high`` along ``axis``."""

    axis: int
    low: int
    high: int
    wanted: float
    precision: float
    parts_group: bool = False

    @property
    def bin_bits(self) -> int:
        """The low bits in which one bin's keys differ. Bins hold whole groups until one must part."""
        least = 0 if self.parts_group else _ID_BITS
        return max((self.high - self.low).bit_length() - _HISTOGRAM_BITS, least)


def shard_documents(docs: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus a record's overhead. Shards count from 0, and so do the
    slots of each shard, without gaps and in scrambled order. A hash breaks ties in a dimension.

    A null text is empty. A text is never cut, so one longer than a shard overfills its own, and
    shards may stay empty if documents are few. Repeated rows get their own slots in one shard. Rows
    without an id are placed like any other, other columns are ignored, and no rows give no rows.
    """
    rows = staged(_extract_features(docs, sharding.dimensions))
    axes = [F.get("place", axis) for axis in range(len(sharding.dimensions))]
    total, largest, lows, highs = rows.agg(
        F.coalesce(F.sum("size"), F.lit(1)),
        F.coalesce(F.max("size"), F.lit(1)),
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
    ).first()
    n_shards = sharding.n_shards or math.ceil(total / sharding.target_bytes)
    target = math.ceil(total / n_shards)

    slack = max(min(largest, target) / 2, sharding.slack * target)
    keys = [
        _build_sort_key(axis, low, high) for axis, low, high in zip(axes, lows, highs)
    ]
    points = staged(
        _colocate_duplicates(rows).select(
            "doc_id",
            "size",
            "text_crc32",
            # A document fills one shard at most, however long it is.
            F.least("size", F.lit(target)).alias("weight"),
            F.array(*keys).alias("keys"),
        )
    )
    located = _assign_nodes(
        points, _build_kd_tree(points, n_shards, len(axes), slack), n_shards
    )
    sharded = located.select(
        "doc_id", "size", "text_crc32", F.col("node").alias("shard")
    )
    return with_shuffled_row_number(sharded, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, sharding: ShardingConfig, folder: str) -> DataFrame:
    """Write the documents as Parquet below ``folder/shard=N``, in slot order; return the manifest.

    Columns named ``shard`` or ``slot`` are replaced. Rows that are equal in id and text are taken
    for copies of one row.
    """
    manifest = staged(shard_documents(docs, sharding))
    entry = unique_column_name(docs, "_entry")
    places = manifest.select(F.struct("*").alias(entry))
    own = F.col(entry)
    is_own = F.col("doc_id").eqNullSafe(own["doc_id"]) & (
        _text_checksum() == own["text_crc32"]
    )
    placed = docs.dropDuplicates(["doc_id", "text"]).join(places, is_own)
    (
        placed.withColumns({"shard": own["shard"], "slot": own["slot"]})
        .drop(entry)
        .orderBy("shard", "slot")
        .write.parquet(folder, partitionBy="shard")
    )
    return manifest


def _text_checksum() -> Column:
    return F.crc32(null_to_empty("text").cast("binary"))


def _extract_features(docs: DataFrame, dimensions: Sequence[Column | str]) -> DataFrame:
    """Each row's size, two hashes of its text, and its ``place`` as one number per dimension."""
    values = [F.col(value) if isinstance(value, str) else value for value in dimensions]
    coordinates = [
        (
            F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
            if isinstance(field.dataType, NumericType)
            else F.xxhash64(value).cast("double")
        )
        for value, field in zip(values, docs.select(*values).schema)
    ]
    return docs.select(
        "doc_id",
        (
            F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        _text_checksum().alias("text_crc32"),
        F.xxhash64(null_to_empty("text")).alias("group"),
        F.array(*coordinates).alias("place"),
    )


def _colocate_duplicates(rows: DataFrame) -> DataFrame:
    """Move equal texts to the least of their places. Most have only one, and need no entry."""
    scattered = staged(
        rows.groupBy("group")
        .agg(F.min("place").alias("common"), F.max("place").alias("farthest"))
        .filter("common < farthest")
        .drop("farthest")
    )
    return rows.join(scattered, "group", "left").withColumn(
        "place", F.coalesce("common", "place")
    )


def _build_sort_key(
    coordinate: Column, low: float | None, high: float | None
) -> Column:
    share = F.try_divide(
        coordinate - F.lit(low), F.lit(high).cast("double") - F.lit(low)
    )
    step = F.floor(F.coalesce(share, F.lit(0.0)) * _MAX_COORDINATE)
    by_text = F.shiftrightunsigned("group", 64 - _TEXT_BITS)
    by_id = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    return F.shiftleft(step, _TIEBREAK_BITS) + F.shiftleft(by_text, _ID_BITS) + by_id


def _build_kd_tree(
    points: DataFrame, n_shards: int, n_axes: int, slack: float
) -> list[dict[int, _Split]]:
    """The cuts of each level. A node is named by the first of the shards that it has to fill."""
    levels, shards_of = [], {0: n_shards}
    while shards_of := {node: count for node, count in shards_of.items() if count > 1}:
        located = _assign_nodes(points, levels, n_shards)
        searches = _find_widest_axes(located, shards_of, n_axes)
        cuts = {}
        for node, key in _find_weighted_medians(
            located, searches, n_shards, slack
        ).items():
            whole = searches[node]
            if not whole.low <= key < whole.high:
                # A side that would stay empty gets the outermost group, if there are two.
                key = max(whole.low | _ID_MASK, min(key, (whole.high & ~_ID_MASK) - 1))
            cuts[node] = _Split(whole.axis, key, shards_of[node] // 2)
        levels.append(cuts)
        right = {
            node + cut.n_left: shards_of[node] - cut.n_left
            for node, cut in cuts.items()
        }
        shards_of = {node: cut.n_left for node, cut in cuts.items()} | right
    return levels


def _find_widest_axes(
    located: DataFrame, shards_of: dict[int, int], n_axes: int
) -> dict[int, _MedianSearch]:
    """For every listed node that has rows, the search over all of its widest dimension."""
    keys = [F.get("keys", axis) for axis in range(n_axes)]
    boxes = located.groupBy("node").agg(
        F.sum("weight"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    searches = {}
    for node, weight, lows, highs in per_core(boxes).collect():
        if count := shards_of.get(node):
            widths = [
                (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                for low, high in zip(lows, highs)
            ]
            axis, wanted = widths.index(max(widths)), weight * (count // 2) / count
            searches[node] = _MedianSearch(
                axis, lows[axis], highs[axis], wanted, weight * _BALANCE_TOLERANCE
            )
    return searches


def _find_weighted_medians(
    located: DataFrame, searches: dict[int, _MedianSearch], n_shards: int, slack: float
) -> dict[int, int]:
    """For each node, the key up to which its rows come closest to the wanted bytes."""
    medians = {}
    while searches:
        narrower = {}
        for node, before, weight, low, high in _find_median_bins(
            located, searches, n_shards
        ).collect():
            search = searches[node]
            wanted = searches[node].wanted - before
            is_one_group = low >> _ID_BITS == high >> _ID_BITS
            is_near_end = (
                not search.parts_group and min(wanted, weight - wanted) <= slack
            )
            if (
                low == high
                or weight <= search.precision
                or (is_one_group and is_near_end)
            ):
                medians[node] = high if 2 * wanted >= weight else low - 1
            else:
                narrower[node] = replace(
                    search, low=low, high=high, wanted=wanted, parts_group=is_one_group
                )
        searches = narrower
    return medians


def _find_median_bins(
    located: DataFrame, searches: dict[int, _MedianSearch], n_shards: int
) -> DataFrame:
    """Each node's histogram bin that holds the median: bytes before and in it, and its keys."""
    fields = "array<struct<axis: int, low: long, high: long, wanted: double>>"
    search = F.get(typed_literal(_to_node_lookup(searches, n_shards), fields), "node")
    key = F.get("keys", search.axis)
    bin_bits = [
        searches[node].bin_bits if node in searches else 0 for node in range(n_shards)
    ]
    own_bin = F.call_function(
        "shiftright", key, F.get(typed_literal(bin_bits, "array<int>"), "node")
    )
    so_far = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
    return (
        located.filter(key.between(search.low, search.high))
        .groupBy("node", own_bin.alias("bin"))
        .agg(
            F.sum("weight").alias("weight"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .transform(per_core)
        .withColumn("before", so_far - F.col("weight"))
        .filter(F.col("before") < search.wanted)
        .filter(F.col("before") + F.col("weight") >= search.wanted)
        .select("node", "before", "weight", "low", "high")
        .transform(per_core)
    )


def _assign_nodes(
    points: DataFrame, levels: list[dict[int, _Split]], n_shards: int
) -> DataFrame:
    """Add the ``node`` that each row reaches by the cuts so far."""

    def descend(node: Column, level: Column) -> Column:
        cut = F.get(level, node)
        return node + F.when(F.get("keys", cut.axis) > cut.key, cut.n_left).otherwise(0)

    fields = "array<array<struct<axis: int, key: long, n_left: int>>>"
    tree = typed_literal([_to_node_lookup(cuts, n_shards) for cuts in levels], fields)
    # As the output of a generator, the descent is not repeated by every filter that names it.
    return points.withColumn(
        "node", F.explode(F.array(F.aggregate(tree, F.lit(0), descend)))
    )


def _to_node_lookup(
    entries: dict[int, _Split] | dict[int, _MedianSearch], n_shards: int
) -> list[dict | None]:
    return [
        asdict(entries[node]) if node in entries else None for node in range(n_shards)
    ]
