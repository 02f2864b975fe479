"""Mirrored table backups that detect and repair corrupt stripes without the source table.

Each copy stores a manifest with its schema and a Merkle tree, whose leaves are the stripe digests
computed from the source. Matching root hashes show that two copies belong to the same backup, and
a manifest whose leaves do not hash to its root is itself corrupt. A copy that has lost its manifest
recovers its stripes using the other copy's. A stripe is restored into a new directory, which
replaces the old one only after read-back verification. An interrupted repair is therefore safe,
and unrecoverable stripes are left in place for inspection.
"""

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from fleetscope.operators.comparison import RowMismatchError, digest
from fleetscope.sources.folders import FileSystem
from fleetscope.sources.store import PartitionedTable
from fleetscope.sources.tables import SCHEMAS, load
from fleetscope.sources.workspace import output_dir, run_concurrently
from fleetscope.validation import one_of, require, within

COPIES = ("primary", "mirror")

_STRIPE_COLUMN = "stripe_no"
_EMPTY_DIGEST = "0"
_UNREADABLE_DIGEST = "unreadable"


class CopyMismatchError(RuntimeError):
    """The two copies do not describe the same backup, so neither can repair the other."""


@dataclass(frozen=True)
class HashTree:
    """A Merkle tree with one leaf per stripe, holding its row count and sum of row hashes."""

    leaves: tuple[str, ...]

    @cached_property
    def levels(self) -> list[Sequence[str]]:
        """The nodes of each level, from the root down to the leaves."""
        levels = [self.leaves]
        while len(levels) == 1 or len(levels[0]) > 1:
            pairs = ("|".join(pair).encode() for pair in batched(levels[0], 2))
            levels.insert(0, [hashlib.sha256(pair).hexdigest() for pair in pairs])
        return levels

    def differing(self, other: "HashTree") -> set[int]:
        """Return the stripes that differ from ``other`` by descending into mismatched nodes."""
        candidates = {0}
        for level, other_level in zip(self.levels, other.levels, strict=True):
            mismatched = {
                node
                for node in candidates
                if level[node : node + 1] != other_level[node : node + 1]
            }
            candidates = {2 * node + side for node in mismatched for side in (0, 1)}
        return mismatched


@dataclass(frozen=True)
class BackupManifest:
    """The schema and hash tree stored with a copy when it is written."""

    schema: StructType
    tree: HashTree

    @property
    def notes(self) -> dict[str, str]:
        """The manifest serialized as table metadata."""
        return {"schema": self.schema.json(), "hash_tree": json.dumps(self.tree.levels)}


class StripedCopy:
    """One copy of a table, with a directory of compressed files per stripe."""

    def __init__(self, spark: SparkSession, root: str):
        options = {"compression": "zstd"}
        self.table = PartitionedTable(
            spark, root, partition_by=[_STRIPE_COLUMN], write_options=options
        )

    def record(self) -> BackupManifest | None:
        """Return the copy's manifest, or None if it is missing, unreadable or inconsistent."""
        try:
            tree_json = self.table.note("hash_tree")
            schema = StructType.fromJson(json.loads(self.table.note("schema")))
            manifest = BackupManifest(
                schema, HashTree(tuple(json.loads(tree_json)[-1]))
            )
            return manifest if manifest.notes["hash_tree"] == tree_json else None
        except (Py4JJavaError, LookupError, TypeError, ValueError):
            return None

    def salvage(self, manifest: BackupManifest) -> None:
        """Adopt the other copy's manifest and locate the stripes among all written directories.

        Each stripe is assigned a directory that matches its digest, falling back to a corrupt one
        if there is any.
        """
        expected = {
            n: leaf
            for n, leaf in enumerate(manifest.tree.leaves)
            if leaf != _EMPTY_DIGEST
        }
        digests = []
        if folders := self.table.written_folders():
            df = self._read_folders(manifest, folders)
            folder = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
            digests = df.groupBy(_STRIPE_COLUMN, folder).agg(_leaf_digest(df)).collect()
        worst_first = sorted(
            (leaf == expected[n], n, path) for n, path, leaf in digests if n in expected
        )
        best_paths = {n: f"{self.table.root}/{path}" for _, n, path in worst_first}
        self.table.publish_manifest(best_paths.values(), manifest.notes)

    def read(self, manifest: BackupManifest, stripes: Collection[int]) -> DataFrame:
        """Read the given stripes, including ``stripe_no``, and skip corrupt files."""
        return self._read_folders(manifest, self._folders(stripes))

    def damaged(self, manifest: BackupManifest) -> set[int]:
        """Return the stripes that have a digest mismatch or a file with no readable rows."""
        stripes = range(len(manifest.tree.leaves))
        leaves = {}
        if folders := self._folders(stripes):
            df = self.read(manifest, stripes)
            files_df = self.table.spark.read.load(
                folders, "binaryFile", recursiveFileLookup=True
            )
            stripe = F.regexp_extract("path", f".*/{_STRIPE_COLUMN}=([0-9]+)/", 1).cast(
                "int"
            )
            digests_df = df.groupBy(_STRIPE_COLUMN).agg(
                _leaf_digest(df).alias("leaf"),
                F.count_distinct("_metadata.file_path").alias("n_read"),
            )
            leaf = F.when(F.col("n_read") == F.col("count"), F.col("leaf")).otherwise(
                _UNREADABLE_DIGEST
            )
            stats_df = (
                files_df.groupBy(stripe.alias(_STRIPE_COLUMN))
                .count()
                .join(digests_df, _STRIPE_COLUMN, "left")
            )
            leaves = dict(stats_df.select(_STRIPE_COLUMN, leaf).collect())
        return manifest.tree.differing(_tree(leaves, len(stripes)))

    def write(
        self,
        df: DataFrame,
        manifest: BackupManifest,
        stripes: Collection[int] | None = None,
    ) -> None:
        """Overwrite all or some stripes with ``df``, committing only if they match the manifest."""

        def verify(written_df: DataFrame) -> None:
            mismatched = manifest.tree.differing(
                _compute_hash_tree(written_df, len(manifest.tree.leaves))
            )
            if mismatched if stripes is None else mismatched.intersection(stripes):
                raise RowMismatchError(
                    f"{self.table.root} does not read back as recorded"
                )

        replaced_partitions = (
            self.table.partitions() if stripes is None else set(map(str, stripes))
        )
        self.table.change(df, drop=replaced_partitions, check=verify, **manifest.notes)

    def _read_folders(
        self, manifest: BackupManifest, folders: Sequence[str]
    ) -> DataFrame:
        reader = self.table.spark.read.schema(manifest.schema).option(
            "ignoreCorruptFiles", True
        )
        df = reader.option("basePath", self.table.root).parquet(*folders)
        return df.select(manifest.schema.names)

    def _folders(self, stripes: Collection[int]) -> list[str]:
        fs = FileSystem(self.table.spark, self.table.root)
        return list(filter(fs.exists, self.table.live_folders(set(map(str, stripes)))))


def mirrored_copies(
    spark: SparkSession, name: str, primary_dir: str, mirror_dir: str | None = None
) -> dict[str, StripedCopy]:
    """Return the primary and mirror copies of the backup ``name``."""
    copy_dirs = zip(COPIES, (primary_dir, mirror_dir or primary_dir))
    return {
        copy_name: StripedCopy(spark, f"{base_dir}/{name}_stripes_{copy_name}")
        for copy_name, base_dir in copy_dirs
    }


def write_mirrored(
    df: DataFrame, key: str, n_stripes: int, copies: Mapping[str, StripedCopy]
) -> BackupManifest:
    """Write ``df`` to each copy, striped by ``key`` modulo ``n_stripes``; hash non-integer keys."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = F.coalesce(key, F.lit(0)) if is_integer else F.xxhash64(key)
    striped_df = df.withColumn(
        _STRIPE_COLUMN, F.pmod(numeric_key, F.lit(n_stripes)).cast("int")
    )
    manifest = BackupManifest(
        striped_df.schema, _compute_hash_tree(striped_df, n_stripes)
    )
    run_concurrently(
        df.sparkSession,
        [partial(copy.write, striped_df, manifest) for copy in copies.values()],
    )
    return manifest


def repair_stripes(
    spark: SparkSession, copies: Mapping[str, StripedCopy], **aggregates: Column
) -> DataFrame:
    """Restore each corrupt stripe that is intact in the other copy, then read both copies back.

    Returns one row per copy and stripe, with a ``status`` of ``intact``, ``repaired`` or ``lost``.
    ``row_count`` is null for lost stripes, and ``aggregates`` are null for lost or empty stripes.
    """
    manifests = [manifest for copy in copies.values() if (manifest := copy.record())]
    if not manifests or manifests[0] != manifests[-1]:
        raise CopyMismatchError(
            " and ".join(copy.table.root for copy in copies.values())
        )
    manifest, stripes = manifests[0], range(len(manifests[0].tree.leaves))
    for copy in copies.values():
        if not copy.record():
            copy.salvage(manifest)
    corrupt_per_copy = run_concurrently(
        spark, [partial(copy.damaged, manifest) for copy in copies.values()]
    )
    lost = set.intersection(*corrupt_per_copy)

    reports = []
    for (name, copy), other_copy, corrupt in zip(
        copies.items(), reversed(copies.values()), corrupt_per_copy
    ):
        if repairable := corrupt - lost:
            copy.write(other_copy.read(manifest, repairable), manifest, repairable)
        statuses = [
            "lost" if n in lost else "repaired" if n in corrupt else "intact"
            for n in stripes
        ]
        df = copy.read(manifest, set(stripes) - lost)
        reports.append(_stripe_report(df, name, statuses, aggregates))
    return reduce(DataFrame.union, reports)


def _stripe_report(
    df: DataFrame, copy_name: str, statuses: list[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    status_table = pa.table(
        {_STRIPE_COLUMN: pa.array(range(len(statuses)), pa.int32()), "status": statuses}
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    stats_df = df.groupBy(_STRIPE_COLUMN).agg(
        F.count("*").alias("row_count"), *agg_exprs
    )
    row_count = F.when(F.col("status") != "lost", F.coalesce("row_count", F.lit(0)))
    report_df = df.sparkSession.createDataFrame(status_table).join(
        stats_df, _STRIPE_COLUMN, "left"
    )
    labeled_df = report_df.select(F.lit(copy_name).alias("copy_name"), "*")
    return labeled_df.withColumn("row_count", row_count)


def _leaf_digest(df: DataFrame) -> Column:
    return F.concat_ws(":", digest(df)["row_count"], digest(df)["hash_sum"])


def _compute_hash_tree(df: DataFrame, n_stripes: int) -> HashTree:
    return _tree(
        dict(df.groupBy(_STRIPE_COLUMN).agg(_leaf_digest(df)).collect()), n_stripes
    )


def _tree(leaves: Mapping[int, str], n_stripes: int) -> HashTree:
    return HashTree(
        tuple(leaves.get(stripe, _EMPTY_DIGEST) for stripe in range(n_stripes))
    )


def table_copy_striped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mirror_dir: str | None = None,
    table: str = "command_log",
    stripe_by: str = "command_id",
    n_stripes: int = 8,
) -> DataFrame:
    """Back up a table as two striped copies that can repair each other, and report row counts.

    A new copy replaces the previous one only after it has been verified against the source.
    """
    require(one_of("table", table, SCHEMAS) | within("n_stripes", n_stripes, 1))
    source_df = load(spark, data_dir, table)
    require(one_of("stripe_by", stripe_by, source_df.columns))
    copies = mirrored_copies(spark, table, output_dir(spark, out_dir), mirror_dir)
    manifest = write_mirrored(source_df, stripe_by, n_stripes, copies)
    reports = [
        _stripe_report(
            copy.read(manifest, range(n_stripes)), name, ["intact"] * n_stripes, {}
        )
        for name, copy in copies.items()
    ]
    return reduce(DataFrame.union, reports).drop("status")


def table_copy_repair(
    spark: SparkSession,
    data_dir: str,
    mirror_dir: str | None = None,
    table: str = "command_log",
) -> DataFrame:
    """Detect and repair the corrupt stripes of a mirrored backup without its source table.

    ``data_dir`` is the output directory of ``table_copy_striped``. A stripe that is corrupt in both
    copies is reported as lost and left unchanged. For the command log, the report also includes
    each stripe's total command length in characters and its latest start time.
    """
    copies = mirrored_copies(spark, table, data_dir, mirror_dir)
    if table != "command_log":
        return repair_stripes(spark, copies)
    command_chars = F.sum(F.char_length("command"))
    last_start = F.max("start_time")
    report_df = repair_stripes(
        spark, copies, command_chars=command_chars, last_start=last_start
    )
    return report_df.withColumn(
        "command_chars", F.coalesce("command_chars", 0 * F.col("row_count"))
    )
