"""A merge-on-read table of keyed records that supports small upserts without a full rewrite.

Records are stored in hash buckets. An upsert appends only the changed records to their buckets, and
a delete is written as a tombstone. Readers take the latest version of each key. A bucket with many
appended parts is compacted by the next write that touches it, which keeps reads cheap. Tombstones
survive compaction, since a late-arriving stale version must not restore a deleted key.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.ranking import latest
from fleetscope.sources.store import PartitionedTable

# Maximum number of parts per bucket before it is compacted.
MAX_PARTS = 8

_MIN_BUCKETS = 8
_BUCKET_BYTES = 64 << 20


class KeyedTable:
    """A table with ``keys``, a ``version`` of any orderable type, and an ``is_deleted`` flag."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        bucketed_schema = f"{schema}, bucket int"
        self.buckets = PartitionedTable(
            spark, root, bucketed_schema, partition_by=["bucket"]
        )
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.buckets.note("n_buckets") is not None

    def create(self, df: DataFrame, expected_bytes: int, **notes: str) -> None:
        """Write the initial records, one per key. ``expected_bytes`` fixes the bucket count."""
        n_buckets = max(_MIN_BUCKETS, math.ceil(expected_bytes / _BUCKET_BYTES))
        self.buckets.change(
            self._placed(df, n_buckets), n_buckets=str(n_buckets), **notes
        )

    def read(self) -> DataFrame:
        """Read the current records, deduplicating only the buckets that have multiple parts."""
        compacted_buckets = {
            bucket
            for bucket, n_parts in self.buckets.n_writes().items()
            if n_parts == 1
        }
        merged_df = self._merged(
            self.buckets.read_partitions(self.buckets.partitions() - compacted_buckets)
        )
        current_df = self.buckets.read_partitions(compacted_buckets).union(merged_df)
        return current_df.filter("NOT is_deleted").drop(
            "version", "is_deleted", "bucket"
        )

    def revisions(self, updates_df: DataFrame) -> DataFrame:
        """Return ``before`` and ``after`` records for each key that is new or has a newer version.

        Only the buckets of the incoming keys are read, and only those keys are shuffled.
        """
        updates_df = self._placed(updates_df, int(self.buckets.note("n_buckets")))
        key_hash = F.xxhash64(*self._keys)
        stored_df = self.buckets.read_partitions(_distinct_buckets(updates_df)).join(
            updates_df.select(key_hash.alias("offered")),
            key_hash == F.col("offered"),
            "left_semi",
        )
        record = F.struct(stored_df.columns)
        stored_version = F.when(F.col("is_stored"), F.col("version"))
        return (
            stored_df.withColumn("is_stored", F.lit(True))
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(self._keys)
            .agg(
                F.max_by(record, stored_version).alias("before"),
                F.max_by(record, "version").alias("after"),
            )
            .filter("before IS NULL OR after.version > before.version")
            .select("before", "after")
        )

    def apply(self, revisions_df: DataFrame, **notes: str) -> None:
        """Atomically upsert ``revisions_df`` and save metadata, writing only affected buckets."""
        upserts_df = revisions_df.select("after.*")
        part_counts = self.buckets.n_writes()
        to_compact = {
            bucket for bucket, count in part_counts.items() if count >= MAX_PARTS
        }
        if to_compact := to_compact and to_compact.intersection(
            _distinct_buckets(upserts_df)
        ):
            upserts_df = self._merged(
                self.buckets.read_partitions(to_compact).unionByName(upserts_df)
            )
        self.buckets.change(upserts_df, drop=to_compact, **notes)

    def _placed(self, df: DataFrame, n_buckets: int) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.hash(*self._keys), F.lit(n_buckets)))

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest(df, self._keys, "version")


def _distinct_buckets(df: DataFrame) -> Collection[str]:
    return {str(row.bucket) for row in df.select("bucket").distinct().collect()}
