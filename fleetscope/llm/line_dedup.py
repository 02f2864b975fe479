"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Document frequency is computed for each line hash across the corpus. Repeated lines are sharded, and
each shard gets a minimal perfect hash function that indexes flat arrays of fingerprints, document
counts and the id of the document that retains each line. Documents probe this index. Lines below
the frequency threshold need no entry because they fail the fingerprint check. Line text is never
used as a join key.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.expressions import unique_column_name
from fleetscope.llm.kernels.lines import (
    SHARD_ARRAYS,
    build_shard,
    find_duplicate_probes,
    hash_lines,
    has_listed_fingerprint,
    explode_lines,
    probe_shards,
    remove_lines,
)
from fleetscope.operators.columns import with_computed
from fleetscope.sources.workspace import staged, staged_summary
from fleetscope.validation import require, within

_LINE_SCHEMA = "doc_id long, hash long, fingerprint long"
_SHARD_SCHEMA = ", ".join(["shard long", *[f"{name} binary" for name in SHARD_ARRAYS]])
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"

_BYTES_PER_ENTRY = 21
_MIN_SHARDS = 8
_NULL_ID_SENTINEL = -(2**63)


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Only ``min_chars`` and ``min_docs`` affect the result.

    Attributes:
        min_chars: Lines whose normalized key has fewer code points are never removed.
        min_docs: A key found in at least this many documents is retained only in the document
            with the highest id.
        lines_per_task: Approximate limit on entries per shard and on probes per task.
        broadcast_bytes: Maximum index size to broadcast. For a larger index, line hashes are
            shuffled to the shards instead.
    """

    min_chars: int = 20
    min_docs: int = 3
    lines_per_task: int = 1_000_000
    broadcast_bytes: int = 32 << 20

    def __post_init__(self):
        require(
            within("min_chars", self.min_chars, 1)
            | within("min_docs", self.min_docs, 2)
            | within("lines_per_task", self.lines_per_task, 1)
        )


@dataclass(frozen=True)
class LineIndex:
    """Index of lines that meet ``min_docs``. ``shards`` has one row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_entries: int


def build_line_index(
    docs: DataFrame, dedup: LineDedupConfig = LineDedupConfig()
) -> LineIndex:
    """Compute each line's document frequency and build a sharded index of the repeated lines."""
    entries = staged(
        _extract_line_hashes(docs, dedup.min_chars)
        .groupBy("hash", "fingerprint")
        .agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("n_docs") >= dedup.min_docs)
    )
    n_entries = entries.count()
    n_shards = max(_MIN_SHARDS, math.ceil(n_entries / dedup.lines_per_task))
    shards = (
        _with_shard(entries, n_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(shards, n_shards, n_entries)


def dedup_lines(
    docs: DataFrame, dedup: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_dropped`` for each input row.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. The document that retains a key retains every occurrence of it.

    Null or empty text counts as one line and is unchanged. A text with every line removed becomes
    empty. Rows with the same id count as one document. Rows with a null id also count as one
    document, which never retains a duplicate line. Texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text")
    return _with_dedup_result(texts, dedup, "outcome").select("doc_id", "outcome.*")


def drop_duplicate_lines(
    docs: DataFrame, dedup: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all other columns.

    Documents left blank by deduplication are treated as full duplicates and dropped.
    """
    result_col = unique_column_name(docs, "_outcome")
    text = F.col(result_col)["text"]
    n_dropped = F.col(result_col)["n_dropped"]
    deduped = _with_dedup_result(docs, dedup, result_col).filter(
        (n_dropped == 0) | text.rlike(r"\S")
    )
    return deduped.withColumn("text", text).drop(result_col)


def _with_dedup_result(docs: DataFrame, dedup: LineDedupConfig, name: str) -> DataFrame:
    index = build_line_index(docs, dedup)
    can_broadcast = index.n_entries * _BYTES_PER_ENTRY <= dedup.broadcast_bytes
    return (_probe_broadcast_index if can_broadcast else _probe_partitioned_index)(
        docs, index, dedup, name
    )


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, dedup: LineDedupConfig, name: str
) -> DataFrame:
    """Broadcast the whole index and probe it locally to avoid shuffling documents."""
    shards_by_id = {row.shard: row.asDict() for row in index.shards.collect()}
    shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards
    min_chars = dedup.min_chars
    min_docs = dedup.min_docs

    @F.arrow_udf(_RESULT_SCHEMA)
    def probe_and_remove_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = hash_lines(texts, min_chars)
        return remove_lines(
            lines, probe_shards(shards.value, n_shards, doc_ids, lines, min_docs)
        )

    return with_computed(
        docs, name, probe_and_remove_lines(_doc_id_or_sentinel(), "text")
    )


def _probe_partitioned_index(
    docs: DataFrame, index: LineIndex, dedup: LineDedupConfig, name: str
) -> DataFrame:
    """Shuffle line hashes to their shards, salting probes and replicating shards to limit skew."""
    min_chars = dedup.min_chars
    min_docs = dedup.min_docs
    probes = staged(_with_shard(_extract_line_hashes(docs, min_chars), index.n_shards))
    n_replicas = F.ceil(F.count("*") / dedup.lines_per_task).alias("n_replicas")
    replica_counts = staged_summary(probes.groupBy("shard").agg(n_replicas))
    salt = F.pmod(F.xxhash64("doc_id", "hash"), F.col("n_replicas"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_replicas") - 1))
    salted_probes, shard_replicas = (
        df.join(replica_counts, "shard")
        .withColumn("replica", salt_expr)
        .drop("n_replicas")
        for df, salt_expr in [(probes, salt), (staged(index.shards), all_salts)]
    )

    join_key = unique_column_name(docs, "_owner")
    fingerprints_col = unique_column_name(docs, "_doomed")
    duplicates = (
        salted_probes.groupBy("shard", "replica")
        .cogroup(shard_replicas.groupBy("shard", "replica"))
        .applyInArrow(
            lambda shard_probes, shard: find_duplicate_probes(
                shard_probes, shard, min_docs
            ),
            _LINE_SCHEMA,
        )
        .groupBy(F.col("doc_id").alias(join_key))
        .agg(F.collect_set("fingerprint").alias(fingerprints_col))
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_matching_lines(texts: pa.Array, fingerprints: pa.Array) -> pa.Array:
        lines = hash_lines(texts, min_chars)
        return remove_lines(lines, has_listed_fingerprint(lines, fingerprints))

    joined = docs.join(duplicates, _doc_id_or_sentinel() == F.col(join_key), "left")
    return with_computed(
        joined, name, remove_matching_lines("text", fingerprints_col)
    ).drop(join_key, fingerprints_col)


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(_doc_id_or_sentinel().alias("doc_id"), "text")
    return texts.mapInArrow(
        lambda batches: explode_lines(batches, min_chars), _LINE_SCHEMA
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
