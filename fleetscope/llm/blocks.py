"""Partitioning of documents into size-bounded blocks, for steps that shuffle per-block counts."""

import math

from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from fleetscope.sources.workspace import staged_summary

# Fixed cost per row, which limits how many tiny texts fit in a block.
_ROW_OVERHEAD_BYTES = 64


def group_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[GroupedData, int]:
    """Return ``block``, ``doc_id`` and ``text`` rows grouped by block, and the number of blocks.

    Blocks are assigned by text hash, so identical texts are co-located and a retried task sees the
    same block. The hash is salted when a text's duplicates would exceed the block size.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    corpus_stats = Observation()
    hot_keys = staged_summary(
        texts.groupBy("text_hash")
        .agg(F.sum(row_bytes).alias("bytes"))
        .observe(corpus_stats, F.sum("bytes").alias("bytes"))
        .select("text_hash", F.ceil(F.col("bytes") / block_bytes).alias("n_salts"))
        .filter("n_salts > 1")
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil((corpus_stats.get.get("bytes") or 0) / block_bytes), 4 * n_cores
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("n_salts"))
    block = F.pmod(F.hash("text_hash", salt), F.lit(n_blocks)).alias("block")
    docs_with_block = texts.join(hot_keys, "text_hash", "left").select(
        block, "doc_id", "text"
    )
    return docs_with_block.groupBy("block"), n_blocks
