"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Compute signatures without a shuffle, then collapse documents with identical shingle sets.
2. Split each signature into chunks and emit a key per chunk for every combination of positions that
   may differ. Any two signatures within the layout's distance share a key (``kernels.hamming``).
3. Assign documents that share a key to the neighbourhood of their minimum id. Only signatures are
   shuffled to its tiles, where close ones are clustered. Documents that merely share a passage are
   filtered out here, without comparing their texts.
4. Shuffle each text to its single cluster and verify the candidates on their full shingle sets.

Candidate pairs are never materialized as rows and buckets are not capped (see ``neighbourhoods``).
The signature join is exact and there are no false positives. A false negative occurs only when two
signatures differ far more than expected. With the defaults, that affects four in a million pairs
whose similarity is exactly at the threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.kernels.hamming import (
    POSTING_SCHEMA,
    SIGNATURE_SCHEMA,
    SignatureLayout,
    link_signatures,
    link_texts,
    postings,
    compute_minhash_signatures,
)
from fleetscope.llm.neighbourhoods import (
    TilingConfig,
    connect,
    merge_neighbourhoods,
    with_component_id,
)
from fleetscope.sources.workspace import staged
from fleetscope.validation import require, within


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and candidate search settings for MinHash deduplication.

    Attributes:
        width: Words per shingle.
        threshold: Minimum Jaccard similarity of shingle sets for two documents to be linked.
        layout: Signature layout. A lower threshold requires more errors per chunk.
        max_miss_chance: Layouts with a higher false negative rate (``miss_chance``) are rejected.
        tile_size: Approximate limit on the shingles or min-hashes compared within one task. Does
            not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    layout: SignatureLayout = SignatureLayout()
    max_miss_chance: float = 1e-5
    tile_size: int = 500_000

    def __post_init__(self):
        require(
            within("width", self.width, 1)
            | within("threshold", self.threshold, 0.01, 1)
            | within("layout.n_chunks", self.layout.n_chunks, 1)
            | within(
                "layout.chunk_errors",
                self.layout.chunk_errors,
                0,
                self.layout.chunk_size - 1,
            )
            | within("layout.bits", self.layout.bits, 1, 16)
            | within("tile_size", self.tile_size, self.layout.length)
        )
        require(within("max_miss_chance", self.max_miss_chance, self.miss_chance))

    @property
    def miss_chance(self) -> float:
        """Probability that a pair exactly at the threshold exceeds the maximum Hamming distance."""
        n = self.layout.length
        p_mismatch = (1 - self.threshold) * (1 - 2**-self.layout.bits)
        miss_distances = range(self.layout.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in miss_distances
        )


def minhash_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
    shingle width forms a single shingle. ``component_id`` is the minimum ``doc_id`` in the
    connected component, and that document is marked ``kept``. Shingles are compared by 64-bit hash,
    and the threshold is inclusive.

    Null or blank text has no shingles and no links. A row with a null id has no links and a null
    component, and is kept. Rows with the same id form one node with the links of all their texts.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    signatures = staged(compute_signatures(docs, config))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    min_doc_id = F.min("doc_id").alias("least")
    representatives = staged(eligible.groupBy("set_hash", "signature").agg(min_doc_id))
    duplicate_links = (
        eligible.join(representatives, "set_hash")
        .filter("doc_id != least")
        .select("doc_id", "least")
    )

    clusters = hamming_clusters(
        representatives.withColumnRenamed("least", "doc_id"), config
    )
    components = _verify_clusters(
        clusters, _select_texts(docs), config, duplicate_links
    )
    labelled = with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def compute_signatures(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle ``set_hash`` and ``signature``."""
    width, layout = config.width, config.layout
    return _select_texts(docs).mapInArrow(
        lambda batches: compute_minhash_signatures(batches, width, layout),
        SIGNATURE_SCHEMA,
    )


def hamming_clusters(
    signatures: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the ``connected_components`` of signatures within the layout's Hamming distance.

    ``signatures`` must have ``doc_id`` and ``signature`` columns, and is scanned several times.
    """
    layout = config.layout
    signatures = signatures.select("doc_id", "signature")
    doc_keys = signatures.mapInArrow(
        lambda batches: postings(batches, layout), POSTING_SCHEMA
    )
    buckets = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n_docs")
    )
    shared_buckets = staged(buckets.filter("n_docs > 1").drop("n_docs"))
    members = (
        doc_keys.join(shared_buckets.hint("shuffle_hash"), "key")
        .select("hub", "doc_id")
        .distinct()
    )
    tiling = TilingConfig(
        signatures, lambda tile: link_signatures(tile, layout), config.tile_size
    )
    return connect(
        merge_neighbourhoods(members.withColumn("load", F.lit(layout.length))), tiling
    )


def _verify_clusters(
    clusters: DataFrame, texts: DataFrame, config: MinHashConfig, known_links: DataFrame
) -> DataFrame:
    """Return the components formed by ``known_links`` and links verified on full shingle sets."""
    width, layout = config.width, config.layout
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    endpoints = F.explode(F.array("node", "root")).alias("doc_id")
    members = clusters.select(F.col("root").alias("hub"), endpoints).distinct()
    # Use a shuffle hash join to avoid sorting the texts.
    clustered = staged(texts.join(members.hint("shuffle_hash"), "doc_id").distinct())
    size = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + layout.length
    load = F.least(size, F.lit(config.tile_size)).alias("load")
    tiling = TilingConfig(
        clustered.select("doc_id", "text"),
        lambda tile: link_texts(tile, width, layout, threshold),
        config.tile_size,
    )
    return connect(clustered.select("hub", "doc_id", load), tiling, known_links)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")
