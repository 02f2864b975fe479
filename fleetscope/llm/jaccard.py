"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Identical texts are co-located in a block and deduplicated. Very large groups of duplicates are
   salted across several blocks.
2. Shingles are counted over the whole corpus. Most texts have too many unique shingles to be
   similar to any other, and are pruned.
3. The rest get signatures from an extended prefix of their rarest shingles: single shingles where
   these are rare, pairs and triples where they are frequent (see ``kernels.prefixes``).
4. Texts that share a signature join the neighbourhood of the most typical among them, so a text has
   many signatures but few neighbourhoods. Heavily overlapping neighbourhoods are merged, and their
   candidates are verified in tiles of bounded size (see ``neighbourhoods``).

No match is missed, candidate pairs are never materialised as rows, and texts known to be connected
are not compared. Both sides of each join come from staged tables or a shuffle on other keys, so
that Spark can split hot keys.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetscope.llm.blocks import group_into_blocks
from fleetscope.llm.kernels.count_exchange import COUNT_SCHEMA, Hop, plan_hops
from fleetscope.llm.kernels.shingle_blocks import (
    SHINGLE_SET_SCHEMA,
    count_block_shingles,
    compute_block_signatures,
)
from fleetscope.llm.kernels.tiles import link_tile
from fleetscope.llm.neighbourhoods import (
    TilingConfig,
    connect,
    merge_neighbourhoods,
    with_component_id,
)
from fleetscope.sources.workspace import staged
from fleetscope.validation import require, within

# Fixed cost per row, which limits how many tiny texts fit in a tile.
_ROW_OVERHEAD_SHINGLES = 500


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the similarity join. Only ``width`` and ``threshold`` affect the result.

    Attributes:
        width: Words per shingle.
        threshold: Minimum Jaccard similarity for two documents to match.
        pairs_above: Shingles in more distinct texts than this are indexed in pairs.
        triples_above: Shingles in more distinct texts than this are indexed in triples.
        block_bytes: Bytes of text that a task holds at once; it needs about 20x as much memory.
        fan_out: Maximum number of count rows that a block emits. With more blocks than this, the
            counts are relayed through extra shuffles; by default one, for 32 GB to 256 TB of text.
        tile_shingles: Approximate limit on the total shingles of the texts that a task compares.
    """

    width: int = 5
    threshold: float = 0.8
    pairs_above: int = 32
    triples_above: int = 1024
    block_bytes: int = 4 << 20
    fan_out: int = 8192
    tile_shingles: int = 500_000

    def __post_init__(self):
        require(
            within("width", self.width, 1)
            | within("threshold", self.threshold, 0.01, 1)
            | within("triples_above", self.triples_above, self.pairs_above)
            | within("block_bytes", self.block_bytes, 1)
            | within("fan_out", self.fan_out, 2)
            | within("tile_shingles", self.tile_shingles, 1)
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle width forms a single shingle. ``component_id`` is the minimum ``doc_id`` in the
    connected component. Shingles are compared by 64-bit hashes.

    A null or blank text has no shingles and no matches. A row with a null id has no matches and a
    null component. Rows with the same id form one node, with the matches of all their texts. Texts
    are never truncated, other columns are ignored, and empty input gives empty output.
    """
    shingle_sets = staged(_build_set_signatures(docs, config))
    exact_duplicates = shingle_sets.select("doc_id", "copy_of").dropna()
    candidates = shingle_sets.where(F.col("commonness").isNotNull())
    payload = candidates.drop("copy_of", "commonness")
    ratio = config.ratio
    tiling = TilingConfig(
        payload, lambda tile: link_tile(tile, ratio), config.tile_shingles
    )
    components = connect(
        merge_neighbourhoods(_build_neighbourhoods(candidates, config)),
        tiling,
        exact_duplicates,
    )
    return with_component_id(shingle_sets.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Unmatched rows, such as those with no words or a null id, are kept. Rows with the same id and
    text are deduplicated.
    """
    groups = staged(near_duplicate_groups(docs, config))
    # Stage the ids so Spark knows their size and, if small, can avoid shuffling the texts.
    duplicate_ids = staged(groups.where("doc_id != component_id").select("doc_id"))
    deduplicated = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    ids_are_unique = groups.groupBy("doc_id").count().where("count > 1").isEmpty()
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _build_set_signatures(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each document's shingle count, plus shared shingles and signatures for candidates."""
    blocks, n_blocks = group_into_blocks(docs, config.block_bytes)
    width = config.width
    ratio = config.ratio
    cutoffs = [config.pairs_above, config.triples_above]
    range_bits = (n_blocks - 1).bit_length()
    hop, *remaining_hops = plan_hops(range_bits, config.fan_out)
    block_counts = blocks.applyInArrow(
        lambda block: count_block_shingles(block, width, range_bits, hop), COUNT_SCHEMA
    )
    return blocks.cogroup(
        _group_totals_by_sender(block_counts, hop, *remaining_hops)
    ).applyInArrow(
        lambda block, totals: compute_block_signatures(
            block, hop.totals(totals), width, range_bits, ratio, cutoffs
        ),
        from_arrow_schema(SHINGLE_SET_SCHEMA),
    )


def _group_totals_by_sender(
    partial_counts: DataFrame, hop: Hop, *remaining_hops: Hop
) -> GroupedData:
    """Return the corpus-wide totals for the partial counts sent over a hop, grouped by sender."""
    by_receiver = partial_counts.groupBy("receiver")
    if not remaining_hops:
        return by_receiver.applyInArrow(
            lambda rows: hop.answer(rows), COUNT_SCHEMA
        ).groupBy("sender")
    next_hop = remaining_hops[0]
    relayed = by_receiver.applyInArrow(
        lambda rows: hop.relay(rows, next_hop), COUNT_SCHEMA
    )
    return (
        by_receiver.cogroup(_group_totals_by_sender(relayed, *remaining_hops))
        .applyInArrow(
            lambda rows, totals: hop.answer(rows, next_hop.totals(totals)), COUNT_SCHEMA
        )
        .groupBy("sender")
    )


def _build_neighbourhoods(
    shingle_sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each document's ``load`` and the ``hub`` of every signature on which it might match.

    The hub is the document with the most frequent shingles: the least edited of near-duplicates.
    """
    postings = shingle_sets.select(
        "doc_id",
        "n_shingles",
        "commonness",
        F.inline(F.arrays_zip("signature", "reach")),
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(
            F.count("*").alias("n_docs"),
            F.min("n_shingles").alias("least_size"),
            F.max("reach").alias("longest_reach"),
            F.max(F.struct("commonness", "doc_id"))["doc_id"].alias("hub"),
        )
        .where("n_docs > 1 and least_size <= longest_reach")
    )
    load = F.least(
        F.max("n_shingles") + _ROW_OVERHEAD_SHINGLES, F.lit(config.tile_shingles)
    )
    return (
        postings.join(staged(shared_signatures), "signature")
        .where("least_size <= reach and n_shingles <= longest_reach")
        .groupBy("hub", "doc_id")
        .agg(load.alias("load"))
    )
