"""Token alignment between two tokenizers, for transferring labels or logits across vocabularies.

Both tokenizers encode the same bytes. Overlapping tokens form a group, found by pointer jumping
(see ``kernels.token_groups``), and every A token is linked to every B token in its group. The
corpus-wide document frequency of each linked id pair shows how well each id translates.

Documents are grouped into blocks. Each block emits one pre-aggregated count per pair and receives
the global totals for only those pairs. Links are therefore never materialised as rows, and nothing
that grows with the corpus is broadcast. Blocks are tokenized again in the second pass, because
their token ids would be larger than their texts.
"""

from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetscope.llm.blocks import group_into_blocks
from fleetscope.llm.kernels.token_groups import ID_BITS, align_block, count_pairs
from fleetscope.llm.kernels.tokenizer_pair import TokenizerPair
from fleetscope.sources.workspace import staged

BLOCK_BYTES = 4 << 20

_PAIR_COUNT_SCHEMA = "block int, pair long, n_docs long"
_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    alignment string
"""


def align_tokens(
    docs: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, its token ``alignment`` and corpus support statistics for each input row.

    ``alignment`` lists each group's A and B ids like ``a1,a2|b1;a3|b2,b3``; read it with
    ``parse_alignment``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the A tokens, B
    tokens, groups and links. ``count_sum`` sums the links' ``n_docs`` from ``pair_counts``, and
    ``n_best`` counts the links whose pair has ``is_best`` set.

    A null or empty text, or one whose bytes a tokenizer does not preserve, gets zero counts and an
    empty alignment. Special token strings are treated as plain text. Every row counts as a
    document, including duplicates and rows with a null id. Texts are never truncated, other columns
    are ignored, and empty input gives empty output.

    Args:
        a_file: A byte-level ``tokenizers`` file. A space is prepended to the text before encoding.
        b_file: A SentencePiece model, which adds that space itself.
        block_bytes: Bytes of text that a task holds at once. It does not affect the result.
    """
    blocks, tokenizers, block_counts = _count_pairs_by_block(
        docs, a_file, b_file, block_bytes
    )
    pair_totals = block_counts.drop("n_docs").join(
        staged(_aggregate_pair_counts(block_counts)), "pair"
    )
    return blocks.cogroup(pair_totals.groupBy("block")).applyInArrow(
        lambda block, totals: align_block(block, totals, tokenizers.value),
        _ALIGNMENT_SCHEMA,
    )


def pair_counts(
    docs: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the translation table: document frequency ``n_docs`` per linked ``a_id`` and ``b_id``.

    ``is_best`` marks each A id's highest count, ties included. See ``align_tokens`` for edge cases.
    """
    *_, block_counts = _count_pairs_by_block(docs, a_file, b_file, block_bytes)
    b_id = (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id")
    return _aggregate_pair_counts(block_counts).select(
        _a_id().alias("a_id"), b_id, "n_docs", "is_best"
    )


def parse_alignment(alignment: Column | str) -> Column:
    """Parse an ``alignment`` string into an array of groups, each with ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return F.struct(a.alias("a_ids"), b.alias("b_ids"))

    return F.transform(F.array_remove(F.split(alignment, ";"), ""), parse_group)


def _count_pairs_by_block(
    docs: DataFrame, a_file: str | Path, b_file: str | Path, block_bytes: int
) -> tuple[GroupedData, Broadcast, DataFrame]:
    a_tokenizer = Tokenizer.from_file(str(a_file))
    a_tokenizer.no_truncation()
    a_tokenizer.no_padding()
    b_tokenizer = SentencePieceProcessor(model_file=str(b_file))
    # Workers reuse a broadcast value across tasks, which preserves its cache of encoded words.
    tokenizers = docs.sparkSession.sparkContext.broadcast(
        TokenizerPair(a_tokenizer, b_tokenizer)
    )
    blocks, _ = group_into_blocks(docs, block_bytes)
    block_counts = blocks.applyInArrow(
        lambda block: count_pairs(block, tokenizers.value), _PAIR_COUNT_SCHEMA
    )
    return blocks, tokenizers, staged(block_counts)


def _aggregate_pair_counts(block_counts: DataFrame) -> DataFrame:
    # Window partitions are bounded: an A id has at most one row per id in the B vocabulary.
    max_count = F.max("n_docs").over(Window.partitionBy(_a_id()))
    totals = block_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    return totals.withColumn("is_best", F.col("n_docs") == max_count)


def _a_id() -> Column:
    return F.shiftright("pair", ID_BITS).cast("int")
