"""Token-level chat templating of conversations for training.

Markers are special token ids inserted between separately encoded roles and texts. A control string
in the content is escaped with a backslash after its first character (``</s>`` becomes ``<\\/s>``),
and backslashes are doubled. Neither the ids nor their decoded text can then be mistaken for a
marker, and the content can be restored exactly.

Turns are encoded before being grouped by conversation. Only their ids and masks are shuffled, using
two bytes per id if the vocabulary allows it.
"""

import base64
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tiktoken import Encoding

from fleetscope.llm.expressions import null_to_empty
from fleetscope.llm.kernels.turns import (
    ChatTemplate,
    digest_conversations,
    encode_turns,
)
from fleetscope.operators.ordered import Groups, running_sum
from fleetscope.sources.workspace import staged
from fleetscope.validation import require, within

WINDOW_TOKENS = 8192

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000
_ID_TYPES = {16: "smallint", 32: "int"}


def load_chat_encoding(
    ranks_file: str | Path, template: ChatTemplate = ChatTemplate()
) -> Encoding:
    """Load a byte-level ``.tiktoken`` vocabulary and append the markers as special tokens."""
    control_strings = [*template.markers, *template.also_escaped]
    require(
        {
            "the markers must differ": len(set(template.markers))
            == len(template.markers),
            "control strings need two characters or more, and no backslash": all(
                len(control) > 1 and "\\" not in control for control in control_strings
            ),
        }
    )
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    marker_ids = {
        marker: n for n, marker in enumerate(template.markers, max(ranks.values()) + 1)
    }
    return Encoding(
        "chat", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marker_ids
    )


def format_conversations(
    turns: DataFrame,
    ranks_file: str | Path,
    template: ChatTemplate = ChatTemplate(),
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training rows.

    Returns ``conv_id``, ``window`` (zero-based), ``ids`` and ``loss_mask``. A conversation longer
    than ``window_tokens`` spans several rows, so it is never truncated or held in full by a task.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are separate
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    require(within("window_tokens", window_tokens, 1))
    encoding = _broadcast_encoding(turns.sparkSession, ranks_file, template)
    id_bits = min(bits for bits in _ID_TYPES if encoding.value.n_vocab <= 1 << bits)

    @F.arrow_udf(f"ids array<{_ID_TYPES[id_bits]}>, loss_mask array<boolean>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return encode_turns(roles, texts, encoding.value, template, id_bits)

    def to_unsigned(token_id: Column) -> Column:
        return token_id.bitwiseAND((1 << id_bits) - 1).cast("int")

    content_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *content_cols)
    with_offsets = Groups.measure(turns, ["conv_id"]).scan(
        _with_tie_break(turns)
        .withColumn("tokens", encode("role", "text"))
        .drop("text"),
        [F.asc_nulls_last("turn"), "role", "tie_break"],
        end=running_sum(F.size("tokens.ids")),
    )
    return _split_into_windows(with_offsets, window_tokens).withColumn(
        "ids", F.transform("ids", to_unsigned)
    )


def decode_to_digests(
    windows: DataFrame, ranks_file: str | Path, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode formatted conversations into digests for validation against the source data.

    Returns per conversation ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` of the text selected by the loss mask; and
    ``formatted_chars``, the length including markers and escapes. Hashing is sequential, so each
    conversation streams through a single task, one turn at a time.
    """
    encoding = _broadcast_encoding(windows.sparkSession, ranks_file, template)

    def compute_digests(batches):
        digests = digest_conversations(batches, encoding.value, template)
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)

    # Unlike a repartition, a window function skips the shuffle if rows are already co-located.
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy("window"))
    sorted_df = windows.withColumn("place", row_number).sortWithinPartitions(
        "conv_id", "window"
    )
    return sorted_df.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _with_tie_break(turns: DataFrame) -> DataFrame:
    """Add ``tie_break``: the turn's text if its other sort keys are tied, otherwise null."""
    key_hash = F.xxhash64("conv_id", "turn", "role")
    # Stage the ties so Spark knows their size and, if small, can avoid shuffling the texts.
    ties = staged(
        turns.groupBy(key_hash.alias("tied")).count().where("count > 1").select("tied")
    )
    joined = turns.join(ties, key_hash == F.col("tied"), "left")
    return joined.withColumn(
        "tie_break", F.when(F.isnotnull("tied"), F.col("text"))
    ).drop("tied")


def _split_into_windows(turns: DataFrame, size: int) -> DataFrame:
    """Split turns at window boundaries by ``end`` offset, and concatenate each window's parts."""
    start = F.col("end") - F.size("tokens.ids")
    window_start = F.col("window") * size
    window_ids = F.sequence(F.floor(start / size), F.floor((F.col("end") - 1) / size))
    part_start = F.greatest(start, window_start)
    span = (part_start - start + 1).cast("int"), (
        window_start + size - part_start
    ).cast("int")
    fields = ("ids", "loss_mask")
    part = F.struct(
        "end", *[F.slice(F.col("tokens")[name], *span).alias(name) for name in fields]
    )
    return (
        turns.withColumn("window", F.explode(window_ids))
        .groupBy("conv_id", "window")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "conv_id",
            "window",
            *[F.flatten(f"parts.{name}").alias(name) for name in fields],
        )
    )


def _broadcast_encoding(
    spark: SparkSession, file: str | Path, template: ChatTemplate
) -> Broadcast:
    return spark.sparkContext.broadcast(load_chat_encoding(file, template))
