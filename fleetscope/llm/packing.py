"""Pack tokenized documents into training sequences with best-two-fit bin packing.

The algorithm is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
Pieces of equal length are interchangeable, so it runs on the histogram of lengths, whose size is
bounded by the sequence length. The result matches packing the whole corpus on a single machine.
Executors then derive each piece's placement from its row number among pieces of the same length.
"""

import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from fleetscope.llm.expressions import unique_column_name
from fleetscope.llm.kernels.tokens import (
    TRAILING_PUNCTUATION,
    WORD_END,
    tokenize_batches,
)
from fleetscope.llm.numbering import with_shuffled_row_number
from fleetscope.sources.workspace import staged
from fleetscope.validation import require, within

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_FIELDS = [
    "length",
    "first",
    "end",
    "per_sequence",
    "first_sequence",
    "offset",
]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (the piece's token offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. If the tokenizer drops
    whitespace, each worker caches the encoding of each word, which gives the same ids faster.

    A null or empty text gives one piece containing ``eos_id``. Duplicate rows and rows with a null
    id are tokenized normally, and other columns are ignored. Empty input gives empty output.
    """
    require(
        within("max_length", max_length, 1) | within("end_id", eos_id, 0, 2**32 - 1)
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache = None
    if _supports_per_word_encoding(tokenizer):
        tokenizer.add_tokens([AddedToken(WORD_END, normalized=False)])
        # Workers reuse broadcast values between tasks, so the word cache persists too.
        word_cache = {}
    encoder = docs.sparkSession.sparkContext.broadcast((tokenizer, word_cache))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: tokenize_batches(batches, *encoder.value, eos_id, max_length),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` (0-based) and ``offset`` to rows with ``doc_id``, ``piece``, ``length``.

    Every row, including duplicates, gets its own placement, and pieces of equal length are placed
    in a pseudorandom order based on their ids. Existing columns with the two output names are
    replaced and all others are preserved. Empty input gives empty output. A length that is null or
    outside 1 to ``capacity`` raises an error.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().head(capacity + 1))
    lengths_valid = all(
        length is not None and 0 < length <= capacity for length in histogram
    )
    require({f"every length must be from 1 to {capacity}": lengths_valid})

    row_number_col = unique_column_name(pieces, "_number")
    placement_col = unique_column_name(pieces, "_seat")
    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(histogram, capacity)
    )
    numbered = with_shuffled_row_number(
        pieces, "length", ["doc_id", "piece"], row_number_col
    )
    placement = F.col(placement_col)
    length = F.col("length")
    rank = F.col(row_number_col) - placement["first"]
    join_condition = (
        (length == placement["length"])
        & (rank >= 0)
        & (F.col(row_number_col) < placement["end"])
    )
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", rank, placement["per_sequence"]),
        "offset": placement["offset"] + rank % placement["per_sequence"] * length,
    }
    # Safe to broadcast, as the capacity bounds the number of placements: see ``best_two_fit``.
    joined = numbered.join(
        F.broadcast(placements.select(F.struct("*").alias(placement_col))),
        join_condition,
    )
    return joined.withColumns(output_columns).drop(placement_col, row_number_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Duplicate pieces and those with a null id keep their positions. Other columns are ignored.
    Empty input gives empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns as (piece count per length, number of sequences with that pattern).

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then
    replaced by the best-fitting pair of unpacked pieces, if that leaves less free space. A pattern
    repeats until too few pieces of one of its lengths remain, so there are only a few patterns per
    distinct length, regardless of the number of pieces.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        pattern, free_space = _fill_greedily(lengths, remaining, capacity)
        required = pattern.copy()
        shortest = min(pattern)
        if free_space and (
            pair := _find_best_fit_pair(
                lengths, remaining, pattern, shortest, shortest + free_space
            )
        ):
            required.update(pair)
            pattern = required - Counter([shortest])
        repeats = 1 + min(
            (remaining[length] - required[length]) // n for length, n in pattern.items()
        )
        for length, n in pattern.items():
            remaining[length] -= n * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _fill_greedily(
    lengths: list[int], remaining: Counter, free_space: int
) -> tuple[Counter, int]:
    pattern, end = Counter(), len(lengths)
    while end := bisect_right(lengths, free_space, hi=end):
        end -= 1
        length = lengths[end]
        pattern[length] = min(remaining[length], free_space // length)
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_fit_pair(
    lengths: list[int],
    remaining: Counter,
    pattern: Counter,
    lower_bound: int,
    free_space: int,
) -> tuple[int, int] | None:
    """Find the unpacked pair with the largest sum above ``lower_bound`` that fits ``free_space``.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    candidates = lengths[: bisect_right(lengths, free_space)]
    available = np.repeat(
        candidates,
        [min(2, remaining[length] - pattern[length]) for length in candidates],
    )
    partner_indices = (
        np.searchsorted(available, free_space - available, side="right") - 1
    )
    sums = np.where(
        partner_indices > np.arange(len(available)),
        available + available[partner_indices],
        0,
    )
    if not (sums > lower_bound).any():
        return None
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return int(available[best_index]), int(available[partner_indices[best_index]])


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length and row number range [``first``, ``end``) to its sequences and offset."""
    rows = []
    placed_counts = Counter()
    first_sequence = 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            first = placed_counts[length]
            placed_counts[length] += n * repeats
            rows.append(
                (length, first, placed_counts[length], n, first_sequence, offset)
            )
            offset += n * length
        first_sequence += repeats
    return pa.table(
        [*np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T],
        _PLACEMENT_FIELDS,
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer drops whitespace, splitting there and at trailing punctuation."""
    if tokenizer.pre_tokenizer is None:
        return False
    probe = "".join(
        f" a{space}b{punct}"
        for space in string.whitespace
        for punct in TRAILING_PUNCTUATION
    )
    parts = [
        probe[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ]
    full_encoding, *part_encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in [probe, *parts]
    )
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        parts == list("".join(probe.split()))
        and full_encoding.ids
        == [token for part in part_encodings for token in part.ids]
        and set(added_chars).isdisjoint(string.whitespace + TRAILING_PUNCTUATION)
    )
