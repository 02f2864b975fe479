"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for every word k-gram. The minimum hash in each sliding window is
selected along with its position, taking the rightmost on ties. Two texts that share
``window + k - 1`` consecutive words therefore share a selected hash within that passage. The
computation runs per row using SQL array functions, in time linear in the text length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.lists import let_bind
from fleetscope.llm.expressions import index_range, words
from fleetscope.validation import require, within

# Appending to a SQL array copies it, so the rolling hash runs in short, separately seeded chunks.
_STRETCH = 16
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters.

    Matches shorter than ``k`` words are ignored; those of at least ``guarantee`` are always found.
    """

    k: int = 4
    window: int = 8

    def __post_init__(self):
        require(within("k", self.k, 2, 63) | within("window", self.window, 1))

    @property
    def guarantee(self) -> int:
        """Minimum match length, in words, that guarantees a shared fingerprint hash."""
        return self.window + self.k - 1


def fingerprint(
    text: Column | str, config: WinnowingConfig = WinnowingConfig()
) -> Column:
    """Return a struct of the selected ``hashes`` and their 0-based word ``positions``, in order.

    Case and extra whitespace are ignored. A text with fewer than ``k`` words is hashed as a single
    k-gram, and fewer than ``window`` k-grams form a single window. Null or blank text produces an
    empty fingerprint.
    """

    def winnow(kgram_hashes: Column) -> Column:
        def with_hashes(positions: Column) -> Column:
            hashes = F.transform(positions, lambda position: kgram_hashes[position])
            return F.struct(positions.alias("positions"), hashes.alias("hashes"))

        return let_bind(_window_minima(kgram_hashes, config.window), with_hashes)

    word_hashes = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return let_bind(
        let_bind(word_hashes, lambda hashes: _rolling_hashes(hashes, config.k)), winnow
    )


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", fingerprint("text", config).alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every k consecutive word hashes (Cohen, 1997).

    Each step rotates the hash by one bit, XORs out the outgoing word and XORs in the incoming one.
    Rotation discards no bits, so every word in a k-gram affects the entire hash.
    """
    n_kgrams = F.greatest(
        F.size(word_hashes) - k + 1, F.least(F.size(word_hashes), F.lit(1))
    )

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return rotate_left(acc, 1).bitwiseXOR(word_hash)

    def hash_chunk(start: Column) -> Column:
        def append_next_hash(hashes: Column, incoming: Column) -> Column:
            outgoing = rotate_left(F.get(word_hashes, start + F.size(hashes) - 1), k)
            next_hash = update_hash(F.element_at(hashes, -1), incoming).bitwiseXOR(
                outgoing
            )
            return F.concat(hashes, F.array(next_hash))

        initial_hash = F.aggregate(
            F.slice(word_hashes, start + 1, k), F.lit(0).cast("long"), update_hash
        )
        remaining_word_hashes = F.slice(word_hashes, start + k + 1, _STRETCH - 1)
        return F.aggregate(
            remaining_word_hashes, F.array(initial_hash), append_next_hash
        )

    return F.flatten(F.transform(index_range(n_kgrams, _STRETCH), hash_chunk))


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct positions of the minimum hash in each sliding window.

    Hashes are compared by their upper 33 bits. The lower bits are replaced with the inverted
    position, so ties resolve to the rightmost hash. Each wider window's minimum is computed from
    the minima of two narrower windows.
    """

    def widen_windows(minima: Column, step: int) -> Column:
        def pairwise_min(values: Column) -> Column:
            n_windows = F.greatest(F.size(values) - step, F.lit(1))
            slices = F.slice(values, 1, n_windows), F.slice(
                values, -n_windows, n_windows
            )
            return F.zip_with(*slices, lambda left, right: F.least(left, right))

        return let_bind(minima, pairwise_min)

    minima = F.transform(
        hashes, lambda h, position: h.bitwiseOR(_POSITION_MASK).bitwiseXOR(position)
    )
    width = 1
    while step := min(width, window - width):
        minima, width = widen_windows(minima, step), width + step
    distinct_minima = F.array_distinct(minima)
    return F.transform(
        distinct_minima,
        lambda key: F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int"),
    )
