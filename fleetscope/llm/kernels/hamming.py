"""b-bit MinHash signatures and multi-index hashing for exact Hamming range search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from fleetscope.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_offsets,
    mix64,
)
from fleetscope.llm.kernels.tiles import InvertedIndex, PackedSets, spanning_links
from fleetscope.llm.kernels.words import shingle_sets, split_words

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash binary, signature binary"
POSTING_SCHEMA = "key long, doc_id long"

_SYMBOL_DTYPE = "<u2"


@dataclass(frozen=True)
class SignatureLayout:
    """A layout of ``n_chunks`` chunks of ``chunk_size`` MinHash values truncated to ``bits`` bits.

    If two signatures differ in at most ``max_distance`` positions, then by the pigeonhole principle
    one of their chunks differs in at most ``chunk_errors``. See Norouzi et al., "Fast Search in
    Hamming Space with Multi-Index Hashing" (CVPR 2012).
    """

    n_chunks: int = 20
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16

    @property
    def length(self) -> int:
        """Number of MinHash values per signature."""
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def sign(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature for each set of 64-bit hashes. Empty sets get all zeros."""
        hashes = np.concatenate(sets)
        offsets = lengths_to_offsets([len(tokens) for tokens in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((self.length, len(sets)), np.uint64)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(minhashes, _generate_seeds(self.length) | 1):
            np.multiply(hashes, multiplier, permuted)
            row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        return (mix64(minhashes.T) >> (64 - self.bits)).astype(_SYMBOL_DTYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's index keys, one per chunk and combination of masked positions."""
        chunks = signatures.reshape(len(signatures), self.n_chunks, self.chunk_size)
        subset_size = self.chunk_size - self.chunk_errors
        subsets = np.array([*combinations(range(self.chunk_size), subset_size)])
        keys = _generate_seeds(self.n_chunks * len(subsets)).reshape(
            self.n_chunks, len(subsets)
        )
        for positions in subsets.T:
            keys = mix64(keys + chunks[:, :, positions])
        return keys.reshape(len(signatures), self.n_chunks * len(subsets)).view(
            np.int64
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Deserialize binary signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), _SYMBOL_DTYPE).reshape(
            -1, self.length
        )


class MultiIndex:
    """An inverted index from chunk keys to signatures."""

    def __init__(self, signatures: np.ndarray, layout: SignatureLayout):
        self._signatures = signatures
        self._max_distance = layout.max_distance
        keys = layout.keys(signatures)
        self._index = InvertedIndex(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indices of signatures that share a key with ``probe``."""
        return distinct(self._index.owners[self._index.matches(probe)[1]])

    def close(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates within the layout's maximum Hamming distance of ``probe``."""
        distances = np.count_nonzero(
            self._signatures[candidates] != self._signatures[probe], axis=1
        )
        return candidates[distances <= self._max_distance]


def compute_minhash_signatures(
    docs: Iterator[pa.RecordBatch], width: int, layout: SignatureLayout
) -> Iterator[pa.RecordBatch]:
    """Yield ``SIGNATURE_SCHEMA`` batches. Identical shingle sets share a 128-bit ``set_hash``."""
    for batch in docs:
        sizes, hashes, signatures = [], [], []
        for words in split_words(batch["text"]):
            sets = list(shingle_sets(words, width))
            sizes += map(len, sets)
            hashes += map(xxhash.xxh3_128_digest, sets)
            signatures += map(np.ndarray.tobytes, layout.sign(sets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_hash": pa.array(hashes, pa.binary()),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def postings(
    batches: Iterator[pa.RecordBatch], layout: SignatureLayout
) -> Iterator[pa.RecordBatch]:
    """Explode each signature into one ``POSTING_SCHEMA`` row per index key."""
    for batch in batches:
        keys = layout.keys(layout.unpack(batch["signature"]))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_ids})


def link_signatures(tile: pa.Table, layout: SignatureLayout) -> pa.Table:
    """Return ``spanning_links`` for a tile's signatures within the layout's Hamming distance."""
    index = MultiIndex(layout.unpack(tile["signature"]), layout)
    return spanning_links(tile, index.candidates, index.close)


def link_texts(
    tile: pa.Table, width: int, layout: SignatureLayout, threshold: Fraction
) -> pa.Table:
    """Return a tile's ``spanning_links``, verified by Hamming distance and set similarity."""
    texts = tile["text"].combine_chunks()
    doc_sets = [
        shingles
        for words in split_words(texts)
        for shingles in shingle_sets(words, width)
    ]
    sizes = np.array([len(shingles) for shingles in doc_sets])
    index = MultiIndex(layout.sign(doc_sets), layout)
    packed_sets = PackedSets(np.concatenate(doc_sets), lengths_to_offsets(sizes), sizes)

    def verify_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        return packed_sets.similar(probe, index.close(probe, candidates), threshold)

    return spanning_links(tile, index.candidates, verify_candidates)


def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
