"""Token alignment between two tokenizers: overlap groups and links for a block of documents.

Groups never cross word boundaries, so each distinct word in a block is aligned once and document
metrics are aggregated from the per-word results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetscope.llm.kernels.arrays import (
    expand_run_lengths,
    distinct,
    lengths_to_offsets,
    is_run_start,
)
from fleetscope.llm.kernels.tokenizer_pair import TokenizerPair

# A token id pair is packed into one integer, with the B id in this many low bits.
ID_BITS = 24

# Separators after an id: within one side of a group, after its A side, and after the whole group.
_SEPARATORS = ",|;"


def label_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> Sequence[np.ndarray]:
    """Assign group ids to overlapping tokens, given their end offsets in the same byte string.

    Each token points to the last token it overlaps on the other side, which contains its last byte.
    When two tokens end at the same offset, the A token is the group's root. Pointer jumping halves
    the remaining distance to the root on each iteration.
    """
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    is_root = b_ends[a_to_b] == a_ends
    a_idx = np.arange(len(a_ends))
    parents = np.concatenate([np.where(is_root, a_idx, len(a_ends) + a_to_b), b_to_a])
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    return np.split((np.cumsum(is_root) - 1)[parents], [len(a_ends)])


def count_pairs(docs: pa.Table, tokenizers: TokenizerPair) -> pa.Table:
    """Return the document frequency of each linked token id ``pair`` within a block."""
    block = _AlignedBlock(docs["text"].combine_chunks(), tokenizers)
    pairs, pair_idx, _, link_offsets = block.links()
    n_words = len(link_offsets) - 1
    n_pairs = max(len(pairs), 1)
    doc_idx, word_idx = np.divmod(
        distinct(block.owners * n_words + block.words), n_words
    )
    run_idx, position = expand_run_lengths(np.diff(link_offsets)[word_idx])
    doc_pair_keys = distinct(
        doc_idx[run_idx] * n_pairs
        + pair_idx[link_offsets[word_idx][run_idx] + position]
    )
    n_docs = np.bincount(doc_pair_keys % n_pairs, minlength=len(pairs))
    block_ids = pa.repeat(docs["block"][0], len(pairs))
    return pa.table({"block": block_ids, "pair": pairs, "n_docs": n_docs}).filter(
        n_docs > 0
    )


def align_block(
    docs: pa.Table, pair_stats: pa.Table, tokenizers: TokenizerPair
) -> pa.Table:
    """Return each document's token alignment and alignment metrics.

    ``pair_stats`` holds the corpus-wide ``n_docs`` and ``is_best`` for the block's pairs.
    """
    block = _AlignedBlock(docs["text"].combine_chunks(), tokenizers)
    pairs, pair_idx, weights, link_offsets = block.links()
    pair_stats = pair_stats.take(
        pc.index_in(pairs, pair_stats["pair"].combine_chunks())
    )
    n_docs, is_best = (
        pair_stats[name].cast(pa.int64()).fill_null(0).to_numpy()[pair_idx]
        for name in ("n_docs", "is_best")
    )
    prefix_sums = {
        "n_a": block.token_offsets["a"],
        "n_b": block.token_offsets["b"],
        "n_groups": block.group_offsets,
        "n_links": lengths_to_offsets(weights)[link_offsets],
        "n_best": lengths_to_offsets(weights * is_best)[link_offsets],
        "count_sum": lengths_to_offsets(weights * n_docs)[link_offsets],
    }
    metrics = {
        name: block.per_document(np.diff(sums)) for name, sums in prefix_sums.items()
    }
    return pa.table({"doc_id": docs["doc_id"], **metrics, "alignment": block.written()})


class _AlignedBlock:
    """Tokens and alignment groups of a block's distinct words, stored as flat arrays.

    Attributes:
        words: Dictionary index of each word occurrence in the successfully tokenized documents.
        owners: Document index of each word occurrence.
        token_offsets: For each side, the start offset of each distinct word's tokens.
        group_offsets: Start offset of each distinct word's groups.
    """

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair):
        words, text_starts = tokenizers.split(texts)
        dict_array = words.dictionary_encode()
        encoded = tokenizers.encode(dict_array.dictionary)
        self._ids, self.token_offsets, ends = {}, {}, []
        for side in "ab":
            self._ids[side] = pc.list_flatten(encoded[side]).to_numpy()
            self.token_offsets[side] = lengths_to_offsets(
                pc.list_value_length(encoded[side]).to_numpy()
            )
            ends.append(np.cumsum(tokenizers.token_lengths(side, self._ids[side])))
        self._groups = dict(zip("ab", label_groups(*ends)))
        self.group_offsets = lengths_to_offsets(is_run_start(self._groups["a"]))[
            self.token_offsets["a"]
        ]

        word_idx, (doc_idx, _) = dict_array.indices.to_numpy(), expand_run_lengths(
            np.diff(text_starts)
        )
        is_lossy = np.diff(self.group_offsets)[word_idx] == 0
        has_tokens = np.bincount(doc_idx[is_lossy], minlength=len(texts)) == 0
        self.words = word_idx[has_tokens[doc_idx]]
        self.owners = doc_idx[has_tokens[doc_idx]]
        self._doc_offsets = lengths_to_offsets(np.diff(text_starts) * has_tokens)

    def per_document(self, word_values: np.ndarray) -> np.ndarray:
        """Sum a metric over each document's words, given its value for each distinct word."""
        return np.diff(lengths_to_offsets(word_values[self.words])[self._doc_offsets])

    def links(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct pairs, each link's pair index and weight, and per-word link offsets.

        Repeated ids in a group collapse into one weighted link, which keeps long groups with few
        distinct ids cheap.
        """
        (a_group, a_id, a_count), (b_group, b_id, b_count) = map(
            self._distinct_ids, "ab"
        )
        b_offsets = lengths_to_offsets(np.bincount(b_group))
        left, position = expand_run_lengths(np.diff(b_offsets)[a_group])
        right = b_offsets[a_group[left]] + position
        dict_array = pa.array(a_id[left] << ID_BITS | b_id[right]).dictionary_encode()
        offsets = np.searchsorted(a_group[left], self.group_offsets)
        weights = a_count[left] * b_count[right]
        return dict_array.dictionary, dict_array.indices.to_numpy(), weights, offsets

    def written(self) -> pa.Array:
        """Serialize each document's groups to a string like ``a1,a2|b1;a3|b2,b3``."""
        a_groups, b_groups = self._groups.values()
        interleave_offsets = {
            "a": lengths_to_offsets(np.bincount(b_groups))[a_groups],
            "b": lengths_to_offsets(np.bincount(a_groups))[b_groups + 1],
        }
        packed = np.empty(len(a_groups) + len(b_groups), np.int32)
        for end_sep_idx, (side, ids) in enumerate(self._ids.items(), 1):
            is_last = np.roll(is_run_start(self._groups[side]), -1)
            positions = np.arange(len(ids)) + interleave_offsets[side]
            packed[positions] = ids * len(_SEPARATORS) + is_last * end_sep_idx
        dict_array = pa.array(packed).dictionary_encode()
        ids, sep_idx = np.divmod(dict_array.dictionary.to_numpy(), len(_SEPARATORS))
        id_strings = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()),
            pa.array(list(_SEPARATORS)).take(sep_idx),
            "",
        )
        words = _concat_by_offsets(
            id_strings.take(dict_array.indices), sum(self.token_offsets.values())
        )
        return pc.ascii_rtrim(
            _concat_by_offsets(words.take(self.words), self._doc_offsets), _SEPARATORS
        )

    def _distinct_ids(self, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.sort(self._groups[side] << ID_BITS | self._ids[side])
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        return keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), counts


def _concat_by_offsets(texts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), texts), "")
