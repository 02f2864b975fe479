"""Tokenize texts and split the token ids into pieces of bounded length."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetscope.llm.kernels.arrays import (
    expand_run_lengths,
    lengths_to_offsets,
    slices_by_size,
)

# Never occurs inside a word, so it can serve as an added token that delimits each word's ids.
WORD_END = "\n"
TRAILING_PUNCTUATION = ".,;:!?"

_BYTES_PER_CHUNK = 3 << 20
_WORDS_PER_CALL = 100
_MAX_CACHED_WORDS = 1_000_000
_ID_BYTES = 4
_ID_LIST_TYPE = pa.list_(pa.uint32())


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    memo: dict | None,
    eos_id: int,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append ``eos_id``, and yield pieces of at most ``max_length`` ids.

    If ``memo`` is given, texts are encoded word by word and each word's ids are cached in it. This
    requires ``WORD_END`` to be in the tokenizer's vocabulary.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        for chunk in slices_by_size(batch["text"], _BYTES_PER_CHUNK):
            texts = batch["text"][chunk].fill_null("")
            encoded = (
                _encode_full_texts(tokenizer, texts)
                if memo is None
                else _encode_by_word(tokenizer, texts, memo)
            )
            ids = np.insert(
                encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            )
            yield _split_into_pieces(
                batch["doc_id"][chunk],
                ids,
                encoded.value_lengths().to_numpy() + 1,
                max_length,
            )
            # Otherwise Arrow's allocator retains its peak memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_ids(tokenizer, text) for text in texts.to_pylist()], _ID_LIST_TYPE
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array, memo: dict) -> pa.ListArray:
    """Like ``_encode_full_texts``, but encode each word once regardless of trailing punctuation."""

    def encode(words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(
            words, f"([A-Za-z])([{TRAILING_PUNCTUATION}]+)$", r"\1 \2"
        )
        return _encode_distinct_parts(
            separated, partial(_encode_with_cache, tokenizer, memo=memo)
        )

    return _encode_distinct_parts(texts, encode)


def _encode_distinct_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode the distinct parts, and concatenate each text's ids."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.flatten().dictionary_encode()
    part_ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(
        part_ids.offsets.take(split.offsets), part_ids.values
    )


def _encode_with_cache(
    tokenizer: Tokenizer, words: pa.Array, memo: dict
) -> pa.ListArray:
    """Encode distinct words. ``memo`` caches the first words seen, typically the most frequent."""
    cached_words, cached_ids = memo.get("entries") or (
        words[:0],
        _encode_words(tokenizer, words[:0]),
    )
    # Probe the smaller side with the larger one to keep the hash table small.
    cache_to_word = pc.index_in(cached_words, words)
    hits = cache_to_word.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)
    new_words = words.take(misses)
    new_ids = _encode_words(tokenizer, new_words)
    if len(cached_words) < _MAX_CACHED_WORDS:
        memo["entries"] = pa.concat_arrays([cached_words, new_words]), pa.concat_arrays(
            [cached_ids, new_ids]
        )
    ids = pa.concat_arrays([cached_ids.filter(cache_to_word.is_valid()), new_ids])
    return ids.take(np.argsort(np.concatenate([hits, misses])))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    texts = (
        WORD_END.join([*batch, ""])
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [np.empty(0, np.uint32), *[_ids(tokenizer, text) for text in texts]]
    )
    ends = np.flatnonzero(ids == tokenizer.token_to_id(WORD_END))
    offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_run_lengths((lengths + max_length - 1) // max_length)
    piece_lengths = np.minimum(lengths[doc_idx] - piece_idx * max_length, max_length)
    offsets = (_ID_BYTES * lengths_to_offsets(piece_lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
