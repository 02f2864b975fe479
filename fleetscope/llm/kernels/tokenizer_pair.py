"""Encode the same bytes with a byte-level tokenizer (A) and a SentencePiece model (B)."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetscope.llm.kernels.arrays import lengths_to_offsets

_WORDS_PER_BATCH = 10_000
_WORDS_PER_TEXT = 20
_MAX_CACHE_BYTES = 64 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())
_ENCODED_WORD_SCHEMA = pa.schema(
    {"word": pa.binary(), "a": _ID_LIST_TYPE, "b": _ID_LIST_TYPE}
)

# UTF-8 leading bytes that never start a Unicode whitespace character.
_IS_WORD_START = np.zeros(256, bool)
_IS_WORD_START[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)]] = True
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TokenizerPair:
    """Two tokenizers with a per-worker cache of encoded words.

    A word runs from a leading space to the next token boundary guaranteed by both tokenizers. If
    they guarantee no such boundaries, each text is treated as a single word.
    """

    def __init__(self, a: Tokenizer, b: SentencePieceProcessor):
        self._a, self._b = a, b
        pieces = [_piece_bytes(b, token_id) for token_id in range(b.vocab_size())]
        self._token_bytes = {"a": pa.array(_vocabulary_bytes(a)), "b": pa.array(pieces)}
        self._has_words = (
            a.normalizer is None
            and isinstance(a.pre_tokenizer, ByteLevel)
            and a.pre_tokenizer.use_regex
            and all(token.special for token in a.get_added_tokens_decoder().values())
            and not any(b" " in piece.lstrip(b" ") for piece in pieces)
        )
        self._known = _ENCODED_WORD_SCHEMA.empty_table()

    def token_lengths(self, side: str, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token in ``ids`` for side ``a`` or ``b``."""
        return pc.binary_length(self._token_bytes[side]).to_numpy()[ids]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each text with a space and split it, returning the words and per-text offsets."""
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"")
        data = np.frombuffer(b" ".join([b"", *text_bytes.to_pylist()]), np.uint8)
        text_starts = lengths_to_offsets(pc.binary_length(text_bytes).to_numpy() + 1)
        is_boundary = self._word_borders(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return _split_at_offsets(data, boundaries), np.searchsorted(
            boundaries, text_starts
        )

    def encode(self, words: pa.Array) -> pa.Table:
        """Encode distinct words as id lists ``a`` and ``b``, empty unless both round-trip exactly.

        The size-limited cache keeps the first words seen, which tend to be the most frequent.
        """
        # Probe the smaller side with the larger one to keep the hash table small.
        cache_to_word = pc.index_in(self._known["word"], words)
        hits = cache_to_word.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        batches = np.array_split(misses, len(misses) // _WORDS_PER_BATCH + 1)
        new_entries = pa.concat_tables(
            self._encode(words.take(batch)) for batch in batches
        ).combine_chunks()
        encoded = pa.concat_tables(
            [self._known.filter(cache_to_word.is_valid()), new_entries]
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return encoded.drop_columns("word").take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _word_borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where both tokenizers always start a new token."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._has_words:
            is_space = data == ord(" ")
            is_boundary[1:-2] = (
                ~is_space[:-2] & is_space[1:-1] & _IS_WORD_START[data[2:]]
            )
        return is_boundary

    def _encode(self, words: pa.Array) -> pa.Table:
        """Concatenate words into short texts, encode them, and split the ids by word.

        This costs a third as much as one tokenizer call per word.
        """
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        is_text_start = ~self._word_borders(data)[starts]
        is_text_start[::_WORDS_PER_TEXT] = True
        while True:
            ids, is_lossless = self._encode_texts(
                _split_at_offsets(data, starts[is_text_start])
            )
            is_lossless = is_lossless[np.cumsum(is_text_start[:-1]) - 1]
            # If a text fails to round-trip, retry its words individually.
            if (is_lossless | is_text_start[:-1]).all():
                break
            is_text_start[:-1] |= ~is_lossless

        lossless_starts = lengths_to_offsets(np.diff(starts) * is_lossless)
        columns = [words]
        for side, side_ids in ids.items():
            token_starts = lengths_to_offsets(self.token_lengths(side, side_ids))
            offsets = np.searchsorted(token_starts, lossless_starts).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, side_ids))
        return pa.table(columns, schema=_ENCODED_WORD_SCHEMA)

    def _encode_texts(
        self, text_bytes: pa.Array
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return each side's ids for texts that round-trip on both, and a mask of those texts."""
        # Spark already runs one task per core. ``encode_special_tokens`` does not survive pickling.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a.encode_special_tokens = True
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        ids = {"a": pa.array(a_ids, _ID_LIST_TYPE), "b": pa.array(b_ids, _ID_LIST_TYPE)}

        is_lossless = np.ones(len(texts), bool)
        for side, side_ids in ids.items():
            tokens = pa.ListArray.from_arrays(
                side_ids.offsets, self._token_bytes[side].take(side_ids.values)
            )
            is_lossless &= pc.equal(pc.binary_join(tokens, b""), text_bytes).to_numpy(
                False
            )
        lossless_ids = {
            side: side_ids.filter(is_lossless).flatten().to_numpy()
            for side, side_ids in ids.items()
        }
        return lossless_ids, is_lossless


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _vocabulary_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    n_ids = max(tokenizer.get_vocab().values()) + 1
    tokens = (tokenizer.id_to_token(token_id) or "" for token_id in range(n_ids))
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return piece.replace("▁", " ").encode()
