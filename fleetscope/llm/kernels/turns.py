"""Encode chat turns as token ids with a loss mask, and decode them back to text."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tiktoken import Encoding

from fleetscope.llm.kernels.arrays import lengths_to_offsets

_SEGMENTS_PER_TURN = 5
_TEXT_SEGMENT = 3
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# The encoder overflows its stack on about a million consecutive whitespace characters, so long
# runs are split into chunks of this length. All other text is encoded unsplit.
_MAX_WHITESPACE_RUN = 200_000
_WHITESPACE_RUN_PATTERN = re.compile(rf"\s{{2,{_MAX_WHITESPACE_RUN}}}")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a chat turn: ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Attributes:
        also_escaped: Special tokens from other templates that must also be escaped in content.
        trained_roles: Roles whose text contributes to the loss.
        train_turn_end: Whether the ``turn_end`` marker after that text also contributes.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    also_escaped: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special tokens that have reserved ids."""
        return self.turn_start, self.text_start, self.turn_end

    @property
    def needs_backslash(self) -> re.Pattern:
        """Pattern matching every backslash and the first character of every special token."""
        special_tokens = [*self.markers, *self.also_escaped]
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        return re.compile("|".join([r"\\", *patterns]))


def encode_turns(
    roles: pa.Array,
    texts: pa.Array,
    encoding: Encoding,
    template: ChatTemplate,
    id_bits: int,
) -> pa.StructArray:
    """Return each turn's ``ids``, reinterpreted as signed ``id_bits``-bit ints, and ``loss_mask``.

    Role and text are escaped and encoded separately, so no token spans a segment boundary and
    content never produces a reserved id. The mask is the cumulative sum of +1 and -1 deltas at the
    boundaries of trained text.
    """
    escape_pattern = template.needs_backslash

    def encode(content: str) -> list[int]:
        escaped = escape_pattern.sub(r"\g<0>\\", content)
        split_points = [
            run.end()
            for run in _WHITESPACE_RUN_PATTERN.finditer(escaped)
            if len(run[0]) == _MAX_WHITESPACE_RUN
        ]
        chunks = (
            escaped[start:end]
            for start, end in pairwise([0, *split_points, len(escaped)])
        )
        return [*chain.from_iterable(map(encoding.encode_ordinary, chunks))]

    turn_start, text_start, turn_end = (
        [encoding.encode_single_token(marker)] for marker in template.markers
    )
    segments, is_trained = [], []
    for role, text in zip(roles.to_pylist(), texts.to_pylist()):
        segments += (
            turn_start,
            encode(role),
            text_start,
            np.array(encode(text), np.int32),
            turn_end,
        )
        is_trained.append(role in template.trained_roles)

    segment_offsets = lengths_to_offsets([len(segment) for segment in segments])
    trained_segments = _SEGMENTS_PER_TURN * np.flatnonzero(is_trained) + _TEXT_SEGMENT
    mask_deltas = np.zeros(segment_offsets[-1] + 1, np.int8)
    mask_deltas[segment_offsets[trained_segments]] += 1
    mask_deltas[segment_offsets[trained_segments + 1 + template.train_turn_end]] -= 1
    fields = {
        "ids": np.concatenate([[], *segments]).astype(np.int32).astype(f"int{id_bits}"),
        "loss_mask": np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0,
    }
    turn_offsets = segment_offsets[::_SEGMENTS_PER_TURN].astype(np.int32)
    columns = {
        name: pa.ListArray.from_arrays(turn_offsets, values)
        for name, values in fields.items()
    }
    return pa.record_batch(columns).to_struct_array()


def digest_conversations(
    windows: Iterator[pa.RecordBatch], encoding: Encoding, template: ChatTemplate
) -> Iterator[dict]:
    """Decode an ordered stream of windows and yield counts and checksums per conversation."""
    _, text_start_id, turn_end_id = map(encoding.encode_single_token, template.markers)

    def decode_content(ids: np.ndarray) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", encoding.decode(ids.tolist()))

    for conv_id, conv_windows in groupby(_iter_window_rows(windows), key=itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for ids, mask in _reassemble_turns(conv_windows, turn_end_id):
            role_end = np.argmax(ids == text_start_id)
            loss_text = decode_content(ids[:-1][mask[:-1]])
            turns_hash.update(
                f"{decode_content(ids[1:role_end])}\n{decode_content(ids[role_end + 1 : -1])}\n".encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += 1
            loss_chars += len(loss_text)
            formatted_chars += len(encoding.decode(ids.tolist()))
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }


def _iter_window_rows(windows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in windows:
        split_points = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())[1:-1]
        flattened = [
            batch[name].flatten().to_numpy(False) for name in ("ids", "loss_mask")
        ]
        yield from zip(
            batch["conv_id"].to_pylist(),
            *[np.split(values, split_points) for values in flattened],
        )


def _reassemble_turns(windows: Iterable[tuple], turn_end_id: int) -> Iterator[tuple]:
    """Yield the ids and mask of each turn, which may span several windows."""
    buffer = []
    for _, ids, mask in windows:
        start = 0
        for end in np.flatnonzero(ids == turn_end_id) + 1:
            yield tuple(
                map(np.concatenate, zip(*buffer, (ids[start:end], mask[start:end])))
            )
            buffer, start = [], end
        buffer.append((ids[start:], mask[start:]))
