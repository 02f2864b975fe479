"""Line hashing and a sharded index for line-level deduplication."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fleetscope.llm.kernels.arrays import is_run_start
from fleetscope.llm.kernels.perfect_hash import build, lookup_slots

# NumPy dtype used to serialize each array in a shard.
SHARD_ARRAYS = {
    "level_sizes": "<i8",
    "level_bits": "<u8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}

_MAX_BYTES_PER_CHARACTER = 4


@dataclass(frozen=True)
class HashedLines:
    """A batch of texts and, for each line that meets the minimum length, its text index, its line
    number and the two halves of the 128-bit hash of its normalized content."""

    texts: list[bytes | None]
    text_no: np.ndarray
    line_no: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray


def hash_lines(texts: pa.Array, min_chars: int) -> HashedLines:
    """Hash lines with at least ``min_chars`` characters after ASCII trimming and lowercasing."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    positions, digests = [], []
    sufficient_bytes = _MAX_BYTES_PER_CHARACTER * min_chars
    for text_no, text in enumerate(encoded):
        for line_no, line in enumerate((text or b"").lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= sufficient_bytes
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions += (text_no, line_no)
                digests.append(xxhash.xxh3_128_digest(key))
    hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return HashedLines(
        encoded, *np.array(positions, np.int64).reshape(-1, 2).T, *hash_halves
    )


def explode_lines(
    docs: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit the document ID, hash and fingerprint of each line that meets ``min_chars``."""
    for batch in docs:
        lines = hash_lines(batch["text"], min_chars)
        doc_ids = batch["doc_id"].take(lines.text_no)
        yield pa.record_batch(
            {"doc_id": doc_ids, "hash": lines.hashes, "fingerprint": lines.fingerprints}
        )


def build_shard(entries: pa.Table) -> pa.Table:
    """Build a single row holding a shard's perfect hash function and the arrays it indexes."""
    key = [entries[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")]
    sizes, words = build(*key)
    entries_by_slot = entries.take(np.argsort(lookup_slots(sizes, words, *key)))
    arrays = {
        "level_sizes": sizes,
        "level_bits": words,
        "fingerprints": entries_by_slot["fingerprint"].to_numpy(),
        "counts": np.minimum(
            entries_by_slot["n_docs"].to_numpy(), np.iinfo(np.uint32).max
        ),
        "keepers": entries_by_slot["keeper"].to_numpy(),
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in SHARD_ARRAYS.items()
    }
    return pa.table({"shard": entries["shard"][:1], **packed})


def probe_shard(
    shard: Mapping[str, bytes],
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    fingerprints: np.ndarray,
    min_docs: int,
) -> np.ndarray:
    """Flag lines that occur in at least ``min_docs`` documents and are retained in another one."""
    arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in SHARD_ARRAYS.items()
    }
    key = hashes.view(np.uint64), fingerprints.view(np.uint64)
    slot = lookup_slots(arrays["level_sizes"], arrays["level_bits"], *key)
    is_indexed = (slot >= 0) & (arrays["fingerprints"][slot] == fingerprints)
    return (
        is_indexed
        & (arrays["counts"][slot] >= min_docs)
        & (arrays["keepers"][slot] != doc_ids)
    )


def probe_shards(
    shards: Mapping[int, Mapping[str, bytes]],
    n_shards: int,
    doc_ids: pa.Array,
    lines: HashedLines,
    min_docs: int,
) -> np.ndarray:
    """Group lines by shard and flag duplicates with ``probe_shard``."""
    probes = doc_ids.to_numpy()[lines.text_no], lines.hashes, lines.fingerprints
    shard_ids = lines.hashes % n_shards
    order = np.argsort(shard_ids)
    drop_mask = np.zeros(len(order), bool)
    for rows in np.split(order, np.flatnonzero(is_run_start(shard_ids[order])))[1:]:
        if shard := shards.get(shard_ids[rows[0]]):
            drop_mask[rows] = probe_shard(
                shard, *[values[rows] for values in probes], min_docs
            )
    return drop_mask


def find_duplicate_probes(probes: pa.Table, shard: pa.Table, min_docs: int) -> pa.Table:
    """Return the duplicates to remove among the ``explode_lines`` rows routed to one shard."""
    probes = probes.select(["doc_id", "hash", "fingerprint"])
    if not len(shard):
        return probes[:0]
    columns = [column.to_numpy() for column in probes]
    return probes.filter(probe_shard(shard.to_pylist()[0], *columns, min_docs))


def has_listed_fingerprint(lines: HashedLines, fingerprints: pa.Array) -> np.ndarray:
    """Return whether each line's fingerprint is in the list given for its text."""
    sets_by_text = [set(values or ()) for values in fingerprints.to_pylist()]
    pairs = zip(lines.text_no.tolist(), lines.fingerprints.tolist())
    return np.array(
        [fingerprint in sets_by_text[text_no] for text_no, fingerprint in pairs], bool
    )


def remove_lines(lines: HashedLines, drop_mask: np.ndarray) -> pa.StructArray:
    """Remove flagged lines and return each text with its original and dropped line counts."""
    drops_by_text = [set() for _ in lines.texts]
    for text_no, line_no in zip(
        lines.text_no[drop_mask].tolist(), lines.line_no[drop_mask].tolist()
    ):
        drops_by_text[text_no].add(line_no)
    cleaned = [
        _remove_lines_from_text(text, drops) if drops else text
        for text, drops in zip(lines.texts, drops_by_text)
    ]
    fields = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_lines": pa.array(
            [(text or b"").count(b"\n") + 1 for text in lines.texts], pa.int64()
        ),
        "n_dropped": pa.array(map(len, drops_by_text), pa.int64()),
    }
    return pa.record_batch(fields).to_struct_array()


def _remove_lines_from_text(text: bytes, line_numbers: set[int]) -> bytes:
    return b"\n".join(
        line for i, line in enumerate(text.split(b"\n")) if i not in line_numbers
    )
