"""Tests for tokenization, best-two-fit bin packing and assigning pieces to sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetscope.llm import queries
from fleetscope.llm.corpus import resolve_vocabulary_path
from fleetscope.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_pieces,
)
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_prose,
    with_extra_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def expected_pieces(rows, vocabulary: str, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            pieces.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def filled_sequences(packed_rows, capacity: int) -> list[list[int]]:
    """Return sorted piece lengths per sequence, asserting pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sum(sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row.length)
    return [sorted(lengths) for lengths in sequences.values()]


def test_swapping_shortest_piece_for_two_saves_a_sequence():
    assert pack_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


def test_histogram_packing_matches_per_piece_packing():
    rng = random.Random(1)
    for _ in range(500):
        capacity = rng.randint(1, 60)
        pool = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(1, 12))
        ]
        lengths = rng.choices(pool, k=rng.randint(0, 50))
        assert pack_bins(lengths, capacity) == brute_force.best_two_fit(
            lengths, capacity
        )


def test_packing_plan_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 513)}
    assert len(list(best_two_fit(histogram, 512))) < 4 * 512


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, vocabulary):
    edge_cases = [
        "it's 's don't <|endoftext|> x<|endoftext|>y",
        "é ́ ΟΔΟΣ İ 123",
        "a" * 5000,
    ]
    fragments = [*"aaeZé1' ..,!?;:-\n", "'s", "<|endoftext|>", "\u0301"]
    edge_cases += [
        "".join(random.Random(seed).choices(fragments, k=200)) for seed in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        "a " * 63,
        "a " * 64,
        random_prose(random.Random(1), 5000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_extra_columns(documents(spark, rows), "ids", "length")
    actual = tokenize_pieces(
        docs, resolve_vocabulary_path(vocabulary), max_length=64
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_pieces(rows, vocabulary, 64))


def test_packing_matches_plan_with_nulls_duplicates_and_skewed_lengths(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.choice([7, 7, rng.randint(1, 40)])) for n in range(2000)]
    rows += [(1, 0, 7)] * 5 + [(None, None, 40)]
    extra_cols = ("_number", "_seat", "_lane", "_tally", "count", "first")
    packed = pack_pieces(
        with_extra_columns(make_df(spark, PIECES_SCHEMA, rows), *extra_cols, "offset"),
        40,
    ).collect()
    assert Counter(row[:-2] for row in packed) == Counter(
        (*row, *extra_cols) for row in rows
    )
    assert filled_sequences(packed, 40) == pack_bins(
        [length for *_, length in rows], 40
    )


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = documents(
        spark, {n: random_prose(random.Random(n), 1 + n % 4) for n in range(30)}
    )
    pieces = tokenize_pieces(
        docs, resolve_vocabulary_path(queries.PACKING_VOCABULARY), max_length=64
    )
    packed = pack_pieces(pieces, 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_assembly_preserves_offsets_of_duplicate_and_null_id_pieces(spark):
    schema = "sequence_id long, offset long, doc_id long, ids binary"
    rows = [(0, 2, 1, b"bbbb"), (0, 0, None, b"aaaa"), (0, 1, 1, b"bbbb")]
    packed = with_extra_columns(
        make_df(spark, schema, rows), "pieces", "doc_ids", "offsets"
    )
    assert assemble_sequences(packed).collect() == [
        (0, b"aaaabbbbbbbb", [None, 1, 1], [0, 1, 2])
    ]
    assert assemble_sequences(make_df(spark, schema, [])).collect() == []


def test_handles_empty_input(spark):
    assert (
        pack_pieces(queries.tokenize_with_checksums(documents(spark, {}))).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 41])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InvalidOptions):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 40)


def test_packing_query_is_near_optimal_on_sample(spark, sample_dir, sample_texts):
    packed = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(sample_texts.items(), queries.PACKING_VOCABULARY, 2048)
    assert sorted(row[:5] for row in packed) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lower_bound = math.ceil(sum(row.length for row in packed) / 2048)
    assert len(filled_sequences(packed, 2048)) <= 1.01 * lower_bound
