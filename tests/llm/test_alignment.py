"""Test cross-tokenizer alignment against a reference that encodes full texts and scans tokens."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel

from fleetscope.llm import queries
from fleetscope.llm.alignment import align_tokens, parse_alignment, pair_counts
from fleetscope.llm.corpus import resolve_vocabulary_path
from fleetscope.llm.kernels.token_groups import label_groups
from tests.llm.brute_force import sha256
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def files():
    return [resolve_vocabulary_path(name) for name in queries.ALIGNED_VOCABULARIES]


def reference_groups(texts: list[str | None], a_file, b_file) -> list[list[tuple]]:
    """Return each text's alignment groups as pairs of token ID lists."""
    tokenizer_a = Tokenizer.from_file(str(a_file))
    tokenizer_b = SentencePieceProcessor(model_file=str(b_file))
    tokenizer_a.encode_special_tokens = True
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: byte not in alphabet))
    )

    @cache
    def decode_a(token_id: int) -> bytes:
        return bytes(
            byte_decoder[ord(char)] for char in tokenizer_a.id_to_token(token_id)
        )

    @cache
    def decode_b(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def align_text(text: str) -> list[tuple]:
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        decoded = [list(map(decode_a, ids[0])), list(map(decode_b, ids[1]))]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in decoded):
            return []
        a_index, b_index = (
            {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in decoded
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (ids[0][a_index[s] : a_index[e]], ids[1][b_index[s] : b_index[e]])
            for s, e in spans
        ]

    return [align_text(text or "") for text in texts]


def reference_metrics(all_groups: list[list[tuple]]) -> tuple[list[tuple], list[tuple]]:
    """Return each text's ``METRIC_COLUMNS`` values and alignment, plus the translation table."""
    links = [
        [link for group in groups for link in product(*group)] for groups in all_groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    metrics = [
        (
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups, doc_links in zip(all_groups, links)
    ]
    return metrics, sorted(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    )


def word_boundary_texts() -> list[str | None]:
    """Generate synthetic texts covering every kind of word boundary."""
    rng = random.Random(1)
    separators = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
    ]
    fragments = [
        "the",
        "Tokenizing",
        "'s",
        "'",
        "2024",
        "...",
        ");",
        "ärger",
        "風車",
        "😀",
        "\x00",
        "ﬁ",
    ]
    parts = separators + fragments + ["<|endoftext|>", "</s>", "<unk>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    return [
        *texts,
        *texts[:20],
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "fine but ▁ not here",
        "▁",
    ]


def test_pointer_jumping_labels_long_chains():
    a_ends = np.array([1, *range(3, 2000, 2), 2000, 2001, 2002, 2005])
    b_ends = np.array([1, *range(2, 2001, 2), 2002, 2003, 2004, 2005])
    shared_ends = np.intersect1d(a_ends, b_ends)
    for ends, labels in zip((a_ends, b_ends), label_groups(a_ends, b_ends)):
        assert labels.tolist() == np.searchsorted(shared_ends, ends).tolist()


def test_edge_case_texts_match_reference_across_blocks(spark, files):
    texts = word_boundary_texts()
    docs_df = documents(spark, enumerate(texts))
    groups = reference_groups(texts, *files)
    metrics, expected_pair_counts = reference_metrics(groups)
    aligned_df = align_tokens(docs_df, *files, block_bytes=1000)
    actual = collect_by_id(
        aligned_df, *METRIC_COLUMNS, "alignment", parse_alignment("alignment")
    )
    assert actual == {
        doc_id: (*row, groups[doc_id]) for doc_id, row in enumerate(metrics)
    }
    assert sorted(pair_counts(docs_df, *files).collect()) == expected_pair_counts


def test_encodes_full_texts_when_tokenizer_can_merge_words(spark, files, tmp_path):
    tokenizer = Tokenizer.from_file(str(files[0]))
    tokenizer.normalizer = normalizers.Replace("a b", "ab")
    tokenizer.save(str(tmp_path / "joining.json"))
    texts = ["a b", "b a", "one and other"]
    custom_files = (tmp_path / "joining.json", files[1])
    metrics, _ = reference_metrics(reference_groups(texts, *custom_files))
    aligned_df = align_tokens(documents(spark, enumerate(texts)), *custom_files)
    assert collect_by_id(aligned_df, *METRIC_COLUMNS, "alignment") == dict(
        enumerate(metrics)
    )
    assert metrics[0] == (0, 0, 0, 0, 0, 0, "")


def test_query_matches_reference_on_sample_corpus(
    spark, files, sample_dir, sample_texts
):
    metrics, _ = reference_metrics(
        reference_groups(list(sample_texts.values()), *files)
    )
    expected = {
        i: (*row, text and sha256(text))
        for i, (*row, text) in zip(sample_texts, metrics)
    }
    actual_df = queries.cross_tokenizer_alignment(spark, sample_dir)
    assert collect_by_id(actual_df, *METRIC_COLUMNS, "groups_sha256") == expected


def test_handles_nulls_duplicates_and_long_texts(spark, files):
    long_text = " ".join(f"n{i}" for i in range(60_000))
    rows = [
        (None, "to be"),
        (1, "to be"),
        (1, "to be"),
        (2, None),
        (3, long_text),
        (4, "ha" * 1000),
    ]
    metrics, _ = reference_metrics(reference_groups([text for _, text in rows], *files))
    docs_df = with_extra_columns(documents(spark, rows), "block", "pair", "alignment")
    expected = Counter(
        (doc_id, *doc_metrics) for (doc_id, _), doc_metrics in zip(rows, metrics)
    )
    assert Counter(map(tuple, align_tokens(docs_df, *files).collect())) == expected


def test_empty_input_returns_no_rows(spark, files):
    assert align_tokens(documents(spark, {}), *files).collect() == []
