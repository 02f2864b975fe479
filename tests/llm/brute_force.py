"""Brute-force reference implementations of the operators."""

import hashlib
import operator
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(ascii_lower(text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1 if tokens else 0))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def jaccard_groups(
    texts: dict, shingle_size: int, threshold: float
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component ID, using all-pairs Jaccard similarity."""
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    sets = {
        i: {shingle_ids[s] for s in shingles(text, shingle_size)}
        for i, text in texts.items()
    }
    min_similarity = Fraction(str(threshold))

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= min_similarity * (len(a) + len(b) - overlap)

    roots = components(
        sets, [p for p in combinations(sets, 2) if is_similar(sets[p[0]], sets[p[1]])]
    )
    return {
        doc_id: (len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in sets.items()
    }


def dedup_lines(
    texts: dict, min_chars: int = 20, min_docs: int = 3
) -> dict[int, tuple]:
    """Return each document's deduplicated text, original line count and dropped line count."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE))

    docs_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: max(ids)
        for k, ids in docs_by_line.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[doc_id] = (
            text and "\n".join(retained),
            len(lines),
            len(lines) - len(retained),
        )
    return result


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        s + j for s, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def checked_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find and validate email, IP address, card and phone number spans using simple regexes."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack lengths into bins with the best-two-fit heuristic, one item at a time."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        if candidates := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available
        ]:
            best_pair = max(candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in best_pair:
                remaining.remove(length)
            current_bin += best_pair
        bins.append(sorted(current_bin))
    return bins


def conversation_digests(turns: list[tuple]) -> dict[int, tuple]:
    """Summarize (conv_id, turn, role, text) rows by conversation.

    Each value holds the turn count, transcript digest, and the assistant text's length and digest.
    """
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, conv_turns in turns_by_conv.items():
        messages = [(role, text) for *_, role, text in sorted(conv_turns)]
        target_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests[conv_id] = (
            len(messages),
            sha256(transcript),
            len(target_text),
            sha256(target_text),
        )
    return digests


def periodic_runs(
    tokens: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return each run's start, length and minimal period by trying every period and offset."""
    min_periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        match_mask = bytes(map(operator.eq, tokens, tokens[period:]))
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\x01{%d,}" % min_matches, match_mask):
            min_periods.setdefault((match.start(), len(match[0]) + period), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=operator.itemgetter(0, 2))


def collapsed(tokens: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(token for i, token in enumerate(tokens) if i not in dropped)


def run_report(tokens: list[str]) -> tuple:
    """Return the run count, longest run and its exponent, and run-list and collapsed-text digests."""
    runs = periodic_runs(tokens)
    longest_run = [None] * 4
    if runs:
        start, length, period = max(runs, key=operator.itemgetter(1))
        longest_run = [start, length, period, 1000 * length // period]
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs)
    return (
        len(runs),
        *longest_run,
        sha256(serialized_runs),
        sha256(collapsed(tokens, runs)),
    )


def kd_tree_shards(points: list[tuple], n_shards: int) -> list[set[int]]:
    """Return each shard's IDs using sort-based splits of (id, size, *coords in [0, 1]) points."""
    if n_shards == 1:
        return [{point[0] for point in points}]
    extents = [max(values) - min(values) for values in [*zip(*points)][2:]]
    ordered = sorted(points, key=lambda point: point[2 + extents.index(max(extents))])
    sizes = [point[1] for point in ordered]
    n_left = n_shards // 2
    target_size = sum(sizes) * n_left / n_shards
    split = min(
        range(1, len(points)), key=lambda n: (abs(sum(sizes[:n]) - target_size), -n)
    )
    return kd_tree_shards(ordered[:split], n_left) + kd_tree_shards(
        ordered[split:], n_shards - n_left
    )
