"""Heuristic quality rules: a table of thresholds compiled into a single SQL projection.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle or UDF is
needed, and each count is computed once per text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.lists import let_bind
from fleetscope.llm.expressions import index_range, null_to_empty, words
from fleetscope.validation import one_of, require

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in a is that it for on was be as with by this are at from have".split(),
    *"der die und den von zu das mit sich des auf für ist im nicht ein eine".split(),
    *"de la le et les en un du une que est pour qui dans par sur au avec".split(),
    *"el y los del se las por con no una su para es al".split(),
)

# Maps each metric to its (numerator, denominator) counts. Raw counts have no denominator.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "duplicate_line_char_share": ("dup_line_chars", "line_chars"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that requires a metric to fall within inclusive bounds.

    Attributes:
        from_words: Minimum word count for the rule to apply. Ratios are noisy on shorter texts.
        is_base: Whether this is a baseline rule. Baseline failures are reported separately.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0
    is_base: bool = False

    def __post_init__(self):
        has_bound = {
            f"rule {self.name} needs a bound": (self.low, self.high) != (None, None)
        }
        require(one_of("measure", self.measure, QUALITY_METRICS) | has_bound)


RULES = (
    QualityRule("too_short", "words", low=10, is_base=True),
    QualityRule("repetitive", "repeated_word_share", high=0.2, is_base=True),
    QualityRule("odd_word_length", "word_length", low=2, high=15),
    QualityRule("many_symbols", "symbols_per_word", high=0.1),
    QualityRule("shouting", "exclamations_per_word", high=0.3),
    QualityRule("few_stop_words", "stop_word_share", low=0.02, from_words=50),
    QualityRule("duplicate_lines", "duplicate_line_share", high=0.5),
    QualityRule("duplicate_line_text", "duplicate_line_char_share", high=0.2),
    QualityRule("bullet_list", "bullet_line_share", high=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", high=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_quality`` fields for each input row.

    Duplicate rows and rows with a null id are evaluated normally. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", F.inline(F.array(evaluate_quality("text", rules, stop_words)))
    )


def evaluate_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of text counts, ``base_failed``, ``kept`` and ``failed_rules`` (rule names).

    Null text is treated as empty, with all counts 0. A value equal to a bound passes, as does a
    ratio with a zero denominator.
    """

    def evaluate_rules(counts: Column) -> Column:
        def get_failures(rule_subset: Sequence[QualityRule]) -> Column:
            names = [
                F.when(_violates_rule(rule, counts), rule.name) for rule in rule_subset
            ]
            return F.array_compact(F.array(*names).cast("array<string>"))

        return (
            counts.withField(
                "base_failed", F.size(get_failures([r for r in rules if r.is_base])) > 0
            )
            .withField("kept", F.size(get_failures(rules)) == 0)
            .withField("failed_rules", get_failures(rules))
        )

    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    return let_bind(
        let_bind(parts, lambda p: _counts(text, p.words, p.lines, stop_words)),
        evaluate_rules,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    numerator, denominator = QUALITY_METRICS[rule.measure]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    is_out_of_bounds = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    return is_out_of_bounds & (counts["n_words"] >= rule.from_words)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    """Compute the counts used by ``QUALITY_METRICS``. ``lines`` must exclude blank lines."""

    def count_chars(parts: Column) -> Column:
        return F.length(F.concat_ws("", parts))

    def count_matching(parts: Column, predicate) -> Column:
        return F.size(F.filter(parts, predicate))

    stop_word_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count(text, F.lit(f"[{re.escape(SYMBOLS)}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": count_matching(
            words, lambda word: word.isin(stop_word_variants)
        ),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": count_matching(
            lines, lambda line: line.rlike(r"\A\s*+[-*•]\s")
        ),
        "n_ellipsis_lines": count_matching(lines, _ends_in_ellipsis),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(F.replace(line, F.lit("\r")))
    return let_bind(trimmed, lambda s: s.endswith("...") | s.endswith("…"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, comparing n-grams by hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*[words[start + offset] for offset in range(REPEAT_WINDOW)])

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
        )
        n_covered = let_bind(
            let_bind(F.sort_array(entries), _find_repeated_ngram_starts),
            _count_covered_words,
        )
        # Most texts have no repeated n-grams and can skip the sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            n_covered
        )

    return let_bind(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), hash_ngram),
        count_from_hashes,
    )


def _find_repeated_ngram_starts(by_hash: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(by_hash, index - 1)
        next_entry = F.get(by_hash, index + 1)
        return (prev_entry.hash == entry.hash) | (next_entry.hash == entry.hash)

    return F.sort_array(F.filter(by_hash, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda total, n: total + n
    )
