"""Detect PII by matching validated formats, then inferring more identifiers from their context.

Email addresses, IP addresses, card numbers, phone numbers and random-looking strings are the seeds.
Every other string that looks like an identifier is a candidate. The words and punctuation around
each occurrence form patterns, and patterns and distinct values form a bipartite graph. As in
Agichtein and Gravano's Snowball (2000), bootstrapping alternates two steps: a pattern is trusted if
its known values of one kind outweigh the negative evidence, and the values matched by trusted
patterns become known. Only SQL functions are used, and texts are read once and not shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.lists import let_bind
from fleetscope.llm.expressions import null_to_empty
from fleetscope.sources.workspace import staged, staged_summary
from fleetscope.validation import require, within

DISCOVERED_KIND = "identifier"

_MIN_SECRET_CHARS = 24
_LOOKALIKE_WEIGHT = 0.05
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, confidence: double>>"


@dataclass(frozen=True)
class PiiFormat:
    """The detection rule for one kind of PII.

    Attributes:
        pattern: The regex to extract. Matches are leftmost and do not overlap.
        hint: A cheaper prefilter regex that matches every text that ``pattern`` matches.
        check: Validates a match. A match that fails is dropped entirely.
    """

    pattern: str
    hint: str
    check: Callable[[Column], Column] = lambda match: F.lit(True)


@dataclass(frozen=True)
class BootstrapConfig:
    """The iteration limit and thresholds for trusting patterns and their values.

    Attributes:
        iterations: The maximum number of iterations. Stops early when one finds no new values.
        min_support: The minimum number of distinct known values of one kind in a trusted pattern.
        min_confidence: The minimum confidence of a trusted pattern: the summed confidence of those
            values, divided by the pattern's total value count plus one. An unknown value with the
            same shape as a known one is only weak negative evidence, and has a weight of 0.05.
    """

    iterations: int = 4
    min_support: int = 5
    min_confidence: float = 0.6

    def __post_init__(self):
        require(
            within("iterations", self.iterations, 0)
            | within("min_support", self.min_support, 1)
            | within("min_confidence", self.min_confidence, 0, 1)
        )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.when(F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0)


# Possessive quantifiers and lookbehinds keep matching linear on long runs and avoid stack overflow.
FORMATS = {
    "email": PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ipv4_address
    ),
    "card": PiiFormat(r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
}

# Groups of digits, or letters and digits joined by punctuation. A candidate must contain a digit,
# an @ or an underscore, and be long enough to identify a person.
_COMPOUND_TOKEN_PATTERN = r"[0-9]++(?:[ ()./-]{1,2}[0-9]++(?![\p{L}@_]))++|[\p{L}0-9_]++(?:[.@+/-][\p{L}0-9_]++)++"
_CANDIDATE_FORMAT = PiiFormat(
    rf"(?<![\p{{L}}0-9_])(?:{_COMPOUND_TOKEN_PATTERN}|\p{{L}}*+[0-9_][\p{{L}}0-9_]*+)",
    "[0-9@_]",
    lambda match: match.rlike("[0-9@_]") & (F.length(match) >= 6),
)
# Matches the same strings as ``_CANDIDATE_FORMAT``, plus plain words.
_TOKEN_FORMAT = PiiFormat(
    rf"(?<![\p{{L}}0-9_])(?:{_COMPOUND_TOKEN_PATTERN}|[\p{{L}}0-9_]++)", ""
)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    entities: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each input row, ordered by start and then by kind.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``confidence``.
    Matches of ``FORMATS`` have confidence 1 and may overlap those of another kind. A discovered
    value has the kind ``identifier``, and is flagged wherever it occurs outside such a match. The
    same applies to ``entities``: extra seeds such as customer numbers, given as ``value`` and
    ``kind``. An entity value may have any length, but must be one token: a word, or words or groups
    of digits joined by punctuation. Checksums are indistinguishable from secrets and also flagged.

    A null or empty text has no spans. Duplicate rows and rows with a null id each get an output
    row, but duplicates add no evidence, as the graph contains only distinct values. Texts are never
    truncated, and other columns are ignored. Empty input gives empty output.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    has_plain_words = (
        entities and not entities.filter(~F.col("value").rlike("[0-9@_]")).isEmpty()
    )
    matches = _extract_all_matches(
        null_to_empty("text"), _TOKEN_FORMAT if has_plain_words else _CANDIDATE_FORMAT
    )
    doc_matches = staged(docs.select(row_id, "doc_id", matches.alias("matches")))
    mentions = staged(_extract_mentions(doc_matches, entities))

    is_seed = F.col("kind") != DISCOVERED_KIND
    seeds = mentions.filter(is_seed).withColumn("confidence", F.lit(1.0))
    secrets = mentions.filter(~is_seed & _looks_random(F.col("value")))
    extra_seeds = _with_full_confidence(secrets.withColumn("kind", F.lit("secret")))
    if entities:
        extra_seeds = extra_seeds.union(_with_full_confidence(entities))
    known = extra_seeds.union(
        discover_entities(
            _build_context_edges(mentions),
            _with_full_confidence(seeds).union(extra_seeds),
            config,
        )
    )
    confidences = staged_summary(
        known.groupBy("value").agg(F.max("confidence").alias("confidence"))
    )
    discovered = mentions.filter(~is_seed).join(confidences, "value")

    span = F.struct("kind", "start", "end", "confidence").alias("span")
    kind_order = F.array_position(F.lit([*FORMATS, DISCOVERED_KIND]), F.col("kind"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))[
        "span"
    ]
    spans_by_row = (
        seeds.unionByName(discovered).groupBy("row").agg(sorted_spans.alias("spans"))
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return doc_matches.join(spans_by_row, "row", "left").select("doc_id", spans)


def discover_entities(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the values matched by trusted patterns, excluding the seeds.

    Args:
        edges: Distinct pairs of ``pattern`` and ``value``.
        seeds: Rows of ``value``, ``kind`` and ``confidence``, which is also the output schema. A
            value's confidence is the probability that at least one trusted pattern is correct.
    """
    edges = staged(edges.withColumn("shape", _shape(F.col("value"))))
    seeds = staged_summary(seeds.distinct())
    pattern_counts = (
        edges.groupBy("pattern", "shape")
        .agg(F.count("*").alias("n_alike"))
        .withColumn("n_values", F.sum("n_alike").over(Window.partitionBy("pattern")))
    )
    # A pattern needs ``min_support`` known values plus at least one more to discover anything.
    eligible_patterns = staged_summary(
        pattern_counts.filter(F.col("n_values") > config.min_support)
    )
    edges = staged(edges.join(eligible_patterns, ["pattern", "shape"]))
    discovered = seeds.limit(0)
    for _ in range(config.iterations):
        known = seeds.unionByName(discovered)
        trusted_patterns = staged_summary(_find_trusted_patterns(edges, known, config))
        classified = _select_best_kinds(edges.join(trusted_patterns, "pattern"))
        new_entities = staged_summary(classified.join(known, "value", "left_anti"))
        if new_entities.isEmpty():
            break
        discovered = discovered.unionByName(new_entities)
    return discovered


def _with_full_confidence(entities: DataFrame) -> DataFrame:
    return entities.select("value", "kind", F.lit(1.0).alias("confidence"))


def _looks_random(value: Column) -> Column:
    """Check for a long string that switches between letters and digits at 40% or more positions."""
    n_transitions = F.regexp_count(value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"))
    return (F.length(value) >= _MIN_SECRET_CHARS) & (
        n_transitions >= 0.4 * F.length(value)
    )


def _shape(value: Column) -> Column:
    """Return a signature of the string's character classes and its log2 length bucket."""
    class_flags = [
        value.rlike(regex).cast("int")
        for regex in (r"\p{L}", "[0-9]", "@", r"\.", "[-+/_ ]")
    ]
    return F.concat_ws("", *class_flags, F.floor(F.log2(F.length(value))))


def _find_trusted_patterns(
    edges: DataFrame, known: DataFrame, config: BootstrapConfig
) -> DataFrame:
    n_known = F.sum("support").over(Window.partitionBy("pattern", "shape"))
    weighted_count = F.max("n_values") - (1 - _LOOKALIKE_WEIGHT) * F.sum("n_lookalikes")
    confidence = F.sum("confidence") / (weighted_count + 1)
    return (
        edges.join(known, "value")
        .groupBy("pattern", "n_values", "shape", "n_alike", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("confidence"))
        .repartition("pattern")
        .withColumn("n_lookalikes", F.greatest(F.col("n_alike") - n_known, F.lit(0)))
        .groupBy("pattern", "kind")
        .agg(F.sum("support").alias("support"), confidence.alias("confidence"))
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("confidence") >= config.min_confidence)
    )


def _select_best_kinds(scored_edges: DataFrame) -> DataFrame:
    """Select each value's most likely kind, given the confidences of the patterns that match it."""
    return (
        scored_edges.groupBy("value", "kind")
        .agg(F.round(1 - F.product(1 - F.col("confidence")), 9).alias("confidence"))
        .groupBy("value")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("value", "best.kind", "best.confidence")
    )


def _build_context_edges(mentions: DataFrame) -> DataFrame:
    """Link each value to its context patterns: one word before, two before, and one on each side.

    Each word includes the punctuation that separates it from the value, as in ``token=" _``.
    """

    def extract_tokens(context_col: str, regex: str) -> Column:
        tokens = F.regexp_extract_all(F.lower(context_col), F.lit(regex), 0)
        return F.transform(tokens, lambda token: F.regexp_replace(token, r"\s+", ""))

    def build_pattern(*parts: Column) -> Column:
        spaced = [piece for part in parts for piece in (F.lit(" "), part)]
        return F.concat(*spaced[1:])

    tokens_before = extract_tokens("before", r"\p{L}++\P{L}*+")
    last, second_last = (F.try_element_at(tokens_before, F.lit(n)) for n in (-1, -2))
    placeholder = F.lit("_")
    following = F.get(extract_tokens("after", r"\A\P{L}*+\p{L}++"), 0)
    patterns = [
        build_pattern(last, placeholder),
        build_pattern(second_last, last, placeholder),
        build_pattern(last, placeholder, following),
    ]
    non_null_patterns = F.explode(F.array_compact(F.array(*patterns))).alias("pattern")
    return mentions.select(non_null_patterns, "value").distinct()


def _extract_all_matches(text: Column, candidate_format: PiiFormat) -> Column:
    """Extract the unvalidated matches of every format, including candidates, grouped by kind."""
    formats = FORMATS | {DISCOVERED_KIND: candidate_format}
    matches_by_kind = [
        F.when(
            text.rlike(pii_format.hint),
            _extract_matches(text, kind, pii_format.pattern),
        )
        for kind, pii_format in formats.items()
    ]
    return F.when(
        text.rlike(candidate_format.hint),
        F.flatten(F.array_compact(F.array(*matches_by_kind))),
    )


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """Extract each match with its context and its distance from the end of the previous match.

    The context is up to two words before the match and one after it.
    """

    def extract_first_words(gap: Column, count: int) -> Column:
        return F.regexp_extract(gap, rf"\A(?:\P{{L}}*+\p{{L}}++){{0,{count}}}", 0)

    def extract_with_context(gaps: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                match.alias("value"),
                F.length(gaps[index]).alias("distance"),
                F.reverse(extract_first_words(F.reverse(gaps[index]), 2)).alias(
                    "before"
                ),
                extract_first_words(gaps[index + 1], 1).alias("after"),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), build_match_struct
        )

    return let_bind(F.split(text, pattern), extract_with_context)


def _extract_mentions(doc_matches: DataFrame, entities: DataFrame | None) -> DataFrame:
    """Return matches that are valid or in ``entities``, excluding candidates overlapping a seed."""
    value, kind = F.col("value"), F.col("kind")
    is_valid = F.when(kind == DISCOVERED_KIND, True)
    for name, pii_format in FORMATS.items():
        is_valid = is_valid.when(kind == name, pii_format.check(value))

    kind_window = Window.partitionBy("row", "kind").orderBy("n")
    asc_window, desc_window = (
        Window.partitionBy("row").orderBy(order("start")) for order in (F.asc, F.desc)
    )
    seed_end = F.max(F.when(kind != DISCOVERED_KIND, F.col("end"))).over(asc_window)
    seed_start = F.min(F.when(kind != DISCOVERED_KIND, F.col("start"))).over(
        desc_window
    )
    mentions = (
        doc_matches.select("row", F.posexplode("matches").alias("n", "match"))
        .select("row", "n", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("distance") + F.length(value)).over(kind_window))
        .withColumn("start", F.col("end") - F.length(value))
        .filter(is_valid)
        .withColumn(
            "covered", (seed_end > F.col("start")) | (seed_start < F.col("end"))
        )
        .filter((kind != DISCOVERED_KIND) | ~F.coalesce("covered", F.lit(False)))
        .select("row", "kind", "start", "end", "value", "before", "after")
    )
    is_seed_or_candidate = (kind != DISCOVERED_KIND) | _CANDIDATE_FORMAT.check(value)
    if not entities:
        return mentions.filter(is_seed_or_candidate)
    entity_values = staged(
        entities.select("value", F.lit(True).alias("is_listed")).distinct()
    )
    flagged = mentions.join(entity_values, "value", "left")
    return flagged.filter(is_seed_or_candidate | F.col("is_listed")).select(
        mentions.columns
    )
