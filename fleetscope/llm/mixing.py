"""Sample a corpus so that its tokens meet target shares by source, language and topic at once.

Tokens are summed per cell, that is, per combination of values. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then fits the cells' sampling rates to each marginal in turn.
Only the cell table is shuffled; each document is joined to its cell's probability and sampled by a
hash of its id.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from fleetscope.functions.lists import typed_literal
from fleetscope.llm.expressions import unique_column_name, words
from fleetscope.sources.workspace import per_core, staged_summary
from fleetscope.validation import require, within

# A rate above 1 means that a cell is fully sampled. The cap keeps it finite for infeasible targets.
_MAX_RATE = 1e6
_RANDOM_BITS = 53
_TARGET_TOLERANCE = 0.01


@dataclass(frozen=True)
class Marginal:
    """Target shares for the values of one column or expression. Null is treated as a regular value.

    A value's share is proportional to its weight times its token count raised to ``exponent``.
    With exponent 0 the weights are the shares. Without weights, exponent 1 keeps the current shares
    and smaller exponents flatten the distribution.

    Attributes:
        weights: The weight of each value, keyed by the value cast to a string.
        other_weight: The default weight for values not in ``weights``.
    """

    value: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    exponent: float = 0.0

    def __post_init__(self):
        min_weight = min([self.other_weight, *self.weights.values()])
        require(
            within("weights", min_weight, 0) | within("exponent", self.exponent, 0, 1)
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets and convergence settings.

    Attributes:
        marginals: Raked in this order. If they conflict, later ones take precedence.
        tokens: A document's token count. Null or negative counts as 0.
        keep_share: The share of all tokens to sample.
        tolerance: Raking has converged when a sweep moves at most this share of the tokens.
        max_sweeps: Raking stops with a warning if it has not converged after this many sweeps.
            ``mixture_report`` shows how close it came to the targets in either case.
    """

    marginals: Sequence[Marginal]
    tokens: Column | str
    keep_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 50

    def __post_init__(self):
        require(
            {"at least one marginal is needed": self.marginals}
            | within("keep_share", self.keep_share, 0, 1)
            | within("max_sweeps", self.max_sweeps, 1)
        )


def vocabulary_topic(text: Column | str, n_topics: int) -> Column:
    """Derive a proxy topic for a corpus without topic labels; null for a text without words.

    The topic is a bucket of the MinHash of the text's words, so the more vocabulary two texts
    share, the more likely they are to get the same topic.
    """
    min_hash = F.array_min(F.transform(words(text), lambda word: F.xxhash64(word)))
    return F.pmod(min_hash, F.lit(n_topics)).cast("int")


def calibrate(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``tokens`` and ``probability`` per ``cell`` (the marginals' values as strings).

    Sampling is without replacement, so raking caps each cell at its token count and compensates
    in other cells. A value with too few tokens for its target is sampled in full.
    """
    return _rake_cells(docs, config).select("cell", "tokens", "probability")


def mixture_report(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Report ``target_share`` and ``achieved_share`` per ``marginal`` (0-based) and ``value``.

    Both are shares of the requested token count. ``is_met`` indicates whether they agree within 1%,
    and ``converged`` whether raking converged. If it did, an unmet target conflicts with a later
    one or exceeds the available tokens. Empty input gives empty output.
    """
    cells = _rake_cells(docs, config)
    token_budget = config.keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    target = F.col("target_share")
    achieved = F.col("achieved_share")
    expected_tokens = F.sum(F.col("tokens") * F.col("probability"))
    return (
        cells.select("*", F.posexplode("cell").alias("marginal", "value"))
        .groupBy("marginal", "value")
        .agg(
            F.try_divide(
                F.max(F.get("targets", "marginal")), F.lit(token_budget)
            ).alias("target_share"),
            F.try_divide(expected_tokens, F.lit(token_budget)).alias("achieved_share"),
            F.bool_and("converged").alias("converged"),
        )
        .withColumn("is_met", F.abs(achieved - target) <= _TARGET_TOLERANCE * target)
    )


def with_sample_selection(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``selected`` flag.

    The random value depends only on ``doc_id`` and the seed, so reruns are deterministic, and rows
    with the same id (including null) get the same value. A document without tokens gets its cell's
    probability. Existing columns with the two output names are replaced and all others are
    preserved. Empty input gives empty output.
    """
    return _apply_sampling(docs, config, "probability", "selected")


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the documents that ``with_sample_selection`` selects, with their columns unchanged."""
    probability_col = unique_column_name(docs, "_probability")
    selected_col = unique_column_name(docs, "_selected")
    return (
        _apply_sampling(docs, config, probability_col, selected_col)
        .filter(selected_col)
        .drop(probability_col, selected_col)
    )


def _rake_cells(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    tokens = F.sum(F.greatest(config.tokens, F.lit(0))).alias("tokens")
    cells = staged_summary(docs.groupBy(_cell(config).alias("cell")).agg(tokens))
    cells = _with_targets(cells, config).withColumn(
        "rate", F.lit(float(config.keep_share))
    )
    probability = F.least("rate", F.lit(1.0))
    for _ in range(config.max_sweeps):
        cells = cells.withColumn("before", probability)
        for axis in range(len(config.marginals)):
            expected_tokens = F.sum(F.col("tokens") * probability).over(
                _marginal_window(axis)
            )
            target = F.get("targets", axis)
            factor = F.coalesce(F.try_divide(target, expected_tokens), F.signum(target))
            rate = F.least(F.col("rate") * factor, F.lit(_MAX_RATE))
            cells = per_core(cells.withColumn("rate", rate))
        observation = Observation()
        token_delta = F.col("tokens") * F.abs(probability - F.col("before"))
        relative_change = F.try_divide(F.sum(token_delta), F.sum("tokens")).alias(
            "moved"
        )
        cells = staged_summary(cells.observe(observation, relative_change))
        if converged := (observation.get.get("moved") or 0) <= config.tolerance:
            break
    else:
        warnings.warn(
            f"raking had not converged after {config.max_sweeps} sweeps", stacklevel=2
        )
    return cells.withColumns(
        {"probability": probability, "converged": F.lit(converged)}
    )


def _apply_sampling(
    docs: DataFrame, config: MixtureConfig, probability_col: str, selected_col: str
) -> DataFrame:
    cell_col = unique_column_name(docs, "_cell")
    lookup_col = unique_column_name(docs, "_entry")
    cells = calibrate(docs, config).select(
        F.struct("cell", "probability").alias(lookup_col)
    )
    id_hash = F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("long"))
    random_value = F.shiftrightunsigned(id_hash, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    probability = F.col(lookup_col)["probability"]
    return (
        docs.withColumn(cell_col, _cell(config))
        .join(cells, F.col(cell_col) == F.col(lookup_col)["cell"])
        .withColumns(
            {probability_col: probability, selected_col: random_value < probability}
        )
        .drop(cell_col, lookup_col)
    )


def _with_targets(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``targets``: for each marginal, the target token count for the cell's value."""
    value_weights, cell_weights = [], []
    for axis, marginal in enumerate(config.marginals):
        weight_map = typed_literal(dict(marginal.weights), "map<string, double>")
        weight = F.try_element_at(weight_map, F.get("cell", axis))
        value_tokens = F.sum("tokens").over(_marginal_window(axis))
        value_weight = (
            F.coalesce(weight, F.lit(marginal.other_weight))
            * value_tokens**marginal.exponent
        )
        value_weights.append(value_weight)
        cell_weights.append(value_weight * F.try_divide("tokens", value_tokens))
    cells = staged_summary(
        cells.withColumns(
            {"claims": F.array(*value_weights), "parts": F.array(*cell_weights)}
        )
    )

    axes = range(len(config.marginals))
    total_tokens, *weight_totals = cells.agg(
        F.sum("tokens"), *[F.sum(F.get("parts", a)) for a in axes]
    ).first()
    scales = [
        config.keep_share * total_tokens / total if total else 0.0
        for total in weight_totals
    ]
    targets = F.array(*[F.get("claims", axis) * scales[axis] for axis in axes])
    return cells.select("cell", "tokens", targets.alias("targets"))


def _cell(config: MixtureConfig) -> Column:
    values = [
        m.value if isinstance(m.value, Column) else F.col(m.value)
        for m in config.marginals
    ]
    return F.array(*[value.cast("string") for value in values])


def _marginal_window(axis: int) -> WindowSpec:
    return Window.partitionBy(F.get("cell", axis))
