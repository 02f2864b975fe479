"""Selectors: user-written comma-separated lists such as ``USER_DATABASES, -[scratch], -%_old``.

An item is a keyword or a name pattern. A leading ``-`` marks an exclusion, which takes precedence
regardless of position. ``%`` is the wildcard and brackets quote a name. Each server's selector is
parsed into an array column of rules on its rows, which avoids joining rules against names.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.lists import typed_literal, let_bind
from fleetscope.functions.names import dotted_parts, matches_pattern, unbracketed
from fleetscope.operators.columns import with_computed
from fleetscope.validation import require


@dataclass(frozen=True)
class Selector:
    """Parser and validator for one type of selector.

    Attributes:
        column: The column that holds the selector text.
        keywords: Mapping from keyword to scope.
        n_parts: The number of dot-separated parts in a qualified name.
        last_part_optional: Whether an item may omit the last part, which then defaults to ``%``.
        default: The fallback for a null selector. Without one, a null selector selects nothing.
    """

    column: str
    keywords: Mapping[str, str]
    n_parts: int = 1
    last_part_optional: bool = False
    default: str | None = None

    def rules(self) -> Column:
        """Parse into ``(rule_position, is_include, rule_scope, patterns)`` structs, one per item."""
        text = F.coalesce(self.column, F.lit(self.default))
        items = F.transform(
            F.split(F.translate(text, "\r\n", ""), ","), lambda item: F.trim(item)
        )
        return F.transform(items, self._rule)

    def is_valid(self, rules: Column | str) -> Column:
        """Check that every rule has the expected number of parts and that no part is empty."""

        def is_valid_rule(rule: Column) -> Column:
            return (F.size(rule.patterns) == self.n_parts) & ~F.array_contains(
                rule.patterns, ""
            )

        return F.forall(rules, is_valid_rule)

    def valid_rules(self) -> Column:
        """Return the rules, or null if any is invalid, so a malformed selector selects nothing."""
        return let_bind(self.rules(), lambda rules: F.when(self.is_valid(rules), rules))

    def per_server(self, servers: DataFrame) -> DataFrame:
        """Return each server's ``instance_id`` and validated ``rules``."""
        return servers.select("instance_id", self.valid_rules().alias("rules"))

    def constant_rules(self, spark: SparkSession, text: str) -> Column:
        """Parse a fleet-wide selector into constant rules. Raises ``InvalidOptions`` if malformed."""
        selector_df = spark.sql("SELECT 1").select(F.lit(text).alias(self.column))
        parsed = selector_df.select(self.valid_rules().alias("rules"))
        [rules_json] = parsed.select(F.to_json("rules")).first()
        require({f"{text!r} is not a valid selector": rules_json})
        return F.from_json(F.lit(rules_json), parsed.schema["rules"].dataType)

    def _rule(self, item: Column, index: Column) -> Column:
        text = F.regexp_replace(item, r"\A-", "")
        scopes = {keyword.lower(): scope for keyword, scope in self.keywords.items()}
        scope = F.try_element_at(
            typed_literal(scopes, "map<string, string>"), F.lower(text)
        )
        wildcards = F.lit(["%"] * self.n_parts)
        return F.struct(
            (index + 1).alias("rule_position"),
            (~item.startswith("-")).alias("is_include"),
            F.coalesce(scope, F.lit("name")).alias("rule_scope"),
            F.when(scope.isNull(), self._patterns(text))
            .otherwise(wildcards)
            .alias("patterns"),
        )

    def _patterns(self, text: Column) -> Column:
        if self.n_parts == 1:
            return F.array(unbracketed(text))

        def pad_with_wildcard(parts: Column) -> Column:
            return F.when(
                F.size(parts) < self.n_parts, F.array_append(parts, "%")
            ).otherwise(parts)

        parts = dotted_parts(text)
        return let_bind(parts, pad_with_wildcard) if self.last_part_optional else parts


DATABASES = Selector(
    "database_selector",
    {
        "ALL_DATABASES": "all",
        "SYSTEM_DATABASES": "system",
        "USER_DATABASES": "user",
        "AVAILABILITY_GROUP_DATABASES": "replicated",
    },
)
GROUPS = Selector("group_selector", {"ALL_AVAILABILITY_GROUPS": "all"})
OBJECTS = Selector(
    "object_selector", {"ALL_OBJECTS": "all"}, n_parts=3, default="ALL_OBJECTS"
)
FILEGROUPS = Selector(
    "filegroup_selector", {"ALL_FILEGROUPS": "all"}, n_parts=2, default="ALL_FILEGROUPS"
)
INDEXES = Selector(
    "index_selector",
    {"ALL_INDEXES": "all"},
    n_parts=4,
    last_part_optional=True,
    default="ALL_INDEXES",
)


def selected_position(
    name_parts: Sequence[Column | str],
    in_scope: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the position of the first entry in ``rules`` that includes the qualified name.

    Null if no rule includes it or any rule excludes it. ``in_scope`` restricts keyword rules.
    """

    def matches_rule(rule: Column) -> Column:
        matches = in_scope(rule.rule_scope) if in_scope else F.lit(True)
        for i, part in enumerate(name_parts):
            matches &= matches_pattern(part, rule.patterns[i])
        return matches

    # Map exclusions to position 0 so that they take precedence over every inclusion.
    positions = F.transform(
        F.filter("rules", matches_rule),
        lambda r: F.when(r.is_include, r.rule_position).otherwise(0),
    )
    return let_bind(
        F.array_min(positions), lambda position: F.when(position > 0, position)
    )


def selected(df: DataFrame, position: Column) -> DataFrame:
    """Filter to rows with a ``selected_position`` and add it as ``rule_position``."""
    return (
        with_computed(df, "rule_position", position)
        .filter("rule_position > 0")
        .drop("rules")
    )


def find_invalid_selectors(servers: DataFrame, *selectors: Selector) -> DataFrame:
    """Return one row per server and invalid selector, with its ``selector_name`` and text."""
    checks = [
        F.struct(
            F.lit(selector.column).alias("selector_name"),
            F.col(selector.column).alias("selector"),
            selector.is_valid(selector.rules()).alias("is_valid"),
        )
        for selector in selectors
    ]
    results = servers.select("instance_id", "full_name", F.inline(F.array(*checks)))
    return results.filter("NOT is_valid").drop("is_valid")
