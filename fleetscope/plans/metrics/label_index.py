"""A persisted dictionary of metric series, with an inverted index from label values to series.

There are far fewer series than samples, and far fewer label values than series. Each matcher is
therefore evaluated once per distinct value, and the posting lists are intersected before any
samples are read. Each sample file is indexed only once.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.labels import labels_hash
from fleetscope.functions.names import matches_full_regex
from fleetscope.sources.folders import file_versions
from fleetscope.sources.store import GrowingTable, load_exactly_once, numbered_part_name
from fleetscope.sources.tables import SCHEMAS
from fleetscope.sources.workspace import run_concurrently
from fleetscope.validation import one_of, require

# Reserved label that always holds the metric name of a series.
METRIC_NAME_LABEL = "__name__"
SERIES_KEY = ["series_hash", "instance_id"]

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "=~": lambda value, regex: matches_full_regex(value, f"(?s){regex}"),
    "!~": lambda value, regex: ~matches_full_regex(value, f"(?s){regex}"),
}
_KEY_SCHEMA = "series_hash bigint, instance_id bigint"
_SERIES_SCHEMA = f"{_KEY_SCHEMA}, label_map map<string, string>"
_TERM_SCHEMA = "label string, value string"


@dataclass(frozen=True)
class LabelMatcher:
    """A predicate on one label of a series. A missing label is treated as an empty string.

    ``=`` and ``!=`` compare exactly. ``=~`` and ``!~`` match the entire value against a
    case-sensitive regular expression, in which a dot matches any character, including newlines.
    """

    label: str
    operator: str
    value: str

    def __post_init__(self) -> None:
        require(
            {"name a label": self.label}
            | one_of("operator", self.operator, _COMPARISONS)
        )

    def accepts(self, value: Column) -> Column:
        """Return whether the label value satisfies this matcher."""
        return _COMPARISONS[self.operator](value, self.value)

    def is_well_formed(self, spark: SparkSession) -> bool:
        """Return False if the matcher uses a regular expression that Spark cannot compile."""
        try:
            if self.operator.endswith("~"):
                for pattern in (self.value, f"(?:{self.value})"):
                    spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException:
            return False
        return True


def series_hash() -> Column:
    """Hash a sample's metric and labels. With ``instance_id``, this forms the series key."""
    return F.xxhash64("metric", labels_hash("label_map"))


class SeriesIndex:
    """A series dictionary and inverted label index, stored as tables under ``root``.

    Attributes:
        series: The key and ``label_map`` of each series, including ``METRIC_NAME_LABEL``.
        postings: The series keys for each ``label`` and ``value``, sorted by those columns.
        terms: The distinct label-value pairs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._ledger = GrowingTable(
            spark, f"{root}/indexed_files", "version bigint, path string"
        )
        self.series = GrowingTable(spark, f"{root}/series", _SERIES_SCHEMA)
        self.postings = GrowingTable(
            spark, f"{root}/postings", f"{_TERM_SCHEMA}, {_KEY_SCHEMA}"
        )
        self.terms = GrowingTable(spark, f"{root}/terms", _TERM_SCHEMA)

    def update(self, samples_path: str) -> None:
        """Index the series in a sample table's new or modified files."""
        files = file_versions(self._spark, [samples_path])
        load_exactly_once(self._ledger, files, "version", self._add)

    def select(self, selections: Mapping[int, Sequence[LabelMatcher]]) -> DataFrame:
        """For each ``selection``, return the series that satisfy all of its matchers.

        Only non-empty values have postings. If a matcher rejects the empty string, a series must
        have a posting that it accepts. Otherwise, the series must have no posting that it rejects.
        """
        selections = {
            i: [LabelMatcher(METRIC_NAME_LABEL, "=~", ".*"), *matchers]
            for i, matchers in selections.items()
        }
        labels = sorted(
            {matcher.label for matchers in selections.values() for matcher in matchers}
        )
        match_exprs = [
            _term_matches(i, matcher)
            for i, matchers in selections.items()
            for matcher in matchers
        ]
        relevant_terms = (
            self.terms.read()
            .filter(F.col("label").isin(labels))
            .select("*", F.inline(F.array_compact(F.array(*match_exprs))))
        )
        required_counts = [
            sum(_requires_posting(m).cast("int") for m in matchers)
            for matchers in selections.values()
        ]
        n_required = F.map_from_arrays(
            F.lit(list(selections)), F.array(*required_counts)
        )
        return (
            self.postings.read()
            .join(relevant_terms, ["label", "value"])
            .groupBy("selection", *SERIES_KEY)
            .agg(F.count("*").alias("n_votes"), F.bool_and("is_met").alias("all_met"))
            .filter(
                F.col("all_met") & (F.col("n_votes") == n_required[F.col("selection")])
            )
            .join(self.series.read(), SERIES_KEY)
            .select("selection", *SERIES_KEY, "label_map")
        )

    def _add(self, part: str, files: DataFrame) -> None:
        if self.postings.parts(part) and self.terms.parts(part):
            return
        previous_part = numbered_part_name(int(part) - 1)
        paths = [file.path for file in files.collect()]
        samples = self._spark.read.schema(SCHEMAS["metric_samples"]).parquet(*paths)
        existing_series = self.series.read_parts(last=previous_part)
        new_series = _dictionary(samples).join(existing_series, SERIES_KEY, "left_anti")
        entries = F.explode("label_map").alias("label", "value")
        postings = self.series.add(part, new_series).select(entries, *SERIES_KEY)
        terms = postings.select("label", "value").subtract(
            self.terms.read_parts(last=previous_part)
        )
        write_tasks = [
            partial(table.add, part, df.sortWithinPartitions("label", "value"))
            for table, df in [(self.postings, postings), (self.terms, terms)]
        ]
        run_concurrently(self._spark, write_tasks)


def _dictionary(samples: DataFrame) -> DataFrame:
    """Return one row per series, with its metric name and non-empty labels."""
    entries = F.coalesce(F.sort_array(F.map_entries("label_map")), F.array())
    series = samples.select(
        "instance_id", "metric", entries.alias("entries")
    ).distinct()
    non_empty_labels = F.map_filter(
        "label_map", lambda label, value: (label != METRIC_NAME_LABEL) & (value != "")
    )
    return series.withColumn("label_map", F.map_from_entries("entries")).select(
        series_hash().alias("series_hash"),
        "instance_id",
        F.map_concat(
            non_empty_labels, F.create_map(F.lit(METRIC_NAME_LABEL), "metric")
        ).alias("label_map"),
    )


def _requires_posting(matcher: LabelMatcher) -> Column:
    return F.lit(matcher.label == METRIC_NAME_LABEL) | ~matcher.accepts(F.lit(""))


def _term_matches(selection_id: int, matcher: LabelMatcher) -> Column:
    """Return a term's match result, or null if its postings cannot affect the selection."""
    is_match = _requires_posting(matcher)
    is_relevant = (F.col("label") == matcher.label) & (
        matcher.accepts(F.col("value")) == is_match
    )
    return F.when(
        is_relevant,
        F.struct(F.lit(selection_id).alias("selection"), is_match.alias("is_met")),
    )
