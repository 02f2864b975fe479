"""Helpers for metric labels and the text exposition format used to scrape and publish series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.numbers import SAMPLE_VALUE_PATTERN

# Escape sequences for quoted label values. Backslash comes first to avoid double escaping.
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n"}

_KEY_PATTERN = r"[a-zA-Z_][a-zA-Z0-9_]*+"
_QUOTED_VALUE_PATTERN = r'[^"\\]*+(?:\\[\\"n][^"\\]*+)*+'
_PAIR_PATTERN = rf'{_KEY_PATTERN}="{_QUOTED_VALUE_PATTERN}"'
_SAMPLE_LINE_PATTERN = (
    rf"\A[a-zA-Z_:][a-zA-Z0-9_:]*+(?:\{{(?:{_PAIR_PATTERN}(?:,{_PAIR_PATTERN})*+)?\}})?"
    rf" (?:{SAMPLE_VALUE_PATTERN})(?: \d{{1,13}})?\z"
)


def label(label_map: Column | str, name: str) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    return F.coalesce(F.try_element_at(label_map, F.lit(name)), F.lit(""))


def format_labels(label_map: Column | str) -> Column:
    """Format labels as comma-separated ``key=value`` pairs sorted by key; empty if there are none."""
    return F.concat_ws(
        ",",
        _format_sorted_entries(
            label_map, lambda key, value: F.concat(key, F.lit("="), value)
        ),
    )


def labels_hash(label_map: Column | str) -> Column:
    """Return a 64-bit hash of a label set, used to distinguish the few series on one server.

    The hash is much cheaper to compute and shuffle than the formatted string. A null map is
    treated as empty.
    """
    return F.xxhash64(F.sort_array(F.map_entries(label_map)))


def quoted_label(key: Column, value: Column) -> Column:
    """Format a label as ``key="value"``, escaping the value."""
    for character, escape in _ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.concat(key, F.lit('="'), value, F.lit('"'))


def quoted_labels(label_map: Column | str) -> Column:
    """Convert a label map to an array of ``key="value"`` strings sorted by key."""
    return _format_sorted_entries(label_map, quoted_label)


def requoted_labels(text: Column | str) -> Column:
    """Convert the output of ``format_labels`` to the array format of ``quoted_labels``."""

    def quote_pair(pair: Column) -> Column:
        key = F.substring_index(pair, "=", 1)
        return quoted_label(key, F.substr(pair, F.length(key) + 2))

    return F.transform(
        F.array_remove(F.split(text, rf",(?={_KEY_PATTERN}=)"), ""), quote_pair
    )


def series_text(metric: Column | str, *labels: Column) -> Column:
    """Build ``metric{key="value",...}`` from quoted labels or arrays of quoted labels."""
    return F.concat(metric, F.lit("{"), F.concat_ws(",", *labels), F.lit("}"))


def parse_sample_line(line: Column) -> Column:
    """Parse ``name{key="value",...} value epoch_ms``, where labels and timestamp are optional.

    Returns a struct of ``metric``, ``label_keys``, ``label_values``, ``sample_value`` and ``ts``,
    or null if the line is malformed.
    """
    sample_fields = F.split(F.substring_index(line, "}", -1), " ")
    keys = F.regexp_extract_all(
        line, F.lit(rf'({_KEY_PATTERN})="{_QUOTED_VALUE_PATTERN}"')
    )
    values = F.regexp_extract_all(line, F.lit(rf'="({_QUOTED_VALUE_PATTERN})"'))
    sample = F.struct(
        F.substring_index(F.substring_index(line, " ", 1), "{", 1).alias("metric"),
        keys.alias("label_keys"),
        F.transform(values, _unescape).alias("label_values"),
        F.get(sample_fields, 1).try_cast("double").alias("sample_value"),
        F.timestamp_millis(F.get(sample_fields, 2).try_cast("bigint")).alias("ts"),
    )
    return F.when(line.rlike(_SAMPLE_LINE_PATTERN), sample)


def _format_sorted_entries(
    label_map: Column | str, formatter: Callable[[Column, Column], Column]
) -> Column:
    keys = F.sort_array(F.map_keys(label_map))
    return F.transform(keys, lambda key: formatter(key, F.element_at(label_map, key)))


def _unescape(value: Column) -> Column:
    # Split on escaped backslashes first so they cannot start another escape sequence.
    parts = F.transform(
        F.split(value, r"\\\\"),
        lambda p: F.replace(
            F.replace(p, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")
        ),
    )
    return F.array_join(parts, "\\")
