"""Path expressions for JSON documents stored as VARIANT, such as ``items[].spec.ports[-1].port``.

A name selects an object field, ``[]`` selects all array elements, and ``[n]`` selects one element by
zero-based index (negative indexes count from the end). Field names containing dots, brackets or
spaces must be double-quoted. A missing value or a type mismatch at any step produces no match.
"""

import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.lists import let_bind
from fleetscope.validation import require

_FIELD_PATTERN = r'(?:[^.\[\]"\s]+|"[^"]+")'
_SUBSCRIPT_PATTERN = r"\[(?:0|-?[1-9][0-9]{0,8})?\]"
_PATH_PATTERN = re.compile(
    rf"(?:{_FIELD_PATTERN}|{_SUBSCRIPT_PATTERN})(?:\.{_FIELD_PATTERN}|{_SUBSCRIPT_PATTERN})*"
)


def validate_paths(paths: Sequence[str]) -> None:
    """Raise ``InvalidOptions`` unless ``paths`` is a non-empty sequence of well-formed paths."""
    require({"give a list of one or more paths": paths and not isinstance(paths, str)})
    require(
        {f"{path!r} is not a path": _PATH_PATTERN.fullmatch(path) for path in paths}
    )


def extract_path_matches(document: Column, path: str) -> Column:
    """Return an array of matches, each with its ``value`` and one-based array ``positions``."""
    validate_paths([path])
    return _traverse_path(
        document, re.findall(f"{_FIELD_PATTERN}|{_SUBSCRIPT_PATTERN}", path), []
    )


def json_type(value: Column, json_text: Column) -> Column:
    """Return the JSON type: ``object``, ``list``, ``string``, ``boolean``, ``null`` or ``number``.

    Objects and lists are detected from the JSON text because inferring their schema is expensive.
    """
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(json_text.startswith("{"), "object")
        .when(json_text.startswith("["), "list")
        .when(json_text == "null", "null")
        .when(scalar_type.isin("STRING", "BOOLEAN"), F.lower(scalar_type))
        .otherwise("number")
    )


def _traverse_path(value: Column, steps: list[str], positions: list[Column]) -> Column:
    """Resolve the fields up to the next array in one lookup, then recurse into selected elements."""
    fields = [step.strip('"') for step in takewhile(lambda step: step[0] != "[", steps)]
    variant_path = "$" + "".join(f'["{field}"]' for field in fields)
    remaining_steps = steps[len(fields) :]
    if not remaining_steps:
        positions_col = F.array(*positions).cast("array<int>").alias("positions")
        matched_value = (
            F.try_variant_get(value, variant_path, "variant") if fields else value
        )
        entry = F.struct(positions_col, matched_value.alias("value"))
        return F.filter(F.array(entry), lambda x: x.value.isNotNull())

    def traverse_item(item: Column, index: Column) -> Column:
        return _traverse_path(item, remaining_steps[1:], [*positions, index + 1])

    def traverse_subscript(items: Column) -> Column:
        subscript = int(remaining_steps[0].strip("[]"))
        index = F.lit(subscript) if subscript >= 0 else F.size(items) + subscript
        return traverse_item(F.get(items, index), index)

    items = F.coalesce(
        F.try_variant_get(value, variant_path, "array<variant>"), F.array()
    )
    return (
        F.flatten(F.transform(items, traverse_item))
        if remaining_steps[0] == "[]"
        else let_bind(items, traverse_subscript)
    )
