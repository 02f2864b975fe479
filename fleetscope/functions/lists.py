"""Per-row lookups and grouping on array columns, without a shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.logic import is_true

ElementFunction = Callable[[Column], Column]


def find_first(array: Column | str, predicate: ElementFunction) -> Column:
    """Return the first element that matches the predicate, or null if there is none."""
    return F.get(F.filter(array, predicate), 0)


def any_match(array: Column | str, predicate: ElementFunction) -> Column:
    """Check whether any element matches. Never returns null; a null array returns false."""
    return is_true(F.exists(array, predicate))


def length(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum an integer array, ignoring nulls; null if there are no non-null values."""
    initial = F.lit(None).cast("bigint")
    return F.aggregate(values, initial, lambda acc, x: F.coalesce(acc + x, acc, x))


def let_bind(value: Column, body: ElementFunction) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def group_by_field(array: Column, field: str) -> Column:
    """Group an array of structs into one array per value of ``field``, in O(n log n)."""

    def group_sorted(keyed: Column) -> Column:
        def get_group_end(entry: Column, i: Column) -> Column:
            return F.when(~entry["key"].eqNullSafe(F.get(keyed, i + 1)["key"]), i + 1)

        def split_groups(group_ends: Column) -> Column:
            def slice_group(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(group_ends, i - 1), F.lit(0))
                return F.slice(keyed, start + 1, end - start)["entry"]

            return F.transform(group_ends, slice_group)

        return let_bind(
            F.array_compact(F.transform(keyed, get_group_end)), split_groups
        )

    keyed = F.transform(
        array, lambda e: F.struct(e[field].alias("key"), e.alias("entry"))
    )
    return let_bind(F.sort_array(keyed), group_sorted)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of the given type, which may be empty or contain structs."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
