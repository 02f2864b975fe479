"""Null-safe helpers for SQL three-valued logic."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_true_or_null(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as true."""
    return F.coalesce(condition, F.lit(True))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    cases = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*cases, F.lit(None).cast("string"))
