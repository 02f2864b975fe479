"""Integer division and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.lists import typed_literal

# Sample value format used by metric stores.
SAMPLE_VALUE_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf"

# Suffixes of container resource quantities, as powers of ten and of two.
DECIMAL_SUFFIXES = {"m": -3, "k": 3, "M": 6, "G": 9, "T": 12}
BINARY_SUFFIXES = {"Ki": 10, "Mi": 20, "Gi": 30, "Ti": 40}


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the truncated integer quotient, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input.

    Relies on Spark ordering NaN above infinity.
    """
    return F.abs(value) < float("inf")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"\A\s*[+-]?\d+\s*\z"), text.try_cast(data_type))


def parse_sample_value(text: Column) -> Column:
    """Parse a decimal number, ``NaN``, ``+Inf`` or ``-Inf``, returning null on invalid input."""
    return F.when(
        text.rlike(rf"\A(?:{SAMPLE_VALUE_PATTERN})\z"), text.try_cast("double")
    )


def parse_quantity(text: Column) -> Column:
    """Parse a quantity such as ``2``, ``500m`` or ``1.5Gi``, returning null on invalid input.

    Decimal suffixes are parsed as exponents rather than applied by multiplication, so ``1.1G`` and
    ``1100M`` produce the same double.
    """
    pattern = (
        rf"\A(\d+\.?\d*|\.\d+)({'|'.join([*DECIMAL_SUFFIXES, *BINARY_SUFFIXES])})?\z"
    )
    number = F.regexp_extract(text, pattern, 1)
    suffix = F.regexp_extract(text, pattern, 2)
    exponents = {unit: f"e{power}" for unit, power in DECIMAL_SUFFIXES.items()}
    decimal_exponent = F.try_element_at(
        typed_literal(exponents, "map<string, string>"), suffix
    )
    binary_exponent = F.try_element_at(
        typed_literal(BINARY_SUFFIXES, "map<string, int>"), suffix
    )
    scaled = F.concat_ws("", number, decimal_exponent).try_cast("double")
    return scaled * F.pow(2, F.coalesce(binary_exponent, F.lit(0)))
