"""Quoting, splitting and wildcard matching for server, database and object names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not allowed in Windows file names.
UNSAFE_IN_FILE_NAMES = '\\/:*?"<>|'

_MAX_STEM_LENGTH = 100

# Matches one part of a multipart name and its trailing dot. Dots in brackets are not separators.
_NAME_PART_PATTERN = r"((?:\[[^\]]*+(?:\]\][^\]]*+)*\]|[^.\[]++|\[)*+)\."


def bracketed(name: Column | str) -> Column:
    """Quote an identifier: ``a]b`` becomes ``[a]]b]``."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def quote_string_literal(text: Column) -> Column:
    """Quote a string as a T-SQL literal: ``o'clock`` becomes ``N'o''clock'``."""
    return F.concat(F.lit("N'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def unbracketed(text: Column) -> Column:
    """Unquote a ``bracketed`` identifier. Text not enclosed in brackets is returned unchanged."""
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit("]]"), F.lit("]")
    )
    return F.when(text.startswith("[") & text.endswith("]"), unquoted).otherwise(text)


def dotted_parts(text: Column) -> Column:
    """Split a multipart name such as ``db.[a.b].c`` into its unquoted parts."""
    parts = F.regexp_extract_all(F.concat(text, F.lit(".")), F.lit(_NAME_PART_PATTERN))
    return F.transform(parts, unbracketed)


def format_identifier_list(names: Column) -> Column:
    """Format an array of names as sorted, comma-separated identifiers: ``[a], [b]``."""
    return F.array_join(F.transform(F.sort_array(names), bracketed), ", ")


def sanitize_file_name(name: Column | str) -> Column:
    """Remove invalid file name characters and trailing spaces."""
    return F.rtrim(F.translate(name, UNSAFE_IN_FILE_NAMES, ""))


def unique_file_stem(name: Column) -> Column:
    """Return a short, safe file stem that is unique even on a case-insensitive file system.

    Anything other than a short name of lowercase letters, digits and underscores is sanitized,
    truncated and suffixed with a hash of the original name.
    """
    digest = F.left(F.sha2(name, 256), F.lit(12))
    hashed_stem = F.concat(
        F.left(sanitize_file_name(name), F.lit(_MAX_STEM_LENGTH)), F.lit("~"), digest
    )
    return F.when(
        name.rlike(rf"\A[a-z0-9_]{{1,{_MAX_STEM_LENGTH}}}\z"), name
    ).otherwise(hashed_stem)


def piece(text: Column | str, separator: str, position: int) -> Column:
    """Return the part of a composite key at a one-based position, or null if missing or empty."""
    return F.nullif(F.split_part(text, F.lit(separator), F.lit(position)), F.lit(""))


def matches_pattern(name: Column | str, pattern: Column) -> Column:
    """Match the full name case-insensitively. ``%`` is the only wildcard; ``_`` is literal.

    Patterns come from a column, so ``like`` compiles one per row. The two common cases, match-all
    and exact match, use fast paths that avoid this cost.
    """
    name, pattern = F.lower(name), F.lower(pattern)
    escaped = F.regexp_replace(pattern, r"[\\_]", r"\\$0")
    return (
        F.when(pattern == "%", name.isNotNull())
        .when(~pattern.contains("%"), name == pattern)
        .otherwise(F.like(name, escaped))
    )


def matches_wildcard(name: Column | str, pattern: str) -> Column:
    """Match the full name case-insensitively. ``*`` is the only wildcard."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return F.ilike(name, F.lit(escaped.replace("*", "%")))


def matches_full_regex(text: Column, regex: Column | str) -> Column:
    """Check whether a regex matches the entire string. Only line feeds are line terminators."""
    return F.regexp_like(
        text, F.concat(F.lit(r"(?d)\A(?:"), F.lit(regex), F.lit(r")\z"))
    )
