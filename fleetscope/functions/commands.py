"""Column expressions for building T-SQL statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.names import bracketed, quote_string_literal


def build_statement(*tokens: Column | str | None) -> Column:
    """Join SQL tokens with spaces, skipping nulls."""
    return F.concat_ws(" ", *[F.lit(token) for token in tokens if token is not None])


def build_clause(template: str, *options: Column | str | None) -> Column:
    """Fill a template such as ``WITH (%s)`` with comma-separated options; null if there are none."""
    joined_options = F.concat_ws(
        ", ", *[F.lit(option) for option in options if option is not None]
    )
    prefix, suffix = template.split("%s")
    return F.concat(F.lit(prefix), F.nullif(joined_options, F.lit("")), F.lit(suffix))


def qualified_object_name() -> Column:
    """Return the table or view name as ``[database].[schema].[object]``; null if any part is null."""
    database, schema, name = map(
        bracketed, ["database_name", "schema_name", "object_name"]
    )
    return F.concat(database, F.lit("."), schema, F.lit("."), name)


def null_if_names_missing(command: Column, *name_cols: str) -> Column:
    """Return the command, or null if any part of the object name or any of ``name_cols`` is null.

    A command with a missing identifier would target the wrong object.
    """
    return F.when(F.concat(qualified_object_name(), *name_cols).isNotNull(), command)


def is_url(path: Column) -> Column:
    """Check whether a backup path is an object storage URL."""
    return path.contains("://")


def device(path: Column) -> Column:
    """Format a path as a ``URL = ...`` or ``DISK = ...`` backup device clause."""
    return build_statement(
        F.when(is_url(path), "URL").otherwise("DISK"), "=", quote_string_literal(path)
    )
