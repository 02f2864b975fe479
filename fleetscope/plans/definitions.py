"""Reference DuckDB queries used to validate job output."""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return the reference query for each job that has one, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
