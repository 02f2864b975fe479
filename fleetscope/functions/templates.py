"""Name templates such as ``{database}_{copy_only}_{date}.{extension}``."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w*)\}")

# Ordered from lowest to highest precedence.
_SEPARATORS = "._-$"


def extract_placeholders(template: str) -> set[str]:
    """Return the placeholder names in a template."""
    return set(_PLACEHOLDER_PATTERN.findall(template))


def strip_placeholders(template: str) -> str:
    """Remove all placeholders from a template."""
    return _PLACEHOLDER_PATTERN.sub("", template)


def render(template: str, values: Mapping[str, Column]) -> Column:
    """Render a template, omitting each null placeholder along with one adjacent separator."""
    separator = next(
        (s for s in _SEPARATORS if s in strip_placeholders(template)), None
    )
    if separator:
        separator_pattern = re.escape(separator) + r"(?!\w*\})"
        parts = [render(part, values) for part in re.split(separator_pattern, template)]
    else:
        segments = enumerate(_PLACEHOLDER_PATTERN.split(template))
        parts = [values[text] if i % 2 else F.lit(text) for i, text in segments if text]
    if len(parts) <= 1:
        return parts[0] if parts else F.lit(None).cast("string")
    joined = F.concat_ws(separator or "", *parts)
    if strip_placeholders(template).strip(_SEPARATORS):
        return joined
    first_non_null = F.coalesce(
        *[values[name] for name in sorted(extract_placeholders(template))], F.lit(None)
    )
    return F.when(first_non_null.isNotNull(), joined)
