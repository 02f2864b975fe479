"""Schemaless field extraction from saved JSON responses using caller-supplied paths.

Each body is parsed once into a VARIANT, and all paths are evaluated within its row, with no
shuffles or Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.json_paths import (
    json_type,
    extract_path_matches,
    validate_paths,
)
from fleetscope.session import session_with
from fleetscope.sources.landed import (
    ALLOW_DUPLICATE_KEYS_SETTING,
    accepted,
    read_landed_kinds,
    parse_variant_documents,
    quarantine_rows,
)
from fleetscope.sources.store import VersionedTable, publish
from fleetscope.sources.workspace import cached, output_dir
from fleetscope.validation import require

PATHS = (
    "items[].spec.clusterIP",
    "items[].spec.ports[].port",
    "items[-1].spec.image",
    "items[].status.loadBalancer.ingress[-1].ip",
    "items[].spec.requests.cpu",
    "items[].metadata.labels",
    "items[].space.shared",
    "data.result[].values[-1][]",
    "status",
)


def extract_paths(documents: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Replace ``doc`` from ``parse_variant_documents`` with a ``found`` array of path matches."""

    def get_matches(path: str) -> Column:
        matches = extract_path_matches(F.col("doc"), path)
        return F.transform(
            matches, lambda entry: entry.withField("json_path", F.lit(path))
        )

    return documents.withColumn(
        "found", F.concat(*map(get_matches, dict.fromkeys(paths)))
    ).drop("doc")


def explode_path_values(extracted: DataFrame) -> DataFrame:
    """Return one row per ``extract_paths`` match, as JSON and, if applicable, text or a number."""
    value_type = F.col("value_type")
    return (
        accepted(extracted)
        .select("*", F.inline("found"))
        .withColumn("value_json", F.to_json("value"))
        .withColumn("value_type", json_type(F.col("value"), F.col("value_json")))
        .select(
            "landing_id",
            "json_path",
            F.concat_ws(",", F.col("positions").cast("array<string>")).alias(
                "positions"
            ),
            "kind",
            "origin",
            value_type,
            F.when(value_type == "string", F.col("value").cast("string")).alias(
                "text_value"
            ),
            F.when(value_type == "number", F.col("value").try_cast("double")).alias(
                "number_value"
            ),
            "value_json",
        )
    )


def resource_json_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    paths: Sequence[str] = PATHS,
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Extract fields from saved JSON responses using paths such as ``items[].spec.ports[-1].port``.

    A name selects that field (the last occurrence for duplicate keys), ``[]`` selects every array
    element and ``[-1]`` selects the last. ``kinds`` defaults to all kinds ending in ``_json``.
    Writes one row per value to ``json_values``, and unparseable bodies to ``rejected_json_files``.
    """
    validate_paths(paths)
    require({"kinds must be a list": not isinstance(kinds, str)})
    out_dir = output_dir(spark, out_dir)
    kind_filter = (
        F.col("kind").endswith("_json") if kinds is None else F.col("kind").isin(*kinds)
    )
    files = read_landed_kinds(
        session_with(spark, {ALLOW_DUPLICATE_KEYS_SETTING: True}), data_dir, kind_filter
    )
    with cached(extract_paths(parse_variant_documents(files), paths)) as extracted:
        values, _ = publish(
            out_dir,
            json_values=explode_path_values(extracted),
            rejected_json_files=quarantine_rows(extracted),
        )
    return VersionedTable(spark, f"{out_dir}/json_values", values.schema).read()
