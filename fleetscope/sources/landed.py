"""Parse raw files and saved responses, one per ``landed_files`` row, as lines or JSON documents.

Invalid rows are not dropped. They are flagged with a ``problem`` that holds the reason and the
offending content. ``accepted`` and ``quarantine_rows`` then split the rows, so a single pass
produces both a job's result and its quarantine.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.logic import (
    first_matching_condition,
    is_true,
    is_true_or_null,
)
from fleetscope.operators.columns import with_computed
from fleetscope.operators.ranking import latest
from fleetscope.sources.folders import FileSystem
from fleetscope.sources.raw import list_raw_files, read_raw_files
from fleetscope.sources.store import GrowingTable, load_exactly_once
from fleetscope.sources.tables import SCHEMAS, load, table_path
from fleetscope.sources.workspace import staged
from fleetscope.validation import require

FILE_COLUMNS = ["landing_id", "origin", "landed_at"]
# Session setting that makes VARIANT parsing keep the last value of a duplicate object key.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_landed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the files of one kind as ``landing_id``, ``origin``, ``landed_at`` and ``body``.

    ``data_dir`` is a data directory, the output directory of ``raw_folder_ingest``, or a directory
    of raw files.
    """
    return read_landed_kinds(spark, data_dir, F.col("kind") == kind).drop("kind")


def read_landed_kinds(
    spark: SparkSession, data_dir: str, kind_filter: Column
) -> DataFrame:
    """Like ``read_landed_files``, but filter by a condition on ``kind`` and keep that column."""
    if FileSystem(spark, data_dir).exists(table_path(data_dir, "landed_files")):
        return load(spark, data_dir, "landed_files").filter(kind_filter)
    if (ingested := landing_table(spark, data_dir)).last_part():
        return ingested.read().filter(kind_filter).drop("load_no")
    return staged(
        read_raw_files(list_raw_files(spark, data_dir).filter(kind_filter), data_dir)
    )


def load_new_files(
    ledger_root: str,
    files_df: DataFrame,
    last_committed: str | None,
    write_batch: Callable[[str, DataFrame], None],
    is_eligible: Column | bool = True,
) -> None:
    """Load the eligible files that have not been loaded yet as the next numbered batch.

    ``write_batch`` receives the batch name and its files, which may be empty. The previous batch
    is replayed first unless it is ``last_committed``. The scan skips files that landed before the
    earliest new file.
    """

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        if batch_name != last_committed:
            [min_micros] = batch_df.agg(F.unix_micros(F.min("landed_at"))).first()
            min_landed_at = F.timestamp_micros(F.lit(min_micros).cast("bigint"))
            recent_df = files_df.filter(F.col("landed_at") >= min_landed_at)
            write_batch(batch_name, recent_df.join(batch_df, "landing_id", "left_semi"))

    eligible_df = files_df.filter(F.lit(is_eligible)).select("landing_id", "landed_at")
    ledger = GrowingTable(files_df.sparkSession, ledger_root, eligible_df.schema)
    load_exactly_once(
        ledger, eligible_df, "landing_id", process_batch, even_if_none=True
    )


def landing_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of files ingested from a raw directory, each with its ``load_no``."""
    return GrowingTable(
        spark, f"{out_dir}/landed_files", f"{SCHEMAS['landed_files']}, load_no int"
    )


def latest_per_origin(files_df: DataFrame) -> DataFrame:
    """Return the most recently landed file for each origin."""
    return latest(files_df, ["origin"], "landed_at", "landing_id")


def text_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line``. ``line_no`` is 1-based and counts empty lines too."""
    lines_df = files_df.select(
        *FILE_COLUMNS, F.posexplode(F.split("body", r"\r?\n|\r\z")).alias("i", "line")
    )
    return lines_df.select(
        *FILE_COLUMNS, (F.col("i") + 1).alias("line_no"), "line"
    ).filter("line != ''")


def parse_json_documents(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each file's body into ``doc``, or set ``problem`` if it is not valid JSON."""
    doc = F.when(
        F.col("problem").isNull(), F.from_json("body", schema, _STRICT_JSON_OPTIONS)
    )
    return with_computed(validate_json(files_df), "doc", doc).drop("body")


def parse_variant_documents(files_df: DataFrame) -> DataFrame:
    """Like ``parse_json_documents``, but parse and validate ``doc`` as a VARIANT in one pass."""
    allows_duplicate_keys = (
        files_df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "true"
    )
    require(
        {
            f"the session must have {ALLOW_DUPLICATE_KEYS_SETTING}=true": allows_duplicate_keys
        }
    )
    body = F.col("body")
    wrapped, sentinel = _wrap_with_sentinel(body)
    parsed_df = with_computed(files_df, "doc", F.try_parse_json(wrapped))
    is_json = is_true(F.try_variant_get("doc", "$[1]", "string") == sentinel)
    validated_df = flag_problems(parsed_df, _json_problems(body, is_json), body).drop(
        "body"
    )
    document = F.when(
        F.col("problem").isNull(), F.try_variant_get("doc", "$[0]", "variant")
    )
    return (
        with_computed(validated_df, "_doc", document)
        .drop("doc")
        .withColumnRenamed("_doc", "doc")
    )


def parse_listing_items(files_df: DataFrame, item_schema: str) -> DataFrame:
    """Explode each ``{"items": [...]}`` listing into one row per ``item``.

    A malformed file yields a single row with its ``problem``. ``item_no`` is 1-based.
    """
    listings_df = parse_json_documents(files_df, _listing_schema(item_schema))
    items_df = listings_df.select(
        *FILE_COLUMNS, "problem", F.posexplode_outer("doc.items").alias("i", "item")
    )
    return _add_item_numbers(items_df.filter("i IS NOT NULL OR problem IS NOT NULL"))


def latest_listing_items(files_df: DataFrame, item_schema: str) -> DataFrame:
    """Return the items of each origin's latest valid listing. Older listings are only validated."""
    latest_df = latest_per_origin(files_df.filter(_is_json(F.col("body"))))
    listing = F.from_json("body", _listing_schema(item_schema), _STRICT_JSON_OPTIONS)
    return _add_item_numbers(
        latest_df.select(
            *FILE_COLUMNS, F.posexplode(listing["items"]).alias("i", "item")
        )
    )


def validate_json(files_df: DataFrame) -> DataFrame:
    """Set ``problem`` on the files whose body is not valid JSON."""
    body = F.col("body")
    return flag_problems(files_df, _json_problems(body, _is_json(body)), body)


def flag_problems(
    df: DataFrame, conditions: Mapping[str, Column], content: Column
) -> DataFrame:
    """Set each row's ``problem`` from the first matching condition, unless it already has one."""
    reason = first_matching_condition(conditions)
    problem = F.when(
        reason.isNotNull(), F.struct(reason.alias("reason"), content.alias("content"))
    )
    if "problem" in df.columns:
        problem = F.coalesce("problem", problem)
    return (
        with_computed(df, "_found", problem)
        .drop("problem")
        .withColumnRenamed("_found", "problem")
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that have no ``problem``."""
    return df.filter("problem IS NULL").drop("problem")


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Return each invalid row's file, ``position`` in that file, ``reason`` and ``content``."""
    position = next(
        (F.col(c) for c in ("line_no", "item_no") if c in df.columns), F.lit(None)
    )
    return df.filter("problem IS NOT NULL").select(
        *FILE_COLUMNS, position.cast("int").alias("position"), "problem.*"
    )


def _json_problems(body: Column, is_json: Column) -> dict[str, Column]:
    return {"empty body": is_true_or_null(body == ""), "not valid JSON": ~is_json}


def _is_json(body: Column) -> Column:
    """Check whether the body is exactly one complete JSON value."""
    wrapped, sentinel = _wrap_with_sentinel(body)
    return is_true(
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def _wrap_with_sentinel(body: Column) -> tuple[Column, Column]:
    """Wrap the body and a sentinel in a JSON array, and return the array and the sentinel.

    Spark stops parsing after the first value. The sentinel is a hash of the body, so the body
    cannot spoof it. It is the second element only if the body is not truncated and has no trailing
    content.
    """
    sentinel = F.xxhash64(body).cast("string")
    return F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]')), sentinel


def _listing_schema(item_schema: str) -> str:
    return f"items array<struct<{item_schema}>>"


def _add_item_numbers(items_df: DataFrame) -> DataFrame:
    return items_df.withColumn("item_no", F.col("i") + 1).drop("i")
