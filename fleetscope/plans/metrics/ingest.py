"""Ingest typed samples from archived scrapes and saved metric store responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.labels import format_labels, parse_sample_line
from fleetscope.functions.numbers import parse_sample_value
from fleetscope.operators.columns import with_computed
from fleetscope.sources.landed import (
    accepted,
    parse_json_documents,
    read_landed_files,
    quarantine_rows,
    flag_problems,
    text_lines,
)
from fleetscope.sources.store import GrowingTable, load_exactly_once, publish
from fleetscope.sources.workspace import cached, output_dir

_HEADER_SCHEMA = "status string, error string"
_RESPONSE_SCHEMA = f"""
    {_HEADER_SCHEMA},
    data struct<result: array<struct<metric: map<string, string>, values: array<array<string>>>>>
"""
_SCRAPED_SAMPLE_SCHEMA = """
    landing_id bigint, line_no int, metric string, labels string, ts timestamp, sample_value double
"""
_METRIC_LABEL = "__name__"


def parse_responses(files: DataFrame) -> DataFrame:
    """Parse saved range-query responses into a ``doc`` column, flagging malformed ones."""
    return parse_json_documents(files, _RESPONSE_SCHEMA)


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return quarantine rows for responses that are malformed or report an error."""
    error_conditions = {"error reply": F.col("doc.status") == "error"}
    return quarantine_rows(
        flag_problems(responses, error_conditions, F.col("doc.error"))
    )


def explode_response_points(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per point, with labels as a map and as a string."""
    results = responses.select(
        "landing_id", F.posexplode("doc.data.result").alias("i", "result")
    )
    label_map = F.map_filter(
        "result.metric", lambda k, v: (k != _METRIC_LABEL) & v.isNotNull()
    )
    series = results.select(
        "landing_id",
        (F.col("i") + 1).alias("result_no"),
        F.try_element_at("result.metric", F.lit(_METRIC_LABEL)).alias("metric"),
        label_map.alias("label_map"),
        format_labels(label_map).alias("labels"),
        "result.values",
    )
    point = F.struct(
        F.timestamp_seconds(F.get("pair", 0).try_cast("decimal(15, 3)")).alias("ts"),
        parse_sample_value(F.get("pair", 1)).alias("sample_value"),
    )
    raw_points = series.select("*", F.posexplode("values").alias("i", "pair"))
    return with_computed(raw_points, "point", point).select(
        "landing_id",
        "result_no",
        (F.col("i") + 1).alias("point_no"),
        "metric",
        "label_map",
        "labels",
        "point.*",
    )


def parse_scrapes(files: DataFrame) -> DataFrame:
    """Parse each scraped line into a ``sample``, skipping comments and flagging invalid lines."""
    lines = text_lines(files).filter(~F.col("line").startswith("#"))
    label_keys = F.col("sample.label_keys")
    error_conditions = {
        "not a sample": F.col("sample").isNull(),
        "repeated label": F.size(F.array_distinct(label_keys)) < F.size(label_keys),
    }
    parsed = with_computed(lines, "sample", parse_sample_line(F.col("line")))
    return flag_problems(parsed, error_conditions, F.col("line")).drop("line")


def extract_scraped_samples(lines: DataFrame) -> DataFrame:
    """Extract samples from valid lines. A missing timestamp defaults to the file's landing time."""
    return accepted(lines).select(
        "landing_id",
        "line_no",
        "sample.metric",
        format_labels(
            F.map_from_arrays("sample.label_keys", "sample.label_values")
        ).alias("labels"),
        F.coalesce("sample.ts", "landed_at").alias("ts"),
        "sample.sample_value",
    )


def series_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten saved range-query responses into one typed row per point.

    Points from overlapping responses are not deduplicated. Writes ``rejected_replies``.
    """
    files = read_landed_files(spark, data_dir, "series_json")
    publish(
        out_dir,
        rejected_replies=get_failed_responses(
            parse_json_documents(files, _HEADER_SCHEMA)
        ),
    )
    return explode_response_points(parse_responses(files)).drop("label_map")


def scrape_archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load archived scrapes into a typed sample table.

    Appends to ``scraped_samples`` and ``rejected_scrape_lines``. Files already recorded in the
    ``loaded_scrapes`` ledger are skipped, so the job can be rerun as the archive grows.
    """
    out_dir = output_dir(spark, out_dir)
    samples = GrowingTable(spark, f"{out_dir}/scraped_samples", _SCRAPED_SAMPLE_SCHEMA)
    quarantine = GrowingTable(spark, f"{out_dir}/rejected_scrape_lines")
    ledger = GrowingTable(spark, f"{out_dir}/loaded_scrapes", "landing_id bigint")
    files = read_landed_files(spark, data_dir, "scrape_text")

    def write_batch(part: str, new_ids: DataFrame) -> None:
        with cached(
            parse_scrapes(files.join(new_ids, "landing_id", "left_semi"))
        ) as lines:
            quarantine.add(part, quarantine_rows(lines))
            samples.add(part, extract_scraped_samples(lines))

    load_exactly_once(ledger, files.select("landing_id"), "landing_id", write_batch)
    return samples.read()
