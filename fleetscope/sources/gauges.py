"""Gauge metrics exported as text files of ``series value`` lines for scraping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.store import SHARD_BY_THOUSAND, VersionedTable


def publish_gauges(gauges_df: DataFrame, root: str) -> DataFrame:
    """Replace the export at ``root`` with ``series_text`` and ``gauge_value``, and read it back."""
    line = F.concat_ws(" ", "series_text", F.col("gauge_value").cast("string"))
    lines_df = gauges_df.select(line.alias("value"))
    return _parse_gauge_lines(
        gauge_files(gauges_df.sparkSession, root).publish(lines_df)
    )


def read_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Read the gauges published at ``root``. The result is empty before the first export."""
    return _parse_gauge_lines(gauge_files(spark, root).read())


def gauge_files(spark: SparkSession, root: str) -> VersionedTable:
    """Return the export table at ``root``. Its single live directory holds the files to serve."""
    return VersionedTable(
        spark, root, "value string", file_format="text", shelf_width=SHARD_BY_THOUSAND
    )


def _parse_gauge_lines(lines_df: DataFrame) -> DataFrame:
    value_text = F.substring_index("value", " ", -1)
    return lines_df.select(
        F.left("value", F.length("value") - F.length(value_text) - 1).alias(
            "series_text"
        ),
        value_text.try_cast("double").alias("gauge_value"),
    )
