"""Incremental ingestion of raw files into the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.landed import landing_table
from fleetscope.sources.raw import LISTING_SCHEMA, list_raw_files, read_raw_files
from fleetscope.sources.store import GrowingTable, load_exactly_once
from fleetscope.sources.workspace import output_dir, staged


def raw_folder_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pattern: str = "*"
) -> DataFrame:
    """Ingest new files from a raw folder into ``landed_files`` and list all files in that table.

    The ``loaded_paths`` ledger tracks the files in each load, so later runs read only new files and
    resume any interrupted load. See ``sources.raw`` for how paths are parsed. Pass ``out_dir`` as
    the data directory of downstream ingest jobs.
    """
    out_dir = output_dir(spark, out_dir)
    table = landing_table(spark, out_dir)

    def write_batch(part: str, file_listing: DataFrame) -> None:
        table.add(
            part,
            read_raw_files(file_listing, data_dir).withColumn(
                "load_no", F.lit(int(part))
            ),
        )

    ledger = GrowingTable(spark, f"{out_dir}/loaded_paths", LISTING_SCHEMA)
    load_exactly_once(
        ledger, staged(list_raw_files(spark, data_dir, pattern)), "path", write_batch
    )
    digest_columns = {
        "n_bytes": F.octet_length("body").cast("bigint"),
        "body_sha256": F.sha2("body", 256),
    }
    return table.read().withColumns(digest_columns).drop("body")
