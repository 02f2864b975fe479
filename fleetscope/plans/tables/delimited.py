"""External tables over headerless delimited files with an explicit schema."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.operators.comparison import require_same_rows
from fleetscope.sources.catalog import get_or_create_database
from fleetscope.sources.landed import (
    accepted,
    read_landed_files,
    quarantine_rows,
    flag_problems,
    text_lines,
)
from fleetscope.sources.store import VersionedTable, publish
from fleetscope.sources.workspace import cached, output_dir

LANDED_SCHEMA = "c1 int, c2 string"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def csv_options(separator: str = ",", quote: str = '"') -> dict[str, str]:
    """Return CSV options that treat doubled quotes as escaped quotes and empty fields as null."""
    return {
        "sep": separator,
        "quote": quote,
        "escape": quote,
        "nullValue": "",
        "mode": "FAILFAST",
    }


def read_delimited(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Read a folder of delimited files directly. ``options`` override ``csv_options()``."""
    return spark.read.schema(schema).options(**csv_options() | options).csv(folder)


def register_delimited(
    spark: SparkSession, name: str, folder: str, schema: str, **options: str
) -> DataFrame:
    """Register a folder of delimited files as an external table, leaving the files in place."""
    table_schema = StructType.fromDDL(schema)
    return spark.catalog.createTable(
        name, folder, "csv", table_schema, **csv_options() | options
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Split landed files into lines, flagging those that do not match ``LANDED_SCHEMA``.

    Spark's CSV reader silently accepts unclosed quotes, so records are validated before parsing.
    """
    line = F.col("line")
    first_field = F.regexp_replace(F.substring_index(line, ",", 1), r'\A"(.*)"\z', "$1")
    is_int = (
        first_field.rlike(r"\A[+-]?\d+\z") & first_field.try_cast("int").isNotNull()
    )
    problems = {
        "not two closed fields": ~line.rlike(rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN}\z"),
        "c1 is not a 32-bit integer": (first_field != "") & ~is_int,
    }
    return flag_problems(text_lines(files), problems, line)


@dataclass(frozen=True)
class DelimitedFolder:
    """The path, DDL schema and CSV dialect of headerless delimited files to read in place."""

    path: str
    schema: str = LANDED_SCHEMA
    separator: str = ","
    quote: str = '"'


def csv_external_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str | None = None,
    folder: DelimitedFolder | None = None,
) -> DataFrame:
    """Register delimited files as an external table and count occurrences of each distinct record.

    If ``folder`` is given, its files are read in place and a malformed record raises an error.
    Otherwise valid records from the landed files are written to ``delimited_files``, invalid ones
    to ``rejected_records``, and the table is verified against a direct read before it is used.
    """
    out_dir = output_dir(spark, out_dir)
    name = (
        name
        or f"{get_or_create_database(spark, out_dir)}.delimited_{uuid.uuid4().hex[:8]}"
    )
    if folder:
        options = csv_options(folder.separator, folder.quote) | {
            "recursiveFileLookup": "true"
        }
        table = register_delimited(spark, name, folder.path, folder.schema, **options)
    else:
        table = _register_landed_table(
            read_landed_files(spark, data_dir, "csv_text"), out_dir, name
        )
    return table.groupBy(*table.columns).agg(F.count("*").alias("n_rows"))


def _register_landed_table(files: DataFrame, out_dir: str, name: str) -> DataFrame:
    spark = files.sparkSession
    text_table = VersionedTable(spark, f"{out_dir}/delimited_files", file_format="text")
    with cached(validate_records(files)) as records:
        publish(out_dir, rejected_records=quarantine_rows(records))
        text_table.publish(accepted(records).select(F.col("line").alias("value")))

    [folder] = text_table.live_folders()
    table = register_delimited(spark, name, folder, LANDED_SCHEMA, lineSep="\n")
    require_same_rows(
        read_delimited(spark, folder, LANDED_SCHEMA, lineSep="\n"), table, name
    )
    return table
