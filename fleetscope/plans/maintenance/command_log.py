"""Process the command log, a change feed with a start record and an end record per command."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.logic import first_matching_condition
from fleetscope.functions.times import (
    duration_text,
    second_boundaries_between,
    utc_date,
)
from fleetscope.sources.store import PartitionedTable
from fleetscope.sources.tables import DATABASE_KEY, load
from fleetscope.sources.workspace import output_dir

COMMAND_KEY = ["instance_id", "command_id"]
INTEGRITY_CHECK = "DBCC_CHECKDB"

_START_COLUMNS = ["database_name", "command_type", "command", "start_time"]
_END_COLUMNS = ["end_time", "error_number", "error_message"]
_MERGED_SCHEMA = """
    instance_id bigint, command_id bigint, database_name string, command_type string,
    command string, start_time timestamp, end_time timestamp, error_number int,
    error_message string, is_finished boolean, log_status string, part string
"""


def merge_records(records: DataFrame, existing_commands: DataFrame) -> DataFrame:
    """Upsert start and end records into the existing commands, returning one row per command.

    ``log_status`` is ``orphaned`` for an end record with no matching start record yet. These rows
    are retained, so records can arrive out of order.
    """
    record_type = F.col("record_type")
    incoming = _to_start_end_structs(
        records.filter(record_type.isin("start", "end")),
        record_type == "start",
        record_type == "end",
    )
    existing = _to_start_end_structs(
        existing_commands, F.col("log_status") == "logged", F.col("is_finished")
    )
    return (
        incoming.unionByName(existing)
        .groupBy(COMMAND_KEY)
        .agg(F.max("start").alias("start"), F.max("end").alias("end"))
        .select(
            *COMMAND_KEY,
            "start.*",
            "end.*",
            F.col("end").isNotNull().alias("is_finished"),
            F.when(F.col("start").isNull(), "orphaned")
            .otherwise("logged")
            .alias("log_status"),
        )
    )


def get_command_outcomes(records: DataFrame) -> DataFrame:
    """Return the outcome and duration of every command that has an end record."""
    error = F.col("error_number")
    outcome = (
        F.when(error == 0, "Succeeded")
        .when(error != 0, "Failed")
        .otherwise("Not Executed")
    )
    return (
        records.filter("record_type = 'end'")
        .select(
            *COMMAND_KEY,
            "database_name",
            "command_type",
            outcome.alias("outcome"),
            second_boundaries_between("start_time", "end_time").alias("duration_sec"),
        )
        .distinct()
        .withColumn("duration_text", duration_text(F.col("duration_sec")))
    )


def get_last_successful_checks(records: DataFrame) -> DataFrame:
    """Return the start time of each database's latest successful integrity check."""
    return (
        records.filter(
            (F.col("command_type") == INTEGRITY_CHECK) & (F.col("error_number") == 0)
        )
        .groupBy(DATABASE_KEY)
        .agg(F.max("start_time").alias("last_good_check"))
    )


def _to_start_end_structs(
    df: DataFrame, has_start: Column, has_end: Column
) -> DataFrame:
    start = F.when(has_start, F.struct(_START_COLUMNS))
    end = F.when(has_end, F.struct(_END_COLUMNS))
    return df.select(*COMMAND_KEY, start.alias("start"), end.alias("end"))


def commands_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the merged command log table.

    The ``part`` partition column is ``orphaned``, ``running``, or a finished command's start date.
    """
    return PartitionedTable(
        spark, f"{out_dir}/commands", _MERGED_SCHEMA, partition_by=["part"]
    )


def command_log_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the ``commands`` table, with one row per command.

    End records stay in the ``orphaned`` partition until their start record arrives. The merge reads
    only the partitions for incomplete commands and for the new records' start dates.
    """
    table = commands_table(spark, output_dir(spark, out_dir))
    records = load(spark, data_dir, "command_log")
    start_date = utc_date("start_time").cast("string")
    incomplete_conditions = {
        "orphaned": F.col("log_status") == "orphaned",
        "running": ~F.col("is_finished"),
    }
    affected_partitions = {
        *incomplete_conditions,
        *[row[0] for row in records.select(start_date).distinct().collect()],
    }
    merged = merge_records(records, table.read_partitions(affected_partitions))
    table.change(
        merged.withColumn(
            "part",
            F.coalesce(first_matching_condition(incomplete_conditions), start_date),
        ),
        affected_partitions,
    )
    return table.read().filter("part != 'orphaned'").drop("log_status", "part")


def command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and formatted duration of every finished maintenance command."""
    return get_command_outcomes(load(spark, data_dir, "command_log"))
