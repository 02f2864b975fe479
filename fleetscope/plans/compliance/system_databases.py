"""Checks that a new server's system databases conform to the standard build."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.db_files import data_files
from fleetscope.functions.lists import length
from fleetscope.functions.logic import is_true, is_true_or_null
from fleetscope.sources.tables import load


def audit_system_databases(
    servers: DataFrame, catalog: DataFrame, system_drive: str = "C:"
) -> DataFrame:
    """Run three checks per server, returning each ``observed`` value and whether it ``passed``.

    A tempdb on the system drive can fill it, unequally sized data files cause uneven load, and new
    databases inherit model's recovery model. Missing or unknown values fail the check, and a file
    without a path is treated as being on the system drive.
    """

    def is_on_system_drive(file: Column) -> Column:
        return is_true_or_null(
            F.upper(file.physical_name).startswith(system_drive.upper())
        )

    def build_check(
        name: str, database: str, observed_col: str, passed: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(database).alias("database_name"),
            is_true(f"has_{database}").alias("database_found"),
            F.col(observed_col).cast("string").alias("observed"),
            is_true(passed).alias("passed"),
        )

    def select_database(database: str, *columns: Column | str) -> DataFrame:
        database_df = catalog.filter(F.col("database_name") == database)
        return database_df.select(
            "instance_id", F.lit(True).alias(f"has_{database}"), *columns
        )

    has_files = length("db_files") > 0
    tempdb = select_database(
        "tempdb",
        F.when(has_files, F.size(F.filter("db_files", is_on_system_drive))).alias(
            "n_misplaced"
        ),
        F.when(has_files, F.size(F.array_distinct(data_files()["size_pages"]))).alias(
            "n_sizes"
        ),
    )
    recovery = F.upper("recovery_model")
    checks = F.array(
        build_check(
            "tempdb_off_system_drive",
            "tempdb",
            "n_misplaced",
            F.col("n_misplaced") == 0,
        ),
        build_check(
            "tempdb_equal_data_files", "tempdb", "n_sizes", F.col("n_sizes") == 1
        ),
        build_check(
            "model_simple_recovery", "model", "recovery_model", recovery == "SIMPLE"
        ),
    )
    return (
        servers.join(tempdb, "instance_id", "left")
        .join(select_database("model", "recovery_model"), "instance_id", "left")
        .select("instance_id", F.inline(checks))
    )


def system_database_audit(
    spark: SparkSession,
    data_dir: str,
    servers: Sequence[str] | None = None,
    system_drive: str = "C:",
) -> DataFrame:
    """Audit tempdb's file layout and model's recovery model, optionally only for ``servers``."""
    servers_df = load(spark, data_dir, "fleet_servers")
    if servers is not None:
        servers_df = servers_df.filter(F.col("full_name").isin(list(servers)))
    return audit_system_databases(
        servers_df, load(spark, data_dir, "db_catalog"), system_drive
    )
