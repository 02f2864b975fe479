"""Table maintenance: ingestion, catalog registration, copying, rebalancing and purging."""

from fleetscope.plans.tables.copies import table_copy_verified, table_rebalance
from fleetscope.plans.tables.delimited import csv_external_table
from fleetscope.plans.tables.landing import raw_folder_ingest
from fleetscope.plans.tables.named import table_materialize
from fleetscope.plans.tables.repair import table_copy_repair, table_copy_striped
from fleetscope.plans.tables.retention import history_retention_purge

__all__ = [
    "csv_external_table",
    "history_retention_purge",
    "raw_folder_ingest",
    "table_copy_repair",
    "table_copy_striped",
    "table_copy_verified",
    "table_materialize",
    "table_rebalance",
]
