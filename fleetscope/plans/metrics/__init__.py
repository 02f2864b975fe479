"""Load, chart, summarise and publish labelled time series."""

from fleetscope.plans.metrics.compaction import metric_store_compaction
from fleetscope.plans.metrics.dashboard import (
    dashboard_cpu_panel,
    dashboard_io_panel,
    dashboard_wait_panel,
)
from fleetscope.plans.metrics.ingest import scrape_archive_load, series_json_ingest
from fleetscope.plans.metrics.panels import label_cardinality, series_aggregate
from fleetscope.plans.metrics.series import (
    gauge_export,
    label_values,
    series_asof_grid,
    series_cardinality_estimate,
    series_summary,
)

__all__ = [
    "dashboard_cpu_panel",
    "dashboard_io_panel",
    "dashboard_wait_panel",
    "gauge_export",
    "label_cardinality",
    "label_values",
    "metric_store_compaction",
    "scrape_archive_load",
    "series_aggregate",
    "series_asof_grid",
    "series_cardinality_estimate",
    "series_json_ingest",
    "series_summary",
]
