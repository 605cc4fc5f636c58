"""Publish the dashboard for a stored warehouse as a single JSON document."""

from __future__ import annotations

from waybill.datasets import StoredWarehouse
from waybill.reports.dashboard import PAGE_TITLE, document
from waybill.sources.store import TableStore

DASHBOARD = "dashboard"


def publish_dashboard(
    warehouse: TableStore, site: TableStore, title: str = PAGE_TITLE
) -> None:
    """Overwrite the site's ``dashboard`` table with a single row, which a JSON store writes as one document."""
    series_df = StoredWarehouse(warehouse.current()).daily_series()
    site.replace({DASHBOARD: document(series_df, title)})
