"""Incremental order ingestion: file-by-file merges, a file stream, and volume kept current."""

from spanmetrics.streaming.orders import (
    current_clean_orders,
    files_in_load_order,
    merge_into,
    merge_order_file,
    start_order_ingest,
    stored_orders,
)
from spanmetrics.streaming.volume import current_monthly_volume, start_monthly_volume

__all__ = [
    "current_clean_orders",
    "current_monthly_volume",
    "files_in_load_order",
    "merge_into",
    "merge_order_file",
    "start_monthly_volume",
    "start_order_ingest",
    "stored_orders",
]
