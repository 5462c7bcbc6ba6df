"""Inspect a CSV delivery, import individual file kinds as typed tables, or export a delivery."""

from registrum.ingest.exports import export_csv_delivery
from registrum.ingest.inspection import (
    csv_column_profile,
    csv_file_audit,
    csv_value_rejects,
)
from registrum.ingest.reconciliation import reconcile_delivery

__all__ = [
    "csv_column_profile",
    "csv_file_audit",
    "csv_value_rejects",
    "export_csv_delivery",
    "reconcile_delivery",
]
