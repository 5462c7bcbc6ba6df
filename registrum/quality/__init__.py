"""Data-quality jobs. Parquet enforces no constraints, so these scan tables for violations."""

from registrum.quality.key_checks import (
    duplicate_keys,
    orphan_references,
    single_active_violations,
    table_key_counters,
)
from registrum.quality.quarantine import quarantine_payments
from registrum.quality.row_checks import (
    cross_column_violations,
    enum_violations,
    missing_required_values,
    overlong_text,
    range_violations,
)
from registrum.quality.validation import validate_dataset

__all__ = [
    "cross_column_violations",
    "duplicate_keys",
    "enum_violations",
    "missing_required_values",
    "orphan_references",
    "overlong_text",
    "quarantine_payments",
    "range_violations",
    "single_active_violations",
    "table_key_counters",
    "validate_dataset",
]
