"""Multi-stage load pipelines in which each stage is published atomically."""

from registrum.plans.delivery import (
    delivery_line_account,
    reload_dataset,
    salvage_delivery,
)
from registrum.plans.migration import migrate_stored_history
from registrum.plans.recovery import resume_interrupted_load
from registrum.plans.term import load_and_derive_term

__all__ = [
    "delivery_line_account",
    "load_and_derive_term",
    "migrate_stored_history",
    "reload_dataset",
    "resume_interrupted_load",
    "salvage_delivery",
]
