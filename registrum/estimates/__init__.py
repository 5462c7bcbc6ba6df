"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from registrum.estimates.sketches import (
    approx_busiest_courses,
    approx_examined_students,
    approx_payment_quantiles,
)

__all__ = [
    "approx_busiest_courses",
    "approx_examined_students",
    "approx_payment_quantiles",
]
