"""Predicates that limit reads to the date ranges affected by a micro-batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

# Date column used for data skipping in tables with `dated_by`. Parquet page skipping works for
# date predicates, but not for TIMESTAMP_NTZ predicates.
STORED_DAY = "stored_day"


def distinct_days(batch: DataFrame, column: str) -> list[date]:
    """Collect a timestamp column's distinct dates, sorted. The date range bounds the result size."""
    days = batch.selectExpr(f"date({column}) AS day").dropna().distinct()
    return sorted(row.day for row in days.collect())


def stored_day_filter_sql(days: Sequence[date], margin_days: int) -> str:
    """Build a SQL predicate for rows within `margin_days` of any of `days` (sorted ascending)."""
    date_ranges = []
    for day in days:
        if date_ranges and (day - date_ranges[-1][1]).days <= 2 * margin_days + 1:
            date_ranges[-1][1] = day
        else:
            date_ranges.append([day, day])
    return " OR ".join(
        f"{STORED_DAY} BETWEEN DATE '{start}' - {margin_days} AND DATE '{end}' + {margin_days}"
        for start, end in date_ranges
    )
