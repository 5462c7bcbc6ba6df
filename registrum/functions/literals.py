"""Convert Python values to SQL literals."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | bool | int | Decimal | date | datetime | None


def literal_sql(value: LiteralValue) -> str:
    """Render a SQL literal. Datetimes become TIMESTAMP_NTZ regardless of the session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return str(value)


def literal(value: LiteralValue) -> Column:
    """Create a literal column like `lit`, except that datetimes become TIMESTAMP_NTZ."""
    return F.expr(literal_sql(value))


def subtract_days(timestamp: datetime, days: str | int) -> Column:
    """Subtract a per-row number of days from a timestamp, preserving the time of day."""
    return F.expr(f"{literal_sql(timestamp)} - make_dt_interval(CAST({days} AS int))")
