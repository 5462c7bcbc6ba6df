"""Format labels, lists and keys as text for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display values for yes, no and null in reports.
YES = "Да"
NO = "Нет"
NULL_PLACEHOLDER = "—"


def format_yes_no(condition: str) -> Column:
    """Format a condition as a yes/no label, treating null as no."""
    return F.expr(f"IF({condition}, '{YES}', '{NO}')")


def coalesce_to_dash(text: str) -> Column:
    """Replace null text with a dash."""
    return F.expr(f"coalesce({text}, '{NULL_PLACEHOLDER}')")


def format_label(name: str, detail: str) -> Column:
    """Return `name (detail)`, or null if either is null."""
    return F.expr(f"concat({name}, ' (', {detail}, ')')")


def concat_sorted_distinct(value: str, separator: str = ", ") -> Column:
    """Aggregate the distinct non-null values into a delimited string, in ascending order."""
    sorted_values = F.expr(f"CAST(sort_array(collect_set({value})) AS array<string>)")
    return F.array_join(sorted_values, separator)


def format_serial_number(prefix: str, number: str) -> Column:
    """Format a number with a prefix, zero-padded to six digits and never truncated."""
    return F.format_string(f"{prefix}%06d", number)


def key_text_sql(columns: Sequence[str]) -> str:
    """Concatenate key columns with slashes, returning null if any of them is null."""
    return " || '/' || ".join(f"CAST({column} AS string)" for column in columns)
