"""Build row-level validation predicates from a table's declaration."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from registrum.functions.literals import literal_sql
from registrum.functions.text import key_text_sql
from registrum.model.declarations import NOW, Field, Table

VALUE_RULE_KINDS = ("required", "range", "enum", "length")


class RowRule(NamedTuple):
    """A row-level validation rule. A row passes if `broken_if` evaluates to false or null."""

    kind: str
    subject: str
    broken_if: str


def build_row_rules(table: Table, as_of: datetime) -> list[RowRule]:
    """Build a table's row-level rules: one per column and rule kind, plus one per cross check."""
    rules = [
        RowRule(kind, field.name, violation)
        for field in table.fields
        for kind in VALUE_RULE_KINDS
        if (violation := _column_violation_sql(kind, field, as_of))
    ]
    rules += [
        RowRule("unique", f.name, _has_duplicate_keys_sql(f))
        for f in table.fields
        if f.repeated
    ]
    rules += [
        RowRule("cross", check.subject, any_sql(list(check.faults.values())))
        for check in table.cross_checks
    ]
    return rules


def violated_rules_sql(rules: list[RowRule]) -> str:
    """List the rules a row violates as text, e.g. `required:login,range:hours`; empty if none."""
    names = [
        f"IF({rule.broken_if}, '{rule.kind}:{rule.subject}', NULL)" for rule in rules
    ]
    return f"concat_ws(',', {', '.join(names)})"


def value_violation_sql(
    kind: str, field: Field, value: str, as_of: datetime
) -> str | None:
    """Return the violation predicate for a scalar value, or None if the field has no such rule."""
    if kind == "required" and field.required_if:
        return f"{value} IS NULL AND ({field.required_if})"
    if kind == "range" and field.bounds:
        return f"NOT ({value} {field.bounds.replace(NOW, literal_sql(as_of))})"
    if kind == "enum" and field.labels:
        return f"{value} NOT IN ({', '.join(map(literal_sql, field.labels))})"
    if kind == "length" and field.max_length:
        return f"length({value}) > {field.max_length}"
    return None


def iter_leaf_fields(
    table: Table, *, in_lists: bool = False
) -> Iterator[tuple[str, Field]]:
    """Yield (path, field) for each leaf field outside arrays, or inside them if `in_lists`."""
    for field in table.fields:
        if field.repeated != in_lists:
            continue
        if field.members:
            yield from (
                (f"{field.name}.{member.name}", member) for member in field.members
            )
        else:
            yield field.name, field


def any_sql(conditions: list[str]) -> str:
    """Combine conditions with OR, returning an empty string if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions)


def _column_violation_sql(kind: str, field: Field, as_of: datetime) -> str | None:
    if not field.members and not field.repeated:
        return value_violation_sql(kind, field, field.name, as_of)
    parent = "element" if field.repeated else field.name
    violations = [
        value_violation_sql(kind, m, f"{parent}.{m.name}", as_of) for m in field.members
    ]
    if field.repeated and kind == "required":
        violations.append("element IS NULL")
    any_violation = any_sql([violation for violation in violations if violation])
    if not any_violation:
        return None
    if field.repeated:
        return f"exists({field.name}, element -> {any_violation})"
    return f"{field.name} IS NOT NULL AND ({any_violation})"


def _has_duplicate_keys_sql(field: Field) -> str:
    key = key_text_sql([f"element.{name}" for name in field.distinct_by] or ["element"])
    keys = f"array_compact(transform({field.name}, element -> {key}))"
    return f"array_size({keys}) > array_size(array_distinct({keys}))"
