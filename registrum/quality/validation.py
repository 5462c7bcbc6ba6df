"""Validate an entire dataset against every declared rule."""

import logging
import re
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.rules import RowRule, build_row_rules
from registrum.model import nested, relational
from registrum.model.calendar import AS_OF
from registrum.model.declarations import Table, Unique
from registrum.operators.frames import create_literal_df, union_all, unpivot_where
from registrum.operators.joins import lookup_join
from registrum.quality.key_values import (
    PRIMARY_TABLES,
    Reader,
    create_key_check_session,
    find_orphaned_keys,
    find_duplicate_keys,
)
from registrum.session import run_concurrently
from registrum.sources.dataset import Dataset, Tables

log = logging.getLogger(__name__)

REPORT_TABLE = "validation_report"
_RULE_KEY = ["table_name", "rule_kind", "subject"]


class ValidationResult(NamedTuple):
    """The number of violations per rule, and whether all of them are zero."""

    report: DataFrame
    passed: bool


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check all stored tables against every declared rule, and count violations per rule.

    The pass/fail status is published with the report, and a failure is logged. Use `validate` to
    also return the status.
    """
    return validate(spark, data_dir, out_dir, as_of=as_of).report


def validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    layout: Literal["nested", "relational"] = "nested",
) -> ValidationResult:
    """Validate the 11 nested tables or the 23 relational ones, and publish the report.

    Raises `SchemaMismatch` before counting anything if a file does not match its declared schema.
    The report is written to `out_dir`; the input tables are not modified.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    if layout == "nested":
        tables = nested.TABLES.values()
        stored_names = PRIMARY_TABLES
    else:
        tables = [
            with_declared_rules(table, dataset.is_flat)
            for table in relational.TABLES.values()
        ]
        stored_names = relational.TABLES
    list(run_concurrently(spark, dataset.check_schema, stored_names))

    tuned_dataset = Dataset.for_change(
        create_key_check_session(dataset, stored_names), data_dir, dataset.store.root
    )
    read_table = (
        tuned_dataset.nested if layout == "nested" else tuned_dataset.__getitem__
    )
    staged = dataset.store.stage(
        REPORT_TABLE, count_violations(read_table, tables, tuned_dataset, as_of)
    )
    failed_rule_count = staged.rows.filter("violations > 0").count()
    dataset.publish(
        replace={REPORT_TABLE: staged},
        marks={"validation_passed": not failed_rule_count},
    )
    if failed_rule_count:
        log.warning("validation failed: %d rules are broken", failed_rule_count)
    return ValidationResult(staged.rows, passed=not failed_rule_count)


def with_declared_rules(table: Table, numbered: bool) -> Table:
    """Return a relational table with only its declared rules, each named after its sorted columns.

    Duplicate rows are counted individually. Surrogate keys are checked only if `numbered` is true.
    """

    def rename_rule(rule, columns: Iterable[str]):
        return replace(rule, subject="/".join(sorted(columns)))

    excluded_columns = {*table.carried, None if numbered else table.serial}
    serial_rules = (
        []
        if table.serial in (None, *excluded_columns)
        else [Unique("", (table.serial,))]
    )
    foreign_keys = [
        fk
        for fk in table.foreign_keys
        if not fk.implied and excluded_columns.isdisjoint(fk.columns)
    ]
    return replace(
        table,
        fields=tuple(
            field for field in table.fields if field.name not in excluded_columns
        ),
        uniques=tuple(
            rename_rule(rule, rule.columns)
            for rule in (*serial_rules, *table.unique_keys)
        ),
        foreign_keys=tuple(rename_rule(rule, rule.columns) for rule in foreign_keys),
        cross_checks=tuple(
            rename_rule(
                rule,
                {*re.findall(r"\w+", " ".join(rule.faults.values()))}
                & {*table.columns},
            )
            for rule in table.cross_checks
        ),
        at_least_once=False,
        key_is_enforced=True,
    )


def count_violations(
    read_table: Reader,
    tables: Collection[Table],
    parent_tables: Tables,
    as_of: datetime,
) -> DataFrame:
    """Count the rows that violate each rule, including rules with no violations.

    Rules are batched by type: a table is scanned once for its row-level rules, once for its
    unique keys and once for its foreign keys. Key checks share shuffles across all tables.
    """
    rule_keys, count_dfs = [], []
    for table in tables:
        row_rules = build_row_rules(table, as_of)
        rule_keys += [(table.name, rule.kind, rule.subject) for rule in row_rules]
        rule_keys += [
            (table.name, "unique", rule.subject) for rule in table.unique_keys
        ]
        rule_keys += [
            (table.name, "reference", rule.subject) for rule in table.foreign_keys
        ]
        count_dfs.append(_row_violations(table, read_table(table.name), row_rules))
        count_dfs += [
            _find_rows_with_duplicate_elements(table, read_table(table.name), rule)
            for rule in table.uniques
            if rule.each
        ]

    unique_rules = [
        (table, [rule for rule in table.unique_keys if not rule.each])
        for table in tables
    ]
    for kind, violations in {
        "unique": find_duplicate_keys(read_table, unique_rules, parent_tables),
        "reference": find_orphaned_keys(read_table, tables, parent_tables),
    }.items():
        count_dfs.append(
            violations.withColumn("rule_kind", F.lit(kind)).select(
                *_RULE_KEY, "row_count"
            )
        )
    rules_df = create_literal_df(
        parent_tables.spark, rule_keys, ", ".join(f"{c} string" for c in _RULE_KEY)
    )
    grouped_by_rule = union_all([rules_df, *count_dfs]).groupBy(*_RULE_KEY)
    return grouped_by_rule.agg(F.expr("coalesce(sum(row_count), 0) AS violations"))


def _row_violations(table: Table, df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Return one row per row-level rule violation, deduplicated for at-least-once tables."""
    cases = [
        (
            rule.broken_if,
            {"rule_kind": f"'{rule.kind}'", "subject": f"'{rule.subject}'"},
        )
        for rule in rules
    ]
    violations = unpivot_where(df, [f"'{table.name}' AS table_name", *table.key], cases)
    if table.at_least_once:
        violations = violations.distinct()
    return violations.selectExpr(*_RULE_KEY, "1L AS row_count")


def _find_rows_with_duplicate_elements(
    table: Table, df: DataFrame, rule: Unique
) -> DataFrame:
    """Find rows with an array element whose key is duplicated within the row or across rows."""
    elements = df.selectExpr(*table.key, f"inline({rule.each})")
    duplicate_keys = elements.groupBy(*rule.columns).count().filter("count > 1")
    violations = (
        lookup_join(elements, duplicate_keys, rule.columns, "left_semi")
        .select(*table.key)
        .distinct()
    )
    return violations.selectExpr(
        f"'{table.name}' AS table_name",
        "'unique' AS rule_kind",
        f"'{rule.subject}' AS subject",
        "1L AS row_count",
    )
