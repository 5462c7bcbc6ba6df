"""Find stored rows that violate row-level rules. Each table is scanned once."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.rules import (
    iter_leaf_fields,
    build_row_rules,
    value_violation_sql,
)
from registrum.functions.text import key_text_sql
from registrum.model import nested
from registrum.model.calendar import AS_OF
from registrum.model.declarations import Table
from registrum.operators.frames import union_all, unpivot_where
from registrum.sources.dataset import open_tables

Cases = Iterable[tuple[str, dict[str, str]]]


def _find_invalid_rows(
    spark: SparkSession, data_dir: str, build_cases: Callable[[Table], Cases]
) -> DataFrame:
    """Return the rows matching each table's cases, deduplicating after the filter, not before."""
    tables = open_tables(spark, data_dir)
    violation_dfs = []
    for table in nested.TABLES.values():
        if cases := list(build_cases(table)):
            table_name_sql = f"'{table.name}' AS table_name"
            violations = unpivot_where(
                tables.nested(table.name), [table_name_sql], cases
            )
            violation_dfs.append(
                violations.distinct() if table.at_least_once else violations
            )
    return union_all(violation_dfs)


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null in a required column, and every array or struct that contains one."""

    def build_cases(table: Table) -> Cases:
        for rule in build_row_rules(table, AS_OF):
            if rule.kind == "required":
                output_exprs = {
                    "row_key": key_text_sql(table.key),
                    "column_name": f"'{rule.subject}'",
                }
                yield rule.broken_if, output_exprs

    return _find_invalid_rows(spark, data_dir, build_cases)


def range_violations(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the values outside their declared bounds, including start dates after `as_of`."""

    def build_cases(table: Table) -> Cases:
        for path, field in iter_leaf_fields(table):
            if condition := value_violation_sql("range", field, path, as_of):
                output_exprs = {
                    "row_key": key_text_sql(table.key),
                    "column_name": f"'{path}'",
                    "value_text": f"string({path})",
                }
                yield condition, output_exprs

    return _find_invalid_rows(spark, data_dir, build_cases)


def overlong_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strings that exceed their column's maximum length, measured in code points."""

    def build_cases(table: Table) -> Cases:
        for path, field in iter_leaf_fields(table):
            if condition := value_violation_sql("length", field, path, AS_OF):
                output_exprs = {
                    "row_id": table.key[0],
                    "column_name": f"'{path}'",
                    "text_length": f"length({path})",
                    "max_length": str(field.max_length),
                }
                yield condition, output_exprs

    return _find_invalid_rows(spark, data_dir, build_cases)


def cross_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail a cross-column check, with the name of the violation."""

    def build_cases(table: Table) -> Cases:
        for check in table.cross_checks:
            for violation_name, condition in check.faults.items():
                yield condition, {
                    "row_id": table.key[0],
                    "fault": f"'{violation_name}'",
                }

    return _find_invalid_rows(spark, data_dir, build_cases)


def enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values outside the declared role and status enums, with a row count for each."""

    def build_cases(table: Table) -> Cases:
        for in_lists in (False, True):
            for path, field in iter_leaf_fields(table, in_lists=in_lists):
                if condition := value_violation_sql(
                    "enum", field, "label" if in_lists else path, AS_OF
                ):
                    labels_sql = (
                        f"filter({path}, label -> {condition})"
                        if in_lists
                        else f"array({path})"
                    )
                    output_exprs = {
                        "column_name": f"'{path}'",
                        "row_id": table.key[0],
                        "labels": labels_sql,
                    }
                    yield (
                        f"array_size({labels_sql}) > 0" if in_lists else condition
                    ), output_exprs

    return (
        _find_invalid_rows(spark, data_dir, build_cases)
        .selectExpr("*", "explode(array_distinct(labels)) AS bad_label")
        .groupBy("table_name", "column_name", "bad_label")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(row_id) AS first_row_id"))
    )
