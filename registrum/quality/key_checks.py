"""Cross-row checks: duplicate keys, referential integrity and id counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import key_text_sql
from registrum.model import nested
from registrum.operators.frames import create_literal_df, union_all
from registrum.quality.key_values import (
    create_key_check_session,
    find_orphaned_keys,
    find_duplicate_keys,
)
from registrum.scratch import materialize
from registrum.sources.dataset import KEY_COUNTER, Dataset, open_tables

# Unique constraints that allow only one open or active row at a time.
_SINGLE_ACTIVE = {"enrollment": "student_id", "schedule_version": "is_active"}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and unique key values.

    Double bookings and multiple open or active rows are reported separately by
    `timetable_clashes` and `single_active_violations`.
    """
    tables = open_tables(
        create_key_check_session(open_tables(spark, data_dir)), data_dir
    )
    rules = []
    for table in nested.TABLES.values():
        if table is not nested.SCHEDULE_ITEM:
            excluded_subject = _SINGLE_ACTIVE.get(table.name)
            keys = [
                key
                for key in table.unique_keys
                if not key.each and key.subject != excluded_subject
            ]
            rules.append((table, keys))
    return materialize(
        find_duplicate_keys(tables.nested, rules, tables).drop("subject"), spark
    )


def single_active_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple open enrollments and terms with multiple active versions."""
    tables = open_tables(spark, data_dir)
    active_counts = []
    for name, subject in _SINGLE_ACTIVE.items():
        table = nested.TABLES[name]
        (rule,) = (rule for rule in table.uniques if rule.subject == subject)
        active_counts.append(
            tables.nested(name)
            .filter(rule.where)
            .groupBy(*rule.columns)
            .agg(
                F.lit(name).alias("table_name"),
                F.expr(key_text_sql(rule.columns)).alias("key_value"),
                F.expr("count(*) AS row_count"),
                F.min(*table.key).alias("first_id"),
                F.max(*table.key).alias("last_id"),
            )
            .drop(*rule.columns)
        )
    return union_all(active_counts).filter("row_count > 1")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing parent key and orphan row count for each foreign key violation.

    A foreign key to a student, teacher or staff member must match an account with that exact role.
    """
    tables = open_tables(
        create_key_check_session(open_tables(spark, data_dir)), data_dir
    )
    orphaned_keys = find_orphaned_keys(tables.nested, nested.TABLES.values(), tables)
    return materialize(orphaned_keys, spark).selectExpr(
        "table_name", "subject", "key_value AS missing_key", "row_count AS orphan_rows"
    )


def table_key_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each table's row count and next available id, and persist them for later inserts.

    Jobs that publish to the same directory then never allocate an id at or below a stored counter,
    even if the row with that id has since been deleted.
    """
    data = Dataset.for_change(spark, data_dir, out_dir)
    tables = [table for table in nested.TABLES.values() if len(table.key) == 1]
    ids = union_all(
        data.nested(table.name).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key[0]} AS id"
        )
        for table in tables
    )
    zero_counts = create_literal_df(
        spark, [(t.name, 0) for t in tables], "table_name string, count bigint"
    )
    counters = (
        union_all([ids.groupBy("table_name", "id").count(), zero_counts])
        .groupBy("table_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(id) AS id_count"),
            F.expr("max(id) AS max_id"),
            F.expr("coalesce(max(id) + 1, 1) AS next_id"),
        )
    )
    return data.publish(replace={KEY_COUNTER: counters})[KEY_COUNTER]
