"""Deletes that apply the model's foreign key rules: cascade, set null or restrict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.changes.any_table import delete_rows
from registrum.functions.text import concat_sorted_distinct
from registrum.model import nested, relational
from registrum.operators.deletes import DeletePlan
from registrum.operators.frames import union_all, unpivot_where
from registrum.operators.joins import anti_join
from registrum.operators.mutations import Condition, delete_where
from registrum.sources.dataset import Dataset, open_tables

# Foreign key columns that block deleting the referenced account, and the account's own arrays.
_ACCOUNT_COLUMNS = {
    "teacher_course": ("teacher_id",),
    "study_group": ("curator_staff_id", "curator_teacher_id"),
    "enrollment": ("student_id",),
    "schedule_item": ("teacher_id",),
    "payment": ("student_id", "teacher_id", "accepted_by_staff_user_id"),
    "entrance_exam": ("student_user_id",),
    "exam_grade": ("student_user_id", "examiner_teacher_id"),
}
_ACCOUNT_ARRAY_COLUMNS = ("workslots", "acks")


def delete_audit_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    condition: Condition = "log_id = 1 OR action_name = 'error'",
) -> DataFrame:
    """Delete audit log entries that match a condition, then publish the log and read it back.

    The condition uses the output column names. Entries for which it evaluates to null are kept.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    entries = dataset["audit_log"].withColumn("action_name", F.col("action"))
    dataset.publish(
        replace={"audit_log": delete_where(entries, condition).drop("action_name")}
    )
    return dataset["audit_log"].withColumnRenamed("action", "action_name")


def delete_schedule_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    condition: Condition = "NOT is_active",
) -> DataFrame:
    """Delete schedule versions, cascading to lessons and acknowledgements; return the change log.

    An entrance exam that references a deleted lesson is kept, with its foreign key set to null.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    plan = delete_rows(dataset, "schedule_version", condition)

    change_logs = []
    for effect, rows_by_table in {
        "deleted": plan.deleted,
        "set_null": plan.cleared,
    }.items():
        for name, df in rows_by_table.items():
            key = relational.TABLES[name].key
            entries = df.selectExpr(
                f"'{name}' AS table_name",
                f"{key[-1]} AS row_id",
                "cause.schedule_version_id",
                f"'{effect}' AS effect",
            )
            change_logs.append(entries.distinct() if len(key) > 1 else entries)
    return union_all(change_logs)


def delete_unused_courses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete courses that have no study group, unless a foreign key restricts the delete.

    Deletes cascade to prerequisite links in both directions. Every course is returned as kept,
    blocked or deleted, with the number of links removed and its remaining prerequisites.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    courses = dataset["course"].select("course_id")
    plan = delete_rows(
        dataset, "course", anti_join(courses, dataset["study_group"], ["course_id"])
    )

    deleted_links = plan.deleted["course_prereq"].selectExpr(
        "course_id", "true AS lost"
    )
    return (
        union_all(
            [
                courses,
                _get_delete_outcomes(plan, "course"),
                deleted_links,
                dataset["course_prereq"],
            ]
        )
        .groupBy("course_id")
        .agg(
            F.expr("coalesce(max(outcome), 'kept') AS outcome"),
            F.expr("count(lost) AS links_removed"),
            concat_sorted_distinct("prereq_course_id", ",").alias("prerequisites"),
        )
    )


def delete_unused_programs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete programs that have no study group, cascading to their course and teacher links.

    A program referenced by a certificate is blocked. Every program is returned as kept, blocked or
    deleted, with the number of courses unlinked from it.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    programs = dataset["program"].select("program_id")
    unused = anti_join(programs, dataset["study_group"], ["program_id"])
    plan = delete_rows(dataset, "program", unused)

    deleted_links = (
        plan.deleted["program_course"].select("program_id", "course_id").distinct()
    )
    return (
        union_all([programs, _get_delete_outcomes(plan, "program"), deleted_links])
        .groupBy("program_id")
        .agg(
            F.expr("coalesce(max(outcome), 'kept') AS outcome"),
            F.expr("count(course_id) AS courses_released"),
        )
    )


def delete_invalid_grades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    condition: Condition = f"NOT ({relational.VALID_SCORE})",
) -> DataFrame:
    """Delete exam grades with invalid scores, except those referenced by a retake.

    Their certificates are kept, with `grade_id` set to null. Returns every grade that matched or
    has a certificate, with its outcome and the certificate's foreign key after the delete.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    certificates = dataset["certificate"].filter("grade_id IS NOT NULL")
    plan = delete_rows(dataset, "exam_grade", condition)

    certificate_links = certificates.selectExpr(
        "grade_id", "certificate_number", "grade_id AS link"
    )
    return (
        _get_delete_outcomes(plan, "exam_grade")
        .join(certificate_links, "grade_id", "full")
        .selectExpr(
            "grade_id",
            "coalesce(outcome, 'kept') AS outcome",
            "certificate_number",
            "IF(outcome = 'deleted', NULL, link) AS certificate_grade_id",
        )
    )


def _get_delete_outcomes(plan: DeletePlan, name: str) -> DataFrame:
    """Return the key and outcome (blocked or deleted) of every matched row."""
    key = relational.TABLES[name].key
    outcome_sql = "IF(blocker IS NULL, 'deleted', 'blocked') AS outcome"
    return plan.matched.selectExpr(*key, outcome_sql).distinct()


def account_delete_blockers(
    spark: SparkSession, data_dir: str, *, condition: Condition = "NOT is_active"
) -> DataFrame:
    """Count the rows that would block deleting each matching account, by referencing column.

    An account with no blockers gets one row, with the blocker `none`. No table is modified.
    """
    tables = open_tables(spark, data_dir)
    accounts = tables.nested("user_account").filter(condition)
    references = []
    for name, columns in _ACCOUNT_COLUMNS.items():
        table = nested.TABLES[name]
        df = tables.nested(name)
        if table.at_least_once:
            df = df.select(*dict.fromkeys([*table.key, *columns])).distinct()
        cases = [
            (f"{c} IS NOT NULL", {"user_id": c, "blocker": f"'{name}.{c}'"})
            for c in columns
        ]
        references.append(unpivot_where(df, ["1 AS size"], cases))
    array_cases = [
        (
            f"array_size({c}) > 0",
            {"blocker": f"'user_account.{c}'", "size": f"array_size({c})"},
        )
        for c in _ACCOUNT_ARRAY_COLUMNS
    ]
    blockers = (
        union_all([*references, unpivot_where(accounts, ["user_id"], array_cases)])
        .groupBy("user_id", "blocker")
        .agg(F.expr("sum(size) AS blocking_rows"))
    )
    return accounts.join(blockers, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(blocker, 'none') AS blocker",
        "coalesce(blocking_rows, 0) AS blocking_rows",
    )
