"""Merge accounts and student details from a CSV delivery into the stored tables.

The delivery is read from `csv_dir`, which defaults to `data_dir`.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.calendar import AS_OF
from registrum.model.relational import ACCOUNT
from registrum.operators.joins import anti_join, lookup_join
from registrum.operators.mutations import (
    conform_to_table,
    flag_insert_conflicts,
    update_where,
)
from registrum.operators.ranking import first_per_key, with_global_row_number
from registrum.scratch import materialize
from registrum.sources.csv_files import open_delivery
from registrum.sources.csv_records import IS_VALID
from registrum.sources.dataset import Dataset

log = logging.getLogger(__name__)

_CONTACT_COLUMNS = ("fio", "phone", "email")


def insert_new_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Insert incoming accounts, skipping those whose id or login already exists.

    Each valid record gets the same outcome as if the records were inserted one at a time in line
    order. Existing accounts are never modified.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    records = open_delivery(spark, csv_dir or data_dir, ["account"]).records()
    batch = materialize(records.filter(IS_VALID).select("line_id", *ACCOUNT.columns))
    outcome_sql = "CASE conflict WHEN 0 THEN 'id_taken' WHEN 1 THEN 'login_taken' ELSE 'inserted' END"
    outcomes = flag_insert_conflicts(
        dataset["account"], batch, [["user_id"], ["login"]], order="line_id"
    )
    outcomes = materialize(outcomes.withColumn("outcome", F.expr(outcome_sql)))

    input_count, skipped_count = outcomes.agg(
        F.count("line_id"), F.count("conflict")
    ).first()
    dataset.publish(
        append={"account": outcomes.filter("conflict IS NULL")},
        marks={
            "accounts_offered": input_count,
            "accounts_inserted": input_count - skipped_count,
        },
    )
    log.info(
        "accounts: %d offered, %d inserted", input_count, input_count - skipped_count
    )
    return outcomes.select("line_id", "user_id", "login", "outcome")


def register_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create accounts with generated ids for new students, and student rows that use those ids.

    A student is new if no existing account has their login. The source id is used only as the join
    key to their student record; if there is no such record, only the account is created.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    delivery = open_delivery(spark, csv_dir or data_dir, ["account", "student"])
    applicants = (
        delivery.records("account")
        .filter(f"{IS_VALID} AND role = 'STUDENT'")
        .selectExpr(
            "line_id", "user_id AS file_user_id", "login", "password_hash", "role"
        )
    )
    profiles = (
        delivery.records("student")
        .filter(IS_VALID)
        .selectExpr("line_id", "user_id AS file_user_id", *_CONTACT_COLUMNS)
    )
    new_students = lookup_join(
        anti_join(
            first_per_key(applicants, ["login"], ["line_id"]),
            dataset["account"],
            ["login"],
        ),
        first_per_key(profiles, ["file_user_id"], ["line_id"]).drop("line_id"),
        ["file_user_id"],
    )
    with_ids = with_global_row_number(
        new_students, ["line_id"], "user_id", dataset.next_id("account")
    )
    registered = conform_to_table(
        ACCOUNT, with_ids, as_of, keep=["file_user_id", *_CONTACT_COLUMNS]
    )
    dataset.publish(
        append={"account": registered, "student": registered.filter("fio IS NOT NULL")}
    )
    return registered.select(
        "user_id", "login", "file_user_id", "fio", "is_active", "created_at"
    )


def update_student_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Update only the names and contact details of existing students from the delivery.

    The last valid record per student is applied. Nulls overwrite stored values, but columns omitted
    from the file are left unchanged. The next state is published in both layouts, as `student` and
    as `user_account` with all its columns. Changes that match no student are reported.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    records = open_delivery(spark, csv_dir or data_dir, ["student"]).records()
    details_sql = f"struct({', '.join(_CONTACT_COLUMNS)})"
    valid_records = records.filter(IS_VALID).selectExpr(
        "user_id", "line_id", "omitted", f"{details_sql} AS new"
    )
    changes = materialize(
        first_per_key(valid_records, ["user_id"], [F.desc("line_id")])
    )

    def apply_changes(df: DataFrame, student_condition: str) -> DataFrame:
        values = {
            c: f"IF(array_contains(omitted, '{c}'), {c}, new.{c})"
            for c in _CONTACT_COLUMNS
        }
        joined = df.selectExpr("*", f"{details_sql} AS old").join(
            changes, "user_id", "left"
        )
        updated = update_where(
            joined, f"new IS NOT NULL AND {student_condition}", values
        )
        return updated.selectExpr(
            *df.columns, f"NOT (old <=> {details_sql}) AS changed"
        )

    accounts = apply_changes(dataset.nested("user_account"), "account_role = 'STUDENT'")
    unmatched = changes.join(dataset["student"], "user_id", "left_anti")
    dataset.publish(
        replace={
            "user_account": accounts.drop("changed"),
            "student": apply_changes(dataset["student"], "true").drop("changed"),
        },
        report={
            "unmatched_student_change": unmatched.select("line_id", "user_id", "new.*")
        },
    )
    return accounts.select("user_id", *_CONTACT_COLUMNS, "changed")
