"""Tests for the output of change and derivation jobs, on the first run and on reruns."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registrum import changes, derive, quality
from registrum.changes.any_table import delete_rows, insert_rows, update_rows
from registrum.jobs import get_all_jobs
from registrum.model.calendar import AS_OF
from registrum.operators.frames import create_literal_df
from registrum.quality.validation import validate
from registrum.sources.dataset import Dataset, open_tables
from registrum.sources.store import SchemaMismatch, Store
from tests.support import as_tuples, rows, sql_rows

# Each job appends one row per result row to each of the listed tables.
APPENDED_TABLES_BY_JOB = {
    "assign_entrance_exams": ["entrance_exam"],
    "bill_tuition": ["payment"],
    "derive_retakes": ["exam_grade", "retake"],
    "issue_certificates": ["certificate"],
    "issue_program_certificates": ["certificate"],
    "register_students": ["account"],
}


def row_counts(df) -> Counter:
    return Counter(map(repr, as_tuples(df.toArrow())))


@pytest.mark.parametrize("name", APPENDED_TABLES_BY_JOB)
def test_append_preserves_existing_rows(spark, untidy_dir, out_dir, name):
    appended_count = get_all_jobs()[name](spark, untidy_dir, out_dir).count()
    for table in APPENDED_TABLES_BY_JOB[name]:
        before = row_counts(open_tables(spark, untidy_dir)[table])
        after = row_counts(Store(spark, out_dir).read(table))
        assert before <= after and (after - before).total() == appended_count > 0


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir", "empty_dir"])
def test_insert_new_accounts_matches_sequential_inserts(request, spark, out_dir, data):
    data_dir = request.getfixturevalue(data)
    existing = sql_rows(data_dir, "SELECT user_id, login FROM user_account")
    ids = {row[0] for row in existing}
    logins = {row[1] for row in existing}
    expected = []
    batch_sql = """WITH\n-- include sources/csv_records
        SELECT line_id, user_id, login FROM csv_record WHERE file_kind = 'account' AND sound"""
    for line_id, user_id, login in sorted(sql_rows(data_dir, batch_sql)):
        outcome = (
            "id_taken"
            if user_id in ids
            else "login_taken" if login in logins else "inserted"
        )
        expected.append((line_id, user_id, login, outcome))
        if outcome == "inserted":
            ids.add(user_id)
            logins.add(login)

    assert rows(changes.insert_new_accounts(spark, data_dir, out_dir)) == expected
    store = Store(spark, out_dir)
    assert rows(store.read("account"), "user_id") == [(i,) for i in sorted(ids)]
    assert store.marks["accounts_offered"] == len(expected)
    assert store.marks["accounts_inserted"] == len(ids) - len(existing)


def test_delete_schedule_version_cascades_and_nulls_foreign_keys(
    spark, export, out_dir
):
    data_dir = export(
        schedule_version=[{}, {"version_no": 2}],
        user_account=[{"acks": [{"schedule_version_id": v} for v in (1, 2, 9)]}],
        schedule_item=[{"schedule_version_id": v} for v in (1, 2, 9)],
        entrance_exam=[{"schedule_item_id": i} for i in (1, 2, 77)],
    )
    changes.delete_schedule_versions(
        spark, data_dir, out_dir, condition="version_no = 2"
    )
    tables = open_tables(spark, out_dir)
    assert tables.store.version == 1
    assert rows(tables["schedule_version"], "schedule_version_id") == [(1,)]
    assert rows(tables["schedule_item"], "schedule_version_id") == [(1,), (9,)]
    assert rows(tables["schedule_ack"], "schedule_version_id") == [(1,), (9,)]
    assert rows(tables["entrance_exam"], "schedule_item_id") == [(None,), (1,), (77,)]


def test_delete_grades_preserves_certificates_and_does_not_reuse_ids(
    spark, export, out_dir
):
    data_dir = export(
        exam_grade=[
            {"grade_value": 10, "passed": False},
            {"grade_value": 101, "retake": {"attempt_no": 1}},
            {"grade_value": -1, "certificate": {"certificate_number": "A"}},
        ]
    )
    quality.table_key_counters(spark, data_dir, out_dir)
    changes.delete_invalid_grades(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert rows(store.read("exam_grade"), "grade_id") == [(1,), (2,)]
    assert rows(store.read("certificate"), "certificate_number", "grade_id") == [
        ("A", None)
    ]
    assert rows(store.read("blocked_exam_grade_delete")) == [(2, "retake.grade_id")]
    assert rows(derive.derive_retakes(spark, out_dir, out_dir), "grade_id") == [(4,)]


def test_generic_insert_update_and_delete(spark, export, out_dir):
    dataset = Dataset.for_change(
        spark, export(user_account=[{"user_id": 300}]), out_dir
    )
    # The login and password hash are synthetic.
    applicant_df = spark.sql(
        "SELECT 'new' AS login, 'made-up' AS password_hash, 'STUDENT' AS role"
    )
    account_df = insert_rows(dataset, "account", applicant_df)
    assert rows(account_df, "user_id", "is_active", "created_at") == [
        (301, True, AS_OF)
    ]
    insert_rows(dataset, "student", account_df.selectExpr("user_id", "'Берг' AS fio"))
    update_rows(dataset, "student", "user_id = 301", {"fio": "fio || ' Лев'"})
    assert rows(delete_rows(dataset, "account", "user_id = 301").blocked) == [
        (301, "student.user_id")
    ]
    delete_rows(dataset, "student", "fio IS NULL")
    assert rows(open_tables(spark, out_dir)["student"], "user_id", "fio") == [
        (301, "Берг Лев")
    ]


def test_billing_reports_unbilled_students(spark, export, out_dir):
    data_dir = export(
        enrollment=[{"student_id": 31, "group_id": g} for g in (1, 2, 3, 4)],
        study_group=[{}, {}, {}],
        schedule_item=[{"group_id": 1}, {"group_id": 2, "teacher_id": 2}],
        teacher_course=[{"tuition_price": Decimal(0)}],
    )
    bills_df = derive.bill_tuition(
        spark, data_dir, out_dir, as_of=datetime(2027, 1, 1, 12)
    )
    assert rows(bills_df) == [
        (1, 31, 1, 1, 1, 0, datetime(2026, 12, 31, 12), "PAID", None)
    ]
    store = Store(spark, out_dir)
    assert store.read("nonpositive_bill").count() == 1
    assert rows(store.read("unbilled_student"), "group_id", "reason") == [
        (2, "no_price"),
        (3, "no_lesson"),
        (4, "unknown_group"),
    ]


def test_submitted_scores_override_placeholder_scores(spark, export):
    data_dir = export(
        enrollment=[{"student_id": s} for s in (7, 8, 9)], study_group=[{}], course=[{}]
    )
    schema = "student_user_id bigint, course_id bigint, grade_value int"
    scores_df = create_literal_df(spark, [(7, 1, 59), (8, 1, 60)], schema)
    exams_df = derive.assign_entrance_exams(spark, data_dir, scores=scores_df)
    assert rows(exams_df, "student_user_id", "course_id", "admitted") == [
        (7, 1, False),
        (8, 1, True),
    ]


def test_validate_reports_violations_and_rejects_schema_mismatch(
    spark, export, out_dir
):
    data_dir = export(classroom=[{"capacity": 0}])
    report_df, passed = validate(spark, data_dir, out_dir)
    assert rows(report_df.filter("violations > 0")) == [
        ("classroom", "range", "capacity", 1)
    ]
    assert passed is Store(spark, out_dir).marks["validation_passed"] is False
    pq.write_table(
        pa.table({"classroom_id": [1], "capacity": [1]}),
        f"{data_dir}/classroom.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="room_number is missing.*capacity is bigint"
    ):
        validate(spark, data_dir)


def test_update_student_details_is_idempotent(spark, sample_dir, out_dir):
    first_df, second_df = (
        changes.update_student_details(spark, sample_dir, out_dir) for _ in range(2)
    )
    assert rows(second_df.drop("changed")) == rows(first_df.drop("changed"))
    assert (
        first_df.filter("changed").count() and not second_df.filter("changed").count()
    )


def test_nested_column_update_preserves_other_parent_data(spark, untidy_dir, out_dir):
    derive.derive_acknowledgements(spark, untidy_dir, out_dir)
    derive.issue_certificates(spark, untidy_dir, out_dir)
    before = open_tables(spark, untidy_dir)
    after = open_tables(spark, out_dir)

    def assert_unchanged(name: str, ignored_column: str, where: str = "true") -> None:
        after_df, before_df = (
            tables.nested(name).drop(ignored_column) for tables in (after, before)
        )
        assert (
            after_df.count() == before_df.count()
            and before_df.filter(where).exceptAll(after_df).isEmpty()
        )

    assert_unchanged("user_account", ignored_column="acks")
    assert_unchanged("exam_grade", ignored_column="certificate")
    assert_unchanged(
        "exam_grade", ignored_column="", where="certificate.issued_at < '2026-07-01'"
    )
    duplicates = [
        rows(quality.duplicate_keys(spark, data_dir))
        for data_dir in (untidy_dir, out_dir)
    ]
    assert duplicates[0] == duplicates[1]


@pytest.mark.parametrize(
    "columns",
    ["* EXCEPT (price)", "*, 1 AS surplus", "* EXCEPT (price), double(price) AS price"],
)
def test_append_payments_rejects_schema_mismatch(
    spark, export, tmp_path, out_dir, columns
):
    data_dir = export(payment=[{"price": Decimal(5)}])
    batch_dir = f"{tmp_path}/payment.parquet"
    spark.sql(
        f"SELECT {columns} FROM parquet.`{data_dir}/payment.parquet`"
    ).write.parquet(batch_dir)
    with pytest.raises(SchemaMismatch):
        changes.append_payments(spark, data_dir, out_dir, batch_dir=batch_dir)
    with pytest.raises(SchemaMismatch):
        changes.append_payments(spark, str(tmp_path), out_dir)
    assert Store(spark, out_dir).version == 0
    totals_df = changes.append_payments(
        spark, data_dir, out_dir, batch_dir=f"{data_dir}/payment.parquet"
    )
    assert rows(totals_df, "row_count", "payment_count", "price_total") == [(2, 1, 10)]


def test_copied_child_rows_keep_their_ids(spark, export, out_dir):
    grades = [
        {
            "exam_date": datetime(year, 1, 1),
            "certificate": {"certificate_number": number},
        }
        for year, number in ((2026, None), (2025, None), (2026, "A"))
    ]
    data_dir = export(exam_grade=grades)
    columns = ("row_id", "grade_id", "detail")
    partial_df = changes.copy_child_tables(spark, data_dir, out_dir, before_year=2026)
    assert rows(partial_df, *columns) == [(1, 2, None)]
    full_df = changes.copy_child_tables(spark, data_dir, out_dir)
    assert rows(full_df, *columns) == [(1, 2, None), (2, 1, None), (3, 3, "A")]
