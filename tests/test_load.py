"""Tests for staged loads, from CSV files to reports. All names and password hashes are fake."""

import logging
import shutil
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from registrum import cli, reports
from registrum.model import relational
from registrum.plans import load_and_derive_term, reload_dataset
from registrum.plans.delivery import (
    LINE_ACCOUNT,
    QUARANTINE,
    RejectedRecord,
    load_delivery,
    resume_load,
)
from registrum.plans.progress import DeliveryChanged, LoadSettings, read_finished_stages
from registrum.plans.term import TermSettings, load_term
from registrum.quality.validation import validate
from registrum.session import run_concurrently
from registrum.sources.dataset import open_tables
from registrum.sources.store import SchemaMismatch, Store
from tests.support import assert_tables_equal, csv_lines, rows, sql_table

GROUPS_BY_COURSE = {
    1: (7, 8, 10),
    3: (20,),
    5: (14,),
    8: (16,),
    10: (15,),
    14: (1, 2, 12, 19),
    20: (3, 5, 6),
    22: (4, 9, 13, 17),
    23: (11, 18),
}
PROGRAMS = [
    (1, 2, 3, 4),
    (4, 21, 22, 24),
    (14, 15, 16, 17),
    (1, 10, 11, 13),
    (18, 19, 20),
]
ACCOUNT_HEADER = "user_id,login,password_hash,role,is_active,created_at"


def account(user_id: int, role: str = "STUDENT") -> str:
    return f"{user_id},user{user_id},made-up,{role},True,2025-09-01 08:00:00"


def write_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    for kind, lines in files.items():
        (directory / f"{kind}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(directory)


def school(directory: Path) -> str:
    """Write CSVs for teachers 1-50, staff 51-100, and students 101-300 in 20 groups of 10."""
    teachers = range(1, 51)
    staff = range(51, 101)
    students = range(101, 301)
    roles = {"TEACHER": teachers, "ADMIN": staff, "STUDENT": students}
    return write_files(
        directory,
        account=[
            ACCOUNT_HEADER,
            *(account(i, role) for role, ids in roles.items() for i in ids),
        ],
        teacher=[
            "user_id,fio,work_start_date,qualification",
            *(f"{i},Учитель {i},2020-01-01,Lead" for i in teachers),
        ],
        admin_staff=[
            "user_id,fio,position",
            *(f"{i},Сотрудник {i},Кассир" for i in staff),
        ],
        student=[
            "user_id,fio,group_id",
            *(f"{i},Ученик {i},{(i - 91) // 10}" for i in students),
        ],
        course=[
            "course_id,name,direction,hours",
            *(f"{i},Курс {i},IT,36" for i in range(1, 26)),
        ],
        course_prereq=["course_id,prereq_course_id", "2,1"],
        program=[
            "program_id,name,direction,price",
            *(f"{i},П{i},IT,100.0" for i in range(1, 6)),
        ],
        program_course=[
            "program_id,course_id,seq_no",
            *(
                f"{p},{c},{n}"
                for p, ids in enumerate(PROGRAMS, 1)
                for n, c in enumerate(ids, 1)
            ),
        ],
        program_teacher=["program_id,teacher_id,seq_no", "1,1,x"],
        teacher_course=[
            "teacher_id,course_id,tuition_price",
            *(
                f"{t},{c},{5000 + t}"
                for t in teachers
                for c in range(1, 26)
                if (t + c) % 4 == 0
            ),
        ],
        study_group=[
            "group_id,name,academic_year,semester,capacity,course_id,curator_staff_id",
            *(
                f"{g},Г{g},2026,1,10,{c},76.0"
                for c, ids in GROUPS_BY_COURSE.items()
                for g in ids
            ),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load a term with 40 entrance exams and retakes for the first 50 students who fail.

    The first run fails at the grades stage, and the second run completes the load.
    """
    base_dir = tmp_path_factory.mktemp("school")
    load_settings = LoadSettings(school(base_dir / "csv"))
    out_dir = str(base_dir / "out")
    settings = TermSettings(
        rooms=spark.range(18).selectExpr(
            "id AS classroom_id", "string(id) AS room_number", "10S AS capacity"
        ),
        availability=spark.sql(
            "SELECT 1 teacher_id, 2026 academic_year, 1 semester, 7 day_of_week, 9 pair_no"
        ),
        entrance_scores="IF(student_user_id <= 140, 40 + student_user_id % 61, NULL)",
        exam_scores="40 + student_user_id % 61",
        retake_scores="IF(student_user_id <= 253, 70 + student_user_id % 31, NULL)",
    )
    with pytest.raises(Exception, match="no_such_column"):
        load_term(
            spark,
            load_settings,
            out_dir,
            replace(settings, retake_scores="no_such_column"),
        )
    after_failure = Store(spark, out_dir)
    load_term(spark, load_settings, out_dir, settings)
    return out_dir, after_failure


def test_failure_rolls_back_only_the_failed_stage(spark, loaded):
    out_dir, after_failure = loaded
    assert "entrance_exam" in after_failure and "exam_grade" not in after_failure
    final = Store(spark, out_dir)
    assert all(
        final.folders(name) == after_failure.folders(name)
        for name in after_failure.names
    )
    second_run_stages = [
        stage for stage, run in read_finished_stages(final).items() if run == 2
    ]
    assert second_run_stages == ["grades 2026/1", "certificates 2026/1", "audit 2026/1"]


def test_loaded_term_has_expected_records(spark, loaded):
    tables = open_tables(spark, loaded[0])
    expected_counts = {
        "classroom": 18,
        "schedule_version": 1,
        "schedule_item": 40,
        "student_group_enrollment": 200,
        "payment": 200,
        "entrance_exam": 40,
        "exam_grade": 250,
        "retake": 50,
        "certificate": 190,
        "audit_log": 2,
    }
    assert {name: tables[name].count() for name in expected_counts} == expected_counts
    assert tables["entrance_exam"].filter("admitted").count() == 21
    slot_columns = ("teacher_id", "day_of_week", "pair_no")
    scheduled_slots = rows(tables["schedule_item"], *slot_columns)
    assert rows(tables["teacher_workslot"], *slot_columns) == sorted(
        [*scheduled_slots, (1, 7, 9)]
    )
    for name, size in {
        "teacher_workslot": 41,
        "retake": 50,
        "certificate": 190,
    }.items():
        assert rows(tables[name], relational.TABLES[name].serial) == [
            (i + 1,) for i in range(size)
        ]
    for name, table in relational.TABLES.items():
        assert tables.store.columns(name) == table.column_types
    assert rows(tables["program_teacher"]) == [(1, 1, 3000)]


@pytest.mark.parametrize("layout", ["relational", "nested"])
def test_loaded_term_passes_validation(spark, loaded, layout):
    report, passed = validate(spark, loaded[0], layout=layout)
    assert (rows(report.filter("violations > 0")), passed) == ([], True)


def test_validation_detects_injected_violations_in_flat_tables(spark, loaded, tmp_path):
    tables = open_tables(spark, loaded[0])
    certificate_df = tables["certificate"].filter("certificate_id = 1")
    invalid_rows = {
        "certificate": certificate_df.withColumn(
            "program_id", certificate_df.certificate_id + 98
        ),
        "program": spark.sql(
            "SELECT 6L, 'П1', string(NULL), CAST(-1 AS decimal(10,2))"
        ),
        "program_teacher": tables["program_teacher"],
    }

    def write_table(name: str) -> None:
        df = (
            tables[name].union(invalid_rows[name])
            if name in invalid_rows
            else tables[name]
        )
        df.drop(*relational.TABLES[name].carried).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    list(run_concurrently(spark, write_table, relational.TABLES))
    report, passed = validate(spark, str(tmp_path), layout="relational")
    assert not passed and rows(report.filter("violations > 0")) == [
        ("certificate", "cross", "course_id/program_id", 1),
        ("certificate", "reference", "program_id", 1),
        ("certificate", "unique", "certificate_id", 2),
        ("certificate", "unique", "certificate_number", 2),
        ("program", "range", "price", 1),
        ("program", "required", "direction", 1),
        ("program", "unique", "name", 2),
        ("program_teacher", "unique", "program_id/teacher_id", 2),
    ]
    kinds = Counter(kind for (kind,) in rows(report, "rule_kind"))
    assert (kinds["unique"], kinds["reference"], kinds["range"] + kinds["cross"]) == (
        42,
        44,
        25,
    )

    spark.range(1).write.mode("append").parquet(f"{tmp_path}/retake.parquet")
    with pytest.raises(SchemaMismatch, match="retake: id is bigint, not declared"):
        validate(spark, str(tmp_path), layout="relational")


def test_second_delivery_preserves_timetable_and_bills_new_students(
    spark, loaded, tmp_path
):
    out_dir = str(shutil.copytree(loaded[0], tmp_path / "out"))
    csv_dir = write_files(
        tmp_path / "csv",
        account=[ACCOUNT_HEADER, account(301), account(302)],
        course=["course_id,name,direction,hours", "26,Курс без учителя,IT,36"],
        study_group=[
            "group_id,name,academic_year,semester,capacity,course_id,curator_staff_id",
            "21,Г21,2026,1,10,1,76",
            "22,Г22,2026,1,10,26,76",
        ],
        student=["user_id,fio,group_id", "301,Новый,21", "302,Новая,22"],
    )
    after = load_term(spark, LoadSettings(csv_dir), out_dir)
    before = open_tables(spark, loaded[0])
    assert rows(after["payment"], "payment_id", "student_id")[200:] == [(201, 301)]
    assert rows(after.store.read("unbilled_student")) == [(302, 22, "no_teacher")]
    assert Counter(rows(after.store.read("unplaced_lesson"), "group_id", "reason")) == {
        (21, "not_in_published_timetable"): 2,
        (22, "no_teacher"): 2,
    }
    for name in (
        "schedule_item",
        "classroom",
        "teacher_workslot",
        "exam_grade",
        "certificate",
    ):
        assert rows(after[name]) == rows(before[name])


def test_reload_appends_late_arriving_scores(spark, loaded, tmp_path, monkeypatch):
    out_dir = str(shutil.copytree(loaded[0], tmp_path / "out"))
    scores_csv = tmp_path / "scores.csv"
    scores_csv.write_text(
        "course_id,student_user_id,grade_value\n8,253,10\n8,254,60\n8,255,59\n"
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    csv_dir = Store(spark, out_dir).marks["delivery"]
    assert cli.main(["load", csv_dir, out_dir, "--retake-scores", str(scores_csv)]) == 0

    tables = open_tables(spark, out_dir)
    columns = ("student_user_id", "grade_id")
    assert rows(tables["retake"], "retake_id", *columns)[50:] == [
        (51, 254, 251),
        (52, 255, 252),
    ]
    assert rows(tables["certificate"], "certificate_id", *columns)[190:] == [
        (191, 254, 251)
    ]
    assert [tables[name].count() for name in ("payment", "student", "audit_log")] == [
        200,
        200,
        2,
    ]


def test_reports_run_on_loaded_term(spark, loaded):
    outcomes = reports.course_outcomes(spark, loaded[0], term=(2026, 1))
    one_third_pct = Decimal("33.33")
    assert rows(outcomes.drop("course_name", "teachers")) == [
        (1, 30, 3, 100, 0, one_third_pct),
        (3, 10, 1, 100, 0, 0),
        (5, 10, 1, 100, 0, 0),
        (8, 10, 1, 30, 70, 30),
        (10, 10, 1, 100, 0, 70),
        (14, 40, 4, 100, 0, 0),
        (20, 30, 3, 100, 0, one_third_pct),
        (22, 40, 4, 92.5, 7.5, 45),
        (23, 20, 2, 100, 0, 10),
    ]
    matrix = rows(reports.course_cooccurrence_matrix(spark, loaded[0]))
    cells = [row[1:] for row in matrix]
    assert cells == list(zip(*cells)) and sum(map(sum, cells)) == 54
    assert rows(reports.teacher_workload(spark, loaded[0]), "sum(student_count)") == [
        (200,)
    ]
    unfinished = reports.student_profile(spark, loaded[0]).filter(
        "has_unfinished = 'Да'"
    )
    assert rows(unfinished, "student_id") == [(i,) for i in range(254, 264)]
    assert reports.unacknowledged_schedules(spark, loaded[0]).isEmpty()


def test_term_summary_matches_reference_sql(spark, untidy_dir, out_dir):
    summary = load_and_derive_term(spark, untidy_dir, out_dir)
    expected = sql_table(untidy_dir, "-- include plans/derived_term_facts")
    assert_tables_equal(summary.drop("teacher_id", "price").toArrow(), expected)
    offers = rows(open_tables(spark, out_dir)["teacher_course"].drop("note"))
    assert set(
        rows(summary.filter("billed"), "teacher_id", "course_id", "price")
    ) <= set(offers)
    group_teachers = set(rows(summary, "group_id", "teacher_id"))
    assert len(group_teachers) == len(dict(group_teachers))


def test_strict_mode_fails_stage_on_rejected_record(spark, tmp_path, out_dir, caplog):
    csv_dir = write_files(
        tmp_path / "csv",
        account=[ACCOUNT_HEADER, account(1, "ADMIN")],
        admin_staff=["user_id,fio,position", "1,Берг,Кассир", "2,Яров,Кассир"],
        course=["course_id"],
        program=[],
    )
    caplog.set_level(logging.WARNING)
    with pytest.raises(RejectedRecord, match="line 3 in admin_staff.csv is orphaned"):
        load_delivery(spark, LoadSettings(csv_dir, strict=True), out_dir)
    assert Store(spark, out_dir).names == ["account", LINE_ACCOUNT, QUARANTINE]
    assert "the program file is missing or empty" in caplog.text
    assert "1 of the course files hold only a header" in caplog.text
    with pytest.raises(RejectedRecord):
        resume_load(spark, out_dir)

    write_files(tmp_path / "csv", admin_staff=["user_id,fio,position", "1,Берг,Кассир"])
    write_files(tmp_path / "csv", account=[ACCOUNT_HEADER, account(2, "ADMIN")])
    with pytest.raises(DeliveryChanged, match="the account files have changed"):
        resume_load(spark, out_dir)
    write_files(tmp_path / "csv", account=[ACCOUNT_HEADER, account(1, "ADMIN")])
    assert list(read_finished_stages(resume_load(spark, out_dir).store).values()) == [
        1,
        3,
        3,
        3,
        3,
        3,
    ]


def test_new_delivery_appends_unless_reset(spark, tmp_path, out_dir):
    first_dir = write_files(
        tmp_path / "first", account=[ACCOUNT_HEADER, account(1), account(2)]
    )
    second_dir = write_files(
        tmp_path / "second",
        account=[ACCOUNT_HEADER, account(2), account(3)],
        admin_staff=["user_id,fio,position", "1,Берг,Кассир"],
    )

    def load_and_read(csv_dir: str, reset: bool = False) -> tuple:
        store = load_delivery(spark, LoadSettings(csv_dir), out_dir, reset=reset).store
        ids = [
            [i for (i,) in rows(store.read(t), "user_id")]
            for t in ("account", "admin_staff")
        ]
        return *ids, rows(store.read(QUARANTINE), "outcome", "reason")

    assert load_and_read(first_dir) == load_and_read(first_dir) == ([1, 2], [], [])
    assert load_and_read(second_dir) == (
        [1, 2, 3],
        [1],
        [("duplicate", "login,primary_key")],
    )
    assert load_and_read(second_dir, reset=True) == (
        [2, 3],
        [],
        [("orphaned", "user_id")],
    )


def test_changed_file_of_same_size_is_a_new_delivery(spark, tmp_path, out_dir):
    for ids in ((1, 2), (3, 4)):
        csv_dir = write_files(
            tmp_path / "csv", account=[ACCOUNT_HEADER, *map(account, ids)]
        )
        store = load_delivery(spark, LoadSettings(csv_dir), out_dir).store
    assert rows(store.read("account"), "user_id") == [(1,), (2,), (3,), (4,)]


def test_quarantine_preserves_original_file_names(spark, export, out_dir):
    names = ["", "a/b, c+d: 50%.csv", "x" * 300, "счета.csv"]
    lines = [
        line | {"file_name": name}
        for name in names
        for line in csv_lines(account=["user_id", "x"])
    ]
    reload_dataset(spark, export(csv_line=lines), out_dir)
    assert rows(Store(spark, out_dir).read(QUARANTINE), "file_name") == [
        (name,) for name in names
    ]
