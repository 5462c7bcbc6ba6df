"""Tests for migration against hand-computed results. All names and password hashes are fake."""

import json
from datetime import date

import pytest

from registrum.model import relational
from registrum.plans import migrate_stored_history, migration
from registrum.plans.migration import BALANCE, QUARANTINE, MigrationFailed
from registrum.sources.dataset import Dataset, Export
from registrum.sources.store import Store
from tests.support import DAY, rows, table, write_export

SLOT = {"academic_year": 2026, "semester": 1, "day_of_week": 1, "pair_no": 1}
RETAKE = {"attempt_no": 1, "is_free": True, "fee": 0, "pay_status": "PAID"}


def certificate(number: str) -> dict:
    return {"certificate_number": number, "issued_at": DAY}


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("history"),
        user_account=[
            {
                "account_role": "TEACHER",
                "qualification": "Lead",
                "work_start_date": date(2020, 1, 1),
                "login": "teacher",
                "fio": "Берг",
                "workslots": [SLOT | {"pair_no": 2}, None, SLOT, SLOT],
            },
            {"login": "taken", "fio": "Ничей", "account_role": "GUEST"},
            {"login": "taken", "fio": "Яров"},
            {"login": "taken", "fio": "Орлов", "workslots": [SLOT]},
        ],
        course=table(
            "direction course_hours prereq_course_ids", ("IT", 36, [1, None, 9])
        ),
        exam_grade=table(
            "grade_id student_user_id grade_value retake certificate",
            *[(7, 3, 90, RETAKE, certificate("A"))] * 2,
            (8, 4, 90, RETAKE, certificate("B")),
        ),
        paper_certificate=table(
            "certificate_id certificate_number issued_at student_user_id",
            (1, "B", DAY, 3),
            (20, "C", DAY, 3),
            (30, None, DAY, 4),
        ),
        events=table(
            "event_id user_id ts event_type",
            (1, 3, DAY, "b"),
            (1, 1, DAY, "a"),
            (1, None, DAY, "c"),
        ),
    )


@pytest.fixture(scope="module")
def migrated(spark, history, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("migrated") / "out")
    return rows(migrate_stored_history(spark, history, out_dir)), Store(spark, out_dir)


def test_rejections_cascade_and_only_valid_rows_reserve_unique_keys(migrated):
    assert migrated[0] == [
        ("account", 1, "loaded", 1),
        ("account", 2, "invalid", 1),
        ("account", 3, "loaded", 1),
        ("account", 4, "duplicate", 1),
        ("audit_log", 1, "duplicate", 1),
        ("audit_log", 1, "invalid", 1),
        ("audit_log", 1, "loaded", 1),
        ("certificate", 1, "duplicate", 1),
        ("certificate", 7, "duplicate", 1),
        ("certificate", 7, "loaded", 1),
        ("certificate", 8, "orphaned", 1),
        ("certificate", 20, "loaded", 1),
        ("certificate", 30, "invalid", 1),
        ("course", 1, "loaded", 1),
        ("course_prereq", 1, "invalid", 2),
        ("course_prereq", 1, "orphaned", 1),
        ("exam_grade", 7, "duplicate", 1),
        ("exam_grade", 7, "loaded", 1),
        ("exam_grade", 8, "orphaned", 1),
        ("retake", 7, "duplicate", 1),
        ("retake", 7, "loaded", 1),
        ("retake", 8, "orphaned", 1),
        ("student", 3, "loaded", 1),
        ("student", 4, "orphaned", 1),
        ("teacher", 1, "loaded", 1),
        ("teacher_workslot", 1, "duplicate", 1),
        ("teacher_workslot", 1, "invalid", 1),
        ("teacher_workslot", 1, "loaded", 2),
        ("teacher_workslot", 4, "orphaned", 1),
    ]


def test_writes_all_tables_with_expected_schemas_and_ids(migrated):
    store = migrated[1]
    assert all(
        store.columns(name) == t.column_types for name, t in relational.TABLES.items()
    )
    assert rows(store.read("certificate"), "certificate_id", "grade_id") == [
        (20, None),
        (31, 7),
    ]
    assert rows(store.read("retake"), "retake_id", "grade_id", "taken_at") == [
        (1, 7, DAY)
    ]
    assert rows(store.read("teacher_workslot"), "workslot_id", "pair_no") == [
        (1, 1),
        (2, 2),
    ]
    assert rows(store.read("audit_log"), "user_id", "action") == [(1, "a")]
    totals = {name: counts for name, *counts in rows(store.read(BALANCE))}
    assert (len(totals), totals["certificate"], totals["payment"]) == (
        23,
        [6, 2, 4],
        [0, 0, 0],
    )


def test_quarantine_records_row_values_and_all_violated_rules(migrated):
    rejected_df = migrated[1].read(QUARANTINE).filter("table_name = 'certificate'")
    actual = rows(rejected_df, "source_id", "rules", "row_values")
    assert [row[:2] for row in actual] == [
        (1, "unique:certificate_number"),
        (7, "unique:certificate_number"),
        (8, "reference:grade_id,reference:student_user_id"),
        (30, "reference:student_user_id,required:certificate_number"),
    ]
    assert json.loads(actual[-1][2]) == {
        "certificate_id": 30,
        "certificate_number": None,
        "issued_at": "2026-03-01 00:00:00.000000",
        "student_user_id": 4,
        "course_id": 1,
        "program_id": None,
        "grade_id": None,
    }


def test_migration_is_idempotent(spark, history, migrated, out_dir):
    def read_loaded_tables(store: Store) -> dict:
        table_names = {
            name for name, _, outcome, _ in migrated[0] if outcome == "loaded"
        }
        return {name: rows(store.read(name)) for name in table_names}

    outcomes, first_store = migrated
    rerun_df = migrate_stored_history(spark, first_store.root, out_dir)
    assert set(rows(rerun_df, "outcome")) == {("loaded",)}
    assert read_loaded_tables(Store(spark, out_dir)) == read_loaded_tables(first_store)
    assert rows(migrate_stored_history(spark, history, out_dir)) == outcomes
    assert read_loaded_tables(Store(spark, out_dir)) == read_loaded_tables(first_store)


def test_candidate_rows_exclude_columns_of_other_tables(spark, history, monkeypatch):
    widths, materialize = [], migration.materialize

    def materialize_spy(df, **options):
        widths.append(len(df.columns))
        return materialize(df, **options)

    monkeypatch.setattr(migration, "materialize", materialize_spy)
    migration._MigrationCandidates(Export(spark, history), DAY)
    meta_cols = ("source_id", "turn", "broken", "row_no")
    assert max(widths) <= max(len(t.columns) for t in relational.TABLES.values()) + len(
        meta_cols
    )


def test_key_hash_collisions_do_not_change_outcomes(
    spark, history, migrated, monkeypatch
):
    monkeypatch.setattr(migration, "_hash_sql", lambda rule_no, columns: "0L")
    assert rows(migrate_stored_history(spark, history)) == migrated[0]


@pytest.mark.parametrize(
    ("step", "message"),
    [("quarantined", "2 written and 0 quarantined"), ("_duplicates", "login")],
)
def test_nothing_is_published_if_a_check_fails(
    spark, history, out_dir, monkeypatch, step, message
):
    original = getattr(migration._MigrationCandidates, step)
    monkeypatch.setattr(
        migration._MigrationCandidates, step, lambda self: original(self).limit(0)
    )
    with pytest.raises(MigrationFailed, match=message):
        migrate_stored_history(spark, history, out_dir)
    assert Store(spark, out_dir).names == []


def test_candidate_rows_reflect_changes_published_over_an_export(
    spark, history, out_dir
):
    dataset = Dataset.for_change(spark, history, out_dir)
    dataset.publish(
        replace={"teacher_workslot": dataset["teacher_workslot"].filter("pair_no = 2")}
    )
    slots, certificates = (
        migration._read_candidate_rows(dataset, table, DAY)
        for table in (relational.TEACHER_WORKSLOT, relational.CERTIFICATE)
    )
    assert rows(slots, "source_id", "pair_no") == [(1, 2)] and certificates.count() == 6
