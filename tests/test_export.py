"""Tests for CSV exports, verified with Python's csv module. All people and hashes are synthetic."""

import csv
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from registrum.ingest import export_csv_delivery, exports
from registrum.model.delivery import FILE_KINDS
from registrum.sources.csv_files import EXPORTED
from registrum.sources.store import Store
from tests.support import march_datetime, rows, table


def exported_files(spark, out_dir: str, kind: str) -> list[Path]:
    return sorted(
        (Path(out_dir) / Store(spark, out_dir).marks[EXPORTED] / kind).glob("*.csv")
    )


def test_export_produces_expected_records_and_round_trip_errors(spark, export, out_dir):
    data_dir = export(
        user_account=table(
            "login fio created_at last_login_at",
            ("ann", 'Анна "А", мл.', datetime(2026, 3, 8, 2, 30), None),
            ("", " padded", march_datetime(1), datetime(2026, 3, 1, 9, 0, 0, 500)),
            ("x" * 51, "null", march_datetime(1), None),
        ),
        enrollment=table(
            "student_id group_id start_at end_at",
            (1, 5, march_datetime(2), None),
            (1, 6, march_datetime(2), None),
            (1, 7, march_datetime(1), None),
            (1, 8, march_datetime(3), march_datetime(4)),
        ),
        course=[
            {
                "course_name": "a\rb",
                "prereq_course_ids": [2, None, 2],
                "programs": [None, {"program_id": None, "seq_no": None}],
            }
        ],
        program=table("program_name price", ("two\nlines", Decimal(-5))),
        teacher_course=table("note", ("a, " * 50_000,)),
    )
    common_fields = "made-up,STUDENT,True,2026-03-01 00:00:00"
    assert rows(export_csv_delivery(spark, data_dir, out_dir)) == [
        ("account", "1,ann,made-up,STUDENT,True,2026-03-08 02:30:00,", "same"),
        ("account", f'2,"",{common_fields},2026-03-01 09:00:00', "altered"),
        ("account", f"3,{'x' * 51},{common_fields},", "unreadable"),
        ("course", '1,"a\rb",,', "altered"),
        ("course_prereq", "1,2", "same"),
        ("program", '1,"two\nlines",,-5.00', "same"),
        ("program_course", ",1,", "same"),
        ("student", '1,"Анна ""А"", мл.",6,,', "same"),
        ("student", "2, padded,,,", "altered"),
        ("student", "3,null,,,", "altered"),
        ("teacher_course", f'1,1,,"{"a, " * 50_000}"', "unreadable"),
    ]
    errors_df = Store(spark, out_dir).read(exports.FAULTS_TABLE)
    assert rows(errors_df, "file_kind", "columns_at_fault", "reason") == [
        ("account", "login", "too_large:login"),
        ("account", "login,last_login_at", None),
        ("course", "name", None),
        *[("student", "fio", None)] * 2,
        ("teacher_course", "note", "overlong_field"),
    ]
    teacher_contents = [
        file.read_text() for file in exported_files(spark, out_dir, "teacher")
    ]
    assert teacher_contents == [",".join(FILE_KINDS["teacher"].columns) + "\n"]


def test_exported_files_contain_each_returned_record_exactly_once(
    splitting, export, out_dir
):
    rng = random.Random(3)
    notes = [
        "".join(rng.choices("aя ,\"\\\r\n\t#'\0", k=rng.randrange(5)))
        for _ in range(1500)
    ]
    teacher_courses = table("teacher_id note", *enumerate(notes))
    records = rows(
        export_csv_delivery(
            splitting, export(teacher_course=teacher_courses * 2), out_dir
        )
    )

    exported_text, parsed_rows = "", []
    for file in exported_files(splitting, out_dir, "teacher_course"):
        header, _, body = file.read_bytes().decode().partition("\n")
        assert header == "teacher_id,course_id,tuition_price,note"
        exported_text += body
        with open(file, newline="", encoding="utf-8") as stream:
            parsed_rows += [
                (int(row["teacher_id"]), row["note"]) for row in csv.DictReader(stream)
            ]
    assert sorted(parsed_rows) == list(enumerate(notes))
    assert all(f"\n{text}\n" in f"\n{exported_text}" for _, text, _ in records)
    assert len(exported_text) == sum(len(text) + 1 for _, text, _ in records)
    unchanged_count = sum(
        note == note.strip() != "" and "\r" not in note for note in notes
    )
    assert Counter(row[2] for row in records) == {
        "same": unchanged_count,
        "altered": len(notes) - unchanged_count,
    }
