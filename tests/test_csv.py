"""Tests for reading CSV text and files. All lines are synthetic; many are deliberately malformed."""

import csv
import io
import random
from datetime import date
from pathlib import Path

from registrum.functions import csv_values
from registrum.operators.frames import create_literal_df
from registrum.session import overridden
from registrum.sources.csv_files import LINES_PER_KIND, open_delivery, write_csv_folder
from registrum.sources.csv_records import LINE_COLUMNS
from tests.support import csv_lines, rows

# (file kind, column, raw field, expected typed value or validation status)
VALUE_CASES = [
    ("account", "user_id", "76.00", "76"),
    ("account", "user_id", "+0076", "76"),
    ("account", "user_id", "9007199254740993.0", "9007199254740993"),
    ("account", "user_id", "9223372036854775808", "too_large"),
    ("account", "user_id", "76.5", "malformed"),
    ("account", "user_id", "1_000", "malformed"),
    ("account", "user_id", "\N{NO-BREAK SPACE}NaN\t", "null"),
    ("account", "is_active", "Y", "true"),
    ("account", "is_active", "maybe", "false"),
    ("account", "created_at", "2026-03-08 02:30:00", "2026-03-08 02:30:00"),
    ("account", "created_at", "2026-03-08 02:30:60", "malformed"),
    ("account", "login", "🎓" * 50, "🎓" * 50),
    ("account", "login", "🎓" * 51, "too_large"),
    ("account", "login", '" say ""a, b"" "', 'say "a, b"'),
    ("course", "hours", "-32768", "-32768"),
    ("course", "hours", "32768", "too_large"),
    ("program", "price", "10.005", "10.01"),
    ("program", "price", "-10.005", "-10.01"),
    ("program", "price", "0." + "4" * 60, "0.44"),
    ("program", "price", "99999999.995", "too_large"),
    ("program", "price", "1e3", "malformed"),
    ("teacher", "work_start_date", "2021-02-29", "malformed"),
    ("teacher", "work_start_date", "1582-10-10", "1582-10-10"),
    ("teacher", "phone", "007", "007"),
]


def test_parses_and_validates_field_values(spark, export):
    files = {
        f"{kind}_{i}": [column, field]
        for i, (kind, column, field, _) in enumerate(VALUE_CASES)
    }
    values_df = open_delivery(spark, export(csv_line=csv_lines(**files))).values()
    parsed = {
        (r.line_id, r.column_name): r.typed_text or r.verdict
        for r in values_df.collect()
    }
    actual = [
        parsed[2 * i + 2, column] for i, (_, column, _, _) in enumerate(VALUE_CASES)
    ]
    assert actual == [expected for *_, expected in VALUE_CASES]


def test_fields_round_trip_through_csv_writer(spark):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('aё, "\\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "x" * 200_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_literal_df(
        spark, enumerate(buffer.getvalue().splitlines()), "n int, line string"
    )
    fields_sql = f"transform({csv_values.split_fields_sql('line')}, f -> {csv_values.unquote_sql('f')})"
    assert rows(lines_df, "n", fields_sql) == list(enumerate(records))


def test_plain_files_preserve_line_order_across_partitions(spark, tmp_path, caplog):
    body = [f"{i},Имя {i},1" for i in range(300)]
    header = "user_id,fio,group_id"
    (tmp_path / "student.csv").write_bytes(
        "\r\n".join([header, *body]).encode("utf-8-sig")
    )
    (tmp_path / "student_2.csv").write_text("fio,group_id,user_id\nLast,2,300\n")
    (tmp_path / "student_notes.csv").write_text("user_id\n999\n")
    (tmp_path / "course").mkdir()
    (tmp_path / "course" / "spring.csv").write_text("course_id\n7\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        delivery = open_delivery(spark, tmp_path)
    offset = 10 * LINES_PER_KIND
    expected = [(offset + i + 2, i) for i in range(300)] + [(offset + 303, 300)]
    assert rows(delivery.records("student"), "line_id", "user_id") == expected
    assert rows(
        delivery.records("course"), "line_id", "file_name", "course_id", "outcome"
    ) == [(3 * LINES_PER_KIND + 2, "course/spring.csv", 7, "invalid")]
    assert caplog.text.count("is ignored") == 1 and "student_notes.csv" in caplog.text


def test_quoted_line_breaks(splitting, tmp_path):
    notes = ['two\nlines, "quoted"', "plain", "gap\n\nbetween", "last\none"]
    with open(tmp_path / "teacher_course.csv", "w", newline="") as file:
        csv.writer(file).writerows([("teacher_id", "note"), *enumerate(notes)])
    original = open_delivery(splitting, tmp_path, ["teacher_course"])
    for delivery in (
        original,
        open_delivery(splitting, write_csv_folder(original), ["teacher_course"]),
    ):
        assert rows(delivery.records(), "teacher_id", "note") == list(enumerate(notes))


def test_delivery_round_trips_through_partitioned_csv(splitting, export):
    body = [f'{i},"a\r, b"' for i in range(9)]
    lines = csv_lines(student=["user_id,fio", *body, ""], course=["x"])
    original = open_delivery(splitting, export(csv_line=lines))
    csv_dir = write_csv_folder(original)
    assert rows(open_delivery(splitting, csv_dir).body(), *LINE_COLUMNS) == rows(
        original.body(), *LINE_COLUMNS
    )
    part_files = list(
        Path(csv_dir.removeprefix("file:")).glob("file_kind=student/*/*/part-*")
    )
    assert len(part_files) == 3
    assert all(
        file.read_text().startswith("_line_id:student.csv,user_id,fio\n")
        for file in part_files
    )
