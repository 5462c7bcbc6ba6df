"""Generate a small dataset with frequent data quality violations of every type.

All data is synthetic, including the names, the password hashes and the deliberately corrupted
CSV values. Low cardinality makes ties and key collisions likely, and ids are skewed so that one
hot key per entity accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from registrum.model.delivery import FILE_KINDS

LARGEST_ID = 2**63 - 1
TEACHERS = [1, 2, 3, 4, 5, 6]
STAFF = [7, 8, 9]
STUDENTS = [*range(10, 135), -4]
COURSES = [*range(1, 25), -2]
GROUPS = list(range(1, 41))
TERMS = [
    (2026, 1),
    (2025, 1),
    (2025, 2),
    (2024, 2),
    (2026, 2),
    (2026, 3),
    (2027, 1),
    (2027, 2),
]
NAMES = [
    "Ёлкина Анна",
    "Елкина Анна",
    " Берг Лев ",
    "берг лев",
    "Zed 🎓",
    "",
    "я" * 151,
    None,
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def id_of(self, known_ids):
        """Return a known id, or occasionally a wrong-role or nonexistent one."""
        invalid_ids = [1, 7, 10, -77, LARGEST_ID]
        return (
            self.skewed(known_ids) if self.random() < 0.9 else self.choice(invalid_ids)
        )

    def maybe(self, value, probability=0.88):
        return value if self.random() < probability else None

    def moment(self):
        offset = timedelta(microseconds=self.choice([0, 0, 1, 7_200_000_000]))
        return (
            datetime(2025, 9, 9) + timedelta(days=15 * self.randrange(-8, 22)) + offset
        )

    def money(self):
        amounts = ["100.00", "100.00", "4500.50", "0", "-0.01", "99999999.99", "7.77"]
        return Decimal(self.choice(amounts))

    def label(self, *allowed_values):
        invalid_values = ["paid", "PAID ", "SEEN"]
        return (
            self.skewed(allowed_values)
            if self.random() < 0.9
            else self.choice(invalid_values)
        )

    def struct(self, **members):
        return self.maybe(
            {name: self.maybe(value, 0.95) for name, value in members.items()}, 0.95
        )

    def list_of(self, item_factory, max_length):
        return self.maybe([item_factory() for _ in range(self.randint(0, max_length))])

    def with_copies(self, rows):
        return rows + [self.skewed(rows) for _ in range(len(rows) // 5)]

    def term(self):
        return dict(zip(("academic_year", "semester"), self.skewed(TERMS)))

    def slot(self):
        return {
            "day_of_week": self.skewed([2, *range(9)]),
            "pair_no": self.skewed([1, *range(8)]),
        }


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all nested tables with rows in random order."""
    rng = _RandomDataGenerator(seed)
    student_ids = STUDENTS[:20] + STUDENTS[-1:]
    course_ids = COURSES[:10] + COURSES[-1:]
    teacher_course_pairs = {
        (rng.id_of(TEACHERS), rng.id_of(COURSES[:8] + [12])) for _ in range(40)
    }
    tables = {
        "user_account": [
            _account(rng, user_id) for user_id in TEACHERS + STAFF + STUDENTS
        ],
        "course": [_course(rng, course_id) for course_id in COURSES],
        "teacher_course": rng.with_copies(
            [
                {
                    "teacher_id": teacher_id,
                    "course_id": course_id,
                    "tuition_price": rng.maybe(rng.money()),
                    "note": rng.maybe("note", 0.5),
                }
                for teacher_id, course_id in sorted(teacher_course_pairs)
            ]
        ),
        "study_group": [
            {
                "group_id": group_id,
                "group_name": rng.choice(
                    [f"G{group_id}", f"G{group_id}", "G1", "g" * 51]
                ),
                **rng.term(),
                "capacity": rng.choice([10, 10, 10, 2, 5, 0, -3, 45]),
                "course_id": rng.id_of(course_ids),
                "program_id": rng.maybe(rng.choice([1, 2, 99]), 0.3),
                "curator_staff_id": rng.maybe(rng.id_of(STAFF), 0.5),
                "curator_teacher_id": rng.maybe(rng.id_of(TEACHERS), 0.5),
            }
            for group_id in GROUPS
        ],
        "enrollment": [
            {
                "enrollment_id": 3 * i,
                "student_id": rng.id_of(student_ids),
                "group_id": rng.id_of(GROUPS[:35]),
                "start_at": rng.moment(),
                "end_at": rng.maybe(rng.moment(), 0.5),
            }
            for i in range(220)
        ],
        "classroom": [
            {"classroom_id": i, "room_number": room_number, "capacity": capacity}
            for i, (room_number, capacity) in enumerate(
                [("1", 0), ("1", 5), ("2", 10), ("1", 12), ("x" * 21, 10), ("3", -1)], 1
            )
        ],
        "schedule_version": [
            {
                "schedule_version_id": i,
                "academic_year": year,
                "semester": semester,
                "version_no": rng.choice([1, 1, 2, 3, 0]),
                "is_active": i in (1, 3, 4, 5, 6),
                "created_at": rng.moment(),
            }
            for i, (year, semester) in enumerate(
                [TERMS[k] for k in (0, 0, 1, 1, 2, 3, 4, 5, 0)], 1
            )
        ],
        "schedule_item": [
            {
                "schedule_item_id": i,
                "schedule_version_id": rng.id_of(range(1, 9)),
                **rng.slot(),
                "group_id": rng.id_of(GROUPS),
                "teacher_id": rng.id_of(TEACHERS[:5]),
                "course_id": rng.id_of(course_ids),
                "classroom_id": rng.id_of(range(1, 6)),
            }
            for i in range(5, 305)
        ],
        "payment": rng.with_copies(
            [
                {
                    "payment_id": i,
                    "student_id": rng.id_of(student_ids),
                    "teacher_id": rng.id_of(TEACHERS),
                    "course_id": rng.id_of(course_ids + [13]),
                    "price": rng.maybe(rng.money()),
                    "paid_at": rng.moment(),
                    "status": rng.label("PAID", "PAID", "PAID", "CANCELED", "REFUND"),
                    "accepted_by_staff_user_id": rng.maybe(rng.id_of(STAFF), 0.6),
                }
                for i in range(-2, 200)
            ]
        ),
        "entrance_exam": [
            {
                "entrance_exam_id": i,
                "student_user_id": rng.id_of(student_ids),
                "course_id": rng.id_of(course_ids),
                "schedule_item_id": rng.maybe(rng.randrange(320), 0.7),
                "taken_at": rng.moment(),
                "grade_value": rng.maybe(rng.randint(-5, 105)),
                "passed": rng.random() < 0.8,
                "admitted": rng.random() < 0.8,
                "fee": rng.money(),
                "pay_status": rng.label("PAID", "UNPAID", "NOT_REQUIRED"),
                "paid_at": rng.maybe(rng.moment(), 0.7),
            }
            for i in range(90)
        ],
        "exam_grade": rng.with_copies(
            [
                _attempt(rng, i, student_ids, course_ids)
                for i in (*range(-3, 240), 1234567)
            ]
        ),
        "events": rng.with_copies(
            [
                {
                    "event_id": rng.randrange(120),
                    "ts": rng.maybe(
                        datetime(2026, 3, 8)
                        + timedelta(minutes=15 * rng.randrange(100))
                        + timedelta(microseconds=rng.randrange(2))
                    ),
                    "user_id": rng.maybe(rng.skewed([1, 2, 3, 4])),
                    "event_type": rng.choice(["error", "Error", "view", None]),
                    "props": rng.maybe("{}"),
                }
                for _ in range(200)
            ]
        ),
        "csv_line": _delivery(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    # Add applicants with no enrollment history to compete for the available seats.
    tables["entrance_exam"] += [
        exam_attempt
        | {"entrance_exam_id": 100 + i, "student_user_id": STUDENTS[30 + i % 40]}
        for i, exam_attempt in enumerate(tables["entrance_exam"])
    ]
    return tables | _program_tables(rng)


def _program_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    program_ids = range(2, 15)
    program_teacher_pairs = {
        (rng.id_of(program_ids), rng.id_of(TEACHERS)) for _ in range(30)
    }
    return {
        "program": [
            {
                "program_id": program_id,
                "program_name": rng.choice([f"u{program_id}", "П", "п" * 121, None]),
                "direction": rng.maybe("007"),
                "price": rng.maybe(rng.money()),
            }
            for program_id in program_ids
        ],
        "program_teacher": rng.with_copies(
            [
                {
                    "program_id": program,
                    "teacher_id": teacher,
                    "price": rng.maybe(rng.money()),
                }
                for program, teacher in sorted(program_teacher_pairs)
            ]
        ),
        "paper_certificate": [
            {
                "certificate_number": rng.choice(
                    [f"CERT-{i:06d}", "A", "a", "C" * 31, None]
                ),
                "issued_at": rng.moment(),
                "student_user_id": rng.id_of(STUDENTS[:20]),
                "course_id": rng.maybe(rng.id_of(COURSES), 0.6),
                "program_id": rng.maybe(rng.id_of(program_ids), 0.4),
                "grade_id": rng.maybe(rng.randrange(30), 0.3),
            }
            for i in range(40)
        ],
    }


def _account(rng: _RandomDataGenerator, user_id: int) -> dict:
    role = (
        "TEACHER" if user_id in TEACHERS else "ADMIN" if user_id in STAFF else "STUDENT"
    )
    has_arrays = 0 < user_id <= 11

    def generate_ack():
        status = rng.label("REJECTED", "SEEN", "APPROVED")
        return rng.struct(schedule_version_id=rng.id_of(range(1, 9)), status=status)

    def generate_workslot():
        return rng.struct(**rng.term(), **rng.slot())

    return {
        "user_id": user_id,
        "login": rng.maybe(rng.choice([f"u{user_id}", f"u{user_id}", "U10", "l" * 51])),
        "account_role": role.lower() if user_id in (5, 12) else role,
        "is_active": rng.random() < 0.6,
        "created_at": rng.moment(),
        "last_login_at": rng.maybe(rng.moment()),
        "fio": rng.choice(NAMES),
        "phone": rng.choice(["+7 000", "0" * 31, None]),
        "email": rng.choice(
            ["a@example.test", " A@Example.test", f"u{user_id}@a.test", None]
        ),
        "staff_position": rng.maybe("Кассир", 0.5),
        "qualification": rng.maybe(rng.choice(["Senior", "Lead"])),
        "work_start_date": rng.maybe(
            rng.choice([date(2026, 7, 1), date(2026, 7, 2)]), 0.5
        ),
        "workslots": rng.list_of(generate_workslot, 14) if has_arrays else None,
        "acks": rng.list_of(generate_ack, 6) if has_arrays else None,
    }


def _course(rng: _RandomDataGenerator, course_id: int) -> dict:
    def generate_program_entry():
        return rng.struct(program_id=rng.skewed(range(1, 12)), seq_no=rng.randrange(4))

    return {
        "course_id": course_id,
        "course_name": rng.choice([f"Курс {course_id}", "Курс 1", "к" * 151]),
        "direction": rng.choice(["Языки", "языки", "IT", "—", None]),
        "course_hours": rng.maybe(rng.choice([24, 36, 72, 0, -8])),
        "prereq_course_ids": rng.list_of(
            lambda: rng.maybe(rng.choice([*COURSES, 404])), 4
        ),
        "programs": rng.list_of(generate_program_entry, 2),
    }


def _attempt(
    rng: _RandomDataGenerator,
    grade_id: int,
    student_ids: list[int],
    course_ids: list[int],
) -> dict:
    retake = rng.struct(
        attempt_no=rng.randrange(3),
        is_free=False,
        fee=rng.money(),
        pay_status=rng.label("PAID", "UNPAID", "NOT_REQUIRED"),
        paid_at=rng.maybe(rng.moment(), 0.6),
    )
    cert_numbers = [
        f"CERT-{grade_id:06d}",
        f"CERT-{grade_id + 1:06d}",
        "PROG-000002",
        "C" * 31,
    ]
    certificate = rng.struct(
        certificate_number=rng.skewed(cert_numbers), issued_at=rng.moment()
    )
    return {
        "grade_id": grade_id,
        "student_user_id": rng.id_of(student_ids),
        "course_id": rng.id_of(course_ids),
        "examiner_teacher_id": rng.id_of(TEACHERS),
        "exam_date": rng.moment(),
        "grade_value": rng.maybe(
            rng.choice([0, 33, 57, 59, 60, 85, 85, 100, 101, -7, -999])
        ),
        "passed": rng.random() < 0.5,
        "retake": rng.maybe(retake, 0.3),
        "certificate": rng.maybe(certificate, 0.3),
    }


_BAD_VALUES = {
    "bigint": [
        "76.5",
        "7.",
        "1e3",
        "٣",
        "9223372036854775808",
        "-9223372036854775808",
        "1 2",
    ],
    "smallint": ["32768", "-32768", "0", "x", "11"],
    "decimal(10,2)": [
        "7 250,00",
        ".5",
        "99999999.995",
        "99999999.994",
        "-0.005",
        "-0.004",
        "9" * 45,
    ],
    "date": ["2021-02-29", "2026-7-1", "2026-07-02", "0000-01-01"],
    "timestamp_ntz": ["2026-01-01", "2026-01-01T00:00:00", "2026-01-01 24:00:00"],
    "boolean": ["maybe", "0"],
    "string": ["ё" * 256, 'said "hi", left', "Ａ" * 30 + "🎓", "student"],
}
_FILE_NAMES = ["z 1.csv", "", "выгрузка/" * 40, "50%.csv"]


def _csv_value(rng: _RandomDataGenerator, kind: str, field, row_id: int) -> str:
    if rng.random() < 0.02:
        return rng.choice(["", "NULL", " None ", "nan"])
    if rng.random() < 0.04:
        return rng.choice(_BAD_VALUES[field.type])
    if field.name == ("curator_staff_id" if row_id % 2 else "curator_teacher_id"):
        return ""
    if field.type == "bigint":
        number = row_id if (field.name,) == FILE_KINDS[kind].key else rng.randint(1, 8)
        return rng.choice(["{}", "{}", "{}.0", "+{}", "00{}.00"]).format(number)
    if field.name in ("login", "name", "email"):
        return f"u{rng.randrange(110, 260)}"
    return rng.choice(
        {"role": ["STUDENT", "STUDENT", "TEACHER"], "academic_year": ["2026"]}.get(
            field.name
        )
        or {
            "smallint": ["1", "1.0", "2"],
            "decimal(10,2)": ["100", "10.005", "4500.5", "+0"],
            "date": ["2024-02-29", "2026-07-01"],
            "timestamp_ntz": ["2026-03-08 02:30:00"],
            "boolean": ["True", "y", "1", "no"],
            "string": ["Берг  Лев", "007", "a, b"],
        }[field.type]
    )


def _delivery(rng: _RandomDataGenerator) -> list[dict]:
    """Generate four CSV files per kind, interleaved so line order is independent of file name."""

    def format_csv_line(fields):
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            q if rng.random() < 0.2 or set(f) & set(',"') else f
            for f, q in zip(fields, quoted)
        )

    lines_by_file = {}
    for kind, table_spec in FILE_KINDS.items():
        ids = [*range(1, 31), *range(140, 160)]
        for file_index, row_count in enumerate(
            [70 if kind == "account" else 25, 12, 4, 0]
        ):
            fields = rng.sample(
                table_spec.fields, len(table_spec.fields) - (file_index == 2)
            )
            fields += fields[:1] * (file_index == 1)
            lines = [
                format_csv_line(
                    [field.name for field in fields] + ["surplus, really"] * file_index
                )
            ]
            for i in range(row_count):
                row_id = ids[i % len(ids)] if file_index == 0 else rng.skewed(ids)
                padding = rng.choice(
                    ["", "", "", " ", "\t\N{NO-BREAK SPACE}\N{EM SPACE}"]
                )
                values = [
                    padding + _csv_value(rng, kind, f, row_id) + padding for f in fields
                ]
                field_count = len(fields) + rng.choice([file_index] * 12 + [-1, 4])
                line = format_csv_line((values + ["x"] * 4)[:field_count])
                lines += rng.choice([[line]] * 12 + [[line, line], ["", line]])
            lines_by_file[kind, _FILE_NAMES[file_index]] = lines

    file_keys = [file_key for file_key, lines in lines_by_file.items() for _ in lines]
    rng.shuffle(file_keys)
    return [
        {
            "line_id": 2 * i - 9,
            "file_kind": kind,
            "file_name": file_name,
            "line_text": lines_by_file[kind, file_name].pop(0),
        }
        for i, (kind, file_name) in enumerate(file_keys)
    ]
