"""Tests for streaming output under out-of-order data, restarts and replayed batches."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from registrum.model.relational import AUDIT_LOG, EXAM_GRADE, PAYMENT, SCHEDULE_ITEM
from registrum.operators.frames import create_literal_df
from registrum.sources.dataset import open_tables
from registrum.sources.store import Store
from registrum.streaming import sink, stream_daily_revenue
from registrum.streaming.clashes import CLASH_FLAG, keep_clash_flags, read_clash_flags
from registrum.streaming.grades import (
    GRADE_QUARANTINE,
    PRINTABLE_CERTIFICATE,
    keep_certificates,
)
from registrum.streaming.payments import (
    DAILY_REVENUE,
    ENROLLMENT_PAYMENT,
    keep_daily_revenue,
    keep_enrollment_payments,
)
from registrum.streaming.sessions import AUDIT_SESSION, keep_sessions, read_sessions
from registrum.streaming.students import (
    DELIVERED_STUDENT,
    STUDENT_QUARANTINE,
    keep_students,
)
from tests.support import measured, rows

NOON = datetime(2026, 3, 1, 12)


def run_once(spark, writer) -> int:
    """Process all available input and return the number of rows the query read from files."""
    query = writer.trigger(availableNow=True).start()
    with measured(spark, query.runId) as metrics:
        query.awaitTermination()
    return metrics["read"]


class StreamHarness:
    """Run a streaming job on a source directory, restarting the query for each delivery."""

    def __init__(self, spark, tmp_path, schema, keep):
        self.spark = spark
        self.schema = schema
        self.keep = keep
        self.folder = str(tmp_path / "feed")
        self.out_dir = str(tmp_path / "out")

    def deliver(self, records: list[tuple]) -> Store:
        if records:
            create_literal_df(self.spark, records, self.schema).write.mode(
                "append"
            ).parquet(self.folder)
        stream_df = self.spark.readStream.schema(self.schema).parquet(self.folder)
        writer = self.keep(stream_df, Store(self.spark, self.out_dir))
        self.rows_read = run_once(self.spark, writer)
        return Store(self.spark, self.out_dir)


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    def make_payment(payment_id: int) -> tuple:
        return payment_id, 1, 1, 1, 10, NOON.isoformat(), "PAID", None

    def publish_and_crash(store, **changes):
        original_publish(store, **changes)
        raise RuntimeError("crashed before Spark recorded the batch")

    harness = StreamHarness(spark, tmp_path, PAYMENT.schema, keep_daily_revenue)
    original_publish = Store.publish
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_and_crash)
        harness.deliver([make_payment(1), make_payment(2)])
    assert harness.deliver([]).version == 1
    store = harness.deliver([make_payment(2), make_payment(3)])
    assert rows(DAILY_REVENUE.read(store)) == [(NOON.date(), "PAID", 3, 3, 30)]


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def entries(*minutes: int) -> list[tuple]:
    return [(minute, 1, None, None, at(minute).isoformat()) for minute in minutes]


def test_late_entries_merge_sessions_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "COMPACT_AFTER", 2)
    harness = StreamHarness(spark, tmp_path, AUDIT_LOG.schema, keep_sessions)
    assert read_sessions(harness.deliver(entries(0, 60, 91))).count() == 3
    merged_df = read_sessions(harness.deliver(entries(30, 0)))
    assert rows(merged_df) == [(1, at(0), at(60), 3), (1, at(91), at(91), 1)]
    assert len(harness.deliver(entries(-30)).folders(AUDIT_SESSION.name)) == 2
    store = harness.deliver(entries(61))
    assert rows(read_sessions(store)) == [(1, at(-30), at(91), 6)]
    assert len(store.folders(AUDIT_SESSION.name)) == 1


def test_sessions_stay_separate_across_daylight_saving_gap(spark, tmp_path):
    dst_entries = [
        (hour, 1, None, None, f"2026-03-08T0{hour}:10:00") for hour in (2, 3)
    ]
    store = StreamHarness(spark, tmp_path, AUDIT_LOG.schema, keep_sessions).deliver(
        dst_entries
    )
    assert rows(read_sessions(store), "entry_count") == [(1,), (1,)]


def test_session_is_extended_days_after_its_start(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, AUDIT_LOG.schema, keep_sessions)
    harness.deliver(entries(0))
    harness.deliver(entries(*range(30, 9000, 30)))
    assert rows(read_sessions(harness.deliver(entries(9000)))) == [
        (1, at(0), at(9000), 301)
    ]


def test_rows_read_for_late_entry_do_not_scale_with_history(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, AUDIT_LOG.schema, keep_sessions)
    now = 10**6
    read_counts = []
    for minute, hours in enumerate([range(100, 600), range(600, 5100)]):
        harness.deliver(entries(*(60 * hour for hour in hours)))
        store = harness.deliver(entries(minute, now + minute))
        read_counts.append(harness.rows_read)
    extended_df = read_sessions(store).filter("entry_count > 1")
    assert rows(extended_df) == [(1, at(0), at(1), 2), (1, at(now), at(now + 1), 2)]
    assert 0 < read_counts[0] < 50 and read_counts[1] < read_counts[0] + 10


def test_last_file_by_name_takes_precedence_despite_arriving_first(
    spark, tmp_path, out_dir
):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, text in {
        "student_2.csv": "fio,user_id,group_id\nNew,1,5\n",
        "student_1.csv": "user_id,fio,group_id,phone\nx,Bad,1,\n1,Old,4,007\n2,Only,4,\n",
    }.items():
        (csv_dir / name).write_text(text)
        writer = keep_students(
            spark.readStream.text(str(csv_dir)), Store(spark, out_dir)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    store = Store(spark, out_dir)
    students = rows(
        DELIVERED_STUDENT.read(store), "user_id", "fio", "phone", "record_count"
    )
    assert students == [(1, "New", None, 2), (2, "Only", None, 1)]
    assert rows(STUDENT_QUARANTINE.read(store), "line_text") == [("x,Bad,1,",)]


def test_replay_runs_every_batch_and_restores_spark_session(spark, export, out_dir):
    original_conf = dict(spark.conf.getAll)
    revenue_df = stream_daily_revenue(
        spark, export(payment=[{}] * 9), out_dir, batches=4
    )
    assert rows(revenue_df, "payment_count") == [(9,)]
    assert Store(spark, out_dir).marks == {"daily_revenue_batch": 3}
    assert not spark.streams.active and dict(spark.conf.getAll) == original_conf


def test_late_lower_id_becomes_booking_holder_without_full_scan(
    spark, tmp_path, monkeypatch
):
    def make_lesson(lesson_id: int, room_id: int) -> tuple:
        return lesson_id, 1, 1, 1, lesson_id, lesson_id, 1, room_id

    monkeypatch.setattr(sink, "COMPACT_AFTER", 2)
    harness = StreamHarness(spark, tmp_path, SCHEDULE_ITEM.schema, keep_clash_flags)
    history = [make_lesson(i, i) for i in range(100, 5100)]
    assert rows(read_clash_flags(harness.deliver([make_lesson(5, 1), *history]))) == []
    assert rows(read_clash_flags(harness.deliver([make_lesson(3, 1)]))) == [
        (5, "room", 1, 3)
    ]
    store = harness.deliver(
        [make_lesson(9, 1), make_lesson(2, 1), make_lesson(7, 100), make_lesson(6, 100)]
    )
    assert rows(
        read_clash_flags(store), "schedule_item_id", "resource_id", "holder_item_id"
    ) == [
        (3, 1, 2),
        (5, 1, 2),
        (7, 100, 6),
        (9, 1, 2),
        (100, 100, 6),
    ]
    assert 0 < harness.rows_read < 500 and len(store.folders(CLASH_FLAG.name)) == 2


def test_late_passing_grades_get_one_certificate_each_without_full_scan(
    spark, tmp_path, export
):
    def make_grade(
        grade_id: int, student_id: int = 1, course_id: int = 1, passed: bool = True
    ) -> tuple:
        return grade_id, student_id, course_id, 1, NOON.isoformat(), 90, passed

    certified_grades = [
        {"certificate": {"certificate_number": f"CERT-{i:06d}"}}
        for i in range(10, 5010)
    ]
    data_dir = export(
        user_account=[{"fio": "Берг"}] * 5000, course=[{}], exam_grade=certified_grades
    )
    build_writer = partial(keep_certificates, tables=open_tables(spark, data_dir))
    harness = StreamHarness(spark, tmp_path, EXAM_GRADE.schema, build_writer)
    harness.deliver([make_grade(9)])
    late_grades = [
        make_grade(9),
        make_grade(1),
        make_grade(10),
        make_grade(2, -1),
        make_grade(3, 1, 2),
        make_grade(4, passed=False),
    ]
    store = harness.deliver(late_grades)
    assert rows(PRINTABLE_CERTIFICATE.read(store)) == [
        (1, "CERT-000001", 1, "Берг", "Course", NOON),
        (9, "CERT-000009", 1, "Берг", "Course", NOON),
    ]
    quarantined = rows(GRADE_QUARANTINE.read(store), "grade_id", "reason")
    assert quarantined == [(2, "no_student_name"), (3, "unknown_course")]
    assert 0 < harness.rows_read < 500


def test_ingesting_small_file_does_not_scan_stored_students(spark, tmp_path, out_dir):
    (tmp_path / "csv").mkdir()
    for name, row_count in {"student_2.csv": 5000, "student_1.csv": 1}.items():
        records = "".join(f"{i},{name},1\n" for i in range(row_count))
        (tmp_path / "csv" / name).write_text(f"user_id,fio,group_id\n{records}")
        lines_df = spark.readStream.text(str(tmp_path / "csv"))
        rows_read = run_once(spark, keep_students(lines_df, Store(spark, out_dir)))
    student_df = DELIVERED_STUDENT.read(Store(spark, out_dir)).filter("user_id = 0")
    assert (
        rows(student_df, "fio", "record_count") == [("student_2.csv", 2)]
        and 0 < rows_read < 500
    )


def test_late_payment_scans_only_nearby_weeks(spark, tmp_path):
    def build_writer(events_df, store):
        enrollments_df = events_df.filter("status IS NULL").selectExpr(
            "id AS enrollment_id", "student_id", "1L AS group_id", "at AS start_at"
        )
        payments_df = events_df.selectExpr(
            "*", "id AS payment_id", "1L AS course_id", "at AS paid_at"
        )
        groups_df = spark.sql("SELECT 1L AS group_id, 1L AS course_id")
        return keep_enrollment_payments(
            enrollments_df, payments_df.drop("at"), store, groups_df
        )

    def make_event(
        event_id: int, student_id: int, days: float, status: str | None = None
    ) -> tuple:
        return event_id, student_id, (NOON + timedelta(days)).isoformat(), status

    schema = "id long, student_id long, at timestamp_ntz, status string"
    harness = StreamHarness(spark, tmp_path, schema, build_writer)
    history_size = 600_000
    event_time_sql = f"TIMESTAMP_NTZ '{NOON}' + make_dt_interval(100, 0, int(id)) AS at"
    history_df = spark.range(10, history_size).selectExpr(
        "id", "id AS student_id", event_time_sql
    )
    history_df.selectExpr("*", "'PAID' AS status").write.parquet(harness.folder)
    harness.deliver(
        [
            make_event(1, 1, 0),
            make_event(2, 2, 0),
            make_event(3, 3, 0),
            make_event(1, 1, 5, "PAID"),
        ]
    )
    late_payments = [
        make_event(2, 1, -30, "PAID"),
        make_event(3, 2, 30, "PAID"),
        make_event(4, 3, 30.001, "PAID"),
    ]
    store = harness.deliver(
        [*late_payments, make_event(5, 3, 0, "REFUND"), make_event(4, 4, 1000)]
    )
    matches = rows(
        ENROLLMENT_PAYMENT.read(store), "enrollment_id", "payment_id", "unpaid"
    )
    assert matches == [(1, 2, False), (2, 3, False), (3, None, True), (4, None, True)]
    assert 0 < harness.rows_read < history_size / 10
