"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from registrum import cli
from registrum.jobs import get_all_jobs
from registrum.sources.store import Store
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith(" ")
    ]
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("job", "setting", "value"),
    [
        ("course_outcomes", "term=2026,1", (2026, 1)),
        ("course_cooccurrence_matrix", "courses=None", None),
        ("bill_tuition", "as_of=2027-01-02", datetime(2027, 1, 2)),
        ("bill_tuition", "out_dir=2027", "2027"),
        ("daily_enrollment_headcount", "last_day=2027-01-02", date(2027, 1, 2)),
        ("delete_audit_entries", "condition=log_id = 1", "log_id = 1"),
    ],
)
def test_job_arguments_are_parsed_by_parameter_type(job, setting, value):
    assert list(cli.parse_job_arguments(get_all_jobs()[job], [setting]).values()) == [
        value
    ]


def test_unknown_job_argument_is_rejected():
    with pytest.raises(SystemExit, match="takes term, term_offset, not year"):
        cli.parse_job_arguments(get_all_jobs()["course_outcomes"], ["year=2026"])


def test_run_saves_full_result(spark, export, out_dir):
    data_dir = export(schedule_item=[{"day_of_week": day} for day in (4, 5, 6)])
    assert (
        cli.main(["run", "weekend_lessons", data_dir, "first_day=5", "--save", out_dir])
        == 0
    )
    assert rows(spark.read.parquet(out_dir), "day_of_week") == [(5,), (6,)]


def test_sql_command_queries_relational_tables(spark, export, out_dir):
    data_dir = export(
        course=[{"prereq_course_ids": [2]}, {"course_name": 'The "R", again'}]
    )
    query = (
        "SELECT name FROM course_prereq JOIN course c ON c.course_id = prereq_course_id"
    )
    assert cli.main(["sql", data_dir, query, "--save", out_dir, "--format", "csv"]) == 0
    assert rows(spark.read.text(out_dir)) == [('"The ""R"", again"',), ("name",)]


def test_load_then_validate(spark, tmp_path, export, out_dir, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "course.csv").write_text(
        "course_id,name,direction,hours\n1,SQL,IT,36\n"
    )
    (tmp_path / "rooms.csv").write_text("capacity,room_number,classroom_id\n12,007,5\n")
    options = ["--year", "2027", "--rooms", str(tmp_path / "rooms.csv")]
    assert cli.main(["load", str(tmp_path / "csv"), out_dir, *options]) == 0
    assert rows(Store(spark, out_dir).read("classroom")) == [(1, "007", 12)]
    versions_df = Store(spark, out_dir).read("schedule_version")
    assert rows(versions_df, "academic_year", "semester", "is_active") == [
        (2027, 1, True)
    ]
    assert cli.main(["validate", out_dir, "--layout", "relational"]) == 0
    assert cli.main(["validate", export(classroom=[{"capacity": 0}])]) == 1
    assert capsys.readouterr().out.endswith(
        "passed\nclassroom\trange\tcapacity\t1\nfailed\n"
    )
