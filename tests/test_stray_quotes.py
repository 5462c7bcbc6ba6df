"""Tests for parallel CSV quote parsing against a sequential parser, and line count reconciliation.

All input files are synthetic and deliberately malformed.
"""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from registrum.functions import csv_values
from registrum.operators.frames import create_literal_df
from registrum.plans import reload_dataset, salvage_delivery
from registrum.plans.accounting import LINE_COUNT_COLUMNS, LineCountMismatch
from registrum.plans.delivery import (
    LINE_ACCOUNT,
    QUARANTINE,
    RejectedRecord,
    resume_load,
)
from registrum.plans.screening import DeliveryValidator
from registrum.session import overridden
from registrum.sources import csv_files, csv_quotes
from registrum.sources.csv_files import open_delivery, write_raw_lines
from registrum.sources.store import Store
from tests.support import rows
from tests.test_load import write_files

COURSE_HEADER = "course_id,name,direction,hours"


def find_record_end(text: str, pos: int, limit: int) -> int | None:
    """Return the index of the newline ending the record starting at `pos`, or None if malformed."""
    while True:
        if text[pos] == '"':
            field_start = pos = pos + 1
            while pos < len(text) and (text[pos] != '"' or text[pos + 1] == '"'):
                pos += 2 if text[pos] == '"' else 1
            if (
                pos == len(text)
                or pos - field_start > limit
                or text[pos + 1] not in ",\n"
            ):
                return None
        while text[pos] not in ",\n":
            pos += 1
        if text[pos] == "\n":
            return pos
        pos += 1


def read_sequentially(text: str, limit: int) -> list[tuple]:
    """Return each record's first line number, line count, text and whether it is malformed."""
    records, pos, line_no = [], 0, 1
    while pos < len(text):
        end = find_record_end(text, pos, limit)
        record = text[pos : text.index("\n", pos) if end is None else end]
        records.append((line_no, record.count("\n") + 1, record, end is None))
        pos = pos + len(record) + 1
        line_no = line_no + record.count("\n") + 1
    return records


def read_with_spark(spark, csv_dir: Path) -> list[tuple]:
    is_malformed_sql = f"{csv_values.quoting_error_sql('line_text')} IS NOT NULL"
    lines_df = open_delivery(spark, csv_dir, ["course"]).lines
    return rows(
        lines_df, "file_name", "line_no", "line_count", "line_text", is_malformed_sql
    )


@pytest.mark.parametrize("limit", [5, 14, 131_072])
def test_random_quoting_matches_sequential_parser(
    splitting, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(csv_values, "MAX_QUOTED_CHARS", limit)
    rng = random.Random(limit)
    alphabets = (
        ['"', ",", "\n", "я"],
        ['"\n', '",a\n', 'a,"\n', '","\n', '""\n', "🎓🎓\n", "\n"],
    )
    sizes = 3, 9, 40, 13_000
    texts = ["".join(rng.choices(symbols, k=k)) for symbols in alphabets for k in sizes]
    texts += [
        '"\n' * 99 + "x",
        'a,"never\nclosed',
        'closes"\nnothing',
        "no,quotes\n\nat,all",
    ]
    expected = []
    for file_index, text in enumerate(texts):
        name = f"course_{file_index:02}.csv"
        (tmp_path / name).write_text(f"{text}\n", "utf-8")
        expected += [
            (name, *record) for record in read_sequentially(f"{text}\n", limit)
        ]
    assert (
        sum(count > 1 for _, _, count, *_ in expected)
        > 300
        < sum(row[-1] for row in expected)
    )
    with overridden(splitting, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert read_with_spark(splitting, tmp_path) == expected


def test_quoted_field_length_limit_is_inclusive(spark, tmp_path):
    limit = csv_values.MAX_QUOTED_CHARS
    fields = ["я" * limit, ("я" * 1023 + "\n") * (limit // 1024 - 1) + "я" * 1024]
    text = "".join(
        f'1,"{field}{suffix}",2\n' for field in fields for suffix in ("", "!")
    )
    (tmp_path / "course.csv").write_text(text, "utf-8")
    actual = [record[1:] for record in read_with_spark(spark, tmp_path)]
    assert actual == read_sequentially(text, limit)
    assert [(count, is_malformed) for _, count, _, is_malformed in actual[:4]] == [
        (1, False),
        (1, True),
        (128, False),
        (1, True),
    ]


def test_multiline_record_is_bounded_when_every_line_reopens_a_quote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_quotes, "MAX_SPANNED_CHARS", 500)
    files = {
        f"course_{n}": ['0,"stray', *['1,",",2'] * n, '3,stray"'] for n in (10, 99)
    }
    write_files(tmp_path, **files)
    actual = [
        (count, is_malformed)
        for _, _, count, _, is_malformed in read_with_spark(spark, tmp_path)
    ]
    assert actual == [(12, False), (1, True), *[(1, False)] * 100]


def test_multiline_records_are_reassembled_across_part_files(splitting, out_dir):
    lines = ["course_id,name", '1,"a', *"bcdefghijklmnopqrst", 'z"', '2,"stray']
    input_rows = [(i, "course", "c.csv", text) for i, text in enumerate(lines)]
    schema = "line_id bigint, file_kind string, file_name string, line_text string"
    write_raw_lines(create_literal_df(splitting, input_rows, schema), out_dir)
    assert len(list(Path(out_dir).glob("*/*/part-*"))) == 4
    assert [record[1:3] for record in read_with_spark(splitting, out_dir)] == [
        (1, 1),
        (2, 21),
        (23, 1),
    ]


MALFORMED_FILES = {
    "course": [
        COURSE_HEADER,
        '1,SQL,IT,36,"oops',
        '2,"Two,',
        "",
        'lines",IT,36',
        "",
        '3,"Three"x,IT,36',
        '4,5" disks,IT,36',
        '4,"Again',
        '",IT,36',
        "5,None,IT,36",
        "x,Bad,IT,36",
    ],
    "course_prereq": ["course_id,prereq_course_id", "2,1", "2,4"],
}


def test_salvage_reconciles_every_line_of_malformed_delivery(spark, tmp_path, out_dir):
    outcomes_df = salvage_delivery(
        spark, write_files(tmp_path / "csv", **MALFORMED_FILES), out_dir
    )
    assert [row[2:] for row in rows(outcomes_df)] == [
        (1, 1, "header", None),
        (2, 1, "broken", None),
        (3, 3, "loaded", 2),
        (6, 1, "empty", None),
        (7, 1, "broken", None),
        (8, 1, "loaded", 4),
        (9, 2, "duplicate", None),
        (11, 1, "invalid", None),
        (12, 1, "unreadable", None),
        (1, 1, "header", None),
        (2, 1, "orphaned", None),
        (3, 1, "loaded", 2),
    ]
    store = Store(spark, out_dir)
    assert rows(store.read("course"), "name") == [('5" disks',), ("Two,\n\nlines",)]
    assert rows(
        store.read(LINE_ACCOUNT), "file_name", "physical_lines", *LINE_COUNT_COLUMNS
    ) == [
        ("course.csv", 12, 1, 1, 4, 6),
        ("course_prereq.csv", 3, 1, 0, 1, 1),
    ]
    assert rows(store.read(QUARANTINE), "file_name", "line_no", "line_text", "reason")[
        :3
    ] == [
        ("course.csv", 2, '1,SQL,IT,36,"oops', "unclosed_quote"),
        ("course.csv", 7, '3,"Three"x,IT,36', "text_after_quote"),
        ("course.csv", 9, '4,"Again\n",IT,36', "primary_key"),
    ]


def test_strict_salvage_fails_only_on_malformed_quoting(spark, tmp_path, out_dir):
    csv_dir = write_files(
        tmp_path / "csv", **MALFORMED_FILES, account=["user_id", "x"], program=['a,"b']
    )
    with pytest.raises(RejectedRecord, match="stage 3: line 2 in course.csv is broken"):
        salvage_delivery(spark, csv_dir, out_dir, strict=True)
    assert "account" in Store(spark, out_dir) and "course" not in Store(spark, out_dir)

    write_files(tmp_path / "csv", course=[COURSE_HEADER])
    with pytest.raises(
        RejectedRecord, match="stage 4: line 1 in program.csv is broken"
    ):
        resume_load(spark, out_dir)


def test_reload_counts_malformed_line_and_raises_in_strict_mode(spark, tmp_path):
    courses = [
        '1,C1,IT,36,"oops',
        *(f"{i},C{i},IT,36" for i in range(2, 1000)),
        '1000,"a, b",IT,1',
    ]
    csv_dir = write_files(tmp_path / "csv", course=[COURSE_HEADER, *courses])
    summary_df = reload_dataset(spark, csv_dir).filter("records > 0")
    assert rows(summary_df) == [("course", 1000, 1, 0, 0, 0, 999)]
    with pytest.raises(
        RejectedRecord, match=r"line 2 in course.csv is broken \(unclosed_quote\)"
    ):
        reload_dataset(spark, csv_dir, strict=True)


def test_stage_fails_when_reader_drops_a_line(spark, tmp_path, out_dir, monkeypatch):
    original_join = csv_files.join_records
    monkeypatch.setattr(
        csv_files, "join_records", lambda df: original_join(df).filter("line_no != 8")
    )
    with pytest.raises(
        LineCountMismatch, match="course.csv has 12 lines, but 11 are accounted for"
    ):
        reload_dataset(spark, write_files(tmp_path / "csv", **MALFORMED_FILES), out_dir)
    assert "course" not in Store(spark, out_dir)


def test_stage_fails_when_written_rows_differ_from_validated_rows(
    spark, tmp_path, monkeypatch
):
    def accept_with_wrong_file_name(self, kinds):
        return original_accepted(self, kinds).withColumn("file_name", F.lit("other"))

    original_accepted = DeliveryValidator.accepted
    monkeypatch.setattr(DeliveryValidator, "accepted", accept_with_wrong_file_name)
    with pytest.raises(
        LineCountMismatch, match="stage 3: the 1 lines that were written are not the 1"
    ):
        reload_dataset(
            spark, write_files(tmp_path / "csv", course=[COURSE_HEADER, "1,SQL,IT,36"])
        )
