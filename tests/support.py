"""Helpers for building small test datasets and comparing results."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from registrum.jobs import expand_includes
from registrum.model import nested
from registrum.session import HOT_KEY_THRESHOLD_CONF

SKEW_SPLIT_CONF = {
    HOT_KEY_THRESHOLD_CONF: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DAY = datetime(2026, 3, 1)

# Defaults for non-nullable columns that a test row omits. IDs default to 1 or the row number.
_FIELD_DEFAULTS = {
    "password_hash": "made-up",
    "account_role": "STUDENT",
    "course_name": "Course",
    "group_name": "Group",
    "room_number": "1",
    "academic_year": 2026,
    "capacity": 10,
    "fee": Decimal(0),
    **dict.fromkeys(("status", "pay_status"), "PAID"),
    **dict.fromkeys(("is_active", "passed", "admitted"), True),
    **dict.fromkeys(
        ("created_at", "start_at", "paid_at", "taken_at", "exam_date"), DAY
    ),
    **dict.fromkeys(("semester", "version_no", "day_of_week", "pair_no"), 1),
    **dict.fromkeys(
        ("student_id", "student_user_id", "teacher_id", "examiner_teacher_id"), 1
    ),
    **dict.fromkeys(
        ("course_id", "group_id", "classroom_id", "schedule_version_id"), 1
    ),
}


def arrow_type(field) -> pa.DataType:
    if field.members:
        element_type = pa.struct(
            [(member.name, arrow_type(member)) for member in field.members]
        )
    else:
        element_type = {
            "bigint": pa.int64(),
            "smallint": pa.int16(),
            "decimal(10,2)": pa.decimal128(10, 2),
            "string": pa.string(),
            "boolean": pa.bool_(),
            "date": pa.date32(),
            "timestamp_ntz": pa.timestamp("us"),
        }[field.type]
    return pa.list_(element_type) if field.repeated else element_type


def write_export(data_dir: Path, **tables: list[dict]) -> str:
    """Write all nested export tables to Parquet. Omitted tables are written empty."""
    assert tables.keys() <= nested.EXPORT_TABLES.keys()
    for name, table in nested.EXPORT_TABLES.items():
        input_rows = tables.get(name, [])
        assert all(row.keys() <= set(table.columns) for row in input_rows), name
        records = [
            {**_FIELD_DEFAULTS, table.key[0]: i, **row}
            for i, row in enumerate(input_rows, 1)
        ]
        schema = pa.schema([(field.name, arrow_type(field)) for field in table.fields])
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def march_datetime(day: int) -> datetime:
    return datetime(2026, 3, day)


def table(columns: str, *values: tuple) -> list[dict]:
    """Build rows for `write_export`. Shorter tuples omit the trailing columns."""
    return [dict(zip(columns.split(), row)) for row in values]


def csv_lines(**files: list[str]) -> list[dict]:
    """Build `csv_line` rows from files with names such as `student` or `student_2`."""
    return [
        {
            "file_kind": name.rstrip("_0123456789"),
            "file_name": f"{name}.csv",
            "line_text": line,
        }
        for name, lines in files.items()
        for line in lines
    ]


def sql_table(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the export tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in nested.EXPORT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(expand_includes(sql)).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return as_tuples(sql_table(data_dir, sql))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that both tables have the same column names, types and order, and the same rows."""
    schemas = [
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns are {schemas[0]}, not {schemas[1]}"
    actual_rows = as_tuples(actual)
    expected_rows = as_tuples(expected)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not (
        extra or missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"
    assert not ordered or actual_rows == expected_rows, "the rows are in another order"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark, group: str | None = None):
    """Yield a counter, populated on exit, of rows read, shuffled and written by the block's jobs.

    Also record task result bytes (`returned`) and the maximum shuffle records read by a single
    task (`one_task`). If `group` is set, include that job group too, such as a streaming query's.
    """
    sc = spark.sparkContext
    block_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(block_group, "measured")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        job
        for name in {block_group, group or block_group}
        for job in tracker.getJobIdsForGroup(name)
    ]
    for stage_id in {
        stage for job in jobs for stage in tracker.getJobInfo(job).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals["read"] += stage.inputRecords()
        totals["shuffled"] += stage.shuffleWriteRecords()
        totals["written"] += stage.outputRecords()
        totals["writes"] += stage.outputRecords() > 0
        totals["returned"] += stage.resultSize()
        if stage.shuffleReadRecords() > totals["one_task"]:
            totals["one_task"] = max(totals["one_task"], _max_task_input(sc, stage))


def _max_task_input(sc, stage) -> int:
    store = sc._jsc.sc().statusStore()
    tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
    metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
    records_read = (
        m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
    )
    return max(records_read, default=0)


def run_cases_concurrently(request, test, run_case):
    """Submit `run_case` for each selected parametrized case; yield a function to await a result.

    On small inputs Spark overhead dominates, so several concurrent jobs take little longer than one.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(5)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
