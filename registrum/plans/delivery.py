"""Load a directory of CSV files into eleven typed tables, parent tables first."""

import logging
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.files import HadoopFileSystem
from registrum.functions.csv_values import quoting_error_sql
from registrum.functions.literals import literal
from registrum.model import relational
from registrum.model.delivery import FILE_KINDS, STAGES
from registrum.operators.frames import create_literal_df, union_all
from registrum.operators.mutations import conform_to_table
from registrum.plans.accounting import LineReconciler
from registrum.plans.progress import LoadSettings, LoadProgress, read_load_settings
from registrum.plans.screening import DeliveryValidator
from registrum.session import run_concurrently
from registrum.sources.csv_files import ensure_csv_folder, open_delivery
from registrum.sources.csv_records import (
    FILE_KEY,
    POSITION_COLUMNS,
    Delivery,
    filter_by_kinds,
)
from registrum.sources.store import StagedWrite, Store

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
# Audit tables: line count reconciliation per file, and the outcome of each line.
LINE_ACCOUNT = "line_account"
LINE_OUTCOME = "line_outcome"
# Each loaded student's group, as given in the source files.
DELIVERED_GROUP = "delivered_group"
OUTCOMES = ("unreadable", "invalid", "duplicate", "orphaned", "loaded")


class RejectedRecord(ValueError):
    """Raised when a strict load encounters a record that cannot be loaded."""


def reload_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite a dataset with validated tables from a delivery and return counts by outcome.

    A `csv_line` table is first exported as CSV files under the checkpoint directory. Lines with
    malformed quoting are counted as unreadable.
    """
    csv_dir = ensure_csv_folder(spark, data_dir)
    progress = load_delivery(spark, LoadSettings(csv_dir, strict), out_dir, reset=True)
    return summarize_load(progress.store)


def delivery_line_account(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a delivery and return the line count reconciliation for each file.

    Every physical line is counted as header, empty, loaded or quarantined. Existing contents of
    `out_dir` are overwritten.
    """
    settings = LoadSettings(ensure_csv_folder(spark, data_dir))
    return load_delivery(spark, settings, out_dir, reset=True).store.read(LINE_ACCOUNT)


def salvage_delivery(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of CSV files with malformed quoting and return the outcome of every line.

    A stray quote invalidates only its own line. The result has one row per header, empty line,
    malformed line and record, with its starting line number and line count. For loaded records,
    `row_id` is the first field. With `strict`, malformed quoting fails the stage, while all other
    errors are still quarantined. Existing contents of `out_dir` are overwritten.
    """
    settings = LoadSettings(csv_dir, strict_quotes=strict, trace_lines=True)
    store = load_delivery(spark, settings, out_dir, reset=True).store
    return store.read(LINE_OUTCOME).select(
        *FILE_KEY, *POSITION_COLUMNS, "outcome", "row_id"
    )


def load_delivery(
    spark: SparkSession,
    settings: LoadSettings,
    out_dir: str | None,
    *,
    reset: bool = False,
    student_groups: bool = True,
    on_written: Callable[[str], None] | None = None,
) -> LoadProgress:
    """Load a CSV directory into `out_dir` in six stages, quarantining rejected records.

    With `reset`, all existing contents are removed. Otherwise, a load of the same delivery resumes
    after its last completed stage, and a new delivery is appended. `student_groups` keeps the
    source `group_id` column when the student table is first created.

    Tables are written concurrently and published stage by stage. If `on_written` is given, they are
    written sequentially, and it is called with each table name before that stage is published. A
    stage is published only if the loaded, quarantined, header and empty line counts of each file
    sum to its physical line count. These counts are stored in `LINE_ACCOUNT`.
    """
    if not HadoopFileSystem(spark, str(settings.csv_dir)).exists(str(settings.csv_dir)):
        raise FileNotFoundError(settings.csv_dir)
    store = Store(spark, out_dir)
    delivery = open_delivery(spark, settings.csv_dir)
    progress = LoadProgress(
        store, settings, _check_and_fingerprint_files(delivery), reset
    )
    pending_stages = {
        n: [kind.name for kind in STAGES[n]]
        for n in filter(progress.is_pending, STAGES)
    }
    if not pending_stages:
        log.info("%s is already loaded", settings.csv_dir)
        return progress
    delivery = delivery.only(
        name for names in pending_stages.values() for name in names
    )
    validator = DeliveryValidator(delivery, store, settings.as_of)
    reconciler = LineReconciler(delivery, validator)
    reports = {QUARANTINE: reconciler.quarantined, LINE_ACCOUNT: reconciler.per_file}
    if settings.trace_lines:
        reports[LINE_OUTCOME] = reconciler.per_line
    if "student" in store:
        student_groups = "group_id" in store.columns("student")

    def stage_table(name: str) -> StagedWrite | dict[int, StagedWrite]:
        if name in reports:
            return store.stage_parts(name, reports[name](), "stage", pending_stages)
        if name == DELIVERED_GROUP:
            return store.stage(
                name, validator.accepted(["student"]).select("user_id", "group_id")
            )
        return store.stage(
            name,
            _records_to_table_rows(
                reconciler.loaded(name), name, settings, student_groups
            ),
        )

    tables_by_stage = {
        stage: [*names, *([DELIVERED_GROUP] if "student" in names else [])]
        for stage, names in pending_stages.items()
    }
    tasks = [*reports, *(name for names in tables_by_stage.values() for name in names)]
    writes = (
        (stage_table(task) for task in tasks)
        if on_written
        else run_concurrently(spark, stage_table, tasks)
    )
    with closing(writes):
        report_partitions = {name: next(writes) for name in reports}
        for stage, names in tables_by_stage.items():
            staged = {name: report_partitions[name][stage] for name in reports}
            for name in names:
                staged[name] = next(writes)
                (on_written or log.debug)(name)
            if settings.strict or settings.strict_quotes:
                _raise_on_rejected(
                    staged[QUARANTINE].rows, delivery, stage, settings.strict
                )
            reconciler.check(stage)
            store.publish(append=staged, marks=progress.finishing(stage))
            log.info("stage %d published: %s", stage, ", ".join(pending_stages[stage]))
    return progress


def _records_to_table_rows(
    records: DataFrame, name: str, settings: LoadSettings, student_groups: bool
) -> DataFrame:
    table = relational.TABLES[name]
    if table is relational.PROGRAM_TEACHER:
        records = records.withColumn("price", literal(settings.program_teacher_price))
    return conform_to_table(table, records).drop(
        *([] if student_groups else table.carried)
    )


def _raise_on_rejected(
    rejected: DataFrame, delivery: Delivery, stage: int, fail_on_any: bool
) -> None:
    """Raise on a stage's first quoting error (headers included), or on any error if `fail_on_any`."""
    headers = filter_by_kinds(delivery.headers, STAGES[stage]).selectExpr(
        *FILE_KEY,
        "header_id AS line_id",
        "1L AS line_no",
        "'broken' AS outcome",
        f"{quoting_error_sql('header_text')} AS reason",
    )
    errors = union_all([rejected, headers.filter("reason IS NOT NULL")])
    fatal_errors = errors if fail_on_any else errors.filter("outcome = 'broken'")
    if first_error := fatal_errors.orderBy("file_kind", "line_id").first():
        raise RejectedRecord(
            f"stage {stage}: line {first_error.line_no or first_error.line_id} in {first_error.file_name}"
            f" is {first_error.outcome} ({first_error.reason})"
        )


def resume_load(spark: SparkSession, out_dir: str) -> LoadProgress:
    """Resume the most recent load in `out_dir` with its original settings."""
    return load_delivery(spark, read_load_settings(Store(spark, out_dir)), out_dir)


def summarize_load(store: Store) -> DataFrame:
    """Count records by file kind and outcome, using the written tables and the quarantine."""
    table_names = create_literal_df(
        store.spark, [(name,) for name in FILE_KINDS], "table_name string"
    )
    rejected = store.read(QUARANTINE).selectExpr(
        "file_kind AS table_name",
        "IF(outcome = 'broken', 'unreadable', outcome) AS outcome",
    )
    loaded = [
        store.read(name).selectExpr(f"'{name}' AS table_name", "'loaded' AS outcome")
        for name in FILE_KINDS
    ]
    return (
        union_all([table_names, rejected, *loaded])
        .groupBy("table_name")
        .agg(
            F.expr("count(outcome) AS records"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in OUTCOMES
            ),
        )
    )


def _check_and_fingerprint_files(delivery: Delivery) -> dict[str, str]:
    """Warn about missing or empty files, and return a content fingerprint for each file kind."""
    file_stats = delivery.headers.groupBy("file_kind").agg(
        F.expr("count_if(file_lines = 1) AS bare"),
        F.expr("string(sum(fingerprint)) AS content"),
    )
    stats_by_kind = {row.file_kind: row for row in file_stats.collect()}
    for name in FILE_KINDS:
        if name not in stats_by_kind:
            log.warning("the %s file is missing or empty", name)
        elif stats_by_kind[name].bare:
            log.warning(
                "%d of the %s files hold only a header", stats_by_kind[name].bare, name
            )
    return {name: row.content for name, row in stats_by_kind.items()}
