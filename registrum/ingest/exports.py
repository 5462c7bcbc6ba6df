"""Export the stored data as a CSV delivery and report records that do not round-trip."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions import csv_values as values
from registrum.model.declarations import TIMESTAMP, Table
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import union_all
from registrum.scratch import (
    NO_SUCCESS_MARKER_OPTIONS,
    materialize,
    release,
    short_lived,
)
from registrum.session import run_concurrently
from registrum.sources.csv_files import EXPORTED, open_delivery
from registrum.sources.csv_records import IS_READABLE, per_kind_sql
from registrum.sources.dataset import Tables, open_tables
from registrum.sources.store import Store

log = logging.getLogger(__name__)

FAULTS_TABLE = "export_fault"

# Match the delivery format: preserve whitespace and quote only where needed.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored data as a CSV delivery and return each record's round-trip status.

    Records are deduplicated but written even if invalid, and each student gets the group of their
    latest open enrollment. The files are then read back with the loader, and each record is marked
    `same`, `altered` (e.g. text with surrounding whitespace) or `unreadable`. The latter two are
    published to `export_fault` with the affected columns.

    `out_dir` can be passed to any job that takes a CSV directory. Readers see the previous export,
    if any, until the new one is complete.
    """
    tables = open_tables(spark, data_dir)
    store = Store.apart_from(spark, out_dir, data_dir)
    serialized = union_all(
        _serialize_records(_get_stored_rows(tables, kind), kind)
        for kind in FILE_KINDS.values()
    )
    records = materialize(
        serialized.groupBy("file_kind", "fields").agg(F.bit_or("cut").alias("cut")),
        partition_by=["file_kind"],
    )

    folder = store.fresh_folder("delivery")

    def write_csv(kind: Table) -> None:
        columns = (f"fields[{i}] AS {column}" for i, column in enumerate(kind.columns))
        writer = records.filter(f"file_kind = '{kind.name}'").selectExpr(*columns).write
        writer.options(**_CSV_WRITE_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS).csv(
            f"{store.root}/{folder}/{kind.name}"
        )

    list(run_concurrently(spark, write_csv, FILE_KINDS.values()))
    with short_lived(spark) as retain:
        verified = retain(
            materialize(_verify_round_trip(records, f"{store.root}/{folder}"))
        )
    failures = verified.filter("read_back != 'same'")
    if count := store.publish(
        replace={FAULTS_TABLE: failures}, marks={EXPORTED: folder}
    )[FAULTS_TABLE].count():
        log.warning(
            "%d records do not read back the same; see %s",
            count,
            store.folders(FAULTS_TABLE)[0],
        )
    release(records)
    return verified.select("file_kind", "record_text", "read_back")


def _get_stored_rows(tables: Tables, kind: Table) -> DataFrame:
    if kind.name == "student":
        latest_group = F.expr(
            "max_by(group_id, struct(start_at, enrollment_id)) AS group_id"
        )
        open_enrollments = tables["student_group_enrollment"].filter("end_at IS NULL")
        groups = open_enrollments.groupBy(F.col("student_id").alias("user_id")).agg(
            latest_group
        )
        return tables["student"].drop("group_id").join(groups, "user_id", "left")
    if kind.name == "program_course" and tables.is_nested("course"):
        return tables.nested("course").selectExpr(
            "course_id", "inline(array_compact(programs))"
        )
    return tables[kind.name]


def _format_fields_sql(kind: Table) -> str:
    return f"array({', '.join(values.format_value_sql(f.name, f.type) for f in kind.fields)})"


def _serialize_records(df: DataFrame, kind: Table) -> DataFrame:
    """Serialize each row to `fields`, with a `cut` bitmask that flags truncated timestamps."""
    truncation_bits = (
        f"IF(contains(string({field.name}), '.'), {1 << position}, 0)"
        for position, field in enumerate(kind.fields)
        if field.type == TIMESTAMP
    )
    truncation_mask = " + ".join(["0", *truncation_bits])
    return df.selectExpr(
        f"'{kind.name}' AS file_kind",
        f"{_format_fields_sql(kind)} AS fields",
        f"{truncation_mask} AS cut",
    )


def _verify_round_trip(records: DataFrame, csv_dir: str) -> DataFrame:
    """Compare exported records with those the loader reads back, joining on a hash of the text."""
    kinds = FILE_KINDS.values()
    loaded = open_delivery(records.sparkSession, csv_dir).records()
    read_back = loaded.selectExpr(
        "file_kind",
        "sha2(line_text, 256) AS digest",
        f"{per_kind_sql(kinds, _format_fields_sql)} AS read",
        f"IF({IS_READABLE}, NULL, reason) AS reason",
    )
    quoted_fields = f"transform(fields, field -> {values.quote_sql('field')})"
    written = records.selectExpr(
        "*", f"array_join({quoted_fields}, ',', '') AS record_text"
    ).withColumn("digest", F.sha2(F.regexp_replace("record_text", "\r\n?", "\n"), 256))

    # A record can only be unmatched if one of its quoted fields exceeds the length limit.
    is_too_long = (
        f"{values.quoting_error_sql(values.quote_sql('fields[i]'))} IS NOT NULL"
    )
    is_changed = (
        "read IS NOT NULL AND (NOT (read[i] <=> fields[i]) OR bit_get(cut, i) = 1)"
    )
    column_names = per_kind_sql(
        kinds, lambda kind: f"array({', '.join(map(repr, kind.columns))})"
    )
    failed_columns = f"filter({column_names}, (_, i) -> {is_too_long} OR {is_changed})"
    return (
        written.join(read_back.distinct(), ["file_kind", "digest"], "left")
        .selectExpr(
            "file_kind",
            "record_text",
            f"array_join({failed_columns}, ',') AS columns_at_fault",
            "IF(read IS NULL, 'overlong_field', reason) AS reason",
        )
        .selectExpr(
            "*",
            """CASE WHEN reason IS NOT NULL THEN 'unreadable'
                    WHEN columns_at_fault != '' THEN 'altered'
                    ELSE 'same' END AS read_back""",
        )
    )
