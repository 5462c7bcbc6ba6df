"""Reconcile a delivery against the stored data to preview changes before loading it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import key_text_sql
from registrum.model import relational
from registrum.model.declarations import Table
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import create_literal_df, union_all
from registrum.scratch import materialize, release
from registrum.sources.csv_files import open_delivery
from registrum.sources.csv_records import IS_VALID, per_kind_sql
from registrum.sources.dataset import Dataset, Tables

log = logging.getLogger(__name__)

DIFFERENCES_TABLE = "delivery_difference"
OUTCOME_COUNTS_TABLE = "delivery_outcome_count"
_JOIN_KEY = ["file_kind", "row_key"]


def reconcile_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Compare a whole delivery with the stored data to find new rows and changed columns.

    The last valid record for each key is compared with its stored row, using only the columns
    present in its file. Neither side is modified. Every difference is published with both values,
    along with counts of new, changed, unchanged and invalid records per file kind.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    kinds = FILE_KINDS.values()
    records = materialize(
        open_delivery(spark, csv_dir or data_dir)
        .records()
        .selectExpr(
            "file_kind",
            f"{per_kind_sql(kinds, lambda kind: key_text_sql(kind.key))} AS row_key",
            f"struct(line_id, omitted, {per_kind_sql(kinds, _compared_values_sql)} AS texts) AS delivered",
            f"{IS_VALID} AS sound",
        )
    )
    column_names = per_kind_sql(
        kinds,
        lambda kind: f"array({', '.join(map(repr, _get_compared_columns(kind)))})",
    )
    differences_sql = f"""filter(
        transform({column_names}, (name, i) -> struct(
            name AS column_name, stored[i] AS stored_value, delivered.texts[i] AS delivered_value
        )),
        c -> stored IS NOT NULL AND NOT (c.stored_value <=> c.delivered_value)
            AND NOT array_contains(delivered.omitted, c.column_name)
    )"""
    # A single aggregation matches all file kinds to their stored rows and deduplicates keys.
    compared = materialize(
        union_all(
            [
                records.filter("sound"),
                *(_get_stored_rows(dataset, kind) for kind in kinds),
            ]
        )
        .groupBy(*_JOIN_KEY)
        .agg(F.max("delivered").alias("delivered"), F.min("stored").alias("stored"))
        .filter("delivered IS NOT NULL")
        .selectExpr(
            *_JOIN_KEY,
            "delivered.line_id",
            "stored IS NULL AS new",
            f"{differences_sql} AS found",
        )
    )
    result = compared.selectExpr(
        *_JOIN_KEY,
        "line_id",
        "CASE WHEN new THEN 'new' WHEN size(found) > 0 THEN 'changed' ELSE 'same' END AS outcome",
        "array_join(found.column_name, ',') AS changed_columns",
    )

    invalid = records.filter("NOT sound").selectExpr(
        "file_kind", "'unsound' AS outcome"
    )
    declared_kinds = create_literal_df(
        spark, [(name,) for name in FILE_KINDS], "file_kind string"
    )
    count_exprs = (
        f"count_if(outcome = '{o}') AS {o}"
        for o in ("new", "changed", "same", "unsound")
    )
    counts = (
        union_all([declared_kinds, result, invalid])
        .groupBy("file_kind")
        .agg(*map(F.expr, count_exprs))
    )
    differences = compared.selectExpr(*_JOIN_KEY, "line_id", "inline(found)")
    published = dataset.publish(
        replace={DIFFERENCES_TABLE: differences, OUTCOME_COUNTS_TABLE: counts}
    )
    for row in sorted(published[OUTCOME_COUNTS_TABLE].collect()):
        log.info("%s: %d new, %d changed, %d same, %d not sound", *row)
    release(records)
    return result


def _get_compared_columns(kind: Table) -> list[str]:
    """Return the columns shared by a file kind and its table, sorted by code point."""
    return sorted(relational.TABLES[kind.name].column_types.keys() & kind.columns)


def _compared_values_sql(kind: Table) -> str:
    """Cast the compared values to strings, which are equal if and only if the typed values are."""
    return f"array({', '.join(f'string({column})' for column in _get_compared_columns(kind))})"


def _get_stored_rows(tables: Tables, kind: Table) -> DataFrame:
    df = tables[kind.name]
    if kind is relational.PROGRAM_COURSE:
        df = df.groupBy(*kind.key).agg(F.min("seq_no").alias("seq_no"))
    key = key_text_sql(kind.key)
    values = _compared_values_sql(kind)
    return df.selectExpr(
        f"'{kind.name}' AS file_kind", f"{key} AS row_key", f"{values} AS stored"
    )
