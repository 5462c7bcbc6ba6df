"""Audit and profile a delivery to find data quality issues before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.csv_values import split_fields_sql
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import create_literal_df, union_all
from registrum.sources.csv_files import open_delivery
from registrum.sources.csv_records import FILE_KEY

VALUE_STATUSES = ("null", "malformed", "too_large", "good")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every file with its declared columns, and count its empty, short and long lines.

    A record is short or long if it has fewer or more fields than its file's header.
    """
    delivery = open_delivery(spark, data_dir)
    field_count_diff = f"IF(line_text = '', NULL, size({split_fields_sql('line_text')}) - size(header))"
    counts = (
        delivery.body()
        .selectExpr(*FILE_KEY, f"{field_count_diff} AS surplus")
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count(surplus) AS records"),
            F.expr("count_if(surplus IS NULL) AS empty_lines"),
            F.expr("count_if(surplus < 0) AS short_records"),
            F.expr("count_if(surplus > 0) AS long_records"),
        )
    )
    files = delivery.headers.select(*FILE_KEY, "header", "declared", "omitted")
    return files.join(counts, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in counts.columns
            if name not in FILE_KEY
        ),
        "array_join(sort_array(omitted), ',') AS missing_columns",
        "array_join(sort_array(array_except(header, declared)), ',') AS extra_columns",
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, malformed, too large, valid and distinct values of every declared column.

    Distinct counts use parsed values: `76` and `76.0` are the same id, `T` and `yes` the same flag.
    """
    column_key = ["file_kind", "column_name"]
    declared_columns = create_literal_df(
        spark,
        [(kind.name, name, 0) for kind in FILE_KINDS.values() for name in kind.columns],
        "file_kind string, column_name string, count bigint",
    )
    value_counts = (
        open_delivery(spark, data_dir)
        .values()
        .groupBy(*column_key, "verdict", "typed_text")
        .count()
    )
    return (
        union_all([value_counts, declared_columns])
        .groupBy(*column_key)
        .agg(
            F.expr("sum(count) AS records"),
            *(
                F.expr(f"sum(IF(verdict = '{status}', count, 0)) AS {status}_count")
                for status in VALUE_STATUSES
            ),
            F.expr("count(typed_text) AS distinct_count"),
        )
    )


def csv_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that is malformed or too large for its declared type."""
    rejects = (
        open_delivery(spark, data_dir)
        .values()
        .filter("verdict IN ('malformed', 'too_large')")
    )
    return rejects.selectExpr(
        "line_id", "file_kind", "column_name", "value_text", "verdict AS reason"
    )
