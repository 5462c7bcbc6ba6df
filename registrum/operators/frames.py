"""Helpers for creating, combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Build a balanced tree, since every union re-analyzes the plans of all its inputs.
    left = union_all(dfs[: len(dfs) // 2])
    right = union_all(dfs[len(dfs) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(struct_type)
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def evaluate_once(
    df: DataFrame, keep_columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select `keep_columns` and expensive SQL expressions, evaluating each once per row.

    Predicate pushdown copies a projected expression into every filter pushed below the projection.
    Filters on a generator's output cannot be pushed down, so a single-row generator prevents this.
    """
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr(*keep_columns, f"inline(array(named_struct({struct_args})))")


def unpivot_where(
    df: DataFrame,
    keep_columns: Sequence[str],
    cases: Sequence[tuple[str, Mapping[str, str | int]]],
) -> DataFrame:
    """Unpivot each input row into one output row per matching case.

    A case is a SQL condition and the columns to add; columns it omits are null. The input is
    scanned once regardless of the number of cases, and rows that match none are filtered out first.
    """
    column_names = dict.fromkeys(name for _, columns in cases for name in columns)
    case_structs = [
        f"named_struct('_met', {condition}, "
        + ", ".join(f"'{name}', {columns.get(name, 'NULL')}" for name in column_names)
        + ")"
        for condition, columns in cases
    ]
    return (
        df.filter(" OR ".join(f"({condition})" for condition, _ in cases))
        .selectExpr(*keep_columns, f"inline(array({', '.join(case_structs)}))")
        .filter("_met")
        .drop("_met")
    )
