"""Skew-aware window aggregates that spread hot keys across multiple tasks."""

from collections.abc import Mapping, Sequence
from enum import Enum
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrum.operators.skew import NO_ROWS, build_hot_key_predicate
from registrum.scratch import materialize

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class WindowFrame(Enum):
    """Window frame boundaries, relative to the current row."""

    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowAggregate(NamedTuple):
    """An aggregate of a SQL expression over a window frame.

    For a row number, use the sum of 1. For the previous or last row, use the max of a struct
    whose leading fields are the ordering columns.
    """

    function: Literal["sum", "min", "max"]
    value: str
    frame: WindowFrame = WindowFrame.SO_FAR


ROW_NUMBER = WindowAggregate("sum", "1")


def windowed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, WindowAggregate],
    *,
    hot: str | None = None,
) -> DataFrame:
    """Add window aggregates per key. `order` must uniquely identify each row within a key.

    Regular keys use a standard window. Hot keys are range-partitioned into evenly sized slices,
    which are aggregated independently and then merged with the totals of other slices. Callers that
    can run `build_hot_key_predicate` on a cheaper input than `rows` should pass its result as `hot`.
    """
    hot = hot or build_hot_key_predicate(rows, keys)
    regular_df = rows.filter(f"NOT ({hot})").withColumns(
        _build_window_columns(keys, order, measures)
    )
    if hot == NO_ROWS:
        return regular_df
    return regular_df.unionByName(
        _aggregate_in_slices(rows.filter(hot), keys, order, measures)
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, WindowAggregate],
) -> DataFrame:
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partial_aggs = sliced.withColumns(
        _build_window_columns(["_slice", *keys], order, measures)
    )
    # Safe to broadcast: only a slice's first and last key can span slices, so there are at most
    # two rows per slice.
    offsets = F.broadcast(_compute_slice_offsets(sliced, keys, measures))
    merge_exprs = [
        (
            f"coalesce(_carried_{name}, {name}) AS {name}"
            if measure.frame is WindowFrame.WHOLE
            else _MERGE_TEMPLATES[measure.function].format(f"_carried_{name}", name)
            + f" AS {name}"
        )
        for name, measure in measures.items()
    ]
    return (
        partial_aggs.withColumn("_part", F.struct("_slice", *keys))
        .join(offsets, "_part", "left")
        .selectExpr(*rows.columns, *merge_exprs)
    )


def _build_window_columns(
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, WindowAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    return {
        name: F.expr(f"{function}({value})").over(window.rowsBetween(*frame.value))
        for name, (function, value, frame) in measures.items()
    }


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute the aggregates to carry into each slice for keys that span multiple slices."""
    slice_totals = sliced.groupBy("_slice", *keys).agg(
        *(F.expr(f"{m.function}({m.value}) AS {name}") for name, m in measures.items())
    )
    offset_measures = {
        f"_carried_{name}": WindowAggregate(
            m.function,
            name,
            WindowFrame.WHOLE if m.frame is WindowFrame.WHOLE else WindowFrame.BEFORE,
        )
        for name, m in measures.items()
    }
    slice_count_measure = {"_slices": WindowAggregate("sum", "1", WindowFrame.WHOLE)}
    return (
        slice_totals.withColumns(
            _build_window_columns(
                keys, ["_slice"], offset_measures | slice_count_measure
            )
        )
        .filter("_slices > 1")
        .select(F.struct("_slice", *keys).alias("_part"), *offset_measures)
    )
