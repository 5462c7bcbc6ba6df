"""DataFrame transformations shared by multiple operators."""

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from registrum.llm.batches import Batches, map_batches
from registrum.scratch import materialize
from registrum.session import overridden

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and eagerly delete its shuffle files, which can be corpus-sized."""
    with overridden(rows.sparkSession, _DROP_SHUFFLE_FILES):
        return materialize(rows)


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null `key` and deduplicate the rest, keeping the greatest row per key.

    Duplicates are detected by scanning only the key column, and only rows with duplicate keys are
    compared. The `text` column is compared first, if present.
    """
    docs = docs.filter(f"{key} IS NOT NULL")
    duplicate_keys = docs.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return docs
    duplicate_keys = materialize(duplicate_keys)
    sortable_cols = [
        f"`{c}`" for c, dtype in docs.dtypes if not re.search("map<|variant", dtype)
    ]
    sort_key = F.struct(*sorted(sortable_cols, key=lambda column: column != "`text`"))
    duplicate_groups = docs.join(duplicate_keys, key, "left_semi").groupBy(key)
    deduped = duplicate_groups.agg(
        F.max_by(F.struct("*"), sort_key).alias("row")
    ).select("row.*")
    return docs.join(duplicate_keys, key, "left_anti").unionByName(deduped)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with its text as UTF-8 `content`, treating null text as empty."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS content"
        )
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[str | Column], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add inclusive cumulative sums. `sum_cols` maps output names to integer input columns.

    Rows are range-partitioned and sorted, and each partition computes its local cumulative sums.
    Only the per-partition totals are collected to the driver, to offset subsequent partitions.
    `order` must uniquely order the rows, and the input columns must not contain nulls.
    """

    def cumsum_partition(batches: Batches) -> Batches:
        running_totals = dict.fromkeys(sum_cols, 0)
        for batch in filter(len, batches):
            for name, column in sum_cols.items():
                sums = running_totals[name] + np.cumsum(
                    batch[column].to_numpy(), dtype=np.int64
                )
                running_totals[name] = sums[-1]
                batch = batch.append_column(name, pa.array(sums))
            yield batch

    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType(
        [*rows.schema, *(StructField(name, LongType()) for name in sum_cols)]
    )
    result = settle(
        map_batches(sorted_df, cumsum_partition, schema).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    totals_df = result.groupBy("_slice").agg(
        *(F.sum(c).alias(name) for name, c in sum_cols.items())
    )
    totals = {row["_slice"]: row for row in totals_df.collect()}
    for name in sum_cols:
        subtotals = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(subtotals, initial=0)
        )
        result = result.withColumn(
            name, F.expr(f"{name} + array({offsets_sql})[_slice]")
        )
    return result.drop("_slice")
