"""Row numbering, first and top-k rows per key, and pagination."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrum.operators.windows import ROW_NUMBER, windowed
from registrum.scratch import materialize
from registrum.session import get_hot_key_threshold

Order = Sequence[str | Column]

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_PARTITION_ID_SQL = f"int(shiftright(_place, {_ROW_BITS}))"
_ROW_IN_PARTITION_SQL = f"(_place & {2**_ROW_BITS - 1})"


def with_global_row_number(
    df: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. `order` must uniquely identify each row.

    A global window would sort in a single task. Instead, rows are numbered within each range
    partition, and only the partition sizes are collected to compute offsets.
    The sorted rows are materialized so that the numbering is stable across actions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_sizes = {}
    if len(sorted_df.inputFiles()) > 1:
        partition_sizes = dict(
            sorted_df.groupBy(F.expr(_PARTITION_ID_SQL)).count().collect()
        )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset_sql = f"array({', '.join(f'{n}L' for n in offsets)})[{_PARTITION_ID_SQL if partition_sizes else 0}]"
    return sorted_df.withColumn(
        name, F.expr(f"{offset_sql} + {_ROW_IN_PARTITION_SQL}")
    ).drop("_place")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the first `k` rows per key with a 1-based row number.

    Up to the window group limit threshold, Spark limits each input partition to `k` rows per key
    before the shuffle, so hot keys cause no skew. A larger `k` uses the skew-aware `windowed`.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, row_number).filter(f"{name} <= {k}")
    ranked = windowed(df, keys, order, {name: ROW_NUMBER}).filter(f"{name} <= {k}")
    return ranked.withColumn(name, F.col(name).cast("int"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in the given order."""
    return top_per_key(df, keys, order, 1, "_first").drop("_first")


def page(
    df: DataFrame, order: Order, offset: int, size: int, name: str = "place"
) -> DataFrame:
    """Return `size` sorted rows after skipping `offset`, with their global row numbers.

    Early pages use a top-k to avoid a full sort. Deep pages number all rows and then filter.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    end = offset + size
    if end <= get_hot_key_threshold(df.sparkSession):
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        ranked = df.orderBy(*order).limit(end).withColumn(name, row_number)
    else:
        ranked = with_global_row_number(df, order, name)
    return ranked.filter(f"{name} > {offset} AND {name} <= {end}").orderBy(name)
