"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.scratch import materialize
from registrum.session import get_hot_key_threshold, shuffle_partitions


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` many-to-one to a lookup table aggregated to one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, but an aggregate on the join key would reuse its partitioning. Rewriting the key as
    `greatest(k, k)` forces a reshuffle of the small side. This adds no cost if it is broadcast.
    """
    select_exprs = [
        f"greatest({c}, {c}) AS {c}" if c in keys else c for c in lookup_df.columns
    ]
    return df.join(lookup_df.selectExpr(*select_exprs), list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, which may contain duplicate keys."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key has no match in `other`. Keys containing a null never match."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def with_exists_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in `other`."""
    existing_keys = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return lookup_join(df, existing_keys, keys).withColumn(
        name, F.expr(f"{name} IS NOT NULL")
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that spreads keys with high fan-out across tasks.

    AQE detects skew from input sizes, not join output size. Here such keys are salted on both
    sides, splitting their Cartesian product into a grid of bounded tiles that join independently.
    """
    spark = left.sparkSession
    threshold = get_hot_key_threshold(spark)
    tile_size = math.isqrt(threshold)
    grid_sizes = (
        union_all(
            [
                left.selectExpr(*keys, "1 AS _left"),
                right.selectExpr(*keys, "1 AS _right"),
            ]
        )
        .groupBy(*keys)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .filter(f"double(_left) * _right > {threshold}")
        .selectExpr(
            *keys,
            f"ceil(_left / {tile_size}) AS _rows",
            f"ceil(_right / {tile_size}) AS _columns",
        )
    )
    if grid_sizes.isEmpty():
        return left.join(right, list(keys))

    grid_sizes = materialize(grid_sizes)
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_axis: str, replication_axis: str) -> DataFrame:
        tiled = lookup_join(df, grid_sizes, keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_axis}s, 1)) AS {salt_axis}",
            f"explode(sequence(0L, coalesce({replication_axis}s, 1) - 1)) AS {replication_axis}",
        )
        return tiled.repartition(shuffle_partitions(spark), *tile_keys)

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return joined.drop("_row", "_column")
