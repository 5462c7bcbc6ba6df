"""Exact counts over overlapping groups, computed without expanding large groups.

Members that belong to exactly the same large groups form an equivalence class. Each large group is
processed as a few classes instead of many individual members.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.operators.joins import (
    with_exists_flag,
    lookup_join,
    semi_join,
    tiled_join,
)
from registrum.scratch import materialize
from registrum.session import get_hot_key_threshold

_PAIR_COLUMNS = ["item_a", "item_b"]
_CLASS_PAIR_COLUMNS = ["class_a", "class_b"]


class _MembershipSplit(NamedTuple):
    """Small-group memberships, each large-group member's class, and each class's large groups."""

    small: DataFrame
    classes: DataFrame
    groups: DataFrame


def count_shared_groups(members: DataFrame, group: str, item: str) -> DataFrame:
    """Count the groups shared by each pair of items, returning `item_a` < `item_b` and `shared`.

    `members` must be unique on (group, item). Every generated pair appears in the result.
    """
    left = members.selectExpr(group, f"{item} AS item_a")
    right = members.selectExpr(group, f"{item} AS item_b")
    pairs = tiled_join(left, right, [group]).filter("item_a < item_b")
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.expr("count(*) AS shared"))


def find_recurring_pairs(members: DataFrame, group: str, item: str) -> DataFrame:
    """Like `count_shared_groups`, but return only pairs that share at least two groups.

    Small groups are expanded into pairs, and large groups only add to their counts. Any other pair
    is generated only if its classes share two large groups, so it always appears in the result.
    """
    recurring_items = members.groupBy(item).count().filter("count > 1").select(item)
    members = materialize(lookup_join(members, recurring_items, [item], "left_semi"))
    if not (split := _split(members, group, item)):
        return count_shared_groups(members, group, item).filter("shared >= 2")

    # The self-join can skip the group with the most classes: classes that share two groups
    # still match on the other one.
    largest_group = (
        split.groups.groupBy(group).count().agg(F.max_by(group, "count")).first()[0]
    )
    other_groups = split.groups.filter(F.col(group) != largest_group)
    class_pairs = tiled_join(
        other_groups.toDF(group, "class_a"),
        other_groups.toDF(group, "class_b"),
        [group],
    )
    class_pairs = materialize(
        class_pairs.groupBy(*_CLASS_PAIR_COLUMNS).agg(F.count("*").alias("large"))
    )

    def filter_by_total_shared(pairs: DataFrame, subtotal_sql: str) -> DataFrame:
        for class_col in _CLASS_PAIR_COLUMNS:
            largest_group_classes = split.groups.filter(
                F.col(group) == largest_group
            ).toDF(group, class_col)
            pairs = with_exists_flag(
                pairs, largest_group_classes, [class_col], f"holds_{class_col}"
            )
        total = F.expr(f"{subtotal_sql} + int(holds_class_a AND holds_class_b)")
        return pairs.withColumn("shared", total).filter("shared >= 2")

    lookups = {
        class_col: split.classes.toDF(item_col, class_col)
        for item_col, class_col in zip(_PAIR_COLUMNS, _CLASS_PAIR_COLUMNS)
    }
    large_pairs = filter_by_total_shared(class_pairs, "large")
    small_pairs = count_shared_groups(split.small, group, item)
    for class_col, classes in lookups.items():
        large_pairs = tiled_join(large_pairs, classes, [class_col])
        small_pairs = small_pairs.join(classes, classes.columns[0], "left")
    small_pairs = filter_by_total_shared(
        lookup_join(small_pairs, class_pairs, _CLASS_PAIR_COLUMNS),
        "shared + coalesce(large, 0)",
    )
    all_pairs = union_all([small_pairs, large_pairs.filter("item_a < item_b")])
    return all_pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))


def count_reachable_members(
    links: DataFrame, members: DataFrame, owner: str, group: str, member: str, name: str
) -> DataFrame:
    """Count the distinct members of all groups linked to each owner.

    Small groups are expanded to their members. Large groups are counted by summing class sizes,
    which avoids a join explosion when a very large group has many owners.
    """
    links = links.distinct()
    if not (split := _split(members, group, member)):
        reachable = links.join(members, group).groupBy(owner)
        return reachable.agg(F.count_distinct(member).alias(name))

    class_links = tiled_join(links, split.groups, [group])
    reachable = materialize(class_links.select(owner, "class").distinct())
    small_group_members = (
        links.join(split.small, group).select(owner, member).distinct()
    )
    extra_members = small_group_members.join(split.classes, member, "left").join(
        reachable, reachable.columns, "left_anti"
    )
    class_counts = lookup_join(
        reachable, split.classes.groupBy("class").count(), ["class"]
    )
    counts = union_all([class_counts, extra_members.selectExpr(owner, "1L AS count")])
    return counts.groupBy(owner).agg(F.sum("count").alias(name))


def filter_overlapping_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return the `pairs` (a, b) that share a value in `left` (a, value) and `right` (b, value).

    For each pair, the side with fewer values is used to probe the other side. The result may
    contain duplicate pairs.
    """
    a, b = pairs.columns
    tagged_dfs = (
        df.withColumn("side", F.lit(side)) for side, df in enumerate((left, right))
    )
    values = materialize(
        union_all(df.toDF("at", "value", "side") for df in tagged_dfs).distinct()
    )
    for side, key in enumerate((a, b)):
        value_counts = (
            values.filter(f"side = {side}")
            .groupBy("at")
            .count()
            .toDF(key, f"{key}_values")
        )
        pairs = lookup_join(pairs, value_counts, [key], "inner")
    oriented = pairs.selectExpr(a, b, f"int({b}_values < {a}_values) AS side")
    oriented = materialize(oriented.withColumn("at", F.expr(f"IF(side = 0, {a}, {b})")))
    probes = tiled_join(oriented, values, ["side", "at"]).selectExpr(
        a, b, "value", "1 - side AS side", f"IF(side = 0, {b}, {a}) AS at"
    )
    return probes.join(values, values.columns, "left_semi").select(a, b)


def _split(members: DataFrame, group: str, member: str) -> _MembershipSplit | None:
    """Assign members of large groups to equivalence classes. Return None if no group is large."""
    size_threshold = math.isqrt(get_hot_key_threshold(members.sparkSession))
    large_groups = (
        members.groupBy(group).count().filter(f"count > {size_threshold}").select(group)
    )
    if large_groups.isEmpty():
        return None
    large_groups = materialize(large_groups)
    member_groups = semi_join(members, large_groups, [group]).groupBy(member)
    member_groups = materialize(
        member_groups.agg(F.sort_array(F.collect_set(group)).alias("groups"))
    )
    class_ids = materialize(
        member_groups.groupBy("groups").agg(F.min(member).alias("class"))
    )
    return _MembershipSplit(
        small=members.join(large_groups, group, "left_anti"),
        classes=materialize(
            member_groups.join(class_ids, "groups").select(member, "class")
        ),
        groups=class_ids.select(F.explode("groups").alias(group), "class"),
    )
