"""Tests for the distributed operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from registrum.model.calendar import AS_OF
from registrum.model.relational import ACCOUNT
from registrum.operators.frames import create_literal_df
from registrum.operators.joins import lookup_join, tiled_join
from registrum.operators.mutations import (
    conform_to_table,
    flag_insert_conflicts,
    update_where,
)
from registrum.operators.overlaps import count_reachable_members, find_recurring_pairs
from registrum.operators.ranking import with_global_row_number, page, top_per_key
from registrum.operators.skew import (
    ALL_ROWS,
    NO_ROWS,
    build_hot_key_predicate,
    apply_per_key,
)
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)
from registrum.session import HOT_KEY_THRESHOLD_CONF, overridden
from tests.support import measured, physical_plan, rows


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(
        df.select("*", F.spark_partition_id().alias("task")).toArrow()["task"]
    )
    return max(sizes.values()) / sizes.total()


def test_global_row_numbers_are_contiguous_across_partitions(splitting):
    unsorted_df = splitting.range(1000).selectExpr("id * 37 % 1000 AS value")
    numbered_df = with_global_row_number(unsorted_df, [F.desc("value")], "n", start=-3)
    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df, "n", "value") == [(i - 3, 999 - i) for i in range(1000)]


@pytest.mark.parametrize("hot", [None, ALL_ROWS, NO_ROWS])
def test_window_results_are_independent_of_hot_key_predicate(splitting, hot):
    rng = random.Random(1)
    keys = [rng.choice([None, None, None, 1, 1, rng.randrange(40)]) for _ in range(200)]
    data = [(key, i, rng.choice([None, -2, 5, i])) for i, key in enumerate(keys)]
    aggregates = {
        "place": ROW_NUMBER,
        "total": WindowAggregate("sum", "v"),
        "lowest_before": WindowAggregate("min", "v", WindowFrame.BEFORE),
        "highest": WindowAggregate("max", "v", WindowFrame.WHOLE),
        "size": WindowAggregate("sum", "1", WindowFrame.WHOLE),
    }
    df = create_literal_df(splitting, data, "k int, i int, v int")

    def aggregate(func, window_rows):
        values = [v for _, _, v in window_rows if v is not None]
        return func(values) if values else None

    expected = []
    for row in data:
        group = [other for other in data if other[0] == row[0]]
        n = group.index(row)
        results = (
            aggregate(sum, group[: n + 1]),
            aggregate(min, group[:n]),
            aggregate(max, group),
        )
        expected.append((row[1], n + 1, *results, len(group)))
    assert (
        rows(windowed(df, ["k"], ["i"], aggregates, hot=hot), "i", *aggregates)
        == expected
    )


def test_hot_key_is_detected_and_spread_across_partitions(splitting):
    skewed_df = splitting.range(30_000).selectExpr("id", "IF(id % 10 = 0, id, -1) AS k")
    with overridden(
        splitting,
        {HOT_KEY_THRESHOLD_CONF: "2000", "spark.sql.shuffle.partitions": "16"},
    ):
        assert build_hot_key_predicate(skewed_df, ["id"]) == NO_ROWS
        assert rows(
            skewed_df.filter(build_hot_key_predicate(skewed_df, ["k"]))
            .select("k")
            .distinct()
        ) == [(-1,)]
        assert (
            max_partition_share(
                windowed(skewed_df, ["k"], ["id"], {"place": ROW_NUMBER})
            )
            < 0.3
        )


def test_apply_per_key_shuffles_once_without_hot_keys(spark):
    def transform(subset_df, hot):
        ranked_df = windowed(
            subset_df.distinct(), ["k"], ["v"], {"place": ROW_NUMBER}, hot=hot
        )
        return ranked_df.groupBy("k").max("place")

    df = spark.range(100).selectExpr("id % 2 AS k", "id % 10 AS v")
    assert physical_plan(apply_per_key(df, ["k"], transform)).count("Exchange") == 1
    assert rows(apply_per_key(df, ["k"], transform, hot="k = 0")) == [(0, 5), (1, 5)]


def test_lookup_join_allows_aqe_skew_handling(splitting):
    df = splitting.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 50 = 0, id, -1) AS k", "hash(id)"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with overridden(splitting, skew_conf):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in physical_plan(joined_df)


def test_tiled_join_spreads_hot_key_and_matches_inner_join(splitting):
    left = splitting.range(60).selectExpr("IF(id < 50, 0, id) AS k", "id div 2 AS a")
    right = splitting.range(70).selectExpr("IF(id < 55, 0, id) AS k", "id AS b")
    joined_df = tiled_join(left, right, ["k"])
    assert rows(joined_df) == rows(left.join(right, "k"))
    assert max_partition_share(joined_df) < 0.5


def test_pages_are_contiguous_at_shallow_and_deep_offsets(splitting):
    df = splitting.range(9)
    pages = [page(df, [F.desc("id")], offset, 4).collect() for offset in (0, 4, 8)]
    assert [tuple(row) for records in pages for row in records] == [
        (8 - i, i + 1) for i in range(9)
    ]


def test_top_per_key_above_window_limit_threshold(splitting):
    df = splitting.range(2500).selectExpr("id", "id % 2 AS k")
    top_df = top_per_key(df, ["k"], ["id"], 1100, "place")
    assert rows(top_df, "id", "place") == [(i, i // 2 + 1) for i in range(2200)]


def test_insert_conflicts_match_sequential_inserts(spark):
    rng = random.Random(2)
    existing = [(1, "a"), (2, "a"), (3, None)]
    batch = [
        (50, "x"),
        (50, "y"),
        (51, "y"),
        (51, "z"),
        (52, "z"),
        (None, None),
        (None, None),
    ]
    batch += [
        (rng.randrange(25), rng.choice([None, *"abcdefghijklmnop"])) for _ in range(80)
    ]

    seen = [{row[i] for row in existing} for i in range(2)]
    expected = []
    for row_no, row in enumerate(batch):
        conflicts = [
            i for i, value in enumerate(row) if value is not None and value in seen[i]
        ]
        expected.append((row_no, min(conflicts, default=None)))
        if not conflicts:
            for key_values, value in zip(seen, row):
                key_values.add(value)

    numbered_rows = [(i, *row) for i, row in enumerate(batch)]
    flagged_df = flag_insert_conflicts(
        create_literal_df(spark, existing, "id int, login string"),
        create_literal_df(spark, numbered_rows, "n int, id int, login string"),
        [["id"], ["login"]],
        order="n",
    )
    assert rows(flagged_df, "n", "conflict") == expected


@pytest.mark.parametrize("copies", [1, 2])
def test_long_conflict_chain_resolves_in_few_writes(spark, copies):
    links = spark.range(100_000).selectExpr("id AS n", f"id div {copies} AS link")
    chain = links.selectExpr("n", "link div 2 AS a", "(link + 1) div 2 AS b")
    with measured(spark) as metrics:
        flagged_df = flag_insert_conflicts(
            chain.limit(0), chain, [["a"], ["b"]], order="n"
        )
    expected = f"IF(n % {2 * copies} = 0, NULL, 0)"
    assert rows(flagged_df, "count(*)", f"bool_and(conflict <=> {expected})") == [
        (100_000, True)
    ]
    assert metrics["writes"] <= 16


def test_independent_conflict_components_resolve_in_parallel(spark):
    # 200 connected components of 150 rows, in which every row conflicts with the previous two.
    links = spark.range(30_000).selectExpr("id AS n", "id + id div 150 * 3 AS link")
    batch = links.selectExpr(
        "n", *(f"(link + {i}) div 3 AS {key}" for i, key in enumerate("abc"))
    )
    with measured(spark) as metrics:
        flagged_df = flag_insert_conflicts(
            batch.limit(0), batch, [["a"], ["b"], ["c"]], order="n"
        )
    all_match_sql = "bool_and(conflict <=> IF(n % 3 = 0, NULL, 0))"
    assert rows(flagged_df, "count(*)", all_match_sql) == [(30_000, True)]
    assert metrics["writes"] <= 22


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = create_literal_df(spark, [(1, 2), (None, 3), (5, 4)], "a int, b int")
    swapped_df = update_where(df, "a < b", {"a": "b", "b": "a"})
    assert rows(swapped_df) == [(None, 3), (2, 1), (5, 4)]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    df = create_literal_df(spark, [(1, None)], "user_id int, is_active boolean")
    conformed_df = conform_to_table(ACCOUNT, df)
    assert rows(conformed_df, "is_active", "created_at", "last_login_at") == [
        (None, AS_OF, None)
    ]


@pytest.fixture
def memberships():
    rng = random.Random(3)
    random_memberships = {(rng.randrange(1, 15), rng.randrange(25)) for _ in range(60)}
    return sorted(random_memberships | {(0, item) for item in range(20)})


def test_recurring_pair_counts_include_largest_group(splitting, memberships):
    groups = defaultdict(list)
    for group, item in memberships:
        groups[group].append(item)
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(items, 2)
    )
    actual = find_recurring_pairs(
        create_literal_df(splitting, memberships, "g int, m int"), "g", "m"
    )
    assert rows(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_reachable_members_are_deduplicated_across_groups(splitting, memberships):
    links = [
        (owner, group) for owner in range(1, 9) for group in range(owner % 2, 17, owner)
    ]
    reachable = {
        (owner, m) for owner, group in links for g, m in memberships if g == group
    }
    counts_df = count_reachable_members(
        create_literal_df(splitting, links, "o int, g int"),
        create_literal_df(splitting, memberships, "g int, m int"),
        owner="o",
        group="g",
        member="m",
        name="n",
    )
    assert dict(rows(counts_df)) == Counter(owner for owner, _ in reachable)


def test_recurring_pairs_avoid_row_explosion_on_large_groups(spark):
    # Three groups of about 20,000 items overlap by 3 and 2 items. Each item also has its own group.
    id_ranges = {-1: (0, 20_003), -2: (20_000, 40_002), -3: (40_000, 60_000)}
    members = spark.range(60_000).selectExpr("id AS g", "id AS m")
    for group, id_range in id_ranges.items():
        members = members.union(spark.range(*id_range).selectExpr(f"{group}L", "id"))
    members = members.union(
        create_literal_df(spark, [(7, 8), (7, 50_000)], "g long, m long")
    )
    with measured(spark) as metrics:
        actual = rows(find_recurring_pairs(members, "g", "m"))
    expected_pairs = [(7, 8), *combinations(range(20_000, 20_003), 2), (40_000, 40_001)]
    assert actual == [(*pair, 2) for pair in expected_pairs]
    assert metrics["shuffled"] + metrics["written"] < 20 * members.count()


def test_reachable_members_avoid_row_explosion_on_shared_large_groups(spark):
    members = spark.range(100_000).selectExpr(
        "id % 2 AS g", "id div 2 + id % 2 * 10000 AS m"
    )
    members = members.union(
        create_literal_df(spark, [(2, 5), (2, -5)], "g long, m long")
    )
    links = spark.range(600).selectExpr("id div 3 AS o", "id % 3 AS g")
    with measured(spark) as metrics:
        actual = rows(count_reachable_members(links, members, "o", "g", "m", "n"))
    assert actual == [(owner, 60_001) for owner in range(200)]
    assert metrics["shuffled"] + metrics["written"] < 10 * members.count()
