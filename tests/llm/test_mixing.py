"""Tests that fair queueing meets per-source targets, both overall and in every schedule prefix."""

import heapq
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from registrum.llm.mixing import assign_cyclic_weights, mix_sources, get_mixed_documents
from registrum.llm.queries import build_standard_mix
from tests.llm.support import frame
from tests.support import rows

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_from_capped_sources(splitting):
    rng = random.Random(2)
    sources = ["a"] * 10 + ["b"] * 60 + ["c"] * 700 + [None] * 230
    docs = [
        (i, s, "w\t\x0b" * 10) for i, s in enumerate(rng.sample(sources, len(sources)))
    ]
    mix = build_standard_mix(frame(splitting, docs, SOURCE_TEXT_SCHEMA))

    # The 10,000-word budget is weighted 5:2:1:5. The first two sources hit their caps, so the
    # remaining 7,900 words are split 1:5.
    targets = {"a": 300, "b": 1800, "c": 7900 / 6, None: 7900 * 5 / 6}
    usage = mix.usage.collect()
    words_by_source = Counter()
    for row in usage:
        assert (row.size, row.source_size) == (10, 10 * sources.count(row.source))
        assert row.target == pytest.approx(targets[row.source]) and row.taken <= 30
        words_by_source[row.source] += row.taken
    assert len(usage) == len(docs) and words_by_source.total() == 10_000
    assert all(
        abs(words_by_source[source] - target) <= 10
        for source, target in targets.items()
    )

    schedule = rows(mix.schedule, "token_offset", "finish_time", "doc_id")
    assert [offset for offset, *_ in schedule] == list(range(0, 10_000, 10))
    assert [entry[1:] for entry in schedule] == sorted(entry[1:] for entry in schedule)
    for source, target in targets.items():
        running_totals = accumulate(
            10 * (docs[doc_id][1] == source) for *_, doc_id in schedule
        )
        assert all(
            abs(n - target * i / len(schedule)) <= 30
            for i, n in enumerate(running_totals, 1)
        )


def test_variable_size_schedule_matches_sequential_fair_queue(splitting):
    rng = random.Random(3)
    weights = {"a": 5, "b": 2, None: 1}
    budget = 8000
    sizes = [rng.choice([0, 1, 3, 20, 150]) for _ in range(300)]
    input_rows = [
        (i, rng.choice(list(weights)), "w " * size) for i, size in enumerate(sizes)
    ]
    docs = frame(splitting, input_rows, SOURCE_TEXT_SCHEMA)
    shuffled = rows(docs, "xxhash64(4L, doc_id)", "doc_id", "source")

    def iter_source_schedule(source: str | None):
        running_total = 0
        target = weights[source] * budget / 8
        for epoch in range(3):
            for doc_id in (
                i for _, i, doc_source in shuffled if doc_source == source and sizes[i]
            ):
                running_total += sizes[doc_id]
                yield running_total / target, doc_id, epoch

    expected, offset = [], 0
    for _, doc_id, epoch in heapq.merge(*map(iter_source_schedule, weights)):
        if offset + sizes[doc_id] > budget:
            break
        expected.append((offset, doc_id, epoch))
        offset += sizes[doc_id]
    schedule = mix_sources(docs, weights, budget, seed=4).schedule
    assert rows(schedule, "token_offset", "doc_id", "epoch") == expected
    assert max(epoch for *_, epoch in expected) == 1


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = frame(
        spark, [(i, "ab"[i % 2], None) for i in range(200)], SOURCE_TEXT_SCHEMA
    )

    def collect_schedule(df, seed):
        mix = mix_sources(df, {"a": 1}, budget=100, seed=seed, size=F.col("doc_id") % 7)
        return rows(mix.schedule)

    baseline = collect_schedule(docs, 1)
    assert (
        baseline
        == collect_schedule(docs.repartition(5), 1)
        != collect_schedule(docs, 2)
    )
    assert all(doc_id % 2 == 0 for doc_id, *_ in baseline)
    assert 94 < sum(size for _, _, size, *_ in baseline) <= 100


def test_edge_case_rows(spark):
    input_rows = [
        (1, "", "a\xa0b c"),
        (1, "", "a\xa0b c"),
        (2, "", None),
        (3, "silent", " \n"),
        (4, None, "long " * 300_000),
        (None, "", "no id"),
    ]
    docs = frame(spark, input_rows, SOURCE_TEXT_SCHEMA).selectExpr(
        "*", "9 size", "'clash' epoch", "map(1, 2) row"
    )
    assert rows(assign_cyclic_weights(docs, (5, 2))) == [
        (None, 5),
        ("", 5),
        ("silent", 2),
    ]
    mix = mix_sources(docs, {"": 5, "silent": 2, None: 1}, budget=300_006)
    assert rows(mix.usage, "doc_id", "size", "source_size", "target", "taken") == [
        (1, 2, 2, 6, 6),
        (2, 0, 2, 6, 0),
        (3, 0, 0, 0, 0),
        (4, 300_000, 300_000, 300_000, 300_000),
    ]
    mixed = rows(get_mixed_documents(docs, mix), "doc_id", "epoch", "size")
    assert mixed == [(1, 0, 9), (1, 1, 9), (1, 2, 9), (4, 0, 9)]
    assert rows(build_standard_mix(frame(spark, [], SOURCE_TEXT_SCHEMA)).usage) == []
