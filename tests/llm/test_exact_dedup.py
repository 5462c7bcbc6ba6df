"""Tests that block-based deduplication groups texts if and only if they are equal."""

import random

import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm import exact_dedup
from registrum.llm.exact_dedup import exact_duplicates
from registrum.llm.queries import exact_copies
from registrum.session import overridden
from tests.llm.support import frame, sql_result, untidy
from tests.support import assert_tables_equal, rows


def brute_force(texts: list, fold_case: bool = True) -> list[tuple]:
    keys = [(text or "").encode() for text in texts]
    keys = [key.lower() for key in keys] if fold_case else keys
    groups = [[j for j, other in enumerate(keys) if other == key] for key in keys]
    return [
        (i, group[-1], len(group), i == group[-1]) for i, group in enumerate(groups)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = sql_result(sample_dir, "documents", get_reference_sql(exact_copies))
    assert_tables_equal(exact_copies(spark, sample_dir).toArrow(), expected)


def test_edge_case_rows(spark):
    long_text = "word " * 200_000
    texts = [
        "Same",
        "sAME",
        None,
        "",
        "É",
        "é",
        "same ",
        long_text,
        long_text.upper(),
        long_text[:-1] + "!",
    ]
    docs = untidy(spark, texts, "name", "content", "keep_id", "level")
    assert rows(exact_duplicates(docs, block_bytes=300_000)) == brute_force(texts)
    assert rows(exact_duplicates(frame(spark, []))) == []


@pytest.mark.parametrize("colliding", [False, True])
def test_equal_blocks_share_an_id_across_partitions_and_batches(
    splitting, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(exact_dedup, "_route", lambda: F.xxhash64("content") % 2)
    rng = random.Random(4)
    texts = ["abab"] * 100 + [
        "".join(rng.choices("abA", k=rng.randrange(8))) for _ in range(200)
    ]
    with overridden(splitting, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = exact_duplicates(
            frame(splitting, enumerate(texts)), False, block_bytes=2
        )
        assert rows(actual) == brute_force(texts, fold_case=False)
