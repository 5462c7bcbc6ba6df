"""Tests for MinHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm import minhash, near_dedup, parities
from registrum.llm.near_dedup import near_duplicates
from registrum.llm.queries import near_copies
from tests.llm.support import frame, random_text, sql_result, untidy
from tests.support import assert_tables_equal, rows


def brute_force(texts: list, width: int, threshold: str) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1) if w}
        for w in words
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = sql_result(sample_dir, "documents", get_reference_sql(near_copies))
    assert_tables_equal(near_copies(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for hashes in np.random.default_rng(size).integers(
        0, 2**64, (100, size), np.uint64
    ):
        first, second = minhash.compute_signatures(
            [hashes[size // 4 :], hashes[: -size // 4]], 180
        )
        assert set(first) <= set(hashes[size // 4 :])
        estimates.append(np.mean(first == second))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.02) and np.std(estimates) < 0.08
    )


@pytest.mark.parametrize("tile_rows", [1500, 9])
def test_variants_near_threshold_match_brute_force(splitting, monkeypatch, tile_rows):
    monkeypatch.setattr(near_dedup, "_TILE_ROWS", tile_rows)
    rng = random.Random(10)
    base_words = random_text(rng, 60).split()
    texts = [
        " ".join(
            rng.choice(("x", "y")) if rng.random() < 0.06 else word
            for word in base_words
        )
        for _ in range(250)
    ]
    expected = brute_force(texts, 2, "0.85")
    assert 20 < sum(is_kept for *_, is_kept in expected) < 230
    assert (
        rows(near_duplicates(frame(splitting, enumerate(texts)), 2, 0.85)) == expected
    )


def test_bitmap_filter_keeps_all_similar_pairs_and_prunes_most_others():
    rng = np.random.default_rng(2)
    threshold = Fraction("0.8")
    hash_pool = rng.integers(0, 2**64, 300, np.uint64)
    hash_sets = [hash_pool[: rng.integers(1, 300)] for _ in range(200)]
    hash_sets = [
        hashes[np.append(True, rng.random(len(hashes) - 1) > 0.1)]
        for hashes in hash_sets
    ]
    indices = np.arange(len(hash_sets))
    bitmaps = list(map(parities.bitmap, hash_sets))
    sizes = np.array(list(map(len, hash_sets)))
    pair_mask = indices[:, None] < indices
    candidates = set(
        zip(
            *parities.find_candidate_pairs(
                bitmaps, sizes, indices, indices, pair_mask, threshold
            )
        )
    )
    similar_pairs = set()
    for (i, a), (j, b) in combinations(
        enumerate(set(s.tolist()) for s in hash_sets), 2
    ):
        assert parities.min_symmetric_difference(bitmaps[i], bitmaps[j]) <= len(a ^ b)
        similar_pairs |= {(i, j)} if len(a & b) >= threshold * len(a | b) else set()
    assert similar_pairs <= candidates and 300 < len(candidates) < 1.5 * len(
        similar_pairs
    )


def make_templated_pages(size: int) -> list[str]:
    """Generate 200-word pages in which 20 words each take one of three random values."""
    rng = random.Random(size)
    return [
        " ".join(f"w{pos}{rng.choice('abc') * (pos % 10 == 5)}" for pos in range(200))
        for _ in range(size)
    ]


def test_comparison_count_is_proportional_to_duplicates_for_templated_texts(
    spark, monkeypatch
):
    def count_comparisons(edges, details):
        comparison_counts.append(edges.count() if "content" in details.columns else 0)
        return with_both(edges, details)

    comparison_counts = []
    with_both = near_dedup._with_both
    texts = make_templated_pages(700)
    monkeypatch.setattr(near_dedup, "_with_both", count_comparisons)
    expected = brute_force(texts, 3, "0.85")
    assert rows(near_duplicates(frame(spark, enumerate(texts)), 3, 0.85)) == expected
    num_duplicates = sum(not is_kept for *_, is_kept in expected)
    assert 20 < num_duplicates <= sum(comparison_counts) < 3 * num_duplicates


def test_star_expansion_resolves_all_candidate_pairs(spark, monkeypatch):
    def link_without_bitmap_filter(groups, members, bitmaps, threshold):
        link_open_pairs(
            groups, members, bitmaps.withColumn("bitmap", F.lit(bytes(8))), threshold
        )

    link_open_pairs = near_dedup._link_open_pairs
    monkeypatch.setattr(near_dedup, "_link_open_pairs", link_without_bitmap_filter)
    texts = [text[:520] for text in make_templated_pages(150)]
    expected = brute_force(texts, 3, "0.85")
    assert 2 < sum(not is_kept for *_, is_kept in expected) < 50
    assert rows(near_duplicates(frame(spark, enumerate(texts)), 3, 0.85)) == expected


def test_dissimilar_star_centre_causes_no_false_negatives(spark, monkeypatch):
    def build_single_star(entries):
        return entries.selectExpr("0L AS bucket", "doc_id", "0L AS centre").distinct()

    monkeypatch.setattr(near_dedup, "_stars", build_single_star)
    words = [f"w{i}" for i in range(200)]
    starts = [*range(0, 60, 3), *range(61, 100, 3)]
    texts = ["stranger", *(" ".join(words[start : start + 37]) for start in starts)]
    expected = brute_force(texts, 1, "0.85")
    assert {label for _, _, label, _ in expected} == {0, 1, 21}
    assert rows(near_duplicates(frame(spark, enumerate(texts)), 1, 0.85)) == expected


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(1), 150_000)
    texts = [
        "One two",
        "one\x0bTWO\n",
        None,
        "",
        " ",
        "É",
        "é",
        "one\xa0two",
        long_text,
        long_text[9000:],
    ]
    actual = near_duplicates(untidy(spark, texts, "label", "bucket", "kept"))
    assert rows(actual) == brute_force(texts, 5, "0.8")
    assert rows(near_duplicates(frame(spark, []))) == []
