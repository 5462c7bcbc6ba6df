"""Tests that the q-gram filter finds the same matches as aligning every passage with every text."""

import random
import re

import numpy as np
import pytest

from registrum.llm import decontamination
from registrum.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    find_benchmark_matches,
    flag_contaminated,
)
from registrum.llm.queries import benchmark_leaks
from tests.llm.support import frame, random_text, sample_rows, untidy
from tests.support import rows

ITEM_SCHEMA = "item_id long, text string"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Corrupt the text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            (("a", 0), ("", 1), ("b", 1))
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def min_edit_distance(passage: np.ndarray, text: str) -> int:
    column = list(range(len(passage) + 1))
    best = column[-1]
    for text_char in map(ord, text):
        previous, column = column, [0]
        for i, passage_char in enumerate(passage.tolist()):
            column.append(
                min(
                    previous[i] + (passage_char != text_char),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, column[-1])
    return best


@pytest.mark.parametrize("in_pieces", [False, True])
def test_qgram_filter_has_no_false_negatives(monkeypatch, in_pieces):
    if in_pieces:
        for limit in ("_CHARS_AT_ONCE", "_HITS_AT_ONCE", "_ALIGNMENTS_AT_ONCE"):
            monkeypatch.setattr(decontamination, limit, 37)
    rng = random.Random(6)
    rule = MatchRule(passage_chars=30, stride=10, error_rate=0.15, q=5)

    def make_noise(size: int) -> str:
        return "".join(rng.choices("abc", k=size))

    items = [make_noise(size) for size in (12, 19, 30, 47)] + ["a" * 30]
    texts = [
        make_noise(rng.randrange(30))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
        + make_noise(i % 9)
        for i in range(150)
    ]
    normalized_items = list(enumerate(map(rule.compared_form, items)))
    passages = [
        (i, item[start : start + rule.passage_chars])
        for i, item in normalized_items
        for start in rule.passage_starts(len(item))
    ]
    expected, actual = {}, {}
    for text_idx, text in enumerate(texts):
        for item_id, passage in passages:
            if (edits := min_edit_distance(passage, text)) <= rule.edit_budget(
                len(passage)
            ):
                expected[text_idx, item_id] = min(
                    edits, expected.get((text_idx, item_id), edits)
                )
    for text_idx, item_id, edits, *_ in zip(
        *BenchmarkIndex(normalized_items, rule).search(texts)
    ):
        actual[text_idx, item_id] = min(edits, actual.get((text_idx, item_id), edits))
    assert actual == expected and 50 < len(actual) < 140


def test_shorter_qgrams_have_no_false_negatives_for_short_items():
    rng = random.Random(8)
    rule = MatchRule(error_rate=0.25)
    items = [
        "".join(rng.choices("abcd", k=size)) for size in (4, 5, 7, 8, 11, 15, 16, 29)
    ]
    texts = [
        f"d{apply_random_edits(rng, rng.choice(items) + 'aaaa', rng.randrange(5))}"
        for _ in range(200)
    ]
    normalized_items = list(enumerate(map(rule.compared_form, items)))
    expected = {
        (text_idx, item_id)
        for text_idx, text in enumerate(texts)
        for item_id, passage in normalized_items
        if min_edit_distance(passage, f" {text} ") <= len(passage) // 4
    }
    assert (
        set(zip(*BenchmarkIndex(normalized_items, rule).search(texts)[:2])) == expected
    )


def test_finds_items_of_any_length_and_counts_matched_characters(spark):
    items = [
        "What is the capital of Peru?",
        "下列哪个城市是秘鲁的首都？利马",
        "cat",
        "秘鲁",
        "?!",
    ]
    texts = [
        "What is the capital of Peru?",
        "So what is the capitol of Peru, then?",
        "请回答下列哪个城市是秘鲁的首都？利马还是库斯科",
        "A CAT!",
        "Concatenate what is the capital of Chile.",
    ]
    docs = frame(spark, enumerate(texts))
    benchmark = frame(spark, enumerate(items), ITEM_SCHEMA)
    assert rows(find_benchmark_matches(docs, benchmark).drop("start", "stop")) == [
        (0, 0, 0, 27),
        (1, 0, 1, 26),
        (2, 1, 0, 15),
        (2, 3, 0, 2),
        (3, 2, 0, len(" cat ")),
    ]


def test_closest_item_is_chosen_by_edit_distance_then_lowest_id(spark):
    text = "one two three four five six seven eight"
    benchmark = frame(
        spark, [(9, text), (5, text.upper()), (2, text.replace("x", "y"))], ITEM_SCHEMA
    )
    assert rows(flag_contaminated(frame(spark, [(1, text)]), benchmark)) == [
        (1, True, 3, 5, 0, 39)
    ]


def test_detects_injected_contamination_among_edge_case_rows(spark):
    rng = random.Random(7)
    item = random_text(rng, 50)
    short_item = random_text(rng, 8)
    filler = random_text(rng, 200_000)
    texts = [
        f"İ… {item}",
        item.upper().replace(" ", " !! "),
        apply_random_edits(rng, item, 12),
        f"{filler} {item[60:200]} {short_item}",
        item[:60],
        item[60:120],
        None,
        "",
        "Very short",
    ]
    item_rows = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, None),
        (4, "Very short"),
        (None, item[:60]),
    ]
    docs = untidy(spark, texts, "edits", "item_id")
    benchmark = frame(spark, item_rows, ITEM_SCHEMA)
    flags = rows(
        flag_contaminated(docs, benchmark), "doc_id", "contaminated", "n_items"
    )
    assert flags == [(i, n > 0, n) for i, n in enumerate([1, 1, 1, 2, 0, 0, 0, 0, 1])]

    matches = rows(find_benchmark_matches(docs, benchmark, block_bytes=700))
    assert [match[:2] for match in matches] == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (8, 4),
    ]
    assert matches[0][2] == 0 and texts[0][slice(*matches[0][3:5])] == item.rstrip(".")
    assert rows(find_benchmark_matches(docs, benchmark.limit(0))) == []
    assert rows(flag_contaminated(frame(spark, []), benchmark)) == []


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in sample_rows(sample_dir, "benchmark", "text")
    ]
    docs = [
        (i, normalize(text))
        for i, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = sorted((i, any(item in text for item in items)) for i, text in docs)
    assert (
        rows(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated") == expected
    )
