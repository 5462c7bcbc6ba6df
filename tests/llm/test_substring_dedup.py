"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from registrum.llm import induced_sort, substring_dedup
from registrum.llm.induced_sort import iter_sorted_suffixes
from registrum.llm.queries import repeated_passages
from registrum.llm.spill import SpillWorkspace
from registrum.llm.substring_dedup import remove_repeats
from tests.llm.support import frame, random_text, sample_rows, untidy
from tests.support import rows


def brute_force(docs, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(substring)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result.append((doc_id, len(data), spans, retained))
    return result


@pytest.mark.parametrize("memory_bytes", [4096, 1 << 26])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0ab\xff", bytes(range(256))])
@pytest.mark.parametrize("wide", [False, True])
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, monkeypatch, alphabet, memory_bytes, wide
):
    if wide:
        monkeypatch.setattr(induced_sort, "_NARROW_TEXT", 0)
    rng = random.Random(7)
    workspace = SpillWorkspace(str(tmp_path), memory_bytes)
    for size, depth in [(0, 1), (1, 1), (2, 9), (9, 300), (60, 5), (200, 100)]:
        text = bytes(rng.choices(alphabet, k=size))
        text += (text[:7] * 20 + text) * (size > 2)
        blocks = iter_sorted_suffixes(np.frombuffer(text, np.uint8), depth, workspace)
        order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
        prefixes = [text[start : start + depth] for start in order]
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert [pair for block in blocks for pair in zip(*block)] == list(
            zip(order, lcp_lengths)
        )
    assert not list(tmp_path.iterdir())


def test_sorts_oversized_shard_with_bounded_memory(tmp_path):
    text = np.random.default_rng(1).integers(0, 4, 1_500_000, np.uint8)
    ranks = np.zeros(len(text) + 1, np.int64)
    sorted_count = 0
    memory_bytes = 1 << 20
    tracemalloc.start()
    for positions, _ in iter_sorted_suffixes(
        text, 8, SpillWorkspace(str(tmp_path), memory_bytes)
    ):
        ranks[positions] = len(text) - sorted_count - np.arange(len(positions))
        sorted_count += len(positions)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    order = np.argsort(ranks)[1:]
    assert (
        np.diff(text[order].astype(np.int64) * len(ranks) + ranks[order + 1]) > 0
    ).all()
    assert peak < 2 * memory_bytes


@pytest.mark.parametrize("memory_bytes", [4096, 1 << 26])
@pytest.mark.parametrize("window", [1, 9, 14, 40])
def test_prefilter_drops_only_passages_without_duplicate_windows(
    tmp_path, window, memory_bytes
):
    rng = random.Random(window)
    workspace = SpillWorkspace(str(tmp_path), memory_bytes)
    texts = [
        bytes(rng.choices(b"ab", k=window + rng.randrange(12))) for _ in range(300)
    ]
    windows = [
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(substring for substrings in windows for substring in substrings)
    passages = [(0, i, 7 * i, text) for i, text in enumerate(texts)]
    candidates = list(
        substring_dedup._filter_candidate_passages(passages, window, workspace)
    )
    assert [(0, i, offset, bytes(text)) for _, i, offset, text in candidates] == [
        passage
        for passage, substrings in zip(passages, windows)
        if max(map(counts.get, substrings)) > 1
    ]

    def find_duplicate_positions(shard: list[tuple]) -> list[tuple]:
        blocks = substring_dedup._find_duplicates_in_shard(shard, window, workspace)
        spans = (span for block in blocks for span in zip(*block))
        return [
            (i, pos)
            for i, start, stop in spans
            for pos in range(start, stop - window + 1)
        ]

    assert find_duplicate_positions(candidates) == find_duplicate_positions(passages)


@pytest.mark.parametrize(("window", "hot_anchor"), [(1, 128), (12, 2), (12, 10**6)])
def test_sharding_and_spilling_preserve_results(splitting, window, hot_anchor):
    rng = random.Random(window)
    fragments = ["".join(rng.choices("abé", k=rng.randrange(1, 20))) for _ in range(12)]
    docs = [
        (i * 7 % 61 - 9, "".join(rng.choices(fragments, k=i % 8))) for i in range(60)
    ]
    deduplicated_df = remove_repeats(
        frame(splitting, docs),
        window,
        shard_bytes=900,
        memory_bytes=20_000,
        hot_anchor=hot_anchor,
    )
    assert rows(deduplicated_df) == brute_force(docs, window)


def test_shards_over_ten_times_memory_limit_spill_to_disk(spark, tmp_path):
    rng = random.Random(4)
    memory_bytes = 1 << 15
    spill_dir = tmp_path / "spill"
    # All anchors are duplicated but few passages are, so nearly all text has to be sorted.
    docs = [(i, "".join(rng.choices("ab", k=3000))) for i in range(120)]
    sorted_bytes = []
    original_sort = substring_dedup._sort_shards

    def spy_sort(passages, window, shard_bytes, workspace):
        shard = rows(passages, "0", "doc_id", "offset", "content")
        candidates = substring_dedup._filter_candidate_passages(
            shard, window, SpillWorkspace(None, 1 << 26)
        )
        sorted_bytes.append(sum(len(content) for *_, content in candidates))
        return original_sort(passages, window, shard_bytes, workspace)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substring_dedup, "_sort_shards", spy_sort)
        patch.setattr(substring_dedup, "shuffle_partitions", lambda _: 1)
        settings = {
            "memory_bytes": memory_bytes,
            "spill_dir": str(spill_dir),
            "hot_anchor": 10**9,
        }
        assert rows(remove_repeats(frame(spark, docs), 24, **settings)) == brute_force(
            docs, 24
        )
    # The first spill creates the directory; spill files are deleted when their task ends.
    assert sorted_bytes[0] > 10 * memory_bytes and list(spill_dir.iterdir()) == []


def test_shards_fit_in_memory_when_no_spill_dir_is_mounted(spark, monkeypatch, caplog):
    def record_peak_memory(passages, window, shard_bytes, workspace):
        for alphabet_size in (2, 256):
            text = (
                np.random.default_rng(1)
                .integers(0, alphabet_size, shard_bytes, np.uint8)
                .tobytes()
            )
            tracemalloc.start()
            list(
                substring_dedup._find_duplicates_in_shard(
                    [(0, 1, 0, text)], window, workspace
                )
            )
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return frame(spark, [], "doc_id long, start long, stop long")

    peaks = []
    monkeypatch.setattr(substring_dedup, "_mounted_scratch", lambda _: None)
    monkeypatch.setattr(substring_dedup, "_sort_shards", record_peak_memory)
    remove_repeats(frame(spark, []), memory_bytes=1 << 24)
    assert max(peaks) < 1 << 24 and "no spill_dir is mounted" in caplog.text


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    texts = [
        text,
        text,
        None,
        "",
        text[:99],
        text[99:160],
        text[7:107],
        "a" * 100,
        "b" * 101,
    ]
    texts += [
        "ab " * 30_000,
        long_text + text,
        f"{long_text[200_000:]}!{long_text[:150_000]}",
    ]
    deduplicated_df = remove_repeats(untidy(spark, texts, "offset", "content", "kept"))
    assert rows(deduplicated_df) == brute_force(enumerate(texts), 100)
    assert rows(remove_repeats(frame(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(sample_rows(sample_dir, "documents", "doc_id", "text"), 100)
    assert rows(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected
    ]
