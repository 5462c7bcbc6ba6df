"""Tests for token counts and histogram statistics against per-document reference counts."""

import base64
import math
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrum.llm.queries import token_histogram
from registrum.llm.token_counts import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_token_counts,
)
from tests.llm.support import frame, random_text, sample_rows
from tests.support import rows


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_across_vocabulary_formats(spark, name):
    long_text = random_text(random.Random(1), 40_000) + " " * 1_100_000 + "a" * 50_000
    texts = [
        None,
        "",
        "Same",
        "Same",
        "<|endoftext|>",
        "Привет, 世界 🙂\n\n",
        long_text,
    ]
    reference = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    docs = frame(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", F.lit("clash")
    )
    expected = sorted((len(reference.encode(text or "")),) for text in texts)
    assert rows(with_token_counts(docs, vocabulary_path(name)), "n_tokens") == expected


def test_loads_sentencepiece_models_and_rejects_unsupported_files(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    docs = frame(spark, [(1, "Hello </s> wörld")])
    token_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        "Hello </s> wörld"
    )
    assert rows(with_token_counts(docs, path), "n_tokens") == [(len(token_ids),)]
    with pytest.raises(ValueError, match="ends in"):
        with_token_counts(docs, vocabulary_path("README.md"))


def test_histogram_truncated_totals_and_quantiles_match_brute_force(splitting):
    rng = random.Random(3)
    lengths = sorted(
        [0] + [7] * 100 + [int(rng.paretovariate(0.7)) for _ in range(199)]
    )
    histogram = length_histogram(
        frame(splitting, [(n or None,) for n in lengths], "n_tokens long")
    )
    assert rows(histogram) == [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(n <= limit for n in lengths) / 300,
            sum(min(n, limit) for n in lengths),
            300,
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]
    limits = (0, 6, 7, 100, 10**12)
    percentiles = (0, 7, 50, 99, 100)
    assert rows(truncated_totals(histogram, limits).drop("lost_tokens")) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert rows(length_quantiles(histogram, [p / 100 for p in percentiles])) == [
        (p / 100, lengths[max(math.ceil(p * 3) - 1, 0)]) for p in percentiles
    ]


def test_handles_empty_input(spark):
    histogram = length_histogram(with_token_counts(frame(spark, [])))
    assert rows(histogram) == []
    assert rows(length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert rows(truncated_totals(histogram, [8])) == [(8, 0, 0, 0)]


def test_default_vocabulary_counts_match_reference_bpe(spark, sample_dir):
    entries = map(
        bytes.split, Path(vocabulary_path(DEFAULT_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    def count_bpe_tokens(piece: str) -> int:
        tokens = [bytes([byte]) for byte in piece.encode()]
        while True:
            pairs = enumerate(map(bytes.__add__, tokens, tokens[1:]))
            if not (
                merges := [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
            ):
                return len(tokens)
            _, pos = min(merges)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]

    texts = [text for (text,) in sample_rows(sample_dir, "documents", "text")[:30]]
    texts.append("It's 12,345 Привет, 世界 🙂\n\n  x")
    counts_df = with_token_counts(frame(spark, enumerate(texts)))
    expected = [
        sum(map(count_bpe_tokens, regex.findall(SPLIT_PATTERN, text))) for text in texts
    ]
    assert rows(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_tokenizer_dependencies_are_only_required_for_token_counting(
    spark, monkeypatch
):
    block_imports = "import sys; sys.modules.update(sentencepiece=None, tiktoken=None, tokenizers=None)"
    script = f"{block_imports}; import registrum.llm.queries"
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="name a vocabulary"):
        with_token_counts(frame(spark, []))


def test_histogram_query_covers_every_document(spark, sample_dir):
    agg_exprs = "sum(n_docs)", "sum(n_docs * n_tokens) = max(truncated_tokens)"
    doc_count = len(sample_rows(sample_dir, "documents", "doc_id"))
    assert rows(token_histogram(spark, sample_dir), *agg_exprs) == [(doc_count, True)]
