"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over this histogram
give totals, quantiles and truncation statistics for any context limit without rescanning the text.

Each vocabulary format requires its own tokenizer package, which is imported lazily.
"""

import base64
import os
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import lru_cache
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.batches import make_text_udf
from registrum.llm.tables import with_running_totals
from registrum.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 1 << 27

# Pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts are encoded one pre-token at a time to avoid overflowing the encoder's regex stack.
_CHARS_AT_ONCE = 200_000


def with_token_counts(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Add or replace the `n_tokens` column with the token count of the full `text`.

    `vocab_path` points to a `.tiktoken`, `.json` or sentencepiece `.model` file and defaults to
    `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`. Special tokens are not added, and any in the input are
    encoded as ordinary text. Null or empty text has zero tokens. Rows are not deduplicated.
    """
    if not (vocab_path or "TOKENIZER_DIR" in os.environ):
        raise ValueError(
            f"name a vocabulary, or put {DEFAULT_VOCABULARY} in TOKENIZER_DIR"
        )
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"a vocabulary file ends in one of {', '.join(_COUNTER_FACTORIES)}"
        )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    build_counter = _COUNTER_FACTORIES[path.suffix]
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_tokens(texts: list[str]) -> list[int]:
        return list(map(build_counter(broadcast_vocab.value), texts))

    return docs.withColumn(
        "n_tokens", make_text_udf(docs.sparkSession, count_tokens, "long")("text")
    )


def length_histogram(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, treating null as 0. Empty input produces no rows.

    `n_docs` counts the documents of that length. `docs_at_least` and `tokens_at_least` are totals
    over documents of that length or longer. `quantile` is the fraction of documents of at most that
    length, and `truncated_tokens` is the corpus size after truncating every document to it.
    `total_docs` and `total_tokens` are the same in every row.
    """
    length = F.expr("bigint(coalesce(n_tokens, 0)) AS n_tokens")
    counts = materialize(docs.groupBy(length).agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("tokens", F.expr("n_tokens * n_docs"))
    total_docs, total_tokens = (
        n or 0 for n in counts.agg(F.sum("n_docs"), F.sum("tokens")).first()
    )
    suffix_sums = {"docs_at_least": "n_docs", "tokens_at_least": "tokens"}
    return with_running_totals(counts, [F.desc("n_tokens")], suffix_sums).selectExpr(
        "n_tokens",
        "n_docs",
        *suffix_sums,
        f"try_divide({total_docs}L - docs_at_least + n_docs, {total_docs}L) AS quantile",
        f"{total_tokens}L - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        f"{total_docs}L AS total_docs",
        f"{total_tokens}L AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact length quantile for each probability as (`share`, `n_tokens`).

    `n_tokens` is the smallest length covering that fraction of documents, or null for empty input.
    """
    total_docs = histogram.agg(F.max("total_docs")).first()[0] or 0
    struct_exprs = [
        f"struct({probability}D AS share, min(IF(total_docs - docs_at_least + n_docs >= "
        f"{ceil(Fraction(str(probability)) * total_docs)}, n_tokens, NULL)) AS n_tokens)"
        for probability in probabilities
    ]
    return _explode_results(histogram, struct_exprs)


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (`cut_docs`), `lost_tokens` and `kept_tokens` per `context_limit`."""
    struct_exprs = []
    for limit in limits:
        docs_expr, tokens_expr = (
            f"coalesce(max(IF(n_tokens > {limit}, {column}, 0)), 0)"
            for column in ("docs_at_least", "tokens_at_least")
        )
        lost_expr = f"({tokens_expr} - {limit} * {docs_expr})"
        struct_exprs.append(
            f"struct({limit}L AS context_limit, {docs_expr} AS cut_docs, {lost_expr} AS lost_tokens, "
            f"coalesce(max(total_tokens), 0) - {lost_expr} AS kept_tokens)"
        )
    return _explode_results(histogram, struct_exprs)


def _explode_results(histogram: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    aggregated = histogram.selectExpr(f"array({', '.join(struct_exprs)}) AS answers")
    return aggregated.select(F.inline("answers"))


@lru_cache(maxsize=1)
def _build_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    entries = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    text_encoder, piece_encoder = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _CHARS_AT_ONCE:
            return len(text_encoder.encode_ordinary(text))
        pieces = regex.finditer(SPLIT_PATTERN, text)
        return sum(len(piece_encoder.encode_ordinary(piece[0])) for piece in pieces)

    return count_tokens


@lru_cache(maxsize=1)
def _tokenizer_json_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@lru_cache(maxsize=1)
def _sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(model.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _build_tiktoken_counter,
    ".json": _tokenizer_json_counter,
    ".model": _sentencepiece_counter,
}
