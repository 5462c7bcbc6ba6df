"""Language identification: multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, and Spark aggregates the partial counts. The log-probability
matrix has a fixed, validated size and is broadcast. Each chunk of texts is scored as a sparse count
matrix.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    changes,
    to_code_points,
    folding_table,
    rolling_hashes,
)
from registrum.llm.batches import (
    Batches,
    as_texts,
    iter_chunks,
    map_batches,
    make_text_udf,
)

UNDETERMINED = "und"
# Upper bound on languages * buckets; each matrix cell takes four bytes.
MAX_MODEL_CELLS = 1 << 25

_CHARS_AT_ONCE = 1 << 19
# Reserved bucket, unused by any n-gram, that stores the document count.
_DOCUMENTS = -1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the lowercase letter n-grams of texts into `2 ** bits` buckets and counts them."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 17

    def counts(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial n-gram counts as sparse (text index, bucket, count) matrices.

        Each matrix is sorted by text index, and together they sum to the full counts. Non-letters
        are treated as spaces, and n-grams with no letters are skipped.
        """
        padding = max(self.orders) - 1
        code_points, lengths = to_code_points(
            [f"{' ' * padding}{text}{' ' * padding}" for text in texts]
        )
        end_offsets = np.cumsum(lengths)
        key_dtype = np.uint32 if len(texts) << self.bits < 1 << 32 else np.uint64
        for start in range(0, len(code_points), _CHARS_AT_ONCE):
            letters = folding_table(False)[
                code_points[start : start + _CHARS_AT_ONCE + padding]
            ]
            chars_per_text = np.diff(
                np.clip(end_offsets - start, 0, len(letters)), prepend=0
            )
            text_keys = np.repeat(
                np.arange(len(texts), dtype=key_dtype) << self.bits, chars_per_text
            )
            keys = [self._keys(letters, text_keys, order) for order in self.orders]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            if len(keys):
                yield keys >> self.bits, keys & ((1 << self.bits) - 1), counts

    def _keys(
        self, letters: np.ndarray, text_keys: np.ndarray, order: int
    ) -> np.ndarray:
        hashes = rolling_hashes(letters, order)[:_CHARS_AT_ONCE]
        blank_hash = rolling_hashes(np.full(order, SPACE), order)
        buckets = ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - self.bits)).astype(
            text_keys.dtype
        )
        return (text_keys[: len(hashes)] | buckets)[hashes != blank_hash]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log-probabilities for each language."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = np.tile(self.log_priors, (len(texts), 1))
        has_letter = np.zeros(len(texts), bool)
        for text_ids, buckets, counts in self.hasher.counts(texts):
            group_starts = np.flatnonzero(changes(text_ids))
            has_letter[text_ids[group_starts]] = True
            buckets = buckets.astype(np.intp)
            counts = counts.astype(float)
            for lang_id, log_probs in enumerate(self.log_probabilities):
                scores[text_ids[group_starts], lang_id] += np.add.reduceat(
                    log_probs[buckets] * counts, group_starts
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (self.languages[best_id], posterior) if is_scored else (UNDETERMINED, 0.0)
            for best_id, posterior, is_scored in zip(
                scores.argmax(axis=1), posteriors, has_letter
            )
        ]


def train_language_model(
    docs_df: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang` and at least one letter.

    Duplicate rows are each counted, and other columns are ignored. If no rows qualify, the model
    has no languages.
    """
    labeled_df = docs_df.filter("lang IS NOT NULL").select("lang", "text")
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a hasher with fewer bits"
        )

    count_partition = partial(
        _count_ngrams,
        hasher=hasher,
        numbers={lang: i for i, lang in enumerate(languages)},
    )
    partial_counts_df = map_batches(
        labeled_df, count_partition, "language long, bucket long, count long"
    )
    totals_table = (
        partial_counts_df.groupBy("language", "bucket").agg(F.sum("count")).toArrow()
    )
    lang_ids, buckets, totals = (column.to_numpy() for column in totals_table.columns)
    counts = np.zeros((len(languages), (1 << hasher.bits) + 1))
    counts[lang_ids, buckets] = totals

    seen_ids = np.flatnonzero(counts[:, _DOCUMENTS])
    doc_counts = counts[seen_ids, _DOCUMENTS]
    smoothed_counts = counts[seen_ids, :_DOCUMENTS] + smoothing
    return LanguageModel(
        hasher,
        tuple(languages[i] for i in seen_ids),
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` from the full `text`, without a shuffle.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code point order. All rows are preserved, including
    duplicates. Existing `lang_pred` and `score` columns are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang string, score double",
    )
    prediction = predict_udf("text")
    return docs_df.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Batches, hasher: NgramHasher, numbers: dict[str, int]
) -> Batches:
    """Aggregate a partition's n-gram counts into one row per language and bucket."""
    totals = defaultdict(lambda: np.zeros((1 << hasher.bits) + 1, np.int64))
    for chunk in iter_chunks(batches, "text"):
        texts_by_language = defaultdict(list)
        for lang, text in zip(chunk["lang"].to_pylist(), as_texts(chunk["text"])):
            texts_by_language[numbers[lang]].append(text)
        for lang_id, texts in texts_by_language.items():
            has_letter = np.zeros(len(texts), bool)
            for text_ids, buckets, counts in hasher.counts(texts):
                has_letter[text_ids[changes(text_ids)]] = True
                np.add.at(totals[lang_id], buckets.astype(np.intp), counts)
            totals[lang_id][_DOCUMENTS] += has_letter.sum()
    for lang_id, counts in totals.items():
        buckets = np.flatnonzero(counts)
        columns = [np.full(len(buckets), lang_id), buckets, counts[buckets]]
        yield pa.record_batch(columns, names=["language", "bucket", "count"])
