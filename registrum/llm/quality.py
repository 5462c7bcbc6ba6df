"""Document quality scoring with a conditional random field (CRF) over lines.

Each non-blank line is classified as good or bad from its own shape features and those of its two
neighbours. A document's score is the expected fraction of its characters that are in good lines.
Labels exist only at document level, so each training line inherits its document's label. That
alone would leave no label transitions within a sequence, so the training data is augmented with
splices of good and bad documents.
"""

import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm import crf
from registrum.llm.arrays import changes, to_code_points, all_unicode_chars
from registrum.llm.batches import as_texts, map_chunks, make_text_udf
from registrum.llm.tables import deduplicate_by_id
from registrum.scratch import materialize, release

# Prose punctuation and sentence terminators. Any other mark is classified as a symbol.
PUNCTUATION = ".,;:'\"()-‘’“”«»–—…、。，"
SENTENCE_ENDS = tuple('.!?…。"”»')

_LOWER, _UPPER, _DIGIT, _BLANK, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
# One ratio per character class, plus eight word and repetition features.
_NUM_LINE_FEATURES = len(_CLASSES) + 8
_LINES_PER_BATCH = 1 << 14
# Maximum inserted lines per splice, and maximum host document lines on either side of them.
_FOREIGN_LINES, _HOST_LINES = 3, 2
_DOCUMENTS_PER_SPLICE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear-chain CRF, with the `centre` and `scale` that standardise line features."""

    chain: crf.ChainModel
    centre: np.ndarray
    scale: np.ndarray

    def judge(self, texts: Sequence[str]) -> list[tuple[float, np.ndarray]]:
        """Return each text's score and the probability that each of its non-blank lines is good."""
        features, doc_indices, lengths = extract_line_features(texts)
        line_probs = np.empty(0)
        if len(doc_indices):
            is_first = changes(doc_indices)
            context = _with_neighbour_features(
                (features - self.centre) / self.scale, is_first
            )
            line_probs = self.chain.marginals(context, is_first)
        sums = [
            np.bincount(doc_indices, values, len(texts))
            for values in (line_probs * lengths, lengths)
        ]
        scores = (sums[0] / np.maximum(sums[1], 1)).clip(0, 1)
        return list(
            zip(
                scores,
                np.split(
                    line_probs, np.searchsorted(doc_indices, range(1, len(texts)))
                ),
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4_000,
    max_lines: int = 100_000,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to documents (`doc_id`, `text`) and their labels (`doc_id`, `quality`).

    Trains on a seeded sample of at most `max_docs` whole documents, totalling at most `max_lines`
    lines. Labels other than 0 and 1 and rows with a null id are ignored. Duplicate ids keep the
    maximum text and the minimum label. With no training examples, the model gives every line a
    probability of 0.5.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_docs)
    )
    texts = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = materialize(
        map_chunks(
            deduplicate_by_id(texts).select(sample_key.alias("lot"), "label", "text"),
            "text",
            _extract_example_features,
            "lot long, label long, lines long, features array<double>",
        )
    )
    excluded_keys, remaining_lines = [], max_lines
    for key, num_lines in sorted(sample.select("lot", "lines").collect()):
        if num_lines > remaining_lines:
            excluded_keys.append(key)
        else:
            remaining_lines -= num_lines
    examples = sample.filter(~F.col("lot").isin(excluded_keys)).toArrow().sort_by("lot")
    release(texts, sample)

    features = examples["features"].combine_chunks().flatten().to_numpy()
    num_lines = examples["lines"].to_numpy()
    doc_labels = examples["label"].to_numpy()
    return _fit_model(
        features.reshape(-1, _NUM_LINE_FEATURES), num_lines, doc_labels, penalty, seed
    )


def _fit_model(
    features: np.ndarray,
    num_lines: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    seed: int,
) -> QualityModel:
    """Fit the model to documents and their splices, given each document's line count."""
    scaler_input = features if len(features) else np.zeros((1, _NUM_LINE_FEATURES))
    centre = scaler_input.mean(axis=0)
    scale = np.maximum(scaler_input.std(axis=0), 0.05)
    doc_indices = np.repeat(np.arange(len(num_lines)), num_lines)
    splices = list(
        _generate_splices(num_lines, labels[doc_indices], np.random.default_rng(seed))
    )
    line_indices = np.concatenate([np.arange(len(doc_indices)), *splices])
    is_first = np.concatenate(
        [changes(doc_indices), *(np.arange(len(s)) == 0 for s in splices)]
    )
    context = _with_neighbour_features(
        (features[line_indices] - centre) / scale, is_first
    )
    return QualityModel(
        crf.fit(context, labels[doc_indices[line_indices]], is_first, penalty),
        centre,
        scale,
    )


def _generate_splices(
    num_lines: np.ndarray, line_labels: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield line indices for random document excerpts with opposite-label lines inserted."""
    ends = np.cumsum(num_lines)
    hosts = np.flatnonzero(num_lines > 1)
    for host in rng.permutation(hosts)[::_DOCUMENTS_PER_SPLICE]:
        host_lines = np.arange(ends[host] - num_lines[host], ends[host])
        split = rng.integers(1, num_lines[host])
        if len(
            opposite_lines := np.flatnonzero(line_labels != line_labels[host_lines[0]])
        ):
            inserted = rng.choice(opposite_lines, rng.integers(_FOREIGN_LINES) + 1)
            yield np.concatenate(
                [
                    host_lines[:split][-_HOST_LINES:],
                    inserted,
                    host_lines[split:][:_HOST_LINES],
                ]
            )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, `predicted` (1 if score >= 0.5) and `line_scores`, using the full `text`.

    Null, empty or blank text has no lines and scores 0. Requires no shuffle and preserves all
    rows, including duplicates. Existing columns with those three names are overwritten.
    """
    score_udf = make_text_udf(
        docs.sparkSession, model.judge, "score double, lines array<double>"
    )
    prediction = score_udf("text")
    return docs.withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= 0.5).cast("int"),
            "line_scores": prediction["lines"],
        }
    )


def extract_line_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, document index and length of each non-blank line."""
    lines, doc_indices, occurrences = [], [], []
    for doc_index, text in enumerate(texts):
        doc_lines = list(filter(None, map(str.strip, text.split("\n"))))
        lines += doc_lines
        doc_indices += [doc_index] * len(doc_lines)
        occurrences += map(Counter(doc_lines).get, doc_lines)
    features = np.empty((len(lines), _NUM_LINE_FEATURES))
    for start in range(0, len(lines), _LINES_PER_BATCH):
        batch = slice(start, start + _LINES_PER_BATCH)
        features[batch, :-1] = _extract_shape_features(lines[batch])
    features[:, -1] = 1 - 1 / np.array(occurrences)
    return (
        features,
        np.array(doc_indices, np.intp),
        np.fromiter(map(len, lines), np.int64, len(lines)),
    )


def _extract_shape_features(lines: Sequence[str]) -> np.ndarray:
    code_points, lengths = to_code_points(lines)
    bins = np.repeat(
        np.arange(len(lines)) * len(_CLASSES), lengths
    ) + _build_char_class_table().take(code_points)
    counts = np.bincount(bins, minlength=len(lines) * len(_CLASSES)).reshape(
        len(lines), -1
    )
    num_words, num_distinct, num_short, num_repeats = np.array(
        [_word_counts(line) for line in lines]
    ).T
    return np.column_stack(
        [
            counts / lengths[:, None],
            np.log(lengths),
            1 / num_words,
            np.log(lengths / num_words),
            num_distinct / num_words,
            num_short / num_words,
            num_repeats / num_words,
            [line.endswith(SENTENCE_ENDS) for line in lines],
        ]
    )


def _word_counts(line: str) -> tuple[int, int, int, int]:
    """Count total, distinct, short (up to three characters) and consecutively repeated words."""
    words = line.split()
    lengths = list(map(len, words))
    num_short = lengths.count(1) + lengths.count(2) + lengths.count(3)
    return (
        len(words),
        len(set(words)),
        num_short,
        sum(map(operator.eq, words, words[1:])),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_unicode_chars()
    table = np.full(len(characters), _SYMBOL, np.uint8)
    # Combining marks (vowel signs and accents) are part of a word, so treat them as letters.
    table[[i for i in range(0x10000) if unicodedata.category(chr(i))[0] == "M"]] = (
        _LOWER
    )
    table[np.char.isalpha(characters)] = _LOWER
    table[np.char.isupper(characters)] = _UPPER
    table[np.char.isdigit(characters)] = _DIGIT
    table[np.char.isspace(characters)] = _BLANK
    table[list(map(ord, PUNCTUATION))] = _PUNCTUATION
    return table


def _with_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the features of adjacent lines in the document, boundary flags and a bias term."""
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones(len(features)),
        ]
    )


def _extract_example_features(chunk: pa.RecordBatch) -> list:
    features = [extract_line_features([text])[0] for text in as_texts(chunk["text"])]
    return [
        chunk["lot"],
        chunk["label"],
        list(map(len, features)),
        [f.ravel() for f in features],
    ]
