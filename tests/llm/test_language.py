"""Tests for naive Bayes language detection against reference n-gram counts and held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.llm import language
from registrum.llm.language import NgramHasher, train_language_model, with_language
from registrum.llm.queries import document_languages
from tests.llm.support import frame, sample_rows
from tests.support import physical_plan, rows

LABELLED_TEXT_SCHEMA = "lang string, text string"


def ngrams(text: str) -> Counter:
    padded = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    grams = (padded[i : i + n] for n in (1, 2) for i in range(len(padded) - n + 1))
    return Counter(gram for gram in grams if gram.strip())


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    result = document_languages(spark, sample_dir)
    predictions = result.collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and len(correct) > 250
        and np.mean(correct) > 0.97
    )
    assert "Exchange" not in physical_plan(result)


def test_posteriors_match_reference_implementation(spark):
    examples = [("x", "Abba, ab!"), ("x", "baa"), ("x", "baa"), ("y", "Éb cab 12 c")]
    hasher = NgramHasher(orders=(1, 2), bits=20)
    model = train_language_model(
        frame(spark, examples, LABELLED_TEXT_SCHEMA), hasher, smoothing=0.5
    )
    log_probs = {}
    for label, prior in {"x": 3 / 4, "y": 1 / 4}.items():
        counts = sum(
            (ngrams(text) for lang, text in examples if lang == label), Counter()
        )
        log_probs[label] = math.log(prior) + sum(
            frequency * math.log((counts[gram] + 0.5) / (counts.total() + 0.5 * 2**20))
            for gram, frequency in ngrams("éc a").items()
        )
    posterior = 1 / (1 + math.exp(min(log_probs.values()) - max(log_probs.values())))
    assert model.predict(["éc a"]) == [
        (max(log_probs, key=log_probs.get), pytest.approx(posterior, 1e-4))
    ]


def test_batch_scores_match_reference_implementation(spark):
    rng = random.Random(9)
    alphabets = {"x": "aabc ", "y": "abbcÉ, ", "z": "abccж 1"}
    examples = [
        (label, "a" + "".join(rng.choices(alphabets[label], k=rng.randrange(25))))
        for label in rng.choices(list(alphabets), k=120)
    ]
    train_rows = examples[:60]
    hasher = NgramHasher(orders=(1, 2), bits=20)
    model = train_language_model(
        frame(spark, train_rows, LABELLED_TEXT_SCHEMA), hasher, smoothing=1e-4
    )

    def score_class(label: str, text: str) -> float:
        class_ngrams = [
            ngrams(example) for lang, example in train_rows if lang == label
        ]
        counts = sum(class_ngrams, Counter())
        total = counts.total() + 1e-4 * 2**20
        return len(class_ngrams) * math.prod(
            (counts[g] + 1e-4) / total for g in ngrams(text).elements()
        )

    scored = with_language(frame(spark, examples[60:], LABELLED_TEXT_SCHEMA), model)
    for text, prediction, score in rows(scored, "text", "lang_pred", "score"):
        raw_scores = {label: score_class(label, text) for label in alphabets}
        assert prediction == max(raw_scores, key=raw_scores.get)
        assert score == pytest.approx(
            raw_scores[prediction] / sum(raw_scores.values()), abs=1e-4
        )


def test_chunking_long_texts_preserves_ngram_counts(monkeypatch):
    def count_ngrams() -> Counter:
        bucket_counts = Counter()
        for text_indices, buckets, counts in NgramHasher().counts(
            ["one two three", "", "4 five" * 9]
        ):
            bucket_counts.update(dict(zip(zip(text_indices, buckets), counts)))
        return bucket_counts

    unchunked_counts = count_ngrams()
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 5)
    assert count_ngrams() == unchunked_counts


def test_edge_case_rows(spark):
    examples = [
        ("b", "tie"),
        ("a", "tie"),
        ("c", "ж"),
        (None, "ж"),
        ("d", None),
        ("e", "123"),
    ]
    model = train_language_model(frame(spark, examples, LABELLED_TEXT_SCHEMA))
    assert model.languages == ("a", "b", "c")
    texts = [None, "", "4 + 2 …", "tie", "tie", "1 " * 600_000 + "Ж"]
    docs = frame(spark, enumerate(texts)).withColumn("score", F.lit("clash"))
    actual = rows(with_language(docs, model), "doc_id", "lang_pred", "round(score, 1)")
    assert [row[1:] for row in actual] == [("und", 0)] * 3 + [("a", 0.5)] * 2 + [
        ("c", 1)
    ]

    untrained = train_language_model(frame(spark, [], LABELLED_TEXT_SCHEMA))
    assert untrained.predict(["tie"]) == [("und", 0)]
    assert rows(with_language(frame(spark, []), model)) == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            frame(spark, examples, LABELLED_TEXT_SCHEMA), NgramHasher(bits=24)
        )
