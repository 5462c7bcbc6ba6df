"""Tests for the line-level quality model against brute-force enumeration and held-out data."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.llm import crf
from registrum.llm.quality import (
    extract_line_features,
    train_quality_model,
    with_quality,
)
from registrum.llm.queries import quality_scores, train_standard_quality_model
from tests.llm.support import frame, random_text, sample_rows, untidy
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def junk(text: str) -> str:
    """Corrupt the text to create a low-quality example."""
    return text.upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [(str if i % 3 else junk)(random_text(rng, 120)) for i in range(90)] + [
        None,
        "",
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(92)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return train_quality_model(
        untidy(spark, texts, "label", "lot"), frame(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("spread", [1, 25])
def test_forward_backward_matches_brute_force(spread):
    rng = np.random.default_rng(5)
    is_first = np.array([1, 0, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    scores = rng.normal(size=10) * spread
    transitions = rng.normal(size=(2, 2))
    labels = np.array(list(product((0, 1), repeat=10)))
    pairs = np.roll(labels, 1, axis=1)[:, ~is_first] * 2 + labels[:, ~is_first]
    weights = np.exp(labels @ scores + transitions.ravel()[pairs].sum(axis=1))
    probs = weights / weights.sum()

    marginals, transition_counts, log_normaliser = crf.forward_backward(
        scores, transitions, is_first
    )
    assert marginals == pytest.approx(probs @ labels)
    assert transition_counts.ravel() == pytest.approx(
        [probs @ (pairs == i).sum(axis=1) for i in range(4)]
    )
    assert log_normaliser == pytest.approx(np.log(weights.sum()))


def test_classifies_held_out_documents(spark, sample_dir):
    true_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = quality_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in scored_rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert len(predictions) > 10 and np.mean(np.equal(predictions, label)) > 0.9


def test_classifies_held_out_lines_in_mixed_quality_documents(spark, sample_dir):
    model = train_standard_quality_model(spark, sample_dir)
    rng = random.Random(3)
    true_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    lines = ([], [])
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        if zlib.crc32(str(doc_id).encode()) % 3 == 1 and doc_id in true_labels:
            lines[true_labels[doc_id]].extend(
                filter(None, map(str.strip, text.split("\n")))
            )
    # A line that is low quality only due to repetition in its document is not low quality elsewhere.
    bad_lines = [
        line for line, (score, _) in zip(lines[0], model.judge(lines[0])) if score < 0.5
    ]
    labels = [1, 1, 0, 1, 1, 1, 0, 0, 1]
    mixed_texts = [
        "\n".join(rng.choice((bad_lines, lines[1])[label]) for label in labels)
        for _ in range(300)
    ]
    is_correct = (
        np.array([marginals >= 0.5 for _, marginals in model.judge(mixed_texts)])
        == labels
    )
    assert all(is_correct[:, np.equal(labels, label)].mean() > 0.9 for label in (0, 1))


def test_score_is_expected_high_quality_fraction_over_all_labellings(spark, model):
    lines = [
        "Tabo$$$ kima sude.",
        "Vole mi ka.",
        "ZU$$$ NO",
        "Ri sa GO$$$ betu",
        "Mu dake lo fi.",
    ]
    features = (
        extract_line_features(["\n".join(lines)])[0] - model.centre
    ) / model.scale
    padded = np.pad(features, ((1, 1), (0, 0)))
    last = len(lines) - 1
    contexts = [
        [*f, *padded[i], *padded[i + 2], i == 0, i == last, 1]
        for i, f in enumerate(features)
    ]
    labellings = np.array(list(product((0, 1), repeat=len(lines))))
    transition_scores = model.chain.transitions[
        labellings[:, :-1], labellings[:, 1:]
    ].sum(axis=1)
    weights = np.exp(labellings @ (contexts @ model.chain.weights) + transition_scores)
    good_fractions = np.average(labellings, axis=1, weights=list(map(len, lines)))
    [(score,)] = rows(
        with_quality(frame(spark, [(1, "\n \n".join(lines))]), model), "score"
    )
    assert (
        score == pytest.approx(np.average(good_fractions, weights=weights))
        and 0.05 < score < 0.95
    )


def test_lines_are_scored_individually_and_weighted_by_length(model):
    rng = random.Random(9)
    lines = [
        random_text(rng, words).replace("\n", " ")
        for words in (60, 70, 80, 90, 20, 20, 20, 20)
    ]
    lines[4:] = map(junk, lines[4:])
    [(score, marginals)] = model.judge(["\n\n".join(lines)])
    assert (marginals > 0.5).tolist() == [True] * 4 + [False] * 4
    assert score == pytest.approx(np.average(marginals, weights=list(map(len, lines))))
    assert np.trace(model.chain.transitions) > np.trace(model.chain.transitions[::-1])


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(1), 200_000)
    texts = [None, "", " \n\t", long_text, long_text, junk(long_text)]
    docs = frame(spark, enumerate(texts)).withColumn("score", F.lit("clash"))
    actual = rows(with_quality(docs, model), "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [0, 0, 0, 1, 1, 0]
    assert [row[2] for row in actual[:3]] == [0, 0, 0] and actual[3][
        2
    ] == pytest.approx(actual[4][2])
    assert rows(with_quality(frame(spark, []), model)) == []


def test_model_without_training_examples_returns_neutral_score(spark):
    docs = frame(spark, [(1, "too\nmany\nlines")])
    labels = frame(spark, [(1, 0)], LABEL_SCHEMA)
    for model in (
        train_quality_model(docs.limit(0), labels.limit(0)),
        train_quality_model(docs, labels, max_lines=2),
    ):
        assert model.judge(["any\ntext"])[0][0] == 0.5
