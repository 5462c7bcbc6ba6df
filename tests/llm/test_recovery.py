"""Tests that results are unchanged when all executor state is lost at any step."""

import random

import pytest

from registrum.llm import tables
from registrum.llm.clustering import cluster_vectors
from registrum.llm.embedding_dedup import similar_embeddings
from registrum.llm.exact_dedup import exact_duplicates
from registrum.llm.near_dedup import near_duplicates
from registrum.llm.queries import build_standard_mix
from registrum.llm.substring_dedup import remove_repeats
from registrum.llm.vector_codes import train_codebooks, encode_vectors
from registrum.scratch import materialize
from tests.llm.support import frame, random_text
from tests.llm.vector_support import VECTOR_SCHEMA, make_blobs
from tests.support import rows
from tests.test_recovery import drop_shuffle_output


def mix_usage(docs):
    return build_standard_mix(docs).usage


def codes(vectors):
    return encode_vectors(vectors, train_codebooks(vectors, entries=5, rounds=2))


def cluster_members(vectors):
    return cluster_vectors(vectors, clusters=3, rounds=2).members


def assert_recovers(spark, monkeypatch, operator, input_df):
    def materialize_and_drop_shuffle(df):
        materialized_df = materialize(df)
        drop_shuffle_output(spark)
        return materialized_df

    expected = rows(operator(input_df))
    monkeypatch.setattr(tables, "materialize", materialize_and_drop_shuffle)
    result = operator(input_df)
    assert rows(result) == expected
    drop_shuffle_output(spark)
    assert rows(result) == expected


@pytest.mark.parametrize(
    "operator", [exact_duplicates, near_duplicates, remove_repeats, mix_usage]
)
def test_document_operators_recover_from_shuffle_loss(spark, monkeypatch, operator):
    input_rows = [
        (i, random_text(random.Random(i % 7), 60) + "!" * (i % 2), "ab"[i % 2])
        for i in range(40)
    ]
    docs = frame(spark, input_rows, "doc_id long, text string, source string")
    assert_recovers(spark, monkeypatch, operator, docs)


@pytest.mark.parametrize("operator", [codes, cluster_members, similar_embeddings])
def test_vector_operators_recover_from_shuffle_loss(spark, monkeypatch, operator):
    vectors = frame(
        spark, enumerate(make_blobs(8, 60, 8, 6, 0.1).tolist()), VECTOR_SCHEMA
    )
    assert_recovers(spark, monkeypatch, operator, vectors)
