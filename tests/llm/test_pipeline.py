"""Tests that each pipeline stage drops only the documents it targets."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrum.llm.queries import read_table
from registrum.scratch import materialize, new_scratch_dir
from tests.llm.support import frame, random_text
from tests.support import rows

CLEAN_DOC_COUNT = 60


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus of clean, corrupted, duplicate and contaminated documents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(11)
    benchmark_text, texts = random_text(rng, 40), {
        i: random_text(rng, 150) for i in range(CLEAN_DOC_COUNT)
    }
    texts |= {
        100 + i: random_text(rng, 150).replace(" ", "### ") for i in range(20)
    } | {120: None}
    texts |= {
        200: texts[0],
        300: f"{texts[1]} Too.",
        400: f"{random_text(rng, 99)} {benchmark_text}",
    }
    documents = [
        {
            "doc_id": i,
            "text": text,
            "source": (None, "a", "b")[(i or 0) % 3],
            "score": "clash",
        }
        for i, text in [*texts.items(), (2, texts[2]), (None, texts[3])]
    ]
    for name, records in {
        "documents": documents,
        "labels": [
            {"doc_id": i, "quality": int(i < CLEAN_DOC_COUNT)} for i in texts if i < 120
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }.items():
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_targeted_documents(spark, corpus_dir):
    docs, dropped_ids = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        retained_df = materialize(stage(spark, docs, corpus_dir))
        assert retained_df.dtypes == docs.dtypes
        dropped_ids[name] = {row[0] for row in set(rows(docs)) - set(rows(retained_df))}
        docs = retained_df
    assert dropped_ids == {
        "quality": set(range(100, 121)),
        "exact_dedup": {0, None},
        "near_dedup": {300},
        "decontamination": {400},
    }
    assert docs.count() == CLEAN_DOC_COUNT

    scratch_root = Path(urlsplit(new_scratch_dir(spark, "any")).path).parent
    existing_paths = set(scratch_root.iterdir())
    mix_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
    assert set(rows(mix_df, *docs.columns)) <= set(rows(docs))
    source_counts = dict(rows(mix_df.groupBy("source").count()))
    assert source_counts == pytest.approx(
        {
            "a": CLEAN_DOC_COUNT * 5 / 8,
            "b": CLEAN_DOC_COUNT * 2 / 8,
            None: CLEAN_DOC_COUNT / 8,
        },
        abs=1,
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    docs = materialize(read_table(spark, corpus_dir, "documents").limit(0))
    assert all(
        stage(spark, docs, corpus_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


# Extra columns whose names collide with the stages' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row count content predicted kept size label first item_id queue epoch a.b".split()
)
# IDs 1 and 2 have null text, 3 has empty text, 4 and 5 share a long text, and 6 is duplicated.
RETAINED_IDS_BY_STAGE = {
    "quality": [None, 4, 5, 6, 6],
    "exact_dedup": [3, 5, 6],
    "near_dedup": [1, 2, 3, 4, 6],
    "decontamination": [1, 2, 3, 4, 5, 6],
    "mixing": [4, 5, 6],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, corpus_dir, name, stage):
    rng = random.Random(12)
    long_text = random_text(rng, 100_000)
    short_text = random_text(rng, 150)
    input_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text),
        *[(6, short_text)] * 2,
        (None, short_text),
    ]
    extra_columns = {"source": F.lit(None).cast("string")} | dict.fromkeys(
        CONFLICTING_COLUMNS, F.lit("clash")
    )
    retained_df = stage(
        spark,
        materialize(frame(spark, input_rows).withColumns(extra_columns)),
        corpus_dir,
    )
    passthrough_columns = [
        f"`{column}`"
        for column in CONFLICTING_COLUMNS
        if (name, column) != ("mixing", "epoch")
    ]
    expected = [
        (doc_id, *["clash"] * len(passthrough_columns))
        for doc_id in RETAINED_IDS_BY_STAGE[name]
    ]
    assert rows(retained_df, "doc_id", *passthrough_columns) == expected
