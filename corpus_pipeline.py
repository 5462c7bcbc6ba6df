"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix by weight.

Every stage takes a Spark session, the previous stage's output, and the data directory, which also
contains `labels` and `benchmark`. All stages except the last return rows of `documents`.

In every stage, text is never truncated, empty input produces empty output, and extra columns pass
through regardless of their names or null values. The first stage evaluates each row independently.
The others drop rows with a null id and deduplicate by id, keeping the text that sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm.decontamination import find_benchmark_matches
from registrum.llm.exact_dedup import exact_duplicates
from registrum.llm.mixing import get_mixed_documents
from registrum.llm.near_dedup import near_duplicates
from registrum.llm.quality import with_quality
from registrum.llm.queries import (
    read_table,
    build_standard_mix,
    train_standard_quality_model,
)
from registrum.llm.tables import deduplicate_by_id, settle
from registrum.scratch import release, short_lived


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Null or blank text is always rejected."""
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    scored = with_quality(packed_docs, train_standard_quality_model(spark, sf_dir))
    return scored.filter("predicted = 1").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id. Null equals empty."""
    return _exclude_dropped_docs(docs, exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (at least 80% five-word shingle similarity).

    Documents with null text or no words never match and are always kept.
    """
    return _exclude_dropped_docs(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item. Null and empty texts are kept."""
    return _exclude_dropped_docs(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix; `token_offset` is the training order.

    Existing `token_offset` and `epoch` columns are overwritten. A null source counts as a separate
    source, texts without words are never sampled, and ties in finish time are broken by id.
    """
    return get_mixed_documents(docs, build_standard_mix(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result as Parquet for the next one to read.

    A stage's intermediate tables and its input are freed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived(spark) as retain:
            stage_input, docs = docs, retain(settle(stage(spark, docs, sf_dir)))
        release(stage_input)
    return docs


def _exclude_dropped_docs(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Deduplicate by id and anti-join the dropped ids, materialized first for accurate size stats."""
    remaining_docs = deduplicate_by_id(docs).join(
        settle(dropped.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining_docs.select(*(f"`{column}`" for column in docs.columns))
