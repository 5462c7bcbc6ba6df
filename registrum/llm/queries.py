"""Queries that apply the operators to the tables in a data directory, with production settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm.batches import map_rows
from registrum.llm.chat import compute_chat_digests, format_chats, turns_to_events
from registrum.llm.clustering import cluster_vectors
from registrum.llm.decontamination import flag_contaminated
from registrum.llm.embedding_dedup import similar_embeddings
from registrum.llm.exact_dedup import exact_duplicates
from registrum.llm.html_text import with_visible_text
from registrum.llm.language import train_language_model, with_language
from registrum.llm.mixing import TrainingMix, assign_cyclic_weights, mix_sources
from registrum.llm.near_dedup import near_duplicates
from registrum.llm.quality import QualityModel, train_quality_model, with_quality
from registrum.llm.substring_dedup import remove_repeats
from registrum.llm.tables import encode_documents, settle
from registrum.llm.token_counts import length_histogram, with_token_counts
from registrum.llm.vector_codes import train_codebooks, encode_vectors

# Weights assigned round-robin to the sources, and the maximum times a document can be sampled.
WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the holdout set: a deterministic third of the ids, excluded from model training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias(
        "held_out"
    )


def build_standard_mix(docs: DataFrame) -> TrainingMix:
    """Mix sources by `WEIGHT_CYCLE`, using the total word count of `docs` as the budget."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )


def train_standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on `documents` and `labels`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and identify the matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage


def token_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length, and report what each length retains as a context limit."""
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(with_token_counts(docs, vocabulary))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its text, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    digests = map_rows(
        encode_documents(docs),
        "content",
        lambda doc_id, content: [(doc_id, hashlib.sha256(content.lower()).hexdigest())],
        "doc_id long, text_sha256 string",
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, then hash the content parsed back from the output."""
    return compute_chat_digests(
        format_chats(turns_to_events(read_table(spark, data_dir, "conversations")))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return with_visible_text(pages).select("page_id", "url", "title", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 100-byte substring keeps only its first occurrence."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(docs, train_standard_quality_model(spark, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return with_language(docs, model).select("doc_id", held_out(), "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, shingle_words=3, threshold=0.85)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to four bytes, and report the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1024)
    # Wrap the label in a struct to make the join key null-safe.
    columns = "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS label"
    encoded = settle(encode_vectors(vectors, codebooks).selectExpr(*columns)).filter(
        "code IS NOT NULL"
    )
    label_errors = settle(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = F.lit(codebooks.sha256).alias("codebooks_sha256")
    return encoded.join(label_errors, "label").select(
        "vec_id", "code", "error", "label_error", digest
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, and report per-cluster and total inertia."""
    vectors = read_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        vectors, clusters=8, rounds=10, seed=3, scale=1024, dimensions=64
    )
    clusters = settle(clustering.clusters())
    inertia = clusters.agg(F.sum("inertia")).first()[0] or 0
    return clustering.members.join(clusters, "cluster").selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "inertia AS cluster_inertia",
        f"{inertia}L AS inertia",
        "centroid_sha256",
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that are connected by cosine similarity >= 0.98."""
    return similar_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )
