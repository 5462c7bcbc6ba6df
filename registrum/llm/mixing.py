"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for several epochs. A document's virtual
finish time is its source's cumulative token count through that document, divided by the source's
token target. When sorted by finish time, every prefix of the stream has the target proportions,
so the mix is the longest prefix that fits the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.llm.tables import deduplicate_by_id, with_running_totals
from registrum.operators.frames import create_literal_df
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import with_global_row_number
from registrum.scratch import materialize, release

# Null-safe join key, so a null source is treated like any other source.
_QUEUE_KEY_EXPR = "coalesce(concat('=', source), '') AS queue"


@dataclass(frozen=True)
class TrainingMix:
    """The sampling schedule and per-document usage of a training mix.

    `schedule` has one row per sampled copy of a document: `doc_id`, zero-based `epoch`, `size`,
    `finish_time` and `token_offset` (its start position in the stream). `usage` has one row per
    document: `doc_id`, `size`, `source_size`, `target`, `taken` (tokens), `copies` and `source`.
    """

    schedule: DataFrame
    usage: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> TrainingMix:
    """Sample up to `budget` tokens (default: the corpus size) from (`doc_id`, `source`, `text`).

    `weights` is a mapping or a DataFrame of `source` and `weight`. `size` is a document's token
    count and defaults to its word count. Each document is sampled at most `max_epochs` times, and
    any shortfall in one source is redistributed to the others by weight. The result is
    deterministic for the same rows and seed; ties in finish time are broken by id.

    Null is treated as a separate source. Sources without a positive weight and null or empty texts
    contribute nothing. Documents are never truncated. Rows with a null id are dropped, duplicate
    ids keep the largest row, and other columns are ignored. Empty input produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(docs.select("doc_id", size.alias("size"), "source"))
    keyed_docs = deduplicate_by_id(doc_sizes).selectExpr(
        "*", _QUEUE_KEY_EXPR, f"xxhash64({seed}L, doc_id) AS lot"
    )
    # A single running total across all queues lets a large source span multiple tasks.
    queued = with_running_totals(
        keyed_docs, ["queue", "lot", "doc_id"], {"reached": "size"}
    )
    release(doc_sizes)

    sources = queued.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.expr("min(reached - size) AS queue_start")
    )
    valid_weights = weights.selectExpr(
        _QUEUE_KEY_EXPR, "nanvl(double(weight), 0) AS weight"
    ).filter("weight > 0")
    valid_weights = valid_weights.groupBy("queue").agg(F.max("weight").alias("weight"))
    sources = materialize(
        sources.join(valid_weights, "queue", "left").fillna({"weight": 0.0})
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    queued = lookup_join(
        queued, _with_token_targets(sources, budget, max_epochs), ["queue"], "inner"
    )

    schedule = _build_schedule(queued, budget, max_epochs)
    copy_counts = schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
    usage = queued.join(copy_counts, "doc_id", "left").fillna({"copies": 0})
    columns = ("doc_id", "size", "source_size", "target", "copies * size AS taken")
    return TrainingMix(schedule, usage.selectExpr(*columns, "copies", "source"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the `cycle` weights round-robin to the sources, in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_global_row_number(
        sources, [F.asc_nulls_last("source")], "place", start=0
    )
    weight = F.lit([float(w) for w in cycle])[(F.col("place") % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def get_mixed_documents(docs: DataFrame, mix: TrainingMix) -> DataFrame:
    """Return one row of `docs` per sampled copy, adding `epoch` and `token_offset`.

    Existing columns with those names are overwritten.
    """
    schedule = mix.schedule.select("doc_id", "epoch", "token_offset")
    return deduplicate_by_id(docs.drop("epoch", "token_offset")).join(
        schedule, "doc_id"
    )


def _with_token_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's token `target` using water-filling allocation.

    Tokens per unit of weight increase until the unsaturated sources cover the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight, prev_num_saturated = 0.0, -1
    while True:
        saturated = weight * tokens_per_weight >= capacity
        aggs = (
            F.count_if(saturated),
            F.sum(F.when(saturated, capacity)),
            F.sum(F.when(~saturated, weight)),
        )
        num_saturated, allocated, remaining_weight = (
            sources.filter("weight > 0").agg(*aggs).first()
        )
        if num_saturated <= prev_num_saturated or not remaining_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * tokens_per_weight)
            )
        tokens_per_weight = (budget - (allocated or 0)) / remaining_weight
        prev_num_saturated = num_saturated


def _build_schedule(queued: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Sort all (document, epoch) pairs by finish time and keep the prefix that fits the budget."""
    finish_time = (
        "(epoch * source_size + reached - queue_start) / target AS finish_time"
    )
    doc_epochs = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .selectExpr("doc_id", "epoch", "size", finish_time)
    )
    cumulative = with_running_totals(
        doc_epochs, ["finish_time", "doc_id", "epoch"], {"served": "size"}
    )
    return cumulative.filter(f"served <= {budget}").selectExpr(
        *doc_epochs.columns, "served - size AS token_offset"
    )
