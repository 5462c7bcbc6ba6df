"""Recommend courses to students using association rules and popularity."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.model.calendar import YEAR_START
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join, semi_join
from registrum.operators.ranking import with_global_row_number, top_per_key
from registrum.operators.skew import build_hot_key_predicate
from registrum.operators.windows import ROW_NUMBER, windowed
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset, Tables

log = logging.getLogger(__name__)

# Number of subsequent purchases by the same student that count as follow-ups to a course.
LOOKAHEAD = 3
# Minimum share of a course's follow-ups that another course needs to form a rule.
MIN_CONFIDENCE = 0.02
# Smoothing pseudo-count added to the denominator of the confidence.
_CONFIDENCE_PRIOR = 10

_PURCHASE_KEY = ["student_id", "course_id"]


def recommend_courses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: datetime = YEAR_START,
    places: int = 5,
    lookahead: int = LOOKAHEAD,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend courses to each buyer based on the purchases before a cutoff date.

    The model is a set of association rules "buyers of A went on to buy B", in which a prerequisite
    link counts as one extra buyer. A course's score is the summed confidence of the rules linking
    the student's purchases to it, and popular courses fill any remaining slots. Hits on later
    purchases are published alongside those of a popularity-only baseline.

    Every purchase is read, but two settings keep the model linear in size: B counts only among the
    next `lookahead` purchases after A, and a rule must reach `min_confidence`.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    first_payments = (
        dataset["payment"]
        .filter("status = 'PAID'")
        .groupBy(*_PURCHASE_KEY)
        .agg(F.expr("min(paid_at) AS bought_at"))
        .join(dataset["course"], "course_id", "left_semi")
    )
    is_hot_key = build_hot_key_predicate(dataset["payment"], ["student_id"])
    order_by = ["bought_at", "course_id"]
    window_columns = {"turn": ROW_NUMBER}
    purchases = materialize(
        windowed(
            first_payments, ["student_id"], order_by, window_columns, hot=is_hot_key
        )
    )
    train_df = purchases.filter(f"bought_at < {literal_sql(before)}")
    holdout_df = purchases.filter(f"bought_at >= {literal_sql(before)}")

    popular_candidates = _get_popular_candidates(dataset, train_df, places)
    rules = materialize(
        _mine_association_rules(dataset, train_df, lookahead).filter(
            f"confidence >= {min_confidence}"
        )
    )
    rule_candidates = train_df.selectExpr("student_id", "course_id AS bought").join(
        rules, "bought"
    )
    scored = (
        union_all([rule_candidates, popular_candidates, train_df])
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.expr("sum(confidence) AS score"),
            F.expr("min(popularity) AS popularity"),
            F.expr("count(bought_at) > 0 AS owned"),
        )
        .filter("NOT owned")
    )
    rank_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popularity"),
        "course_id",
    ]
    recommendations = top_per_key(scored, ["student_id"], rank_order, places, "place")
    staged = dataset.store.stage(
        "recommendation", recommendations.select("student_id", "place", "course_id")
    )

    unpurchased = semi_join(popular_candidates, holdout_df, ["student_id"]).join(
        train_df, _PURCHASE_KEY, "left_anti"
    )
    baseline = top_per_key(unpurchased, ["student_id"], ["popularity"], places, "place")
    hits = _count_hits(staged.rows, baseline, holdout_df)
    dataset.publish(
        replace={"recommendation": staged}, marks={"recommendation_hits": hits}
    )
    log.info("recommendations: %s", hits)
    return staged.rows


def _mine_association_rules(
    tables: Tables, purchases: DataFrame, lookahead: int
) -> DataFrame:
    """Return (`bought`, `course_id`, `confidence`) rules. Confidences sum to < 1 per `bought`."""
    next_positions = f"explode(sequence(turn + 1, turn + {lookahead})) AS turn"
    antecedents = purchases.selectExpr(
        "student_id", "course_id AS bought", next_positions
    )
    follow_ups = union_all(
        [
            antecedents.join(purchases, ["student_id", "turn"]).select(
                "bought", "course_id"
            ),
            views.prerequisite_links(tables).withColumnRenamed(
                "prereq_course_id", "bought"
            ),
        ]
    )
    counts = follow_ups.groupBy("bought", "course_id").count()
    totals = counts.groupBy("bought").agg(F.expr("sum(count) AS total"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    confidence = (
        f"CAST(count / (total + {_CONFIDENCE_PRIOR}) AS decimal(8,7)) AS confidence"
    )
    return lookup_join(counts, totals, ["bought"], "inner").selectExpr(
        "bought", "course_id", confidence
    )


def _get_popular_candidates(
    tables: Tables, purchases: DataFrame, top_k: int
) -> DataFrame:
    """Return enough top courses by `popularity` to leave each student `top_k` unpurchased ones."""
    buyer_counts = (
        union_all([tables["course"].select("course_id"), purchases])
        .groupBy("course_id")
        .agg(F.expr("count(student_id) AS buyers"))
    )
    ranked_courses = with_global_row_number(
        buyer_counts, [F.desc("buyers"), "course_id"], "popularity"
    ).drop("buyers")
    # Each purchase adds one candidate for its student, so no list is built from a single row.
    ranks = f"explode(sequence(IF(turn = 1, 1, turn + {top_k}), turn + {top_k})) AS popularity"
    return purchases.selectExpr("student_id", ranks).join(ranked_courses, "popularity")


def _count_hits(
    recommendations: DataFrame, baseline: DataFrame, holdout_df: DataFrame
) -> dict[str, int]:
    """Count the students who later bought a recommended course, for the model and the baseline."""
    combined = union_all(
        [
            recommendations.withColumn("by_model", F.lit(True)),
            baseline.withColumn("by_model", F.lit(False)),
        ]
    )
    hits = (
        combined.join(holdout_df, _PURCHASE_KEY, "left_semi")
        .select("student_id", "by_model")
        .distinct()
    )
    counts = hits.selectExpr(
        "count_if(by_model) AS model", "count_if(NOT by_model) AS baseline"
    )
    return counts.first().asDict()
