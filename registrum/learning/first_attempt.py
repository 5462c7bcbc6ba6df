"""Predict the probability of passing a course on the first attempt."""

import logging
import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.model.calendar import YEAR_START
from registrum.model.relational import PASS_MARK, VALID_SCORE
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import first_per_key
from registrum.operators.skew import build_hot_key_predicate
from registrum.operators.windows import WindowAggregate, windowed
from registrum.scratch import materialize
from registrum.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Smoothing pseudo-counts: means are shrunk as if this many extra zero scores had been observed.
_EFFECT_PRIOR = 8
_STUDENT_PRIOR = 1

_EFFECTS = {"course_effect": "course_id", "examiner_effect": "examiner_teacher_id"}
_FEATURES = (
    *_EFFECTS,
    f"exam_total / (exams + {_STUDENT_PRIOR})",
    # Down-weight entrance results, which are less informative once exam results are available.
    f"entrance_total / (entrances + {_STUDENT_PRIOR}) / (exams + 1)",
    "1 / (exams + 1)",
)
_OUTPUT_COLUMNS = ["grade_id", "student_user_id", "course_id", "passed"]


def predict_first_attempt(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = YEAR_START,
) -> DataFrame:
    """Predict how likely a student is to pass a course on the first attempt, to plan retakes.

    A logistic regression is trained on the first attempts before `since`, saved, and reloaded to
    score the later ones. Its features are course difficulty, examiner leniency and the student's
    strictly earlier results. Its mean squared error is published alongside that of a baseline
    that always predicts the training pass rate.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    first_attempts = first_per_key(
        dataset["exam_grade"],
        ["student_user_id", "course_id"],
        ["exam_date", "grade_id"],
    )
    attempts = materialize(
        first_attempts.selectExpr(
            *_OUTPUT_COLUMNS,
            "examiner_teacher_id",
            "exam_date AS at",
            f"double(IF({VALID_SCORE}, grade_value, NULL)) AS residual",
            f"exam_date < {literal_sql(since)} AS training",
        )
    )
    pass_rate, mean_score = (
        attempts.filter("training")
        .selectExpr("avg(double(passed))", "avg(residual)")
        .first()
    )

    model_dir, effect_tables = None, {}
    if pass_rate is None:
        pass_rate = 0.5
        predictions = attempts.select(
            *_OUTPUT_COLUMNS, F.lit(pass_rate).alias("pass_probability")
        )
    else:
        examples, effect_tables = _build_examples(
            attempts, dataset["entrance_exam"], mean_score or PASS_MARK
        )
        model_dir = f"{dataset.store.root}/first_attempt_model/{uuid.uuid4().hex}"
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            examples.filter("training")
        ).save(model_dir)
        scored = LogisticRegressionModel.load(model_dir).transform(
            examples.filter("NOT training")
        )
        probability = vector_to_array(F.col("probability"))[1]
        predictions = scored.select(
            *_OUTPUT_COLUMNS, probability.alias("pass_probability")
        )

    staged = dataset.store.stage("first_attempt_prediction", predictions)
    metrics = staged.rows.selectExpr(
        "count(*) AS attempts",
        "avg(pow(pass_probability - int(passed), 2)) AS model_error",
        f"avg(pow({pass_rate}D - int(passed), 2)) AS baseline_error",
    ).first()
    dataset.publish(
        replace={"first_attempt_prediction": staged, **effect_tables},
        marks={
            "first_attempt_model": model_dir,
            "first_attempt_error": metrics.asDict(),
        },
    )
    log.info("first attempts: %s", metrics.asDict())
    return staged.rows


def _build_examples(
    attempts: DataFrame, entrance_exams: DataFrame, mean_score: float
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the attempts with `features` and `label`, and the effect tables the features use."""
    df = attempts.withColumn("residual", F.expr(f"residual - {mean_score}D"))
    effect_tables = {}
    for name, key in _EFFECTS.items():
        df, effect_tables[name] = _with_effect(df, key, name)

    entrance_scores = entrance_exams.filter(VALID_SCORE).selectExpr(
        "student_user_id",
        "taken_at AS at",
        "entrance_exam_id AS result_id",
        f"grade_value - {mean_score}D AS entrance_score",
    )
    exam_scores = df.selectExpr(
        "student_user_id", "at", "grade_id AS result_id", "residual AS exam_score"
    )
    running_totals = {
        "exam_total": WindowAggregate("sum", "coalesce(exam_score, 0)"),
        "exams": WindowAggregate("sum", "int(exam_score IS NOT NULL)"),
        "entrance_total": WindowAggregate("sum", "coalesce(entrance_score, 0)"),
        "entrances": WindowAggregate("sum", "int(entrance_score IS NOT NULL)"),
    }
    # Attempts have a null result_id, so they sort before all results with the same timestamp.
    timeline = windowed(
        union_all([df.drop("residual"), exam_scores, entrance_scores]),
        ["student_user_id"],
        ["at", F.asc_nulls_first("result_id"), "grade_id"],
        running_totals,
        hot=build_hot_key_predicate(
            union_all([attempts, entrance_scores]), ["student_user_id"]
        ),
    )
    examples = materialize(
        timeline.filter("grade_id IS NOT NULL").selectExpr(
            *_OUTPUT_COLUMNS,
            "training",
            "double(passed) AS label",
            f"array({', '.join(_FEATURES)}) AS features",
        )
    )
    return (
        examples.withColumn("features", array_to_vector(F.col("features"))),
        effect_tables,
    )


def _with_effect(df: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Add each key's smoothed mean training residual as `name` and subtract it from `residual`.

    Training rows use a leave-one-out mean to prevent target leakage.
    """
    totals = (
        df.filter("training")
        .groupBy(key)
        .agg(
            F.expr("sum(residual) AS residual_total"),
            F.expr("count(residual) AS scores"),
        )
    )
    in_totals = "training AND residual IS NOT NULL"
    mean = f"(residual_total - IF({in_totals}, residual, 0)) / (scores - int({in_totals}) + {_EFFECT_PRIOR})"
    encoded = lookup_join(df, totals, [key]).withColumn(
        name, F.expr(f"coalesce({mean}, 0)")
    )
    adjusted = encoded.withColumn("residual", F.expr(f"residual - {name}"))
    return adjusted.drop("residual_total", "scores"), totals
