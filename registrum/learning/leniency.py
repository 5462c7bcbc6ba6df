"""Estimate examiner leniency, controlling for course difficulty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.relational import VALID_SCORE
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.scratch import materialize, release
from registrum.sources.dataset import open_tables

PENALTY = 20.0

_COURSE_KEY = "course_id"
_EXAMINER_KEY = "examiner_teacher_id"
# The conjugate gradient vectors, stored as columns of a DataFrame with one row per examiner.
_CG_VECTOR_COLUMNS = ("diagonal", "effect", "residual", "heading", "response")


def examiner_leniency(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = PENALTY,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Estimate the score that each examiner would be expected to give in an average course.

    Ridge regression models each score as the overall mean plus a course effect plus an examiner
    effect. The solver iterates until every effect is within `tolerance` of the optimum.
    Attempts are scanned once and aggregated to one row per course and examiner.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("the penalty and the tolerance must be positive")
    pair_totals = materialize(
        open_tables(spark, data_dir)["exam_grade"]
        .filter(VALID_SCORE)
        .select("grade_id", _COURSE_KEY, _EXAMINER_KEY, "grade_value")
        .distinct()
        .groupBy(_COURSE_KEY, _EXAMINER_KEY)
        .agg(F.expr("count(*) AS n"), F.expr("sum(grade_value) AS points"))
    )
    mean = pair_totals.selectExpr("coalesce(sum(points) / sum(n), 0)").first()[0]
    return (
        pair_totals.groupBy(_EXAMINER_KEY)
        .agg(F.expr("sum(n) AS attempts"), F.expr("sum(points) / sum(n) AS raw_mean"))
        .join(
            _solve_examiner_effects(pair_totals, mean, float(penalty), tolerance).hint(
                "merge"
            ),
            _EXAMINER_KEY,
        )
        .selectExpr(
            _EXAMINER_KEY, "attempts", "raw_mean", f"{mean}D + effect AS adjusted_mean"
        )
    )


def _solve_examiner_effects(
    pair_totals: DataFrame, mean: float, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the examiner effects by conjugate gradient, with the course effects eliminated.

    MLlib would broadcast one coefficient per course and examiner; here each iteration collects
    three scalars. This is the Chronopoulos and Gear (1989) variant, with one pass per iteration.
    Merge join hints stop Spark from broadcasting the vectors through the driver on each iteration.
    """

    def add_absorbed_column(state: DataFrame, amounts: DataFrame) -> DataFrame:
        """Add `absorbed`, the part of `amount` explained by each examiner's course effects."""
        course_effects = amounts.groupBy(_COURSE_KEY).agg(
            F.expr(f"sum(amount) / (sum(n) + {penalty}D) AS course_effect")
        )
        contributions = lookup_join(
            pair_totals, course_effects.hint("merge"), [_COURSE_KEY]
        ).selectExpr(_EXAMINER_KEY, "n * course_effect AS absorbed")
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in (*_CG_VECTOR_COLUMNS, "absorbed")
        ]
        return materialize(
            union_all([state, contributions]).groupBy(_EXAMINER_KEY).agg(*sum_exprs)
        )

    centered = pair_totals.withColumn("amount", F.expr(f"points - n * {mean}D"))
    initial_state = centered.groupBy(_EXAMINER_KEY).agg(
        F.expr(f"sum(n) + {penalty}D AS diagonal"),
        F.expr("sum(amount) AS residual"),
        *(F.lit(0.0).alias(name) for name in ("effect", "heading", "response")),
    )
    materialized_state = add_absorbed_column(initial_state, centered)
    state = materialized_state.withColumn("residual", F.expr("residual - absorbed"))

    prev_norm_sq, step_size = None, 1.0
    while True:
        pair_residuals = pair_totals.join(state.hint("merge"), _EXAMINER_KEY, "left")
        pair_residuals = pair_residuals.withColumn(
            "amount", F.expr("n * residual / diagonal")
        )
        state = add_absorbed_column(state.drop("absorbed"), pair_residuals)
        release(materialized_state)
        materialized_state = state
        norm_sq, curvature, max_residual = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum((residual - absorbed) * residual / diagonal)",
            "coalesce(max(abs(residual)), 0)",
        ).first()
        # The system is diagonally dominant by the penalty, so this bounds every effect's error.
        if max_residual / penalty <= tolerance:
            return state.select(_EXAMINER_KEY, "effect")

        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        prev_norm_sq = norm_sq
        direction = f"(residual / diagonal + {beta}D * heading)"
        direction_matvec = f"(residual - absorbed + {beta}D * response)"
        state = state.selectExpr(
            _EXAMINER_KEY,
            "diagonal",
            f"effect + {step_size}D * {direction} AS effect",
            f"residual - {step_size}D * {direction_matvec} AS residual",
            f"{direction} AS heading",
            f"{direction_matvec} AS response",
        )
