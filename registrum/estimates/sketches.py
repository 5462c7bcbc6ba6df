"""Single-pass estimates of distinct counts, quantiles and frequent items."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import coalesce_to_dash
from registrum.sources.dataset import Dataset, open_tables
from registrum.sources.store import Store

SKETCH_TABLE = "examined_students_by_month"

# 2**13 HyperLogLog buckets give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# With this many counters, the error in a frequent item's count is below 0.04% of all rows.
_NUM_COUNTERS = 10_000
_COUNT_ERROR = 0.0004


def approx_examined_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct students examined per subject area, by month and over all time.

    One sketch per area and month is stored. The `all` rows come from merging them, and
    `estimate_examined_students` can query any other period without rescanning the attempts.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    sketches = (
        dataset["exam_grade"]
        .join(dataset["course"], "course_id", "left")
        .groupBy(
            coalesce_to_dash("direction").alias("direction"),
            F.expr("trunc(date(exam_date), 'month') AS month"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("student_user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .selectExpr(
            "direction",
            "substr(string(month), 1, 7) AS exam_month",
            "row_count",
            "sketch",
        )
    )
    stored_sketches = dataset.publish(replace={SKETCH_TABLE: sketches})[SKETCH_TABLE]
    monthly_estimates = stored_sketches.withColumn(
        "students", F.hll_sketch_estimate("sketch")
    ).drop("sketch")
    return monthly_estimates.unionByName(
        _merge_sketches(stored_sketches).withColumn("exam_month", F.lit("all"))
    )


def estimate_examined_students(
    store: Store, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct students per subject area over a range of stored months (`yyyy-MM`)."""
    sketches = store.read(SKETCH_TABLE).filter(
        F.col("exam_month").between(first_month, last_month)
    )
    return _merge_sketches(sketches)


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("direction").agg(
        F.expr("sum(row_count) AS row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of the prices paid for each course."""
    estimates = F.percentile_approx("price", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        open_tables(spark, data_dir)["payment"]
        .filter("status = 'PAID' AND price > 0")
        .groupBy("course_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(price) AS min_price"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.expr("max(price) AS max_price"),
        )
    )


def approx_busiest_courses(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the courses that account for at least `share` of exam attempts, with estimated counts.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives.
    """
    threshold = share - _COUNT_ERROR
    if threshold < _COUNT_ERROR:
        raise ValueError(f"the sketch cannot tell shares below {2 * _COUNT_ERROR}")
    return (
        open_tables(spark, data_dir)["exam_grade"]
        .agg(
            F.expr(
                f"approx_top_k(course_id, {math.ceil(1 / threshold)}, {_NUM_COUNTERS}) AS busiest"
            ),
            F.expr("count(*) AS total_rows"),
        )
        .selectExpr("inline(busiest) AS (course_id, attempts)", "total_rows")
        .filter(f"attempts >= {threshold} * total_rows")
    )
