"""Student segmentation by number of attempts, average grade and courses bought."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import SEED
from registrum.model.relational import VALID_SCORE
from registrum.operators.frames import create_literal_df, union_all
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset, Tables

FEATURES = ("attempts", "avg_grade", "courses_bought")
_SCALING_SCHEMA = "feature string, mean double, spread double"
_CENTROID_SCHEMA = ", ".join(["segment int", *(f"{name} double" for name in FEATURES)])


def segment_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Segment students who have a valid score using k-means on standardised features.

    The scaling parameters and centroids (in standardised units) are published so that students
    can be assigned to segments later without refitting.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    students_df = materialize(_build_features(dataset))
    scaling, centroids = [], []
    if students_df.isEmpty():
        assigned_df = students_df.withColumn("segment", F.lit(0))
    else:
        stats_df = students_df.selectExpr(
            *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
        )
        scaling = [(name, *stats) for name, stats in zip(FEATURES, stats_df.first())]
        scaled_exprs = [
            f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
            for name, mean, stddev in scaling
        ]
        features_df = students_df.withColumn(
            "features", array_to_vector(F.array(*map(F.expr, scaled_exprs)))
        )
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
        )
        model = kmeans.fit(features_df)
        assigned_df = model.transform(features_df).drop("features")
        centroids = [
            (i, *centroid.tolist()) for i, centroid in enumerate(model.clusterCenters())
        ]

    dataset.publish(
        replace={
            "segment_scaling": create_literal_df(spark, scaling, _SCALING_SCHEMA),
            "segment_centre": create_literal_df(spark, centroids, _CENTROID_SCHEMA),
        }
    )
    return assigned_df


def _build_features(tables: Tables) -> DataFrame:
    scores_df = tables["exam_grade"].filter(VALID_SCORE)
    activity_df = union_all(
        [
            scores_df.selectExpr(
                "student_user_id AS student_id", "grade_id", "grade_value"
            ),
            tables["payment"]
            .filter("status = 'PAID'")
            .select("student_id", "course_id"),
        ]
    )
    return (
        activity_df.distinct()
        .groupBy("student_id")
        .agg(
            F.expr("count(grade_id) AS attempts"),
            F.expr("avg(grade_value) AS avg_grade"),
            F.expr("count(course_id) AS courses_bought"),
        )
        .filter("attempts > 0")
        .join(views.students(tables), "student_id", "left_semi")
    )
