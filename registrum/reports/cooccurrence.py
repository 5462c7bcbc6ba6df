"""Co-occurrence matrix of courses that share a program."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.operators.joins import lookup_join
from registrum.sources import views
from registrum.sources.dataset import open_tables

# Course IDs used as matrix columns in the standard report.
REPORTED_COURSES = (1, 2, 3, 4, 10, 11, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 24)


def course_cooccurrence_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    courses: Sequence[int] | None = REPORTED_COURSES,
) -> DataFrame:
    """Build a 0/1 matrix of the courses that share a program with each of `courses`.

    Every course that co-occurs with another has a row, and `c_N` is 1 if it co-occurs with course
    N. With `courses=None`, every course in a program gets a column. That matrix is quadratic in
    the number of courses; `course_pairs` returns the same data in long format.
    """
    program_courses = views.program_courses(open_tables(spark, data_dir))
    course_col = F.col("course_id")
    if courses is None:
        course_ids = sorted(
            row.course_id
            for row in program_courses.select(course_col).distinct().collect()
        )
    else:
        # Collect only the requested courses, so a large program cannot cause a row explosion.
        course_ids = list(dict.fromkeys(map(int, courses)))
        course_col = F.when(course_col.isin(course_ids), course_col)
    programs = (
        program_courses.groupBy("program_id")
        .agg(F.expr("count(*) AS size"), F.collect_set(course_col).alias("listed"))
        .filter("size > 1")
    )
    cooccurrences = (
        lookup_join(program_courses, programs, ["program_id"], "inner")
        .selectExpr("course_id AS row_course", "explode_outer(listed) AS partner")
        .groupBy("row_course")
        .agg(F.expr("collect_set(nullif(partner, row_course)) AS partners"))
    )
    indicator_exprs = [
        f"int(array_contains(partners, {course_id}L)) AS `c_{course_id}`"
        for course_id in course_ids
    ]
    return cooccurrences.orderBy("row_course").selectExpr(
        "row_course", *indicator_exprs
    )
