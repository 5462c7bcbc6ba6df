"""Relationships between courses that share programs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.operators.graphs import connected_components
from registrum.operators.joins import lookup_join
from registrum.operators.overlaps import count_shared_groups
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import open_tables


def course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared programs of each co-occurring course pair, listed in both directions."""
    program_courses = views.program_courses(open_tables(spark, data_dir))
    return count_shared_groups(
        program_courses, group="program_id", item="course_id"
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (row_course, col_course)",
        "shared AS shared_programs",
    )


def course_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into families: the connected components formed by shared programs.

    Each course is linked only to the lowest course id in each of its programs. This gives the same
    components as linking all pairs, with only one edge per membership.
    """
    tables = open_tables(spark, data_dir)
    program_courses = tables["program_course"]
    representatives = program_courses.groupBy("program_id").agg(
        F.expr("min(course_id) AS head")
    )
    edges = lookup_join(program_courses, representatives, ["program_id"]).selectExpr(
        "course_id AS src", "head AS dst"
    )

    # A program belongs to the family of its representative course, so one join labels both.
    nodes = union_all(
        [
            tables["course"].selectExpr("course_id AS node", "course_id"),
            representatives.selectExpr("head AS node", "program_id"),
        ]
    )
    labelled = materialize(
        lookup_join(nodes, connected_components(edges), ["node"]).selectExpr(
            "course_id", "program_id", "coalesce(component, node) AS family_id"
        )
    )
    families = labelled.groupBy("family_id").agg(
        F.expr("count(course_id) AS family_size"),
        F.expr("count(program_id) AS program_count"),
    )
    return lookup_join(
        labelled.filter("course_id IS NOT NULL"), families, ["family_id"], "inner"
    ).select("course_id", "family_id", "family_size", "program_count")
