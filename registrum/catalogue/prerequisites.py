"""Prerequisite graph analysis. Self-loops and edges to unknown courses are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.operators import graphs
from registrum.operators.joins import lookup_join
from registrum.sources import views
from registrum.sources.dataset import Tables, open_tables


def _edges(tables: Tables) -> DataFrame:
    return views.prerequisite_links(tables).toDF("src", "dst")


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's direct and transitive prerequisites with the shortest-path distance."""
    paths = graphs.shortest_paths(_edges(open_tables(spark, data_dir)))
    return paths.selectExpr("src AS course_id", "dst AS prereq_course_id", "distance")


def prerequisite_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of courses that can never be started because of circular prerequisites."""
    components = graphs.strongly_connected_components(
        _edges(open_tables(spark, data_dir))
    )
    component_sizes = components.groupBy("component").agg(
        F.expr("count(*) AS cycle_size")
    )
    return lookup_join(components, component_sizes, ["component"], "inner").selectExpr(
        "node AS course_id", "component AS cycle_id", "cycle_size"
    )


def course_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's study level and the longest prerequisite path to it in hours.

    A course that is in a cycle, or depends on one, is marked blocked and has null for both.
    """
    tables = open_tables(spark, data_dir)
    courses = tables["course"].selectExpr(
        "course_id AS node", "greatest(hours, 0) AS weight"
    )
    return graphs.longest_paths(courses, _edges(tables)).selectExpr(
        "node AS course_id",
        "endless AS blocked",
        "int(nodes) AS study_level",
        "weight AS chain_hours",
    )
