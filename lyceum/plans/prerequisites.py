"""Prerequisite and programme graphs of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.operators.graph import (
    connected_components_bipartite, peel, strongly_connected_on_cycles, transitive_closure,
)
from lyceum.plans.catalogue import program_membership
from lyceum.plans.grades import direct_prerequisites
from lyceum.sources.tables import read_table


def prerequisite_edges(course: DataFrame) -> DataFrame:
    """(src, dst): course src requires course dst directly."""
    return direct_prerequisites(course).select(F.col("course_id").alias("src"), F.col("prereq_id").alias("dst"))


def prereq_closure(course: DataFrame) -> DataFrame:
    """Every course required directly or indirectly, with the shortest chain length."""
    return transitive_closure(prerequisite_edges(course)).select(
        F.col("src").alias("course_id"), F.col("dst").alias("required_course_id"), "depth"
    )


def prereq_cycles(course: DataFrame) -> DataFrame:
    """Courses on a prerequisite cycle, with their component's smallest id and size.

    Courses with settled prerequisites are taken off first, then courses that
    nothing left over requires; only what lies on or between cycles remains to
    be followed.
    """
    edges = prerequisite_edges(course)
    _, above = peel(edges.select(F.col("src").alias("node")), edges)
    back = above.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    _, core = peel(back.select(F.col("src").alias("node")), back)
    closure = transitive_closure(core.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return strongly_connected_on_cycles(closure).select(
        F.col("node").alias("course_id"), F.col("component_id").alias("cycle_id"), F.col("component_size").alias("cycle_size")
    )


def prereq_depth(course: DataFrame) -> DataFrame:
    """Per course, the longest prerequisite chain below it; null when a cycle is reachable."""
    courses = course.select(F.col("course_id").alias("node")).distinct()
    settled, _ = peel(courses, prerequisite_edges(course))
    return courses.join(settled, "node", "left").select(F.col("node").alias("course_id"), F.col("depth").cast("int").alias("depth"))


def program_course_components(course: DataFrame) -> DataFrame:
    """Clusters of courses linked through shared programmes; id is the smallest course id."""
    m = program_membership(course).select(F.col("program_id").alias("set_id"), F.col("course_id").alias("item"))
    comp = connected_components_bipartite(m)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(F.col("item").alias("course_id"), "component_id", "component_size")


def run_prereq_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return prereq_closure(read_table(spark, data_dir, "course"))


def run_prereq_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prereq_cycles(read_table(spark, data_dir, "course"))


def run_prereq_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return prereq_depth(read_table(spark, data_dir, "course"))


def run_program_course_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_course_components(read_table(spark, data_dir, "course"))


_EDGES = """e AS (
  SELECT DISTINCT course_id AS s, x AS d FROM (SELECT course_id, unnest(prereq_course_ids) AS x FROM course) WHERE x IS NOT NULL
)"""
_WALKS = _EDGES + """,
n AS (SELECT COUNT(*) + 1 AS n FROM (SELECT s FROM e UNION SELECT d FROM e)),
w(s, d, len) AS (
  SELECT s, d, 1 FROM e
  UNION
  SELECT w.s, e.d, w.len + 1 FROM w JOIN e ON w.d = e.s WHERE w.len < (SELECT n FROM n)
),
c AS (SELECT s, d, min(len) AS depth FROM w GROUP BY s, d)"""

PREREQ_CLOSURE_SQL = "WITH RECURSIVE " + _WALKS + """
SELECT s AS course_id, d AS required_course_id, CAST(depth AS INTEGER) AS depth FROM c
"""

PREREQ_CYCLES_SQL = "WITH RECURSIVE " + _WALKS + """,
m AS (SELECT a.s, a.d FROM c a JOIN c b ON a.s = b.d AND a.d = b.s)
SELECT s AS course_id, min(d) AS cycle_id, COUNT(*) AS cycle_size FROM m
WHERE s IN (SELECT s FROM c WHERE s = d) GROUP BY s
"""

PREREQ_DEPTH_SQL = "WITH RECURSIVE " + _WALKS + """,
cyc AS (SELECT s FROM c WHERE s = d),
bad AS (SELECT s FROM c WHERE d IN (SELECT s FROM cyc) UNION SELECT s FROM cyc),
lp AS (SELECT s, max(len) AS depth FROM w WHERE s NOT IN (SELECT s FROM bad) GROUP BY s)
SELECT DISTINCT course.course_id,
       CASE WHEN course.course_id IN (SELECT s FROM bad) THEN NULL ELSE CAST(COALESCE(lp.depth, 0) AS INTEGER) END AS depth
FROM course LEFT JOIN lp ON lp.s = course.course_id
"""

PROGRAM_COURSE_COMPONENTS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT u.p.program_id AS program_id, course_id
  FROM (SELECT course_id, unnest(programs) AS p FROM course) u WHERE u.p.program_id IS NOT NULL
),
l AS (SELECT DISTINCT a.course_id AS s, b.course_id AS d FROM m a JOIN m b USING (program_id)),
r(s, d) AS (SELECT s, d FROM l UNION SELECT r.s, l.d FROM r JOIN l ON r.d = l.s),
comp AS (SELECT s AS course_id, min(d) AS component_id FROM r GROUP BY s)
SELECT course_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
