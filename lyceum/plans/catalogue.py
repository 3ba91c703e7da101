"""Catalogue views: teacher labels per course and courses sharing a programme."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lyceum.functions.numeric import NONE_LABEL
from lyceum.sources.tables import read_table

# Cells of the wide course matrix that a task fills at a time.
CELLS = 1 << 24

def teacher_label(fio: F.Column, qualification: F.Column) -> F.Column:
    """'fio (qualification)'; null when either part is null."""
    return F.concat(fio, F.lit(" ("), qualification, F.lit(")"))


def joined_sorted(values: F.Column, empty: str | None = None) -> F.Column:
    """Aggregate: distinct non-null strings in code point order joined by ', '."""
    joined = F.array_join(F.array_sort(F.collect_set(values)), ", ")
    if empty is None:
        return joined
    return F.when(joined == "", F.lit(empty)).otherwise(joined)


def course_teacher_labels(teacher_course: DataFrame, account: DataFrame) -> DataFrame:
    """Per course in teacher_course: sorted 'fio (qualification)' labels and teacher count."""
    people = account.select(F.col("user_id").alias("teacher_id"), "fio", "qualification")
    labelled = teacher_course.select("course_id", "teacher_id").join(people, "teacher_id", "left")
    return labelled.groupBy("course_id").agg(
        joined_sorted(teacher_label(F.col("fio"), F.col("qualification")), NONE_LABEL).alias("teachers"),
        F.count_distinct("teacher_id").alias("n_teachers"),
    )


def program_membership(course: DataFrame) -> DataFrame:
    """Distinct (program_id, course_id) from each course's programs list."""
    return (
        course.select("course_id", F.explode("programs").alias("p"))
        .select(F.col("p.program_id").alias("program_id"), "course_id")
        .where(F.col("program_id").isNotNull())
        .distinct()
    )


def course_pairs_sharing_program(course: DataFrame) -> DataFrame:
    """Every ordered pair of different courses that share at least one programme."""
    m = program_membership(course)
    a = m.select("program_id", F.col("course_id").alias("row_course"))
    b = m.select("program_id", F.col("course_id").alias("col_course"))
    return (
        a.join(b, "program_id")
        .where(F.col("row_course") != F.col("col_course"))
        .select("row_course", "col_course")
        .distinct()
    )


def course_cooccurrence(course: DataFrame, courses: list[int] | None = None) -> DataFrame:
    """Wide 0/1 matrix: one row and one ``c_<id>`` column per course in any programme.

    A cell is 1 when the two (different) courses share a programme.  ``courses``
    picks the rows and columns; without it the matrix holds every course, whose
    ids are read once as they name the columns.  For a large catalogue the long
    form, ``course_pairs_sharing_program``, is the better shape.
    """
    members = program_membership(course).select("course_id").distinct()
    if courses is None:
        courses = [r[0] for r in members.collect()]
    ids = np.unique(np.array(courses, np.int64))
    pairs = course_pairs_sharing_program(course).groupBy("row_course").agg(F.collect_list("col_course").alias("others"))
    rows = members.select(F.col("course_id").cast("long").alias("row_course")).join(pairs, "row_course", "left")
    columns = ["row_course", *(f"c_{c}" for c in ids.tolist())]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // max(1, len(ids)))
        schema = pa.schema([(c, pa.int32() if i else pa.int64()) for i, c in enumerate(columns)])
        for batch in batches:
            if len(ids):
                batch = batch.filter(pa.compute.is_in(batch.column("row_course"), pa.array(ids)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                others = part.column("others")
                row, other = pa.compute.list_parent_indices(others).to_numpy(), others.flatten().to_numpy()
                shown = np.isin(other, ids)
                cells = np.zeros((len(ids), part.num_rows), np.int32)
                cells[np.searchsorted(ids, other[shown]), row[shown]] = 1
                yield pa.RecordBatch.from_arrays([part.column("row_course"), *map(pa.array, cells)], schema=schema)

    # The rows are short until they are filled, so their number of tasks must follow the cells.
    rows = rows.repartition(1 + len(ids) ** 2 // CELLS, "row_course")
    return rows.mapInArrow(fill, StructType([StructField(n, IntegerType() if i else LongType()) for i, n in enumerate(columns)]))


def run_course_teacher_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_teacher_labels(read_table(spark, data_dir, "teacher_course"), read_table(spark, data_dir, "account"))


def run_course_pairs_sharing_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_pairs_sharing_program(read_table(spark, data_dir, "course"))


def run_course_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_cooccurrence(read_table(spark, data_dir, "course"))


COURSE_TEACHER_LABELS_SQL = """
WITH lab AS (
  SELECT tc.course_id, tc.teacher_id, a.fio || ' (' || a.qualification || ')' AS label
  FROM teacher_course tc LEFT JOIN account a ON a.user_id = tc.teacher_id
)
SELECT course_id,
       COALESCE(string_agg(DISTINCT label, ', ' ORDER BY label), '—') AS teachers,
       COUNT(DISTINCT teacher_id) AS n_teachers
FROM lab GROUP BY course_id
"""

COURSE_PAIRS_SHARING_PROGRAM_SQL = """
WITH m AS (
  SELECT DISTINCT u.p.program_id AS program_id, course_id
  FROM (SELECT course_id, unnest(programs) AS p FROM course) u
  WHERE u.p.program_id IS NOT NULL
)
SELECT DISTINCT a.course_id AS row_course, b.course_id AS col_course
FROM m a JOIN m b ON a.program_id = b.program_id AND a.course_id <> b.course_id
"""
