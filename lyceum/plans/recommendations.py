"""Courses to recommend to each student, from what fellow students took."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.sources.tables import read_table

# Parts into which students are dealt, and the enrolments from which on there are more.  Each part meets all courses.
PARTS = 12
ENROLMENTS = 1 << 21
# A course that shares students with more courses than this counts as popular.
POPULAR = 1024
# Shared courses that are summed up at a time.
STEP = 1 << 20


def courses_taken(study_group: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Distinct ``student_id, course_id`` of all enrolments, open or closed."""
    groups = study_group.select("group_id", "course_id").where("course_id is not null")
    return enrollment.where("student_id is not null").select("student_id", "group_id").join(groups, "group_id").select("student_id", "course_id").distinct()


def shared_students(taken: DataFrame) -> DataFrame:
    """``course_id, other_id, both``: how many students took both courses; with itself, how many took the course.

    Pairs are made within one student's few courses and counted map-side, so what is shuffled grows with the pairs of
    courses, not with the students of a popular one.
    """
    lists = taken.groupBy("student_id").agg(F.collect_list("course_id").alias("courses"))
    pairs = lists.select(F.explode("courses").alias("course_id"), "courses").select("course_id", F.explode("courses").alias("other_id"))
    return pairs.groupBy("course_id", "other_id").agg(F.count("*").cast("int").alias("both"))


def _spans(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of every span, one span after the other."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def best_courses(students: pa.Table, offers: Iterator[pa.RecordBatch], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best offered courses of each student; missing ones score minus infinity.

    Students hold the ``courses`` they took and how many took each (``counts``), offers the courses they share students
    with and how many.  Offers come in ascending order of ``id``.

    Most courses share students with few others, which are summed up one by one.  A popular course shares some with
    nearly all.  Its students' other candidates are then only the first few by their popular courses alone: as many as
    are wanted, and one more for each course that the student took.
    """
    taken = students["courses"].combine_chunks()
    length = taken.value_lengths().to_numpy()
    start, owner = np.cumsum(length) - length, np.repeat(np.arange(len(length)), length)
    courses, at, code = np.unique(taken.flatten().to_numpy(), return_index=True, return_inverse=True)
    number = students["counts"].combine_chunks().flatten().to_numpy()[at]
    best_id, best = np.full((len(length), k), np.iinfo(np.int64).max), np.full((len(length), k), -np.inf)

    def meet(who: np.ndarray, common: np.ndarray, few: np.ndarray) -> None:
        """Scores the offers for some students, given their scores by popular courses and the ``few`` first by these."""
        entry, student = _spans(start[who], length[who]), np.repeat(np.arange(len(who)), length[who])
        one = code[entry]
        pair = _spans(first[one], rare[one])
        own = itself[one] >= 0
        key = np.concatenate([np.repeat(student, rare[one]) * len(ids) + column[pair], student[own] * len(ids) + itself[one][own],
                              np.repeat(np.arange(len(who)) * len(ids), len(few)) + np.tile(few, len(who))])
        share = np.concatenate([both[pair] / np.repeat(number[one], rare[one]), np.full(own.sum(), -np.inf), np.zeros(len(who) * len(few))])
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        if not len(new):
            return
        student, offer = np.divmod(key[new], len(ids))
        score = np.add.reduceat(share[order], new) + common[offer]
        # The best of each k-th part of a student's offers are k offers, so none below the least of them is needed.
        size = np.bincount(student, minlength=len(who))
        cuts = (np.cumsum(size) - size)[:, None] + np.arange(k) * size[:, None] // k
        least = np.maximum.reduceat(np.append(score, -np.inf), cuts.ravel()).reshape(-1, k).min(axis=1)
        least = np.maximum(np.where(size < k, 0, least), best[who, -1])
        good = (score > 0) & (score >= least[student] - 1e-9)
        student = np.concatenate([np.repeat(np.arange(len(who)), k), student[good]])
        score, near = np.concatenate([best[who].ravel(), score[good]]), np.concatenate([best_id[who].ravel(), ids[offer[good]]])
        order = np.lexsort((near, -np.round(score, 10), student))
        top = order[np.arange(len(order)) - np.searchsorted(student[order], student[order]) < k]
        best[who], best_id[who] = score[top].reshape(-1, k), near[top].reshape(-1, k)

    for batch in offers:
        ids, sharing = batch.column("id").to_numpy(), batch.column("courses")
        other = sharing.flatten().to_numpy()
        order = np.argsort(other, kind="stable")
        column = np.repeat(np.arange(len(ids)), sharing.value_lengths().to_numpy())[order]
        both = batch.column("counts").flatten().to_numpy()[order]
        first, last = (np.searchsorted(other[order], courses, side) for side in ("left", "right"))
        place = np.minimum(np.searchsorted(ids, courses), len(ids) - 1)
        itself = np.where(ids[place] == courses, place, -1)
        popular = last - first > POPULAR
        rare = np.where(popular, 0, last - first)

        alike = defaultdict(list)  # students by the popular courses they took
        some = popular[code]
        who, at = np.unique(owner[some], return_index=True)
        for student, those in zip(who.tolist(), np.split(code[some], at[1:])):
            alike[those.tobytes()].append(student)
        alike[b""] = np.setdiff1d(np.arange(len(length)), who, assume_unique=True)
        for those, who in alike.items():
            who, common, few = np.asarray(who, np.int64), np.zeros(len(ids)), np.empty(0, np.int64)
            for one in np.frombuffer(those, code.dtype):
                common[column[first[one] : last[one]]] += both[first[one] : last[one]] / number[one]
            if those:
                wanted = min(k + length[who].max(), len(ids))
                least = np.partition(common, -wanted)[-wanted]
                few = np.concatenate([np.flatnonzero(common > least), np.flatnonzero((common == least) & (common > 0))[:wanted]])
            work = np.cumsum(np.add.reduceat(np.append(rare[code], 0), start)[who] + len(few) + k) if len(who) else np.empty(0)
            for part in np.split(who, np.flatnonzero(np.diff(work // STEP)) + 1):
                meet(part, common, few)
    return best_id, best


def recommended_free(taken: DataFrame, shared: DataFrame, free: DataFrame, parts: int, k: int) -> DataFrame:
    """``student_id, course_id, score``: per student the ``k`` best of the ``free`` courses, which anyone may start.

    Every course is sent to each part of the students, and no pair of a student and a course that is not among the best leaves
    its task.
    """
    def lists(rows: DataFrame, key: str, course: str, count: str) -> DataFrame:
        found = rows.groupBy(F.col(key).alias("id")).agg(F.sort_array(F.collect_list(F.struct(F.col(course).alias("course"), F.col(count).alias("count")))).alias("l"))
        return found.select("id", F.col("l.course").alias("courses"), F.col("l.count").alias("counts"))

    students = lists(taken, "student_id", "course_id", "students").select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("offer"), "*")
    offers = lists(shared.where("course_id <> other_id").join(free, F.col("other_id") == free.course_id, "left_semi"), "other_id", "course_id", "both")
    offers = offers.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("offer"), "*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            offered = batch.column("offer")
            held.append(batch.filter(pa.compute.invert(offered)))
            if offered[-1].as_py():
                students = pa.Table.from_batches(held)
                best_id, best = best_courses(students, chain([batch.filter(offered)], batches), k)
                for at in range(0, len(best), 1 << 14):
                    rows, nth = np.nonzero(best[at : at + (1 << 14)] > 0)
                    columns = students["id"].to_numpy()[at + rows], best_id[at + rows, nth], best[at + rows, nth]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["student_id", "course_id", "score"])

    dealt = students.union(offers).repartitionById(parts, "part").sortWithinPartitions("offer", "id").drop("part")
    return dealt.mapInArrow(search, "student_id long, course_id long, score double")


def _passed_all(passed: Column, needs: Column) -> Column:
    return F.forall(needs, lambda c: F.coalesce(F.array_contains(passed, c), F.lit(False)))


def courses_opened(needs: DataFrame, exam_grade: DataFrame) -> DataFrame:
    """``student_id, course_id, needs``: the courses with prerequisites of which the student has passed every one.

    Students meet a course by the prerequisite that fewest have passed.
    """
    grades = exam_grade.where("passed").select(F.col("student_user_id").alias("student_id"), F.col("course_id").alias("need"))
    passed = grades.groupBy("student_id").agg(F.collect_set("need").alias("passed")).select("student_id", "passed", F.explode("passed").alias("need"))
    passes = passed.groupBy("need").agg(F.count("*").alias("passes"))
    rarest = needs.select("*", F.explode("needs").alias("need")).join(passes, "need").groupBy("course_id", "needs").agg(F.min_by("need", "passes").alias("need"))
    return passed.join(rarest, "need").where(_passed_all(F.col("passed"), F.col("needs"))).select("student_id", "course_id", "needs")


def recommend_courses(course: DataFrame, study_group: DataFrame, enrollment: DataFrame, exam_grade: DataFrame, k: int = 5) -> DataFrame:
    """``student_id, position, course_id, score``: per student the ``k`` best courses that they may start now.

    A course's score is the sum of its affinities with the courses that the student took: the shares of their students
    who also took it.  Courses that the student took, or for which they have not passed every prerequisite, are left out.
    """
    taken = courses_taken(study_group, enrollment)
    shared = shared_students(taken)
    taken = taken.join(shared.where("course_id = other_id").select("course_id", F.col("both").alias("students")), "course_id")
    needs = course.where("course_id is not null").select("course_id", F.coalesce("prereq_course_ids", F.array().cast("array<bigint>")).alias("needs")).distinct()

    parts = max(PARTS, -(-enrollment.count() // ENROLMENTS))
    free = recommended_free(taken, shared, needs.where("size(needs) = 0").select("course_id"), parts, k)
    opened = courses_opened(needs.where("size(needs) > 0"), exam_grade).join(taken.select("student_id", "course_id"), ["student_id", "course_id"], "left_anti")
    met = opened.withColumnRenamed("course_id", "other_id").join(taken, "student_id").join(shared, ["course_id", "other_id"])
    scored = met.groupBy("student_id", "other_id", "needs").agg(F.sum(F.col("both") / F.col("students")).alias("score"))
    allowed = free.union(scored.select("student_id", "other_id", "score"))
    # Sums of the same shares can differ in their last digits.
    best = Window.partitionBy("student_id").orderBy(F.desc(F.round("score", 10)), "course_id")
    return allowed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select("student_id", "position", "course_id", "score")


def run_recommend_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_courses(*(read_table(spark, data_dir, n) for n in ("course", "study_group", "student_group_enrollment", "exam_grade")))


RECOMMEND_COURSES_SQL = """
WITH taken AS (SELECT DISTINCT student_id, course_id FROM student_group_enrollment JOIN study_group USING (group_id)),
size AS (SELECT course_id, COUNT(*) AS n FROM taken GROUP BY 1),
affinity AS (
  SELECT a.course_id AS a, b.course_id AS b, COUNT(*) / ANY_VALUE(n) AS share
  FROM taken a JOIN taken b USING (student_id) JOIN size ON size.course_id = a.course_id GROUP BY 1, 2
),
scored AS (
  SELECT t.student_id, c.course_id, SUM(share) AS score
  FROM taken t JOIN affinity ON a = t.course_id JOIN course c ON c.course_id = b
  WHERE NOT EXISTS (SELECT 1 FROM taken x WHERE x.student_id = t.student_id AND x.course_id = c.course_id)
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT unnest(c.prereq_course_ids) AS p)
      WHERE NOT EXISTS (SELECT 1 FROM exam_grade g WHERE g.student_user_id = t.student_id AND g.course_id = p AND g.passed))
  GROUP BY 1, 2
)
SELECT student_id, CAST(position AS INTEGER) AS position, course_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY round(score, 10) DESC, course_id) AS position FROM scored)
WHERE position <= 5
"""
