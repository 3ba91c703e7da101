"""Estimates, samples and models over the fact tables.

Sketches keep per-group state of bounded size (HLL sketches, quantile
summaries) and merge map-side, so a hot course costs no more than
any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.functions.hashing import seeded_uniform
from lyceum.plans.params import DEFAULT_SEED
from lyceum.plans.payments import dedupe_payments, distinct_payments
from lyceum.session import checkpoint_root
from lyceum.sources.tables import Tables, read_table

QUANTILES = (0.25, 0.5, 0.75, 0.9)
HEAVY_SHARE = 0.01
PREDICTION_CUTOFF = dt.datetime(2024, 9, 1)


def approx_distinct_payers(payment: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct paying students per (course, year of payment).

    A DataSketches HLL sketch per group: it keeps exact coupon lists while a
    group is small and switches to fixed-size HLL registers (about 0.4%
    relative error at lg_config_k = 16) once it grows, so sketches merge
    map-side and a hot course costs no more memory than any other.
    """
    return (
        payment.where(F.col("status") == "PAID")
        .groupBy("course_id", F.year("paid_at").alias("pay_year"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", lg_config_k)).cast("double").alias("payers"))
    )


def approx_grade_quantiles(exam_grade: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of grades per course (rank error about 1/accuracy)."""
    q = F.percentile_approx("grade_value", list(QUANTILES), accuracy)
    agg = exam_grade.where(F.col("grade_value").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    names = ["p25", "p50", "p75", "p90"]
    return agg.select("course_id", "n", *[F.col("_q")[i].cast("smallint").alias(n) for i, n in enumerate(names)])


def heavy_hitter_courses(payment: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Courses holding at least ``share`` of all payment rows, with their row counts.

    Per-course counts are combined map-side, so the shuffle carries one row per
    course and task whatever the skew; the total is a one-row aggregate.
    """
    per = payment.groupBy("course_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = payment.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("est_rows") / F.col("_n"))
        .where(F.col("share") >= share)
        .select("course_id", "est_rows", "share")
    )


def payment_sample(payment: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct payment kept with probability ``fraction``, decided by seed and payment_id alone."""
    kept = payment.where(seeded_uniform(seed, F.col("payment_id")) < F.lit(fraction))
    return dedupe_payments(kept)


# ---------------------------------------------------------------- pass prediction

HISTORY_FEATURES = [
    "prior_attempts", "prior_passes", "prior_grade_sum", "prior_paid_n", "prior_paid_sum",
    "prior_refund_n", "prior_cancel_n", "prior_enrolments",
]


def student_history_features(exam_grade: DataFrame, payment: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Per grade: the student's earlier record (strictly before the exam date).

    Grades, payments and enrolments are stacked as one event stream per
    student; a range window over microseconds ending one microsecond before each
    event sums what came earlier that day, and the totals of earlier days are
    added.  Only the student's own earlier rows enter a grade's features.
    """
    z = F.lit(0)
    grades = exam_grade.where(F.col("exam_date").isNotNull()).select(
        F.col("student_user_id").alias("student_id"), F.col("exam_date").alias("ts"), "grade_id", "course_id",
        F.col("retake").isNull().alias("first_attempt"), F.col("passed").alias("label"),
        F.lit(1).alias("e_grade"), F.col("passed").cast("int").alias("e_pass"), F.col("grade_value").cast("long").alias("e_gsum"),
        z.alias("e_paid"), F.lit(0).cast("decimal(20,2)").alias("e_psum"), z.alias("e_refund"), z.alias("e_cancel"), z.alias("e_enrol"),
    )
    pays = distinct_payments(payment, "student_id", "paid_at", "price", "status").where(F.col("paid_at").isNotNull()).select(
        "student_id", F.col("paid_at").alias("ts"), F.lit(None).cast("bigint").alias("grade_id"),
        F.lit(None).cast("bigint").alias("course_id"), F.lit(None).cast("boolean").alias("first_attempt"),
        F.lit(None).cast("boolean").alias("label"),
        z.alias("e_grade"), z.alias("e_pass"), F.lit(0).cast("long").alias("e_gsum"),
        (F.col("status") == "PAID").cast("int").alias("e_paid"),
        F.when(F.col("status") == "PAID", F.col("price")).otherwise(F.lit(0)).cast("decimal(20,2)").alias("e_psum"),
        (F.col("status") == "REFUND").cast("int").alias("e_refund"),
        (F.col("status") == "CANCELED").cast("int").alias("e_cancel"), z.alias("e_enrol"),
    )
    enrols = enrollment.where(F.col("start_at").isNotNull()).select(
        "student_id", F.col("start_at").alias("ts"), F.lit(None).cast("bigint").alias("grade_id"),
        F.lit(None).cast("bigint").alias("course_id"), F.lit(None).cast("boolean").alias("first_attempt"),
        F.lit(None).cast("boolean").alias("label"),
        z.alias("e_grade"), z.alias("e_pass"), F.lit(0).cast("long").alias("e_gsum"), z.alias("e_paid"),
        F.lit(0).cast("decimal(20,2)").alias("e_psum"), z.alias("e_refund"), z.alias("e_cancel"), F.lit(1).alias("e_enrol"),
    )
    events = grades.unionByName(pays).unionByName(enrols).withColumn(
        "_us", F.unix_micros(F.col("ts").cast("timestamp"))
    ).withColumn("_day", F.floor(F.col("_us") / F.lit(86_400_000_000)))
    sums = {
        "prior_attempts": "e_grade", "prior_passes": "e_pass", "prior_grade_sum": "e_gsum", "prior_paid_n": "e_paid",
        "prior_paid_sum": "e_psum", "prior_refund_n": "e_refund", "prior_cancel_n": "e_cancel", "prior_enrolments": "e_enrol",
    }
    # Sums over earlier events run per (student, day); earlier days are carried in from a one-row-per-day
    # summary, so a student with a very long record is spread over many tasks.
    inside = Window.partitionBy("student_id", "_day").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("student_id", "_day").agg(*[F.sum(src).alias(f"_d_{name}") for name, src in sums.items()])
    earlier = Window.partitionBy("student_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("student_id", "_day", *[F.sum(f"_d_{name}").over(earlier).alias(f"_c_{name}") for name in sums])
    out = (
        events.select(
            "student_id", "_day", "ts", "grade_id", "course_id", "first_attempt", "label",
            *[F.sum(src).over(inside).alias(f"_i_{name}") for name, src in sums.items()],
        )
        .where(F.col("grade_id").isNotNull())
        .join(carried, ["student_id", "_day"])
        .select(
            "student_id", "ts", "grade_id", "course_id", "first_attempt", "label",
            *[(F.coalesce(F.col(f"_c_{name}"), F.lit(0)) + F.coalesce(F.col(f"_i_{name}"), F.lit(0))).cast("double").alias(name)
              for name in sums],
        )
    )
    return out.withColumns({
        "prior_pass_rate": F.when(F.col("prior_attempts") > 0, F.col("prior_passes") / F.col("prior_attempts")).otherwise(0.5),
        "prior_mean_grade": F.when(F.col("prior_attempts") > 0, F.col("prior_grade_sum") / F.col("prior_attempts")).otherwise(60.0),
        "has_history": (F.col("prior_attempts") > 0).cast("double"),
    })


MODEL_FEATURES = HISTORY_FEATURES + ["prior_pass_rate", "prior_mean_grade", "has_history"]


def pass_prediction(
    exam_grade: DataFrame, payment: DataFrame, enrollment: DataFrame, cutoff: dt.datetime = PREDICTION_CUTOFF
) -> DataFrame:
    """Probability that a first attempt on or after ``cutoff`` passes, from the student's earlier record.

    A logistic regression is fitted on first attempts before the cutoff; the
    fit is deterministic, so reruns give the same values.
    """
    checkpoint_root(exam_grade.sparkSession)
    # Scaling, fitting and scoring all read the features.
    feats = student_history_features(exam_grade, payment, enrollment).where(F.col("first_attempt")).checkpoint()
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = feats.where((F.col("ts") < cut) & F.col("label").isNotNull()).withColumn("y", F.col("label").cast("double"))
    score = feats.where(F.col("ts") >= cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select(
        "grade_id", F.col("student_id").alias("student_user_id"), "course_id",
        vector_to_array("probability")[1].alias("pass_probability"),
    )


# ---------------------------------------------------------------- segments

SEGMENT_FEATURES = ["paid_sum", "payments", "grades", "mean_grade", "retakes", "enrolments", "courses"]


def student_segment_features(t) -> DataFrame:
    """Per student account: spending, exam record, retakes and enrolment history."""
    students = t["account"].where(F.col("role") == "STUDENT").select(F.col("user_id").alias("student_id"))
    pays = distinct_payments(t["payment"], "student_id", "price", "status").groupBy("student_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "PAID", F.col("price"))), F.lit(0)).cast("double").alias("paid_sum"),
        F.count(F.lit(1)).cast("double").alias("payments"),
    )
    grades = t["exam_grade"].groupBy(F.col("student_user_id").alias("student_id")).agg(
        F.count(F.lit(1)).cast("double").alias("grades"),
        F.avg("grade_value").alias("mean_grade"),
        F.count_if(F.col("retake").isNotNull()).cast("double").alias("retakes"),
    )
    enrol = t["student_group_enrollment"].groupBy("student_id").agg(
        F.count(F.lit(1)).cast("double").alias("enrolments"),
    )
    courses = t["student_group_enrollment"].join(t["study_group"].select("group_id", "course_id"), "group_id").groupBy(
        "student_id").agg(F.count_distinct("course_id").cast("double").alias("courses"))
    out = students.join(pays, "student_id", "left").join(grades, "student_id", "left").join(enrol, "student_id", "left").join(
        courses, "student_id", "left")
    return out.fillna(0.0, subset=SEGMENT_FEATURES)


def student_segments(t, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """k segments of students by k-means on standardised, log-scaled features."""
    feats = student_segment_features(t)
    checkpoint_root(feats.sparkSession)
    logged = feats.select("student_id", *SEGMENT_FEATURES, *[F.log1p(F.col(c)).alias(f"_l_{c}") for c in SEGMENT_FEATURES]).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("student_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)


def run_approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_payers(read_table(spark, data_dir, "payment"))


def run_approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_grade_quantiles(read_table(spark, data_dir, "exam_grade"))


def run_heavy_hitter_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_courses(read_table(spark, data_dir, "payment"))


def run_payment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_sample(read_table(spark, data_dir, "payment"))


def run_pass_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pass_prediction(t["exam_grade"], t["payment"], t["student_group_enrollment"])


def run_student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_segments(Tables(spark, data_dir))


HEAVY_HITTER_COURSES_SQL = """
WITH n AS (SELECT COUNT(*) AS n FROM payment)
SELECT course_id, COUNT(*) AS est_rows, COUNT(*) / (SELECT n FROM n) AS share
FROM payment GROUP BY course_id HAVING COUNT(*) / (SELECT n FROM n) >= 0.01
"""
