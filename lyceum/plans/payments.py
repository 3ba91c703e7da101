"""Payment views.

The payment feed carries redelivered copies (same payment_id, identical
values), so every view counts a payment once.  Each view selects the columns it
needs and drops repeats map-side first, so a payment delivered many times never
reaches a reducer as more than one row per map task; its aggregate then
combines map-side as well, so a course holding a large share of the rows costs
one row per map task too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.numeric import half_up_rate
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table

PAYMENT_COLUMNS = [
    "payment_id",
    "student_id",
    "teacher_id",
    "course_id",
    "price",
    "paid_at",
    "status",
    "accepted_by_staff_user_id",
]
STATUSES = ("PAID", "CANCELED", "REFUND")


def distinct_payments(payment: DataFrame, *columns: str) -> DataFrame:
    """payment_id and ``columns`` of each payment, once.

    Copies are identical, so dropping repeats of the selected columns counts
    each payment once.  Spark does it by hashing, before and after the shuffle.
    """
    return payment.select("payment_id", *columns).distinct()


def dedupe_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; copies are identical, so any copy will do."""
    return distinct_payments(payment, *PAYMENT_COLUMNS[1:])


def _money_sum(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("price"))), F.lit(0)).cast("decimal(20,2)")


def student_course_payments(payment: DataFrame) -> DataFrame:
    """Per (student, course): PAID sum and event counts by status."""
    s = F.col("status")
    return (
        distinct_payments(payment, "student_id", "course_id", "price", "status")
        .groupBy("student_id", "course_id")
        .agg(
            _money_sum(s == "PAID").alias("paid_sum"),
            F.count_if(s == "PAID").alias("paid_n"),
            F.count_if(s == "CANCELED").alias("canceled_n"),
            F.count_if(s == "REFUND").alias("refund_n"),
            F.count_if(s.isNull() | ~s.isin(*STATUSES)).alias("other_n"),
        )
    )


def unpaid_enrollments(enrollment: DataFrame, study_group: DataFrame, payment: DataFrame) -> DataFrame:
    """Open enrolments whose student never paid (status PAID) for the group's course."""
    open_rows = enrollment.where(F.col("end_at").isNull()).join(
        study_group.select("group_id", "course_id"), "group_id"
    )
    s = F.col("status")
    per_pair = (
        distinct_payments(payment, "student_id", "course_id", "price", "status")
        .groupBy("student_id", "course_id")
        .agg(
            F.count_if(s == "PAID").alias("paid_n"),
            F.count_if(s.isNull() | (s != "PAID")).alias("other_payments"),
        )
    )
    return (
        open_rows.join(per_pair, ["student_id", "course_id"], "left")
        .where(F.coalesce(F.col("paid_n"), F.lit(0)) == 0)
        .select(
            "enrollment_id",
            "student_id",
            "group_id",
            "course_id",
            "start_at",
            F.coalesce(F.col("other_payments"), F.lit(0)).alias("other_payments"),
        )
    )


def tuition_balance(payment: DataFrame, teacher_course: DataFrame) -> DataFrame:
    """Per (student, teacher, course): paid net of refunds against the tariff."""
    keys = ["student_id", "teacher_id", "course_id"]
    s = F.col("status")
    paid = (
        distinct_payments(payment, *keys, "price", "status")
        .groupBy(*keys)
        .agg((_money_sum(s == "PAID") - _money_sum(s == "REFUND")).alias("paid"))
    )
    tariffs = teacher_course.select("teacher_id", "course_id", F.col("tuition_price").alias("due"))
    out = paid.join(tariffs, ["teacher_id", "course_id"], "left")
    balance = F.col("paid") - F.col("due")
    return out.select(
        *keys,
        F.col("paid").cast("decimal(21,2)").alias("paid"),
        "due",
        balance.cast("decimal(22,2)").alias("balance"),
        F.when(F.col("due").isNull(), "no_tariff")
        .when(balance < 0, "under")
        .when(balance > 0, "over")
        .otherwise("settled")
        .alias("state"),
    )


def refund_cancel_rates(payment: DataFrame) -> DataFrame:
    """Per (course, year of paid_at): events and the shares cancelled and refunded."""
    s = F.col("status")
    agg = (
        distinct_payments(payment, "course_id", "paid_at", "price", "status")
        .withColumn("pay_year", F.year("paid_at"))
        .groupBy("course_id", "pay_year")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(s == "CANCELED").alias("_canceled"),
            F.count_if(s == "REFUND").alias("_refund"),
            _money_sum(s == "REFUND").alias("refund_amount"),
        )
    )
    return agg.select(
        "course_id",
        "pay_year",
        "events",
        half_up_rate(F.col("_canceled"), F.col("events")).alias("canceled_pct"),
        half_up_rate(F.col("_refund"), F.col("events")).alias("refund_pct"),
        "refund_amount",
    )


def month_of(ts: str) -> F.Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.col(ts).cast("date"), "month")


def revenue_by_course_month(payment: DataFrame) -> DataFrame:
    """Per (course, month): paid, refunded, cancelled and net amounts, and payment count."""
    s = F.col("status")
    agg = (
        distinct_payments(payment, "course_id", "paid_at", "price", "status")
        .where(F.col("paid_at").isNotNull())
        .withColumn("month", month_of("paid_at"))
        .groupBy("course_id", "month")
        .agg(
            _money_sum(s == "PAID").alias("paid_amount"),
            _money_sum(s == "REFUND").alias("refund_amount"),
            _money_sum(s == "CANCELED").alias("canceled_amount"),
            F.count(F.lit(1)).alias("n_payments"),
        )
    )
    return agg.select(
        "course_id",
        "month",
        "paid_amount",
        "refund_amount",
        "canceled_amount",
        (F.col("paid_amount") - F.col("refund_amount")).cast("decimal(21,2)").alias("net_amount"),
        "n_payments",
    )


def cashier_activity(payment: DataFrame, account: DataFrame) -> DataFrame:
    """Per (accepting staff member, month): PAID payments, amount and students; online is its own row."""
    agg = (
        distinct_payments(payment.where(F.col("status") == "PAID"), "accepted_by_staff_user_id", "student_id", "paid_at", "price")
        .withColumn("month", month_of("paid_at"))
        .groupBy("accepted_by_staff_user_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("price").cast("decimal(20,2)").alias("amount"),
            F.count_distinct("student_id").alias("n_students"),
        )
    )
    staff = account.select(F.col("user_id").alias("accepted_by_staff_user_id"), F.col("fio").alias("staff_fio"))
    return agg.join(staff, "accepted_by_staff_user_id", "left").select(
        "accepted_by_staff_user_id", "month", "staff_fio", "n_payments", "amount", "n_students"
    )


def run_dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, data_dir, "distinct-payments")
    return store.replace("payment", dedupe_payments(store["payment"]))


def run_student_course_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_course_payments(read_table(spark, data_dir, "payment"))


def run_unpaid_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaid_enrollments(
        read_table(spark, data_dir, "student_group_enrollment"),
        read_table(spark, data_dir, "study_group"),
        read_table(spark, data_dir, "payment"),
    )


def run_tuition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuition_balance(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "teacher_course"))


def run_refund_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_cancel_rates(read_table(spark, data_dir, "payment"))


def run_revenue_by_course_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_course_month(read_table(spark, data_dir, "payment"))


def run_cashier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashier_activity(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "account"))


DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"

STUDENT_COURSE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT student_id, course_id,
       CAST(COALESCE(SUM(price) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(20,2)) AS paid_sum,
       COUNT(*) FILTER (WHERE status = 'PAID') AS paid_n,
       COUNT(*) FILTER (WHERE status = 'CANCELED') AS canceled_n,
       COUNT(*) FILTER (WHERE status = 'REFUND') AS refund_n,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('PAID', 'CANCELED', 'REFUND')) AS other_n
FROM p GROUP BY student_id, course_id
"""

UNPAID_ENROLLMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
pp AS (
  SELECT student_id, course_id,
         COUNT(*) FILTER (WHERE status = 'PAID') AS paid_n,
         COUNT(*) FILTER (WHERE status IS NULL OR status <> 'PAID') AS other_payments
  FROM p GROUP BY student_id, course_id
)
SELECT e.enrollment_id, e.student_id, e.group_id, g.course_id, e.start_at, COALESCE(pp.other_payments, 0) AS other_payments
FROM student_group_enrollment e
JOIN study_group g ON g.group_id = e.group_id
LEFT JOIN pp ON pp.student_id = e.student_id AND pp.course_id = g.course_id
WHERE e.end_at IS NULL AND COALESCE(pp.paid_n, 0) = 0
"""

TUITION_BALANCE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
s AS (
  SELECT student_id, teacher_id, course_id,
         COALESCE(SUM(price) FILTER (WHERE status = 'PAID'), 0) - COALESCE(SUM(price) FILTER (WHERE status = 'REFUND'), 0) AS paid
  FROM p GROUP BY student_id, teacher_id, course_id
)
SELECT s.student_id, s.teacher_id, s.course_id, CAST(s.paid AS DECIMAL(21,2)) AS paid, tc.tuition_price AS due,
       CAST(s.paid - tc.tuition_price AS DECIMAL(22,2)) AS balance,
       CASE WHEN tc.tuition_price IS NULL THEN 'no_tariff'
            WHEN s.paid - tc.tuition_price < 0 THEN 'under'
            WHEN s.paid - tc.tuition_price > 0 THEN 'over'
            ELSE 'settled' END AS state
FROM s LEFT JOIN teacher_course tc ON tc.teacher_id = s.teacher_id AND tc.course_id = s.course_id
"""

REFUND_CANCEL_RATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
a AS (
  SELECT course_id, CAST(year(paid_at) AS INTEGER) AS pay_year, COUNT(*) AS events,
         COUNT(*) FILTER (WHERE status = 'CANCELED') AS c, COUNT(*) FILTER (WHERE status = 'REFUND') AS r,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'REFUND'), 0) AS DECIMAL(20,2)) AS refund_amount
  FROM p GROUP BY 1, 2
)
SELECT course_id, pay_year, events,
       CAST(((20000 * c + events) // (2 * events)) * 0.01 AS DECIMAL(5,2)) AS canceled_pct,
       CAST(((20000 * r + events) // (2 * events)) * 0.01 AS DECIMAL(5,2)) AS refund_pct,
       refund_amount
FROM a
"""

REVENUE_BY_COURSE_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE paid_at IS NOT NULL),
a AS (
  SELECT course_id, CAST(date_trunc('month', paid_at) AS DATE) AS month,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(20,2)) AS paid_amount,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'REFUND'), 0) AS DECIMAL(20,2)) AS refund_amount,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'CANCELED'), 0) AS DECIMAL(20,2)) AS canceled_amount,
         COUNT(*) AS n_payments
  FROM p GROUP BY 1, 2
)
SELECT course_id, month, paid_amount, refund_amount, canceled_amount,
       CAST(paid_amount - refund_amount AS DECIMAL(21,2)) AS net_amount, n_payments
FROM a
"""

CASHIER_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE status = 'PAID'),
a AS (
  SELECT accepted_by_staff_user_id, CAST(date_trunc('month', paid_at) AS DATE) AS month,
         COUNT(*) AS n_payments, CAST(SUM(price) AS DECIMAL(20,2)) AS amount, COUNT(DISTINCT student_id) AS n_students
  FROM p GROUP BY 1, 2
)
SELECT a.accepted_by_staff_user_id, a.month, acc.fio AS staff_fio, a.n_payments, a.amount, a.n_students
FROM a LEFT JOIN account acc ON acc.user_id = a.accepted_by_staff_user_id
"""


def teacher_revenue(payment: DataFrame, account: DataFrame) -> DataFrame:
    """Per (teacher, calendar year of payment): tuition paid, refunded and net, paying students and courses.

    Each payment counts once; a refund is subtracted in the year it was made.
    """
    s = F.col("status")
    agg = (
        distinct_payments(payment, "teacher_id", "student_id", "course_id", "paid_at", "price", "status")
        .where(F.col("paid_at").isNotNull())
        .groupBy("teacher_id", F.year("paid_at").alias("pay_year"))
        .agg(
            _money_sum(s == "PAID").alias("paid_amount"),
            _money_sum(s == "REFUND").alias("refund_amount"),
            F.count_distinct(F.when(s == "PAID", F.col("student_id"))).alias("paying_students"),
            F.count_distinct(F.when(s == "PAID", F.col("course_id"))).alias("courses"),
        )
    )
    names = account.select(F.col("user_id").alias("teacher_id"), "fio")
    return agg.join(names, "teacher_id", "left").select(
        "teacher_id", "fio", "pay_year", "paid_amount", "refund_amount",
        (F.col("paid_amount") - F.col("refund_amount")).cast("decimal(21,2)").alias("net_amount"),
        "paying_students", "courses",
    )


def run_teacher_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return teacher_revenue(read_table(spark, data_dir, "payment"), read_table(spark, data_dir, "account"))


TEACHER_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE paid_at IS NOT NULL),
a AS (
  SELECT teacher_id, CAST(year(paid_at) AS INTEGER) AS pay_year,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(20,2)) AS paid_amount,
         CAST(COALESCE(SUM(price) FILTER (WHERE status = 'REFUND'), 0) AS DECIMAL(20,2)) AS refund_amount,
         COUNT(DISTINCT student_id) FILTER (WHERE status = 'PAID') AS paying_students,
         COUNT(DISTINCT course_id) FILTER (WHERE status = 'PAID') AS courses
  FROM p GROUP BY 1, 2
)
SELECT a.teacher_id, acc.fio, a.pay_year, a.paid_amount, a.refund_amount,
       CAST(a.paid_amount - a.refund_amount AS DECIMAL(21,2)) AS net_amount, a.paying_students, a.courses
FROM a LEFT JOIN account acc ON acc.user_id = a.teacher_id
"""
