"""Integrity checks: the schema's constraints as set-based scans.

Every check returns violations as (table_name, rule, row_key, n_rows):
``rule`` names the constraint, ``row_key`` is the offending row's key as
decimal text joined by '|' (a null part written 'null'), and ``n_rows``
counts the table rows with that key breaking that rule.

Row-local rules (required columns, ranges, multi-column rules, enum domains,
text lengths) are evaluated together in one projection per table: each row
yields the array of rule names it breaks, which is exploded and counted.  Key
and reference rules are grouped or anti-joined on the key columns, with the
null-key rows filtered out first (a key with a null part never collides and a
reference with a null part always passes).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.session import checkpoint_root, fresh_dir, side_by_side
from lyceum.sources.tables import Tables

RESULT_COLUMNS = ["table_name", "rule", "row_key", "n_rows"]

# Key columns rendered into row_key, per table.
ROW_KEYS = {
    "account": ["user_id"],
    "course": ["course_id"],
    "teacher_course": ["teacher_id", "course_id"],
    "study_group": ["group_id"],
    "student_group_enrollment": ["enrollment_id"],
    "schedule_version": ["schedule_version_id"],
    "schedule_item": ["schedule_item_id"],
    "schedule_ack": ["schedule_version_id", "teacher_id"],
    "teacher_workslot": ["workslot_id"],
    "exam_grade": ["grade_id"],
    "payment": ["payment_id"],
}

CHECKED_TABLES = tuple(ROW_KEYS)

# Columns that may never be null.
REQUIRED = {
    "account": ["user_id", "login", "password_hash", "role", "is_active", "created_at", "fio"],
    "course": ["course_id", "name", "direction", "hours"],
    "teacher_course": ["teacher_id", "course_id", "tuition_price"],
    "study_group": ["group_id", "name", "academic_year", "semester", "capacity", "course_id"],
    "student_group_enrollment": ["enrollment_id", "student_id", "group_id", "start_at"],
    "schedule_version": ["schedule_version_id", "academic_year", "semester", "version_no", "is_active", "created_at"],
    "schedule_item": [
        "schedule_item_id", "schedule_version_id", "day_of_week", "pair_no",
        "group_id", "teacher_id", "course_id", "classroom_id",
    ],
    "schedule_ack": ["schedule_version_id", "teacher_id", "status"],
    "teacher_workslot": ["workslot_id", "teacher_id", "academic_year", "semester", "day_of_week", "pair_no"],
    "exam_grade": ["grade_id", "student_user_id", "course_id", "examiner_teacher_id", "exam_date", "grade_value", "passed"],
    "payment": ["payment_id", "student_id", "teacher_id", "course_id", "price", "paid_at", "status"],
}

# Retake fields required whenever a grade carries a retake (paid_at may stay null).
RETAKE_REQUIRED = ["retake_id", "attempt_no", "is_free", "fee", "pay_status", "taken_at", "examiner_teacher_id"]

# Allowed enum values.
ACCOUNT_ROLES = ("STUDENT", "TEACHER", "ADMIN")
PAY_STATUSES = ("PAID", "CANCELED", "REFUND")
ACK_STATUSES = ("SEEN", "APPROVED", "REJECTED")
EXAM_PAY_STATUSES = ("NOT_REQUIRED", "UNPAID", "PAID")

# Longest allowed text, in characters.
MAX_LENGTHS = {
    "account": {"login": 50, "password_hash": 255, "fio": 150, "email": 254, "phone": 30, "qualification": 60, "position": 80},
    "course": {"name": 150, "direction": 60},
    "study_group": {"name": 50},
}

Rule = tuple[str, Column]


def row_key(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, row_key string, n_rows bigint")


def _union(frames: list[DataFrame], spark: SparkSession) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else _empty(spark)


def _rule_entries(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """(table_name, rule, row_key) for every rule a row breaks; a rule whose condition is unknown passes."""
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return df.select(
        F.lit(table).alias("table_name"), F.explode(broken).alias("rule"), row_key(ROW_KEYS[table]).alias("row_key")
    )


def _count_entries(entries: DataFrame, least: int) -> DataFrame:
    return (
        entries.groupBy("table_name", "rule", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= least)
        .select(*RESULT_COLUMNS)
    )


def row_rule_violations(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Counts rows breaking row-local rules."""
    if not rules:
        return _empty(df.sparkSession)
    return _count_entries(_rule_entries(df, table, rules), 1)


# ---------------------------------------------------------------- row-local rules

def not_null_rules(table: str) -> list[Rule]:
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]
    if table == "account":
        teacher = F.col("role") == "TEACHER"
        rules += [
            ("not_null:qualification", teacher & F.col("qualification").isNull()),
            ("not_null:work_start_date", teacher & F.col("work_start_date").isNull()),
            ("not_null:position", (F.col("role") == "ADMIN") & F.col("position").isNull()),
        ]
    if table == "exam_grade":
        has = F.col("retake").isNotNull()
        rules += [(f"not_null:retake.{f}", has & F.col(f"retake.{f}").isNull()) for f in RETAKE_REQUIRED]
    return rules


def range_rules(table: str, as_of: dt.date) -> list[Rule]:
    c = F.col

    def outside(col: str, lo: int, hi: int) -> Column:
        return ~c(col).between(lo, hi)

    rules = {
        "course": [
            ("range:hours", c("hours") <= 0),
            ("range:programs.seq_no", F.exists("programs", lambda p: p["seq_no"] <= 0)),
        ],
        "teacher_course": [("range:tuition_price", c("tuition_price") < 0)],
        "study_group": [("range:semester", outside("semester", 1, 2)), ("range:capacity", outside("capacity", 1, 10))],
        "schedule_version": [("range:semester", outside("semester", 1, 2)), ("range:version_no", c("version_no") <= 0)],
        "schedule_item": [("range:day_of_week", outside("day_of_week", 1, 7)), ("range:pair_no", c("pair_no") <= 0)],
        "teacher_workslot": [
            ("range:semester", outside("semester", 1, 2)),
            ("range:day_of_week", outside("day_of_week", 1, 7)),
            ("range:pair_no", c("pair_no") <= 0),
        ],
        "account": [("range:work_start_date", c("work_start_date") > F.lit(as_of).cast("date"))],
        "exam_grade": [("range:retake.attempt_no", c("retake.attempt_no") <= 0), ("range:retake.fee", c("retake.fee") < 0)],
        "payment": [("range:price", c("price") <= 0)],
    }
    return rules.get(table, [])


def row_rules(table: str) -> list[Rule]:
    c = F.col
    rules = {
        "course": [("no_self_prereq", F.array_contains(c("prereq_course_ids"), c("course_id")))],
        "study_group": [("one_curator", c("curator_staff_id").isNull() == c("curator_teacher_id").isNull())],
        "student_group_enrollment": [("end_after_start", c("end_at") < c("start_at"))],
    }
    return rules.get(table, [])


def domain_rules(table: str) -> list[Rule]:
    c = F.col
    rules: list[Rule] = []
    if table == "account":
        rules.append(("domain:role", ~c("role").isin(*ACCOUNT_ROLES)))
    if table == "payment":
        rules.append(("domain:status", ~c("status").isin(*PAY_STATUSES)))
    if table == "schedule_ack":
        rules.append(("domain:status", ~c("status").isin(*ACK_STATUSES)))
    if table == "exam_grade":
        rules.append(("domain:retake.pay_status", ~c("retake.pay_status").isin(*EXAM_PAY_STATUSES)))
    for col, n in MAX_LENGTHS.get(table, {}).items():
        rules.append((f"length:{col}", F.length(c(col)) > n))
    return rules


def _row_local(t: Mapping[str, DataFrame], make: Callable[[str], list[Rule]]) -> DataFrame:
    """Row-local rules of every table: one scan per table, one grouping for all of them."""
    spark = t["account"].sparkSession
    entries = [_rule_entries(t[name], name, make(name)) for name in CHECKED_TABLES if make(name)]
    if not entries:
        return _empty(spark)
    return _count_entries(reduce(DataFrame.unionByName, entries), 1)


def check_not_null(t: Mapping[str, DataFrame]) -> DataFrame:
    return _row_local(t, not_null_rules)


def check_ranges(t: Mapping[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    return _row_local(t, lambda name: range_rules(name, as_of))


def check_row_rules(t: Mapping[str, DataFrame]) -> DataFrame:
    return _row_local(t, row_rules)


def check_domains(t: Mapping[str, DataFrame]) -> DataFrame:
    return _row_local(t, domain_rules)


# ---------------------------------------------------------------- keys

def _duplicates(df: DataFrame, table: str, cols: list[str], rule: str | None = None) -> DataFrame:
    """Key values (no null part) held by two or more rows."""
    names = [c.replace(".", "_") for c in cols]
    keyed = df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]).dropna(subset=names)
    return (
        keyed.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule or "unique:" + ",".join(cols)).alias("rule"),
            row_key(names).alias("row_key"),
            "n_rows",
        )
    )


# Unique keys per table: (columns, the account role the key applies to, or None for all rows).
UNIQUE_KEYS: dict[str, list[tuple[list[str], str | None]]] = {
    "account": [(["user_id"], None), (["login"], None), (["email"], "TEACHER"), (["email"], "ADMIN")],
    "course": [(["course_id"], None), (["name"], None)],
    "teacher_course": [(["teacher_id", "course_id"], None)],
    "study_group": [(["group_id"], None), (["name"], None), (["curator_teacher_id", "academic_year", "semester"], None)],
    "student_group_enrollment": [(["enrollment_id"], None)],
    "schedule_version": [(["schedule_version_id"], None), (["academic_year", "semester", "version_no"], None)],
    "schedule_item": [(["schedule_item_id"], None)],
    "schedule_ack": [(["schedule_version_id", "teacher_id"], None)],
    "teacher_workslot": [(["workslot_id"], None), (["teacher_id", "academic_year", "semester", "day_of_week", "pair_no"], None)],
    "exam_grade": [(["grade_id"], None), (["retake.retake_id"], None)],
    "payment": [(["payment_id"], None)],
}
PROGRAM_KEYS = [["program_id", "course_id"], ["program_id", "seq_no"]]
# Accounts of a role form a profile of their own, which names the rules of its keys.
ROLE_PROFILES = {"TEACHER": "teacher", "ADMIN": "admin_staff"}


def unique_rule(cols: list[str], role: str | None = None) -> str:
    return "unique:" + (f"{ROLE_PROFILES[role]}." if role else "") + ",".join(cols)


# Table rows whose keys one task compares.
ROWS_PER_TASK = 250_000


def _dealt_by_key(entries: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    """``entries`` dealt out by key, to more tasks the more rows the tables hold.

    Nearly all keys differ, so counting them before they are dealt out would only fill each task's memory.
    """
    rows = sum(side_by_side(entries.sparkSession, [t[name].count for name in CHECKED_TABLES]))
    return entries.repartition(rows // ROWS_PER_TASK + 1, "table_name", "rule", "row_key")


def _stacked_duplicates(df: DataFrame, table: str, keys: list[tuple[list[str], str | None]]) -> DataFrame:
    """All of a table's unique keys in one scan: each row yields one (table, rule, key text) entry per
    key without a null part.  Keys are numbers or single text columns, so the key text identifies the
    key value exactly."""
    entries = []
    for cols, cond in keys:
        ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        if cond is not None:
            ok = ok & F.coalesce(F.col("role") == cond, F.lit(False))
        entries.append(F.when(ok, F.struct(F.lit(unique_rule(cols, cond)).alias("rule"), row_key(cols).alias("row_key"))))
    return df.select(F.explode(F.array_compact(F.array(*entries))).alias("k")).select(
        F.lit(table).alias("table_name"), F.col("k.rule").alias("rule"), F.col("k.row_key").alias("row_key")
    )


def check_unique(t: Mapping[str, DataFrame]) -> DataFrame:
    programs = t["course"].select("course_id", F.explode("programs").alias("p")).select(
        F.col("p.program_id").alias("program_id"), "course_id", F.col("p.seq_no").alias("seq_no")
    )
    frames = [_stacked_duplicates(t[name], name, keys) for name, keys in UNIQUE_KEYS.items()]
    frames.append(_stacked_duplicates(programs, "course", [(cols, None) for cols in PROGRAM_KEYS]))
    entries = reduce(DataFrame.unionByName, frames)
    return _count_entries(_dealt_by_key(entries, t), 2)


def check_partial_unique(t: Mapping[str, DataFrame]) -> DataFrame:
    versions = _duplicates(
        t["schedule_version"].where(F.col("is_active")), "schedule_version", ["academic_year", "semester"], "one_active_version"
    )
    enrolments = _duplicates(
        t["student_group_enrollment"].where(F.col("end_at").isNull()), "student_group_enrollment", ["student_id"],
        "one_open_enrollment",
    )
    return versions.unionByName(enrolments)


# ---------------------------------------------------------------- references

# Single-valued references: (child table, child columns, parent kind).
REFERENCES = (
    ("teacher_course", ["teacher_id"], "teacher"),
    ("teacher_course", ["course_id"], "course"),
    ("study_group", ["course_id"], "course"),
    ("study_group", ["curator_staff_id"], "staff"),
    ("study_group", ["curator_teacher_id"], "teacher"),
    ("student_group_enrollment", ["student_id"], "student"),
    ("student_group_enrollment", ["group_id"], "group"),
    ("schedule_item", ["schedule_version_id"], "version"),
    ("schedule_item", ["group_id"], "group"),
    ("schedule_item", ["teacher_id"], "teacher"),
    ("schedule_item", ["course_id"], "course"),
    ("schedule_item", ["teacher_id", "course_id"], "teacher_course"),
    ("schedule_ack", ["schedule_version_id"], "version"),
    ("schedule_ack", ["teacher_id"], "teacher"),
    ("teacher_workslot", ["teacher_id"], "teacher"),
    ("exam_grade", ["student_user_id"], "student"),
    ("exam_grade", ["course_id"], "course"),
    ("exam_grade", ["examiner_teacher_id"], "teacher"),
    ("exam_grade", ["retake.examiner_teacher_id"], "teacher"),
    ("payment", ["student_id"], "student"),
    ("payment", ["teacher_id", "course_id"], "teacher_course"),
    ("payment", ["accepted_by_staff_user_id"], "staff"),
)


def parent_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    """(kind, key) of every row a reference may point to, keys as text."""
    acc = t["account"]
    roles = acc.where(F.col("role").isin("TEACHER", "STUDENT", "ADMIN")).select(
        F.when(F.col("role") == "TEACHER", "teacher").when(F.col("role") == "STUDENT", "student").otherwise("staff").alias("kind"),
        F.col("user_id").cast("string").alias("key"),
    )
    parts = [
        roles,
        t["course"].select(F.lit("course").alias("kind"), F.col("course_id").cast("string").alias("key")),
        t["study_group"].select(F.lit("group").alias("kind"), F.col("group_id").cast("string").alias("key")),
        t["schedule_version"].select(F.lit("version").alias("kind"), F.col("schedule_version_id").cast("string").alias("key")),
        t["teacher_course"].select(F.lit("teacher_course").alias("kind"), row_key(["teacher_id", "course_id"]).alias("key")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("key").isNotNull()).distinct()


def _references(t: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, rule, row_key, kind, key) row per non-null reference, one scan per child table."""
    by_table: dict[str, list[tuple[list[str], str]]] = {}
    for table, cols, kind in REFERENCES:
        by_table.setdefault(table, []).append((cols, kind))
    frames = []
    for table, refs in by_table.items():
        entries = []
        for cols, kind in refs:
            ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            entries.append(F.when(ok, F.struct(
                F.lit("fk:" + ",".join(cols)).alias("rule"), F.lit(kind).alias("kind"), row_key(cols).alias("key"))))
        frames.append(
            t[table].select(row_key(ROW_KEYS[table]).alias("row_key"), F.explode(F.array_compact(F.array(*entries))).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.rule", "row_key", "r.kind", "r.key")
        )
    return reduce(DataFrame.unionByName, frames)


def check_foreign_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    """References to missing rows, in two phases so a hot key is never shuffled as a whole:
    the distinct referenced keys (combined map-side) are anti-joined to the parents' keys, and the
    usually tiny set of missing keys is then semi-joined back to the references."""
    refs = _references(t)
    missing = refs.select("kind", "key").distinct().join(parent_keys(t), ["kind", "key"], "left_anti")
    # Fixed once: the optimizer would otherwise copy this subtree into every branch of the union of references.
    checkpoint_root(refs.sparkSession)
    missing = missing.checkpoint(eager=True)
    single = (
        refs.join(missing, ["kind", "key"], "left_semi")
        .groupBy("table_name", "rule", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    course = t["course"].select(F.col("course_id").alias("_ref")).distinct()
    # A course row with several dangling prerequisites counts once.
    prereq = (
        t["course"].withColumn("_row", F.monotonically_increasing_id())
        .select("course_id", "_row", F.explode("prereq_course_ids").alias("_ref"))
        .dropna(subset=["_ref"])
        .join(course, "_ref", "left_anti")
        .select("course_id", "_row")
        .distinct()
        .groupBy(row_key(["course_id"]).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("course").alias("table_name"), F.lit("fk:prereq_course_ids").alias("rule"), "row_key", "n_rows")
    )
    return prereq.unionByName(single.select(*RESULT_COLUMNS))


# ---------------------------------------------------------------- timetable clashes

CLASH_RESOURCES = (("group", "group_id"), ("teacher", "teacher_id"), ("classroom", "classroom_id"))


def check_schedule_conflicts(schedule_item: DataFrame) -> DataFrame:
    """A group, teacher or classroom holding two or more lessons in one slot of one version."""
    slot = ["schedule_version_id", "day_of_week", "pair_no"]
    stacked = schedule_item.select(
        *slot,
        F.explode(
            F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("res")) for kind, col in CLASH_RESOURCES])
        ).alias("r"),
    ).select(*slot, "r.kind", "r.res")
    return (
        stacked.dropna(subset=[*slot, "res"])
        .groupBy(*slot, "kind", "res")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit("schedule_item").alias("table_name"),
            F.concat(F.lit("clash:"), F.col("kind")).alias("rule"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in [*slot, "res"]]).alias("row_key"),
            "n_rows",
        )
    )


# ---------------------------------------------------------------- the whole report

# Keys that may hold one row only among rows meeting a condition: (table, rule, columns, condition column, value).
PARTIAL_KEYS = (
    ("schedule_version", "one_active_version", ["academic_year", "semester"], "is_active", True),
    ("student_group_enrollment", "one_open_enrollment", ["student_id"], "end_at", None),
)


def _key_entry(rule: str, cols: list[str], cond: Column | None = None) -> Column:
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    if cond is not None:
        ok = ok & F.coalesce(cond, F.lit(False))
    return F.when(ok, F.struct(F.lit(rule).alias("rule"), row_key(cols).alias("row_key"), F.lit(2).alias("least")))


def _table_entries(t: Mapping[str, DataFrame], name: str, as_of: dt.date) -> DataFrame:
    """Every non-reference rule of one table as (table_name, rule, row_key, least) entries from one scan:
    row-local rules (an entry per breaking row, reported from one row) and keys (an entry per row,
    reported from two rows)."""
    rules = not_null_rules(name) + range_rules(name, as_of) + row_rules(name) + domain_rules(name)
    entries = [
        F.when(F.coalesce(cond, F.lit(False)), F.struct(
            F.lit(rule).alias("rule"), row_key(ROW_KEYS[name]).alias("row_key"), F.lit(1).alias("least")))
        for rule, cond in rules
    ]
    for cols, role in UNIQUE_KEYS.get(name, []):
        entries.append(_key_entry(unique_rule(cols, role), cols, None if role is None else F.col("role") == role))
    for table, rule, cols, flag, value in PARTIAL_KEYS:
        if table == name:
            cond = F.col(flag) == F.lit(value) if value is not None else F.col(flag).isNull()
            entries.append(_key_entry(rule, cols, cond))
    if name == "schedule_item":
        slot = ["schedule_version_id", "day_of_week", "pair_no"]
        entries += [_key_entry(f"clash:{kind}", [*slot, col]) for kind, col in CLASH_RESOURCES]
    return t[name].select(F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*entries))).alias("e"))


def integrity_report(t: Mapping[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Every check over every table in one violations table.

    All rules except references come from one projection per table and are
    counted by a single grouping (keys need two rows, other rules one); the
    reference checks run as in ``check_foreign_keys``.
    """
    programs = t["course"].select(F.explode("programs").alias("p"), "course_id").select(
        F.col("p.program_id").alias("program_id"), "course_id", F.col("p.seq_no").alias("seq_no"))
    program_entries = programs.select(
        F.lit("course").alias("table_name"),
        F.explode(F.array_compact(F.array(*[_key_entry("unique:" + ",".join(c), c) for c in PROGRAM_KEYS]))).alias("e"),
    )
    entries = reduce(DataFrame.unionByName, [_table_entries(t, name, as_of) for name in CHECKED_TABLES] + [program_entries])
    entries = _dealt_by_key(entries.select("table_name", "e.*"), t)
    counted = (
        entries.groupBy("table_name", "rule", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("least").alias("_least"))
        .where(F.col("n_rows") >= F.col("_least"))
        .select(*RESULT_COLUMNS)
    )
    return counted.unionByName(check_foreign_keys(t))


class IntegrityViolations(ValueError):
    """Raised in strict mode when the integrity report is not empty."""


def write_integrity_report(t: Mapping[str, DataFrame], path: str, strict: bool = False,
                           as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Writes the violations table to the new folder ``path``; in strict mode raises when it has rows."""
    report = integrity_report(t, as_of)
    report.write.parquet(path)
    written = report.sparkSession.read.parquet(path)
    if strict and written.limit(1).count() > 0:
        raise IntegrityViolations(f"integrity violations found; see {path}")
    return written


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(Tables(spark, data_dir))


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(Tables(spark, data_dir))


def run_check_partial_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_partial_unique(Tables(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys(Tables(spark, data_dir))


def run_check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ranges(Tables(spark, data_dir))


def run_check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_row_rules(Tables(spark, data_dir))


def run_check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_domains(Tables(spark, data_dir))


def run_check_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schedule_conflicts(Tables(spark, data_dir)["schedule_item"])


def run_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_integrity_report(Tables(spark, data_dir), fresh_dir(spark, "integrity-report"))
