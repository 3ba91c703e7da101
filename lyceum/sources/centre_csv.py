"""Typed load of the centre's source CSV files by header name.

Each file is read as text by column name, cleaned (white space, null
spellings), parsed per column kind and checked for required values.  Lines
with a bad or missing required value are returned as rejects with a reason, as
are lines that give one key different values; the rest are typed rows that keep
their supplied ids, equal lines counting once.  A missing or empty
file gives no rows.  Columns a file omits take the table's default (or null).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lyceum.operators.ordered import dense_ids
from lyceum.functions.text import clean_text, parse_boolean, parse_date, parse_decimal, parse_integer, parse_timestamp
from lyceum.session import fresh_dir
from lyceum.sources.csv import CSV_OPTIONS, csv_scan, csv_texts_scan
from lyceum.sources.storage import path_exists

# (column, kind, required) per source file.
FILE_SPECS: dict[str, list[tuple[str, str, bool]]] = {
    "account": [("user_id", "long", True), ("login", "text", True), ("password_hash", "text", True), ("role", "text", True),
                ("is_active", "bool", True), ("created_at", "ts", True), ("last_login_at", "ts", False)],
    "teacher": [("user_id", "long", True), ("fio", "text", True), ("work_start_date", "date", True),
                ("qualification", "text", True), ("interests", "text", False), ("email", "text", False),
                ("phone", "text", False)],
    "admin_staff": [("user_id", "long", True), ("fio", "text", True), ("position", "text", True), ("phone", "text", False),
                    ("email", "text", False)],
    "student": [("user_id", "long", True), ("fio", "text", True), ("group_id", "long", False), ("phone", "text", False),
                ("email", "text", False)],
    "course": [("course_id", "long", True), ("name", "text", True), ("direction", "text", True), ("hours", "short", True)],
    "course_prereq": [("course_id", "long", True), ("prereq_course_id", "long", True)],
    "program": [("program_id", "long", True), ("name", "text", True), ("direction", "text", True), ("price", "money", True)],
    "program_course": [("program_id", "long", True), ("course_id", "long", True), ("seq_no", "short", True)],
    "program_teacher": [("program_id", "long", True), ("teacher_id", "long", True), ("price", "money", False)],
    "teacher_course": [("teacher_id", "long", True), ("course_id", "long", True), ("tuition_price", "money", True),
                       ("note", "text", False)],
    "study_group": [("group_id", "long", True), ("name", "text", True), ("academic_year", "short", True),
                    ("semester", "short", True), ("capacity", "short", True), ("course_id", "long", True),
                    ("program_id", "long", False), ("curator_staff_id", "long", False), ("curator_teacher_id", "long", False)],
}

# Files keyed by more than their first column.
PAIR_KEYS = {
    "course_prereq": ["course_id", "prereq_course_id"], "program_course": ["program_id", "course_id"],
    "program_teacher": ["program_id", "teacher_id"], "teacher_course": ["teacher_id", "course_id"],
}

SPARK_TYPES = {"long": "bigint", "short": "smallint", "bool": "boolean", "money": "decimal(10,2)", "date": "date",
               "ts": "timestamp_ntz", "text": "string"}


def file_defaults(as_of: dt.datetime) -> dict[str, dict[str, Column]]:
    """Values for columns a file omits altogether."""
    return {
        "account": {"is_active": F.lit(True), "created_at": F.lit(as_of).cast("timestamp_ntz")},
        "study_group": {"capacity": F.lit(10)},
    }


def file_schema(name: str) -> StructType:
    return StructType([StructField(c, _type(k)) for c, k, _ in FILE_SPECS[name]])


def _type(kind: str):
    return _parse_datatype_string(SPARK_TYPES[kind])


def _parse(kind: str, cleaned: Column) -> Column:
    if kind == "long":
        return parse_integer(cleaned)
    if kind == "short":
        n = parse_integer(cleaned)
        return F.when(n.between(-32768, 32767), n.cast("smallint"))
    if kind == "bool":
        return parse_boolean(cleaned)
    if kind == "money":
        return parse_decimal(cleaned)
    if kind == "date":
        return parse_date(cleaned)
    if kind == "ts":
        return parse_timestamp(cleaned)
    return cleaned


@dataclass
class CsvLoad:
    tables: dict[str, DataFrame]   # typed rows per file
    rejects: DataFrame             # file, line (JSON of the raw text values), reason


def load_file(spark: SparkSession, csv_dir: str, name: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of one source file."""
    path = f"{csv_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, path):
        return spark.createDataFrame([], file_schema(name)), spark.createDataFrame([], "file string, line string, reason string")
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    raw = csv_scan(spark, path, [c for c, _, _ in FILE_SPECS[name]])
    return typed_lines(raw.withColumn("_header", F.array(*map(F.lit, header))), name, as_of)


def typed_lines(raw: DataFrame, name: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of lines given as text columns and ``_header``, the columns that their file has."""
    spec = FILE_SPECS[name]
    defaults = file_defaults(as_of).get(name, {})
    typed, problems = [], []
    for col, kind, required in spec:
        cleaned = clean_text(F.col(col))
        value = _parse(kind, cleaned)
        problems.append(F.when(cleaned.isNotNull() & value.isNull(), F.lit(f"bad_value:{col}")))
        missing = cleaned.isNull()
        if col in defaults:
            given = F.array_contains("_header", col)
            value = F.when(given, value).otherwise(defaults[col].cast(SPARK_TYPES[kind]))
            missing = given & missing
        typed.append(value.alias(col))
        if required:
            problems.append(F.when(missing, F.lit(f"null:{col}")))
    checked = raw.select(
        F.to_json(F.struct(*[F.col(c) for c, _, _ in spec])).alias("_line"),
        *typed,
        F.try_element_at(F.array_compact(F.array(*problems)), F.lit(1)).alias("_reason"),
    )
    cols = [c for c, _, _ in spec]
    key = PAIR_KEYS.get(name, cols[:1])
    parsed = checked.where(F.col("_reason").isNull())
    lines = parsed.select(*cols).distinct()
    conflicts = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    good = lines.join(conflicts, key, "left_anti").select(*cols)
    clashing = parsed.join(conflicts, key, "left_semi").withColumn("_reason", F.lit("conflict"))
    bad = checked.where(F.col("_reason").isNotNull()).unionByName(clashing).select(
        F.lit(name).alias("file"), F.col("_line").alias("line"), F.col("_reason").alias("reason")
    )
    return good, bad


def load_csv_texts(files: DataFrame, as_of: dt.datetime) -> CsvLoad:
    """The load from whole files held as text: ``table_name`` (the kind of file) and ``content``.

    A kind may come in any number of files, each with its own header; files of other kinds are left alone.  The files
    are taken apart once, and the lines of each kind are stored in a folder of their own.
    """
    spark = files.sparkSession
    columns = sorted({c for spec in FILE_SPECS.values() for c, _, _ in spec})
    lines = csv_texts_scan(files.where(F.col("table_name").isin(*FILE_SPECS)), columns)
    folder = fresh_dir(spark, "csv-lines")
    lines.write.partitionBy("table_name").parquet(folder)
    stored = spark.read.schema(lines.schema).parquet(folder)
    loads = {name: typed_lines(stored.where(F.col("table_name") == name), name, as_of) for name in FILE_SPECS}
    return CsvLoad({n: good for n, (good, _) in loads.items()}, reduce(DataFrame.unionByName, (bad for _, bad in loads.values())))


def parsed_values(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Every value of the given kinds (of ``SPARK_TYPES``) in source files, as text and parsed.

    ``files`` is as in :func:`load_csv_texts`.  One row per line and column: the file's ``table_name``, the line's key,
    ``column_name``, ``text``, a column named after each kind, and ``accepted``, which is false where text that is not
    blank could not be parsed.
    """
    values, columns = [], set()
    for name, spec in FILE_SPECS.items():
        key = PAIR_KEYS.get(name, [spec[0][0]])
        for column, kind, _ in spec:
            if kind in kinds:
                columns |= {column, *key}
                values.append(F.when(F.col("table_name") == name, F.struct(
                    F.concat_ws("|", *key).alias("row_key"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), F.col(column).alias("text"))))
    lines = csv_texts_scan(files.where(F.col("table_name").isin(*FILE_SPECS)), sorted(columns))
    cleaned = clean_text(F.col("text"))
    return (
        lines.select("table_name", F.explode(F.array_compact(F.array(*values))).alias("value")).select("table_name", "value.*")
        .withColumns({kind: F.when(F.col("kind") == kind, _parse(kind, cleaned)) for kind in kinds})
        .withColumn("accepted", reduce(Column.__or__, (F.col(kind).isNotNull() for kind in kinds), cleaned.isNull()))
        .drop("kind")
    )


def load_csv_files(spark: SparkSession, csv_dir: str, as_of: dt.datetime) -> CsvLoad:
    tables, rejects = {}, None
    for name in FILE_SPECS:
        good, bad = load_file(spark, csv_dir, name, as_of)
        tables[name] = good
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return CsvLoad(tables, rejects)


def assemble_centre_tables(load: CsvLoad, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The library's table model from the loaded files.

    Profiles merge into ``account``; prerequisites and programme positions
    become the course's lists (bounded per course); the students' group column
    becomes open enrolments.
    """
    f = load.tables
    teacher = f["teacher"]
    staff = f["admin_staff"].select(
        "user_id", F.col("fio").alias("_sfio"), "position", F.col("phone").alias("_sphone"), F.col("email").alias("_semail"))
    student = f["student"].select(
        "user_id", F.col("fio").alias("_ufio"), F.col("phone").alias("_uphone"), F.col("email").alias("_uemail"))
    account = (
        f["account"].join(teacher, "user_id", "left").join(staff, "user_id", "left").join(student, "user_id", "left")
        .select(
            "user_id", "login", "password_hash", "role", "is_active", "created_at", "last_login_at",
            F.coalesce("fio", "_sfio", "_ufio").alias("fio"),
            F.coalesce("email", "_semail", "_uemail").alias("email"),
            F.coalesce("phone", "_sphone", "_uphone").alias("phone"),
            "qualification", "position", "work_start_date", "interests",
        )
    )
    prereq = f["course_prereq"].groupBy("course_id").agg(F.array_sort(F.collect_set("prereq_course_id")).alias("prereq_course_ids"))
    programs = f["program_course"].groupBy("course_id").agg(
        F.array_sort(F.collect_list(F.struct("program_id", "seq_no"))).alias("programs"))
    course = f["course"].join(prereq, "course_id", "left").join(programs, "course_id", "left")
    groups = f["study_group"]
    members = f["student"].where(F.col("group_id").isNotNull()).select(F.col("user_id").alias("student_id"), "group_id")
    enrol = dense_ids(members.join(groups.select("group_id"), "group_id", "left_semi"),
                      ["student_id"], "enrollment_id", start=1).select(
        "enrollment_id", "student_id", "group_id", F.lit(as_of).cast("timestamp_ntz").alias("start_at"),
        F.lit(None).cast("timestamp_ntz").alias("end_at"))
    return {
        "account": account,
        "course": course,
        "teacher_course": f["teacher_course"],
        "study_group": groups,
        "student_group_enrollment": enrol,
        "program": f["program"],
        "program_teacher": f["program_teacher"],
    }
