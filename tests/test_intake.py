"""Source files held as text, and deleting courses from what they bring."""

import datetime as dt
from decimal import Decimal

from lyceum.plans.intake import delete_unused_courses, store_intake
from lyceum.sources.centre_csv import parsed_values
from lyceum.sources.csv import csv_texts_scan
from lyceum.sources.storage import TableStore

FILES = [
    ("course", 'course_id,name,direction,hours\r\n1,"Go, basics",IT,10.0\r\n2,"He said ""hi""\nto all",IT,20\r\n'),
    ("course", "hours,extra,name,course_id,direction\n30,-,SQL,3,IT\n30,-,SQL,3,IT\n5,-,Java,4,\n6,-,Rust,5,IT\n7,-,Rust,5,IT\n8,-,Art,6,Arts"),
    ("course", ""), ("course", None), ("other", "a,b\n1,2"),
    ("course_prereq", "course_id,prereq_course_id\n2,1\n3,2\n6,3\n1,9\n"),
    ("teacher_course", "teacher_id,course_id,tuition_price\n7,1,5.5\n"),
    ("study_group", "group_id,name,academic_year,semester,course_id\n1,A,2026,1,1\n"),
    ("program_course", "program_id,course_id,seq_no\n"),
]


def test_files_load_by_their_own_headers(spark):
    files = spark.createDataFrame(FILES, "table_name string, content string")
    names = [r.name for r in csv_texts_scan(files.where("table_name = 'course'"), ["name", "absent"]).collect() if r.absent is None]
    assert sorted(names) == sorted(["Go, basics", 'He said "hi"\nto all', "SQL", "SQL", "Java", "Rust", "Rust", "Art"])
    store = TableStore.fresh(spark, "", "intake-test")
    lines = store_intake(store, files).collect()
    assert sorted(r.reason for r in lines if r.reason) == ["conflict", "conflict", "null:direction"]
    assert {r.course_id: r.hours for r in store["course"].collect()} == {1: 10, 2: 20, 3: 30, 6: 8}
    assert [r.capacity for r in store["study_group"].collect()] == [10]
    assert sum(r.table_name == "course" for r in lines) == 7


def test_courses_in_use_stay(spark):
    def rows(df):
        return {tuple(r) for r in df.select("table_name", "course_id", "prereq_course_id").collect()}

    store = TableStore.fresh(spark, "", "catalogue-test")
    store_intake(store, spark.createDataFrame(FILES, "table_name string, content string"))
    ids = lambda *n: spark.createDataFrame([(i,) for i in n], "course_id long")
    assert rows(delete_unused_courses(store, ids(1, 2))) == rows(delete_unused_courses(store, ids(9, 77))) == set()
    assert store["course"].count() == store["course_prereq"].count() == 4
    assert rows(delete_unused_courses(store, ids(6))) == {("course", 6, None), ("course_prereq", 6, 3)}
    assert rows(delete_unused_courses(store)) == {("course", 2, None), ("course", 3, None), ("course_prereq", 2, 1), ("course_prereq", 3, 2)}
    assert rows(delete_unused_courses(store)) == set()
    assert [r.course_id for r in store["course"].collect()] == [1] and store["course_prereq"].count() == 1


def test_values_of_source_files_by_kind(spark):
    files = spark.createDataFrame([
        ("account", "user_id,is_active,created_at\n1, Yes ,2024-02-29 10:00:00\n2,off,2024-02-30\n3,,nan\n"),
        ("teacher_course", "tuition_price,course_id,teacher_id\n5.5,7,1\n1e99,8,1\n"),
        ("program", "program_id,price\n4,free\n"), ("other", "price\n1\n"), ("account", None),
    ], "table_name string, content string")
    flags = parsed_values(files, ["bool"])
    assert {(r.row_key, r.text, r.bool, r.accepted) for r in flags.collect()} == {("1", " Yes ", True, True), ("2", "off", False, True), ("3", None, None, True)}
    got = {(r.row_key, r.column_name): (r.money, r.date, r.ts, r.accepted) for r in parsed_values(files, ["money", "date", "ts"]).where("text is not null").collect()}
    assert got == {
        ("1", "created_at"): (None, None, dt.datetime(2024, 2, 29, 10), True),
        ("2", "created_at"): (None, None, None, False),
        ("3", "created_at"): (None, None, None, True),
        ("1|7", "tuition_price"): (Decimal("5.50"), None, None, True),
        ("1|8", "tuition_price"): (None, None, None, False),
        ("4", "price"): (None, None, None, False),
    }
