"""Merging source files into tables with other ids."""

from lyceum.plans.intake_merge import match_by_name, merge_intake
from lyceum.plans.params import DEFAULT_AS_OF
from lyceum.sources.centre_csv import load_csv_texts
from lyceum.sources.storage import TableStore
from lyceum.sources.tables import read_table

TABLES = ("account", "course", "study_group", "teacher_course", "student_group_enrollment")


def test_names_decide(spark):
    target = spark.createDataFrame([(4, "a"), (2, "a"), (9, "b"), (3, None)], "course_id long, name string")
    rows = spark.createDataFrame([(1, "c"), (2, "a"), (3, "A"), (5, "c"), (4, "b")], "course_id long, name string")
    got = {tuple(r) for r in match_by_name(target, rows, "course_id", "name").collect()}
    assert got == {(1, 10, True), (2, 2, False), (3, 11, True), (5, 10, False), (4, 9, False)}
    assert {r.target_id for r in match_by_name(target.limit(0), rows, "course_id", "name").collect()} == {1, 2, 3, 4}


def test_merged_once(spark, sf_small):
    store = TableStore.fresh(spark, sf_small, "merge-test")
    # An intake made up for the test; one teacher and one course are known to the centre.
    known = store["account"].where("role = 'TEACHER'").orderBy("user_id").first()
    course = store["course"].orderBy("course_id").first()
    account = "user_id,login,password_hash,role,created_at\n"
    files = [
        ("account", f"{account}1,{known.login},x,TEACHER,2026-01-01\n2,new-student,x,STUDENT,2026-01-01\n3,no-profile,x,STUDENT,2026-01-01\n"),
        ("teacher", "user_id,fio,work_start_date,qualification\n1,Ann,2020-01-01,Lead\n"), ("student", "user_id,fio,group_id\n2,Bob,7\n"),
        ("course", f'course_id,name,direction,hours\n1,New course,IT,10\n2,"{course["name"]}",IT,10\n'),
        ("course_prereq", "course_id,prereq_course_id\n1,2\n"), ("program_course", "program_id,course_id,seq_no\n5,1,1\n"),
        ("teacher_course", "teacher_id,course_id,tuition_price\n1,1,5.5\n"),
        ("study_group", "group_id,name,academic_year,semester,course_id,program_id,curator_teacher_id\n7,New group,2026,1,1,5,1\n8,Lost group,2026,1,99,,1\n"),
    ]
    load = load_csv_texts(spark.createDataFrame(files, "table_name string, content string"), DEFAULT_AS_OF)
    before = {n: read_table(spark, sf_small, n).count() for n in TABLES}
    got = {(r.table_name, r.source_id): (r.target_id, r.inserted) for r in merge_intake(store, load).collect()}
    assert len(got) == 5 and got["account", 1] == (known.user_id, False) and got["course", 2] == (course.course_id, False)
    assert {n: store[n].count() - before[n] for n in TABLES} == dict.fromkeys(TABLES, 1)
    student, new, group = (got[k][0] for k in (("account", 2), ("course", 1), ("study_group", 7)))
    added = store["course"].where(f"course_id = {new}").first()
    row = store["study_group"].where(f"group_id = {group}").first()
    assert added.prereq_course_ids == [course.course_id] and added.programs[0].program_id == row.program_id
    assert (row.course_id, row.curator_teacher_id, row.curator_staff_id) == (new, known.user_id, None)
    assert store["account"].where(f"user_id = {student}").first().fio == "Bob"
    assert store["student_group_enrollment"].where(f"student_id = {student} and group_id = {group} and end_at is null").count() == 1
    again = {(r.table_name, r.source_id): (r.target_id, r.inserted) for r in merge_intake(store, load).collect()}
    assert again == {k: (i, False) for k, (i, _) in got.items()}
    assert {n: store[n].count() - before[n] for n in TABLES} == dict.fromkeys(TABLES, 1)
