"""DuckDB SQL stating the integrity checks' results, built from the rule tables
of ``integrity`` (used as an independent oracle in tests)."""

from __future__ import annotations

from lyceum.plans.integrity import (
    ACCOUNT_ROLES, ACK_STATUSES, EXAM_PAY_STATUSES, MAX_LENGTHS, PAY_STATUSES, REQUIRED, RETAKE_REQUIRED, ROW_KEYS,
)
from lyceum.plans.params import DEFAULT_AS_OF


def _key(table: str) -> str:
    return "concat_ws('|', " + ", ".join(f"COALESCE(CAST({c} AS VARCHAR), 'null')" for c in ROW_KEYS[table]) + ")"


def _rule(table: str, rule: str, broken: str, source: str | None = None) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_key(table)} AS row_key, COUNT(*) AS n_rows "
        f"FROM {source or table} WHERE COALESCE({broken}, false) GROUP BY 3"
    )


def _in(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _not_null() -> list[str]:
    out = [_rule(t, f"not_null:{c}", f"{c} IS NULL") for t, cols in REQUIRED.items() for c in cols]
    out += [
        _rule("account", "not_null:qualification", "role = 'TEACHER' AND qualification IS NULL"),
        _rule("account", "not_null:work_start_date", "role = 'TEACHER' AND work_start_date IS NULL"),
        _rule("account", "not_null:position", "role = 'ADMIN' AND position IS NULL"),
    ]
    out += [_rule("exam_grade", f"not_null:retake.{f}", f"retake IS NOT NULL AND retake.{f} IS NULL") for f in RETAKE_REQUIRED]
    return out


def _ranges() -> list[str]:
    as_of = DEFAULT_AS_OF.date().isoformat()
    return [
        _rule("course", "range:hours", "hours <= 0"),
        _rule("course", "range:programs.seq_no", "len(list_filter(programs, lambda p: p.seq_no <= 0)) > 0"),
        _rule("teacher_course", "range:tuition_price", "tuition_price < 0"),
        _rule("study_group", "range:semester", "semester NOT BETWEEN 1 AND 2"),
        _rule("study_group", "range:capacity", "capacity NOT BETWEEN 1 AND 10"),
        _rule("schedule_version", "range:semester", "semester NOT BETWEEN 1 AND 2"),
        _rule("schedule_version", "range:version_no", "version_no <= 0"),
        _rule("schedule_item", "range:day_of_week", "day_of_week NOT BETWEEN 1 AND 7"),
        _rule("schedule_item", "range:pair_no", "pair_no <= 0"),
        _rule("teacher_workslot", "range:semester", "semester NOT BETWEEN 1 AND 2"),
        _rule("teacher_workslot", "range:day_of_week", "day_of_week NOT BETWEEN 1 AND 7"),
        _rule("teacher_workslot", "range:pair_no", "pair_no <= 0"),
        _rule("account", "range:work_start_date", f"work_start_date > DATE '{as_of}'"),
        _rule("exam_grade", "range:retake.attempt_no", "retake.attempt_no <= 0"),
        _rule("exam_grade", "range:retake.fee", "retake.fee < 0"),
        _rule("payment", "range:price", "price <= 0"),
    ]


def _row_rules() -> list[str]:
    return [
        _rule("course", "no_self_prereq", "list_contains(prereq_course_ids, course_id)"),
        _rule("study_group", "one_curator", "(curator_staff_id IS NULL) = (curator_teacher_id IS NULL)"),
        _rule("student_group_enrollment", "end_after_start", "end_at < start_at"),
    ]


def _domains() -> list[str]:
    out = [
        _rule("account", "domain:role", f"role NOT IN {_in(ACCOUNT_ROLES)}"),
        _rule("payment", "domain:status", f"status NOT IN {_in(PAY_STATUSES)}"),
        _rule("schedule_ack", "domain:status", f"status NOT IN {_in(ACK_STATUSES)}"),
        _rule("exam_grade", "domain:retake.pay_status", f"retake.pay_status NOT IN {_in(EXAM_PAY_STATUSES)}"),
    ]
    out += [_rule(t, f"length:{c}", f"length({c}) > {n}") for t, cols in MAX_LENGTHS.items() for c, n in cols.items()]
    return out


def _dup(table: str, cols: list[str], source: str | None = None, rule: str | None = None, where: str = "true") -> str:
    names = ", ".join(cols)
    key = "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")"
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, '{rule or 'unique:' + ','.join(cols)}' AS rule, {key} AS row_key, COUNT(*) AS n_rows "
        f"FROM {source or table} WHERE {nn} AND {where} GROUP BY {names} HAVING COUNT(*) > 1"
    )


_PROGRAMS = "(SELECT u.p.program_id AS program_id, course_id, u.p.seq_no AS seq_no FROM (SELECT course_id, unnest(programs) AS p FROM course) u)"


def _unique() -> list[str]:
    return [
        _dup("account", ["user_id"]),
        _dup("account", ["login"]),
        _dup("account", ["email"], rule="unique:teacher.email", where="role = 'TEACHER'"),
        _dup("account", ["email"], rule="unique:admin_staff.email", where="role = 'ADMIN'"),
        _dup("course", ["course_id"]),
        _dup("course", ["name"]),
        _dup("course", ["program_id", "course_id"], source=_PROGRAMS),
        _dup("course", ["program_id", "seq_no"], source=_PROGRAMS),
        _dup("teacher_course", ["teacher_id", "course_id"]),
        _dup("study_group", ["group_id"]),
        _dup("study_group", ["name"]),
        _dup("study_group", ["curator_teacher_id", "academic_year", "semester"]),
        _dup("student_group_enrollment", ["enrollment_id"]),
        _dup("schedule_version", ["schedule_version_id"]),
        _dup("schedule_version", ["academic_year", "semester", "version_no"]),
        _dup("schedule_item", ["schedule_item_id"]),
        _dup("schedule_ack", ["schedule_version_id", "teacher_id"]),
        _dup("teacher_workslot", ["workslot_id"]),
        _dup("teacher_workslot", ["teacher_id", "academic_year", "semester", "day_of_week", "pair_no"]),
        _dup("exam_grade", ["grade_id"]),
        _dup("exam_grade", ["retake_id"], source="(SELECT retake.retake_id AS retake_id FROM exam_grade)",
             rule="unique:retake.retake_id"),
        _dup("payment", ["payment_id"]),
    ]


def _partial() -> list[str]:
    return [
        _dup("schedule_version", ["academic_year", "semester"], rule="one_active_version", where="is_active"),
        _dup("student_group_enrollment", ["student_id"], rule="one_open_enrollment", where="end_at IS NULL"),
    ]


_ROLE = "(SELECT user_id FROM account WHERE role = '{}')"


def _fk(table: str, cols: list[str], parent: str, pcols: list[str], rule: str | None = None) -> str:
    nn = " AND ".join(f"c.{c} IS NOT NULL" for c in cols)
    match = " AND ".join(f"p.{pc} = c.{c}" for c, pc in zip(cols, pcols))
    key = "concat_ws('|', " + ", ".join(f"COALESCE(CAST(c.{k} AS VARCHAR), 'null')" for k in ROW_KEYS[table]) + ")"
    return (
        f"SELECT '{table}' AS table_name, '{rule or 'fk:' + ','.join(cols)}' AS rule, {key} AS row_key, COUNT(*) AS n_rows "
        f"FROM {table} c WHERE {nn} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}) GROUP BY 3"
    )


def _fks() -> list[str]:
    teacher, student, staff = _ROLE.format("TEACHER"), _ROLE.format("STUDENT"), _ROLE.format("ADMIN")
    u = ["user_id"]
    out = [
        "SELECT 'course' AS table_name, 'fk:prereq_course_ids' AS rule, CAST(course_id AS VARCHAR) AS row_key, COUNT(*) AS n_rows "
        "FROM (SELECT DISTINCT r.course_id, r.rid FROM (SELECT course_id, rid, unnest(prereq_course_ids) AS x "
        "FROM (SELECT *, row_number() OVER () AS rid FROM course)) r "
        "WHERE r.x IS NOT NULL AND r.x NOT IN (SELECT course_id FROM course WHERE course_id IS NOT NULL)) "
        "GROUP BY 3",
        _fk("teacher_course", ["teacher_id"], teacher, u),
        _fk("teacher_course", ["course_id"], "course", ["course_id"]),
        _fk("study_group", ["course_id"], "course", ["course_id"]),
        _fk("study_group", ["curator_staff_id"], staff, u),
        _fk("study_group", ["curator_teacher_id"], teacher, u),
        _fk("student_group_enrollment", ["student_id"], student, u),
        _fk("student_group_enrollment", ["group_id"], "study_group", ["group_id"]),
        _fk("schedule_item", ["schedule_version_id"], "schedule_version", ["schedule_version_id"]),
        _fk("schedule_item", ["group_id"], "study_group", ["group_id"]),
        _fk("schedule_item", ["teacher_id"], teacher, u),
        _fk("schedule_item", ["course_id"], "course", ["course_id"]),
        _fk("schedule_item", ["teacher_id", "course_id"], "teacher_course", ["teacher_id", "course_id"]),
        _fk("schedule_ack", ["schedule_version_id"], "schedule_version", ["schedule_version_id"]),
        _fk("schedule_ack", ["teacher_id"], teacher, u),
        _fk("teacher_workslot", ["teacher_id"], teacher, u),
        _fk("exam_grade", ["student_user_id"], student, u),
        _fk("exam_grade", ["course_id"], "course", ["course_id"]),
        _fk("exam_grade", ["examiner_teacher_id"], teacher, u),
        _fk("exam_grade", ["retake.examiner_teacher_id"], teacher, u, rule="fk:retake.examiner_teacher_id"),
        _fk("payment", ["student_id"], student, u),
        _fk("payment", ["teacher_id", "course_id"], "teacher_course", ["teacher_id", "course_id"]),
        _fk("payment", ["accepted_by_staff_user_id"], staff, u),
    ]
    return out


CHECK_SCHEDULE_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'schedule_item' AS table_name, 'clash:{kind}' AS rule, "
    f"concat_ws('|', schedule_version_id, day_of_week, pair_no, {col}) AS row_key, COUNT(*) AS n_rows FROM schedule_item "
    f"WHERE schedule_version_id IS NOT NULL AND day_of_week IS NOT NULL AND pair_no IS NOT NULL AND {col} IS NOT NULL "
    f"GROUP BY schedule_version_id, day_of_week, pair_no, {col} HAVING COUNT(*) > 1"
    for kind, col in (("group", "group_id"), ("teacher", "teacher_id"), ("classroom", "classroom_id"))
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null())
CHECK_RANGES_SQL = "\nUNION ALL\n".join(_ranges())
CHECK_ROW_RULES_SQL = "\nUNION ALL\n".join(_row_rules())
CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(_domains())
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique())
CHECK_PARTIAL_UNIQUE_SQL = "\nUNION ALL\n".join(_partial())
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fks())
INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [CHECK_NOT_NULL_SQL, CHECK_RANGES_SQL, CHECK_ROW_RULES_SQL, CHECK_DOMAINS_SQL, CHECK_UNIQUE_SQL,
     CHECK_PARTIAL_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_SCHEDULE_CONFLICTS_SQL]
)
