"""Drafted timetables keep the laws and leave out no group that would still fit."""

from __future__ import annotations

from collections import Counter

import pytest

from lyceum.plans.availability import draft_timetables
from lyceum.sources.tables import Tables


def _check(groups, qualified, slots, rooms, lessons):
    term = {g.group_id: (g.academic_year, g.semester) for g in groups}
    course = {g.group_id: g.course_id for g in groups}
    size = {g.group_id: g.capacity for g in groups}
    can_teach = {(q.teacher_id, q.course_id) for q in qualified}
    free = {(s.teacher_id, (s.academic_year, s.semester), (s.day_of_week, s.pair_no)) for s in slots}
    room_size = {r.classroom_id: r.capacity for r in rooms}
    at = [(x, term[x.group_id], (x.day_of_week, x.pair_no)) for x in lessons]
    assert set(Counter(x.group_id for x in lessons).values()) <= {2}
    assert len({(x.group_id, x.teacher_id) for x in lessons}) == len({x.group_id for x in lessons})
    assert all((x.academic_year, x.semester, x.course_id) == (*t, course[x.group_id]) for x, t, _ in at)
    assert all((x.teacher_id, x.course_id) in can_teach and (x.teacher_id, t, s) in free for x, t, s in at)
    assert all(room_size[x.classroom_id] >= size[x.group_id] for x in lessons)
    for who in ("group_id", "teacher_id", "classroom_id"):
        assert len({(x[who], t, s) for x, t, s in at}) == len(at)
    free -= {(x.teacher_id, t, s) for x, t, s in at}
    used = {(x.classroom_id, t, s) for x, t, s in at}
    largest = {(t, s): max((n for r, n in room_size.items() if (r, t, s) not in used), default=0) for _, t, s in free}
    for g in {g.group_id for g in groups} - {x.group_id for x in lessons}:
        fits = Counter(t for t, when, s in free if when == term[g] and largest[when, s] >= size[g] and (t, course[g]) in can_teach)
        assert max(fits.values(), default=0) < 2


def _draft(t, **options):
    tables = [t[n] for n in ("study_group", "teacher_course", "teacher_workslot", "classroom")]
    draft = draft_timetables(*tables, **options)
    lessons = draft.lessons.collect()
    _check(*(x.collect() for x in tables), lessons)
    assert {g.group_id for g in draft.left_out.collect()} == {g.group_id for g in tables[0].collect()} - {x.group_id for x in lessons}
    return sorted(tuple(x) for x in lessons)


def test_laws_on_tables(spark, sf_small):
    t = Tables(spark, sf_small)
    assert len(_draft(t)) > 0


@pytest.mark.parametrize("rooms", [[(1, 9), (2, 5)], []])
def test_scarce_rooms(spark, rooms):
    """More groups than rooms and slots; some groups are too large, have no teacher, or a teacher with one slot."""
    groups = [(g, 2026, 1 + g % 2, 3 + g % 7, g % 4) for g in range(40)]
    slots = [(t, 2026, 1 + t % 2, d, p) for t in range(8) for d in (1, 2) for p in range(1, 2 + t % 3)]
    t = {
        "study_group": spark.createDataFrame([*groups, (99, 2026, 1, 30, 1)], "group_id long, academic_year smallint, semester smallint, capacity smallint, course_id long"),
        "teacher_course": spark.createDataFrame([(t, c) for t in range(8) for c in range(3) if (t + c) % 3], "teacher_id long, course_id long"),
        "teacher_workslot": spark.createDataFrame(slots + slots[:3], "teacher_id long, academic_year smallint, semester smallint, day_of_week smallint, pair_no smallint"),
        "classroom": spark.createDataFrame(rooms, "classroom_id long, capacity smallint"),
    }
    first = _draft(t, seed=1)
    assert bool(first) == bool(rooms)
    if rooms:
        assert first == _draft({k: v.repartition(3) for k, v in t.items()}, seed=1)
