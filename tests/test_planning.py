"""Admissions, planning, contacts and room repairs: reference SQL, brute force and laws."""

from __future__ import annotations

from collections import defaultdict

import pytest

from lyceum.plans import admissions, contacts, planning, rooms
from lyceum.sources.storage import TableStore
from tests.oracle import assert_same, duck

CASES = [
    (admissions.run_admission_funnel, admissions.ADMISSION_FUNNEL_SQL),
    (admissions.run_check_exams_and_certificates, admissions.CHECK_EXAMS_AND_CERTIFICATES_SQL),
    (planning.run_program_progress, planning.PROGRAM_PROGRESS_SQL),
    (planning.run_course_revenue_forecast, planning.COURSE_REVENUE_FORECAST_SQL),
    (planning.run_lesson_cover, planning.LESSON_COVER_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_contacts_link_through_others(spark):
    # Made-up contacts for the test.
    rows = [(5, " Ann@x.example ", None), (3, "ann@X.example", "8 (900) 000-00-01"), (9, None, "+7 900 0000001"),
            (4, "", "12345"), (6, "", "12345"), (7, "bob@x.example", None), (8, None, None)]
    got = contacts.shared_contact_clusters(spark.createDataFrame(rows, "user_id long, email string, phone string"))
    assert sorted(map(tuple, got.collect())) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def _check_rooms(repairs, items, capacity, need):
    by_id = {i.schedule_item_id: i for i in items}
    slots = defaultdict(list)
    for r in repairs:
        i = by_id[r.schedule_item_id]
        slots[i.schedule_version_id, i.day_of_week, i.pair_no].append((r, need.get(i.group_id, 0)))
    assert len(repairs) == len(items)
    for rows in slots.values():
        used = [r.new_classroom_id for r, _ in rows if r.new_classroom_id is not None]
        assert len(used) == len(set(used))
        holders = {}
        for r, n in sorted(rows, key=lambda x: x[0].schedule_item_id):
            keeps = capacity.get(r.classroom_id, -1) >= n and r.classroom_id not in holders
            if keeps:
                holders[r.classroom_id] = r.schedule_item_id
            assert r.moved == (not keeps) and (r.moved or r.new_classroom_id == r.classroom_id)
            if r.new_classroom_id is None:
                assert all(room in used for room, c in capacity.items() if c >= n)
            else:
                assert capacity[r.new_classroom_id] >= n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_room_repairs_obey_the_laws_and_repeat_as_no_op(spark, request, which):
    store = TableStore.fresh(spark, request.getfixturevalue(which), "room-test")
    items = store["schedule_item"].collect()
    capacity = {r.classroom_id: r.capacity for r in store["classroom"].collect()}
    need = {r.group_id: r.capacity for r in store["study_group"].collect()}
    _check_rooms(rooms.store_room_repairs(store).collect(), items, capacity, need)
    assert rooms.store_room_repairs(store).where("moved AND new_classroom_id IS NOT NULL").count() == 0


def test_room_repairs_in_crowded_slots(spark):
    capacity = {c: 5 * (c % 4 + 1) for c in range(1, 10)}
    need = {g: 3 + g * 7 % 17 for g in range(40)}
    lessons = [(i, 1, i % 5, 1, i * 11 % 43, i * i % 12) for i in range(45)]
    items = spark.createDataFrame(lessons, "schedule_item_id long, schedule_version_id long, day_of_week short, pair_no short, "
                                  "group_id long, classroom_id long")
    groups = spark.createDataFrame(list(need.items()), "group_id long, capacity short")
    classroom = spark.createDataFrame(list(capacity.items()), "classroom_id long, capacity short")
    _check_rooms(rooms.repair_room_bookings(items, groups, classroom).collect(), items.collect(), capacity, need)
