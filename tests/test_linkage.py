"""Record linkage and overlapping visits on rows made up for the tests."""

from __future__ import annotations

import datetime
import random

from carepulse.plans.linkage import duplicate_registrations
from carepulse.plans.overlaps import overlaps_of


def test_second_registrations_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    people = [(i, "".join(rng.choices("abcdefgh", k=9)).title() if i % 50 else None, rng.randrange(90), rng.choice(["Male", "Female"]),
               rng.choice("ABCD"), "".join(rng.choices("0123456789", k=10)), rng.choice(["A+", "B+", "O-"]), rng.randrange(9)) for i in range(1, 1500)]
    second = []
    for i, name, age, gender, city, phone, blood, insurer in people[::10]:
        name = name and name.upper()
        phone, name = [(phone[::-1], name), (phone, name and name[:-1]), (phone[:-2] + phone[:-3:-1], name)][i % 3]
        second.append((-i, name, age + 1, gender, None, phone, blood, insurer))
    # One household: a shared phone, other people.
    home = [(5000 + k, f"Person {'abcd'[k]}", 20 * k, "Male", "A", "5550001111", "A+", 1) for k in range(4)]
    frame = spark.createDataFrame(
        [*people, *second, *home, (9001, None, None, None, None, "", None, None), (9002, None, None, None, None, "", None, None)],
        "patient_id long, patient_name string, age int, gender string, city string, phone string, blood_group string, insurer_id long")
    got = duplicate_registrations(frame).collect()
    found = {(r.id_low, r.id_high) for r in got}
    planted = {(s[0], -s[0]) for s in second}
    assert len(found) == len(got) and all(0 <= r.match_score <= 1 for r in got)
    assert len(found & planted) >= 0.95 * len(planted) and len(found & planted) >= 0.95 * len(found)
    assert duplicate_registrations(frame.limit(0)).count() == 0


def test_overlaps_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        start = rng.choice([rng.randrange(1440), 1430, 0])
        rows.append((i, rng.randrange(4), datetime.date(2024, 1, rng.randint(1, 20)), f"{start // 60:02}:{start % 60:02}",
                     rng.choice([1, 5, 30, 200, 1500, 4000]) if rng.random() < 0.9 else rng.choice([0, None]), "Completed"))
    schema = "appointment_id long, doctor_id long, appointment_date date, consultation_start string, consultation_mins int, status string"
    got = {r.appointment_id: (r.overlaps, r.shared_mins) for r in overlaps_of(spark.createDataFrame([*rows, rows[0]], schema)).collect()}
    minutes = {}
    for i, doctor, day, clock, length, _ in rows:
        start = day.toordinal() * 1440 + int(clock[:2]) * 60 + int(clock[3:])
        minutes[i] = (doctor, set(range(start, start + (length or 0))))
    want = {}
    for i, (doctor, own) in minutes.items():
        shared = [own & other for k, (d, other) in minutes.items() if k != i and d == doctor and own & other]
        if shared:
            want[i] = (len(shared), len(set().union(*shared)))
    assert got == want
