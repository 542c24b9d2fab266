"""Rebooking, occupancy, linked customers and page audiences against plain loops.

All bookings, names and phones here are made up for the tests.
"""

import datetime as dt
import itertools
import os
import random
import unicodedata

import pytest

from slotwise.operators import capacity, components, customers
from slotwise.plans import jobs
from slotwise.sources.tables import load_table

BOOKINGS = "id long, appointment_date timestamp_ntz, created_at timestamp_ntz, status string, service string"
TODAY = dt.date(2025, 3, 25)


def plain_plan(rows, blocked, places):
    taken, moving = {}, []
    for id_, booked, created, status, *_ in sorted(rows, key=lambda r: (r[1].date(), r[2], r[0])):
        day = booked.date()
        if status in (None, "cancelled") or day < TODAY:
            continue
        room = 0 if day.weekday() == 6 or day in blocked else places
        if taken.get(day, 0) < room:
            taken[day] = taken.get(day, 0) + 1
        else:
            moving.append((id_, booked))
    plan = []
    for id_, booked in moving:
        day = booked.date() + dt.timedelta(1)
        while day.weekday() == 6 or day in blocked or taken.get(day, 0) >= places:
            day += dt.timedelta(1)
        taken[day] = taken.get(day, 0) + 1
        plan.append((id_, booked, day))
    return sorted(plan)


@pytest.mark.parametrize("seed, places, days", [(1, 2, 30), (2, 3, 8), (3, 1, 60), (4, 50, 3)])
def test_every_surplus_booking_finds_the_next_place(spark, seed, places, days):
    draw = random.Random(seed)
    start = dt.datetime(2025, 3, 24)
    rows = [(i, start + dt.timedelta(minutes=int(days * 1440 * draw.random() ** 2)), start - dt.timedelta(hours=draw.randint(0, 9)),
             draw.choice(["pending", "confirmed", "cancelled", None, "completed"]), "x") for i in range(170)]
    blocked = {TODAY + dt.timedelta(draw.randint(0, 2 * days)) for _ in range(6)}
    days_off = spark.createDataFrame([(d,) for d in blocked], "date date")
    found = capacity.overflow_rebooking_plan(spark.createDataFrame(rows, BOOKINGS).repartition(4), days_off, TODAY, places)
    assert sorted(map(tuple, found.collect())) == plain_plan(rows, blocked, places)


def test_rebooking_of_stored_and_of_no_bookings(spark, odd):
    bookings, blocked = load_table(spark, "appointments", odd), load_table(spark, "busy_dates", odd)
    rows = [tuple(r) for r in bookings.select("id", "appointment_date", "created_at", "status").collect()]
    wanted = plain_plan(rows, {r.date for r in blocked.collect()}, 8)
    assert sorted(map(tuple, jobs.overflow_rebooking_plan(spark, odd).collect())) == wanted and wanted
    assert capacity.overflow_rebooking_plan(bookings.limit(0), blocked, TODAY).count() == 0


def test_occupancy_counts_overlaps(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 30, 20)
    length = {"Wash": 30, "Déjà vu": 1440 * 3, "other": 120}
    rows = [(i, start + dt.timedelta(minutes=30 * draw.randint(0, 300)), start, draw.choice(["pending", "pending", None, "cancelled"]),
             draw.choice(["Wash", "wash  ", "DEJA VU", "something"])) for i in range(60)]
    rows.append((99, start + dt.timedelta(days=40), start, "pending", "Déjà vu"))
    spans = [(s, s + dt.timedelta(minutes=length["Wash" if "ash" in name else "Déjà vu" if "DEJA" in name or "Déjà" in name else "other"]))
             for _, s, _, status, name in rows if status not in (None, "cancelled")]
    wanted, at = {}, start.replace(hour=0)
    while at < start + dt.timedelta(days=50):
        cars = sum(s <= at < e for s, e in spans)
        if cars > wanted.get(at.date(), (0, at))[0]:
            wanted[at.date()] = (cars, at)
        at += dt.timedelta(minutes=30)
    bookings = spark.createDataFrame(rows, BOOKINGS)
    found = capacity.workshop_occupancy(bookings, {"Wash": 30, "Déjà vu": 1440 * 3}, 120).collect()
    assert {r.date: (r.peak_cars, r.peak_from) for r in found} == wanted and len(found) == len(wanted)
    assert capacity.workshop_occupancy(bookings.limit(0), {}, 120).count() == 0


def one_slip(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_people(rows):
    def key(text):
        letters = unicodedata.normalize("NFD", text.rstrip(" "))
        return "".join(c for c in letters if not unicodedata.combining(c)).casefold()

    phones = {"".join(c for c in phone if c in "0123456789") for _, phone, _, _ in rows} - {""}
    of = {p: p for p in phones}
    found = {("".join(c for c in phone if c in "0123456789"), key(name), key(brand), key(model))
             for name, phone, brand, model in rows if name and name.strip()}
    by_name = {}
    for phone, name, *car in found:
        if phone:
            by_name.setdefault(name, []).append((phone, car))
    for group in by_name.values():
        for (a, car_a), (b, car_b) in itertools.combinations(group, 2):
            if a != b and of[a] != of[b] and (car_a == car_b or one_slip(a, b)):
                low, high = sorted((of[a], of[b]))
                of = {p: low if person == high else person for p, person in of.items()}
    people = list(of.values())
    return sorted((p, person) for p, person in of.items() if people.count(person) > 1)


def test_mistyped_and_changed_phones_are_linked(spark):
    draw = random.Random(6)
    names = ["Ann Lee", "ann  lee", "ANN LEE ", "Zoë Ray", "zoe ray", "", "  ", "Bo"]
    rows = [(draw.choice(names), "+" + "".join(draw.choices("12", k=draw.randint(5, 7))), draw.choice("AB"), f"m{draw.randint(0, 30)}")
            for _ in range(60)] + [("Bo", "no phone", "A", "m1"), ("Bo", "7", "A", "x"), ("Bo", "8", "B", "y"), (None, "7", "A", "x")]
    bookings = spark.createDataFrame(rows + rows[:9], "client_name string, client_phone string, car_brand string, car_model string")
    wanted = plain_people(rows)
    assert sorted(map(tuple, customers.linked_customers(bookings).collect())) == wanted and len(wanted) > 9
    assert customers.linked_customers(bookings.limit(0)).count() == 0
    for compared in (1, 12):    # names with more phones than that have them looked up
        assert sorted(map(tuple, customers.linked_customers(bookings, compared).collect())) == wanted


def test_stored_customers(spark, odd):
    stored = load_table(spark, "appointments", odd).select("client_name", "client_phone", "car_brand", "car_model")
    assert sorted(map(tuple, jobs.linked_customers(spark, odd).collect())) == plain_people([tuple(r) for r in stored.collect()])


def test_long_chains_connect(spark):
    order = random.Random(7).sample(range(300), 300)
    links = list(itertools.pairwise(order)) + [(1000, 1001), (1001, 1002), (2000, 2000)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert {r.component for r in found if r.node < 300} == {0} and len(found) == 303
    assert {r.component for r in found if 1000 <= r.node < 2000} == {1000}


def test_page_audiences_from_summaries(spark, sf001, scratch_dir):
    visits = [tuple(r) for r in load_table(spark, "site_visits", sf001).select("ip_address", "page_visited", "visit_time").collect()]
    jobs.page_visitor_summaries(spark, sf001, scratch_dir)
    jobs.page_visitor_summaries(spark, sf001, scratch_dir)      # the same visits again change nothing
    assert len(os.listdir(os.path.join(scratch_dir, "page_visitors.parquet"))) == 2
    for start, end, target in [("2025-03-01", "2025-03-25", "https://autoservice.example/booking"), ("2025-02-03", "2025-02-03", "Direct")]:
        seen = {}
        for address, page, time in visits:
            if address is not None and time is not None and start <= time.date().isoformat() <= end:
                seen.setdefault((page or "").split("?")[0], set()).add(address.rstrip(" ").lower())
        # No log lies in the folder given here: the summaries are enough.
        found = {r.page: r for r in jobs.visitor_overlap(spark, "/nowhere", start, end, target, scratch_dir).collect()}
        assert found.keys() == seen.keys()
        for page, visitors in seen.items():
            wanted = seen.get(target, set())
            assert found[page].visitors_estimate == pytest.approx(len(visitors), rel=0.05)
            assert abs(found[page].shared_estimate - len(visitors & wanted)) <= 0.05 * len(visitors | wanted)
