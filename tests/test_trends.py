"""Forecasts, survival, retention, traffic shifts and page flow against plain loops.

All bookings and visits that the tests build are made up.
"""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from slotwise.operators import reports, trends
from slotwise.operators.ordering import with_neighbour
from slotwise.plans import jobs
from slotwise.sources.tables import load_table

TODAY = dt.date(2025, 3, 25)
BOOKED = "service string, created_at timestamp_ntz"
STORED = "id long, status string, created_at timestamp_ntz"
CHANGED = "change_id long, id long, status string, changed_at timestamp_ntz"


def plain_forecast(days, counts, horizon):
    level, weekdays = sum(counts[:14]) / min(14, len(counts)), dict.fromkeys(range(7), 0.0)
    for day, n in zip(days, counts, strict=True):
        w = day.weekday()
        level += 0.15 * (n - weekdays[w] - level)
        weekdays[w] += 0.05 * (n - level - weekdays[w])
    return [max(0.0, level + weekdays[(TODAY + dt.timedelta(h)).weekday()]) for h in range(horizon)]


@pytest.mark.parametrize("length, horizon", [(40, 9), (5, 3), (1, 1)])
def test_forecast_equals_a_plain_loop(spark, length, horizon):
    draw = random.Random(length)
    days = [TODAY - dt.timedelta(length - i) for i in range(length)]
    rows = [(draw.choice(["Tires", "TIRES ", "tirés", "Wash"]), dt.datetime.combine(day, dt.time(draw.randint(0, 23))))
            for day in days for _ in range(draw.choice([0, 1, 5]) + (day == days[0]))]
    later = [("New", dt.datetime.combine(TODAY, dt.time())), ("Wash", dt.datetime(2025, 4, 1))]
    found = {(r.service, r.date): r.expected for r in trends.booking_forecast(
        spark.createDataFrame(rows + later, BOOKED), TODAY, horizon).collect()}
    wanted = {}
    for names in (["TIRES ", "Tires", "tirés"], ["Wash"]):
        mine = [(s, t) for s, t in rows if s in names]
        if mine:
            per_day = Counter(t.date() for _, t in mine)
            for h, n in enumerate(plain_forecast(days, [per_day[d] for d in days], horizon)):
                wanted[min(s for s, _ in mine), TODAY + dt.timedelta(h)] = n
    assert found == pytest.approx(wanted)


@pytest.mark.parametrize("today", [dt.date(2025, 3, 4), dt.date(2025, 3, 14), TODAY])
def test_forecast_beats_last_week(spark, sf001, today):
    booked = Counter((r.service.strip().lower().replace("é", "e"), r.created_at.date())
                     for r in load_table(spark, "appointments", sf001).collect())
    errors = [((r.expected - n) ** 2, (booked[name, r.date - dt.timedelta(7)] - n) ** 2)
              for r in jobs.booking_forecast(spark, sf001, today).collect()
              for name in [r.service.strip().lower().replace("é", "e")] for n in [booked[name, r.date]]]
    assert sum(e for e, _ in errors) < 0.9 * sum(naive for _, naive in errors)


def test_bookings_still_pending_change_the_curve(spark):
    at = lambda day, hour=0: dt.datetime(2025, 3, day, hour)
    bookings = [(1, "pending", at(1)), (2, "pending", at(1)), (3, "pending", at(1)), (4, "pending", at(20)), (5, "pending", at(1)),
                (6, "confirmed", at(1)), (7, "pending", at(29)), (8, "pending", at(1))]
    changes = [(1, 1, "confirmed", at(3, 23)), (2, 2, "cancelled", at(6)), (3, 3, "confirmed", at(6, 1)), (3, 3, "confirmed", at(6, 1)),
               (4, 5, "confirmed", at(28)), (5, 6, "pending", at(9)), (6, 8, "pending", at(2)), (7, 8, "completed", at(11))]
    found = trends.status_survival(spark.createDataFrame(bookings, STORED), spark.createDataFrame(changes, CHANGED), at(25))
    # Bookings 4 (five days old) and 5 are still pending on the 25th; 6 never was at first and 7 comes later.
    assert [tuple(r)[:3] for r in found.orderBy("days").collect()] == [(2, 6, 1), (5, 5, 2), (10, 2, 1)]
    assert [r.still_pending for r in found.orderBy("days").collect()] == pytest.approx([5 / 6, 1 / 2, 1 / 4])
    assert trends.status_survival(spark.createDataFrame([], STORED), spark.createDataFrame([], CHANGED), at(25)).count() == 0


def test_survival_of_stored_bookings(spark, odd):
    now = dt.datetime(2025, 3, 25, 12)
    first = {}
    for r in jobs.status_timeline(spark, odd).collect():
        if r.id not in first or r.valid_from < first[r.id].valid_from:
            first[r.id] = r
    ages = [((min(r.valid_to or now, now) - r.valid_from).days, r.valid_to is not None and r.valid_to <= now)
            for r in first.values() if r.status == "pending" and r.valid_from <= now]
    wanted, share = [], 1.0
    for days in sorted({age for age, over in ages if over}):
        at_risk, ended = sum(age >= days for age, _ in ages), ages.count((days, True))
        share *= 1 - ended / at_risk
        wanted.append((days, at_risk, ended, pytest.approx(share)))
    assert wanted and sorted(map(tuple, jobs.status_survival(spark, odd).collect())) == wanted


def exhaustive(counts, min_days, penalty):
    def spread(part):
        return sum((n - sum(part) / len(part)) ** 2 for n in part)

    most = max(len(counts) // min_days, 1)
    options = []
    for k in range(most):
        for cuts in itertools.combinations(range(1, len(counts)), k):
            edges = [0, *cuts, len(counts)]
            if k == 0 or min(b - a for a, b in itertools.pairwise(edges)) >= min_days:
                options.append((round(sum(spread(counts[a:b]) for a, b in itertools.pairwise(edges))
                                      + k * penalty * spread(counts), 6), k, edges[:-1]))
    return min(options)


@pytest.mark.parametrize("seed", range(30))
def test_stretches_are_the_cheapest(seed):
    draw = random.Random(seed)
    counts = [draw.choice([0, 3, 4, 9]) for _ in range(draw.randint(1, 13))] if seed % 5 else [4] * seed
    counts = counts or [0]
    min_days, penalty = draw.randint(1, 4), draw.choice([0, 0.05, 0.3])
    starts = trends.level_stretches(counts, min_days, penalty)
    wanted = exhaustive(counts, min_days, penalty)
    edges = [*starts, len(counts)]
    parts = [counts[a:b] for a, b in itertools.pairwise(edges)]
    cost = sum(sum((n - sum(p) / len(p)) ** 2 for n in p) for p in parts)
    whole = sum((n - sum(counts) / len(counts)) ** 2 for n in counts)
    assert (round(cost + (len(starts) - 1) * penalty * whole, 6), len(starts) - 1) == wanted[:2]


def test_planted_traffic_shift(spark):
    start = dt.datetime(2025, 1, 1)
    visits = [(start + dt.timedelta(day, 60 * n),) for day in range(40) for n in range((20 if day < 25 else 45) + day % 3) if day != 30]
    found = trends.traffic_shifts(spark.createDataFrame([*visits, (None,)], "visit_time timestamp_ntz"), "2025-01-01", "2025-02-09")
    rows = found.orderBy("first_day").collect()
    assert [(r.first_day, r.last_day) for r in rows] == [(dt.date(2025, 1, 1), dt.date(2025, 1, 25)), (dt.date(2025, 1, 26), dt.date(2025, 2, 9))]
    assert sum(r.mean_visits * ((r.last_day - r.first_day).days + 1) for r in rows) == pytest.approx(len(visits))
    none = trends.traffic_shifts(spark.createDataFrame([], "visit_time timestamp_ntz"), "2025-01-01", "2025-02-09").collect()
    assert [tuple(r) for r in none] == [(dt.date(2025, 1, 1), dt.date(2025, 2, 9), 0.0)]


@pytest.mark.parametrize("after", [False, True])
def test_neighbours_equal_a_plain_loop(spark, after):
    draw = random.Random(5)
    rows = [(i, draw.choice(["a", "b", None]), dt.datetime(2025, 3, draw.choice([1, 2, 5]), draw.randint(0, 3)), draw.choice(["x", None]))
            for i in range(60)] + [(60, "a", None, "x"), (61, "alone", dt.datetime(2025, 3, 1), None)]
    found = with_neighbour(spark.createDataFrame(rows, "id long, key string, at timestamp_ntz, text string"),
                           "key", "at", ["id", "text"], "near", after, "id")
    wanted = {}
    for key in ("a", "b", "alone"):
        mine = sorted((r for r in rows if r[1] == key and r[2]), key=lambda r: (r[2], r[0]), reverse=after)
        wanted |= {r[0]: (near[0], near[3]) if near else None for near, r in zip([None, *mine], mine)}
    assert {r.id: r.near and tuple(r.near) for r in found.collect()} == wanted
    assert found.columns == ["id", "key", "at", "text", "near"]


def test_page_flow_over_midnight_and_of_repeated_rows(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 3, day, hour, minute)
    visits = [(1, "V", "/a?x=1", at(1, 23, 50)), (2, "v ", "/b", at(2, 0, 20)), (3, "v", None, at(2, 0, 51)), (4, None, "/a", at(1, 1)),
              (5, "v", "/a", None), (6, "w", "/b", at(1, 5)), (6, "w", "/b", at(1, 5)), (7, "w", "/b", at(9, 5))]
    found = reports.page_flow(spark.createDataFrame(visits, "id long, ip_address string, page_visited string, visit_time timestamp_ntz"))
    assert {(r.page, r.next_page): (r.visits, r.share) for r in found.collect()} == {
        ("/a", "/b"): (1, 1.0), ("/b", None): (3, 0.75), ("/b", "/b"): (1, 0.25), ("", None): (1, 1.0)}
