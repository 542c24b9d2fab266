"""Edge cases of intake, availability, reports and outbox rules on tiny made-up rows.

All names, phones and bodies below are invented for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.requests import json_document
from slotwise.operators import availability, intake, outbox, reports, storage

T0 = dt.datetime(2024, 1, 25, 12, 0, 0)
AS_OF = "2024-01-25 12:00:00"


def requests(spark, bodies, endpoint="api", ctype="application/json", method="POST"):
    rows = [(i + 1, T0, endpoint, method, ctype, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.BOOKING_REQUESTS)


def api_body(**kw):
    base = {"name": "Ann", "phone": "+7 (000) 000-11-22", "carBrand": "B", "carModel": "M",
            "service": "Wash", "date": "2024-02-01 10:00"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def reasons(spark, bodies, profile="api", **kw):
    df = intake.validate_bookings(requests(spark, bodies, endpoint=profile, **kw), profile)
    return [r.reason for r in df.orderBy("request_id").collect()]


def test_required_fields_api(spark):
    got = reasons(spark, [api_body(name=""), api_body(name="0"), api_body(name=...),
                          api_body(name=..., phone="12"), api_body(name="  "), api_body(name=False),
                          api_body(name=0), api_body(name=[]), api_body(name={})])
    assert got == ["missing_name"] * 4 + [None] + ["missing_name"] * 4


def test_spaces_only_name_feedback(spark):
    body = json.dumps({"client-name": " 0 ", "client-phone": "+70000001122", "car-brand": "B",
                       "car-model": "M", "service": "S", "booking-date": "2024-02-01T10:00"})
    assert reasons(spark, [body], "feedback") == ["missing_name"]
    ok = body.replace('" 0 "', '"Ann"')
    assert reasons(spark, [ok], "feedback") == [None]


def test_phones(spark):
    got = reasons(spark, [api_body(phone="+123456789"), api_body(phone="+" * 10), api_body(phone="123456789")])
    assert got == [None, None, "bad_phone"]
    df = intake.validate_bookings(requests(spark, [api_body()]), "api")
    assert df.first().phone == "+70000001122"


def test_dates(spark):
    got = reasons(spark, [api_body(date="2024-02-01T10:00"), api_body(date="2024-02-01 10:00:00"),
                          api_body(date="2024-01-25 12:00"), api_body(date="2024-01-25 11:59")])
    assert got == ["bad_date", "bad_date", None, "past_date"]
    df = intake.validate_bookings(requests(spark, [api_body(date="2024-2-3 9:05"),
                                                   api_body(date="2024-02-30 10:00")]), "api")
    got = [r.appointment_date for r in df.orderBy("request_id").collect()]
    assert got == [dt.datetime(2024, 2, 3, 9, 5), dt.datetime(2024, 3, 1, 10, 0)]


def test_bodies(spark):
    assert reasons(spark, ["123"]) == ["missing_name"]
    assert reasons(spark, ['{"name":']) == ["missing_name"]
    fb = requests(spark, ['{"name":'], endpoint="feedback")
    assert intake.validate_bookings(fb, "feedback").first().reason == "bad_json"
    assert reasons(spark, [api_body(name=["a"])]) == ["bad_type"]
    assert reasons(spark, [api_body()], method="GET") == ["bad_method"]


def test_form_bodies(spark):
    form = "name=a&name=b&phone=%2B7+000+000+11+22&carBrand=B%zz&carModel=M&service=Wash&date=2024-02-01+10:00"
    df = intake.validate_bookings(
        requests(spark, [form], ctype="application/x-www-form-urlencoded; charset=UTF-8"), "api")
    row = df.first()
    assert (row.reason, row.name, row.phone, row.car_brand) == (None, "b", "+70000001122", "B%zz")
    # Without a form content type the body gives no fields.
    assert reasons(spark, [form], ctype="text/plain") == ["missing_name"]


def test_repeated_json_key_keeps_last(spark):
    body = api_body().replace('{"name": "Ann"', '{"name": "Ann", "name": "Bob"')
    assert intake.validate_bookings(requests(spark, [body]), "api").first().name == "Bob"


def appts(spark, rows):
    full = []
    for i, (when, status) in enumerate(rows):
        full.append((i + 1, "n", "p", "b", "m", "s", when, None, status, T0, T0))
    return spark.createDataFrame(full, schemas.APPOINTMENTS)


def test_full_days(spark):
    day = dt.datetime(2024, 1, 30, 10, 0)
    eight = appts(spark, [(day, "pending")] * 8)
    assert availability.full_days_report(eight, AS_OF).count() == 1
    for extra in ("cancelled", None):
        seven = appts(spark, [(day, "pending")] * 7 + [(day, extra)])
        assert availability.full_days_report(seven, AS_OF).count() == 0
    passed = appts(spark, [(dt.datetime(2024, 1, 25, 9, 0), "completed")] * 8)
    assert [r.busy_date for r in availability.full_days_report(passed, AS_OF).collect()] == ["2024-01-25"]


def test_slot_hours_and_sunday(spark):
    none = appts(spark, [])
    times = [dt.datetime(2024, 1, 26, 8, 59), dt.datetime(2024, 1, 26, 9, 0), dt.datetime(2024, 1, 26, 21, 0),
             dt.datetime(2024, 1, 26, 21, 1), dt.datetime(2024, 1, 28, 12, 0), dt.datetime(2024, 1, 24, 12, 0)]
    req = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "request_id long, appointment_date timestamp_ntz")
    got = [r.slot_reason for r in availability.check_slots(req, none, AS_OF).orderBy("request_id").collect()]
    assert got == ["outside_hours", None, None, "outside_hours", "closed_weekday", "past_day"]


def visits(spark, rows):
    return spark.createDataFrame([(i + 1, ip, "ua", "p", t, t) for i, (ip, t) in enumerate(rows)],
                                 schemas.SITE_VISITS)


def test_week_bounds_and_unique(spark):
    v = visits(spark, [("a", dt.datetime(2024, 1, 18)), ("b", dt.datetime(2024, 1, 17, 23, 59, 59)),
                       ("A", dt.datetime(2024, 1, 26)), ("unknown", T0), ("unknown ", T0), (None, T0)])
    r = reports.overview_report(v, appts(spark, []), AS_OF).first()
    assert (r.visits_today, r.visits_week, r.total_visits, r.unique_visitors) == (3, 5, 6, 2)
    series = reports.daily_visits(v, AS_OF).collect()
    assert len(series) == 30 and sum(x.visits for x in series) == 5


def test_empty_tables(spark):
    r = reports.overview_report(visits(spark, []), appts(spark, []), AS_OF).first()
    assert tuple(r) == (0,) * 6
    assert [x.visits for x in reports.daily_visits(visits(spark, []), AS_OF).collect()] == [0] * 30
    assert reports.service_ranking(appts(spark, [])).count() == 0


def test_service_groups(spark):
    df = appts(spark, [(T0, "pending")] * 3).drop("service")
    spellings = F.array(*[F.lit(s) for s in ("Wash", "wash ", "WÁSH")])
    df = df.withColumn("service", F.element_at(spellings, F.col("id").cast("int")))
    rows = reports.service_ranking(df).collect()
    # One group; its label is the smallest spelling in code-point order.
    assert [(r.service, r["count"]) for r in rows] == [("Wash", 3)]


def test_limits(spark):
    a = appts(spark, [(T0, "pending")] * 3)
    assert reports.latest_appointments(a, 0).count() == 0
    with pytest.raises(ValueError):
        reports.latest_appointments(a, -1)


def test_delivery_codes(spark):
    res = spark.createDataFrame([(1, "e", c, "") for c in (0, 199, 200, 299, 300)], schemas.DELIVERY_RESULTS)
    r = outbox.delivery_summary(res).first()
    assert (r.sent, r.errors, r.total) == (2, 3, 5)


def test_email_note(spark):
    acc = spark.createDataFrame(
        [(1, "A&B", "1", "b", "m", "s", T0, "0", T0), (2, "x", "1", "b", "m", "s", T0, "a<b\nc", T0)],
        "request_id long, name string, phone string, car_brand string, car_model string, service string, "
        "appointment_date timestamp_ntz, additional_info string, received_at timestamp_ntz")
    rows = outbox.email_fields(acc, "feedback").orderBy("request_id").collect()
    assert rows[0].note_html is None and rows[0].name == "A&amp;B"
    assert rows[1].note_html == "a&lt;b<br />\nc"


def test_constraints(spark):
    a = appts(spark, [(T0, "Pending"), (T0, "pending")])
    got = [r.violation for r in storage.appointment_constraint_check(a).orderBy("id").collect()]
    assert got == ["bad_status", None]
    long_phone = a.withColumn("client_phone", F.lit("1" * 21))
    got = [r.violation for r in storage.appointment_constraint_check(long_phone).orderBy("id").collect()]
    assert got == ["too_long:client_phone"] * 2


def test_merge_blocked_dates(spark):
    d = dt.date(2024, 2, 1)
    old = spark.createDataFrame([(1, d, "old", T0)], schemas.BUSY_DATES)
    new = spark.createDataFrame([(5, d, "x", T0), (4, dt.date(2024, 2, 2), "y", T0),
                                 (3, dt.date(2024, 2, 2), "z", T0), (2, None, "n", T0)], schemas.BUSY_DATES)
    merged, refused = storage.merge_blocked_dates(old, new)
    assert sorted((r.id, str(r.date)) for r in merged.collect()) == [(1, "2024-02-01"), (3, "2024-02-02")]
    assert sorted((r.id, r.refusal) for r in refused.collect()) == [
        (2, "null_date"), (4, "duplicate_date"), (5, "date_exists")]


def test_duplicate_submissions_bounds(spark):
    base = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [  # made-up bodies
        (1, base, "api", "POST", None, "{}"),
        (2, base + dt.timedelta(seconds=60), "api", "POST", None, "{}"),  # exactly 60 s after 1
        (3, base + dt.timedelta(seconds=180, microseconds=1), "api", "POST", None, "{}"),  # 120 s + 1 us after 2
        (4, base, "api", "POST", None, "{}"),  # same instant as 1, higher id
        (5, base, "feedback", "POST", None, "{}"),  # other endpoint
        (6, base + dt.timedelta(seconds=10), "api", "POST", None, '{"a":1}'),  # other body
    ]
    df = spark.createDataFrame(rows, schemas.BOOKING_REQUESTS)
    got = sorted(r.request_id for r in intake.duplicate_submissions(df, 60).collect())
    assert got == [2, 4]


def test_long_phone_is_refused_at_storage(spark):
    from slotwise.plans.storing import classify_api_requests
    bodies = [api_body(phone="1" * 21), api_body()]
    res = classify_api_requests(requests(spark, bodies), appts(spark, [(T0, "pending")]))
    got = {r.request_id: (r.success, r.message, r.appointment_id) for r in res.responses.collect()}
    assert got[1] == (False, "too_long:client_phone", None)
    assert got[2][0] is True and got[2][2] == 2
    assert [r.id for r in res.stored.collect()] == [2]


def test_visit_defaults(spark):
    hits = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 10, 0, 0, 999999), None, None, None),
         (2, dt.datetime(2025, 1, 1, 10, 0, 1), "10.0.0.1 ", "ua", "")], schemas.VISIT_HITS)
    rows = {r.hit_id: r for r in storage.fill_visit_defaults(hits).collect()}
    assert (rows[1].ip_address, rows[1].user_agent, rows[1].page_visited) == ("unknown", "Unknown", "Direct")
    assert rows[1].visit_time == dt.datetime(2025, 1, 1, 10, 0, 0)
    assert (rows[2].ip_address, rows[2].page_visited) == ("10.0.0.1 ", "")


def test_health_check_with_absent_table(spark, sf0001, scratch_dir):
    import os
    import shutil
    from slotwise.plans import jobs
    root = os.path.join(scratch_dir, "partial")
    os.makedirs(root)
    for name in ("appointments", "busy_dates"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), root)
    rows = jobs.table_health_check(spark, root).collect()
    visits = [r for r in rows if r.table_name == "site_visits"]
    assert len(rows) == 21 and len(visits) == 6
    assert all(not r.present and r.row_count is None and r.violations is None for r in visits)
    assert all(r.present for r in rows if r.table_name != "site_visits")


def test_closed_weekdays_option(spark):
    none = appts(spark, [])
    days = availability.bookable_days(none, AS_OF, horizon=7, closed_weekdays=(1, 7))
    got = [d.date.isoweekday() for d in days.collect()]
    assert 6 not in got and 7 not in got and len(got) == 5


def test_body_that_closes_the_json_wrapper_is_no_json(spark):
    # Made-up bodies: only the first and the last are one whole JSON value.
    bodies = ['{"name":"a"}', '{"name":"a"},"z":0} junk', '{"name":"a"}] junk', '{"name":"a"},{"name":"b"}', "[1, 2]"]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", json_document(F.col("body")).isNotNull().alias("json"))
    assert {r.body for r in found.collect() if r.json} == {bodies[0], bodies[-1]}
