"""Jobs built on validation, checked against plain-Python rules on whole tables."""

import datetime as dt
import html
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from slotwise.plans import jobs
from tests import plain_intake

AS_OF = dt.datetime(2025, 3, 25, 12, 0)


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_rejection_summary(spark, root):
    want = Counter()
    for r in table(root, "booking_requests"):
        v = plain_intake.validate(r, r["endpoint"])
        want[(r["endpoint"], r["received_at"].date(), v["reason"] or "accepted")] += 1
    got = {(r.endpoint, r.day, r.outcome): r.requests
           for r in jobs.intake_rejection_summary(spark, root).collect()}
    assert got == dict(want)


def _escape(s):
    return html.escape(s, quote=True).replace("&#x27;", "&#039;")


@pytest.mark.parametrize("profile", ["feedback", "legacy"])
def test_email_fields(spark, root, profile):
    want = {}
    for r in table(root, "booking_requests"):
        if r["endpoint"] != profile:
            continue
        v = plain_intake.validate(r, profile)
        if v["reason"] is not None:
            continue
        note = v["additional_info"]
        want[r["request_id"]] = (
            ("New booking request - " + v["name"]) if profile == "feedback" else "New booking request",
            _escape(v["name"]), _escape(v["phone"]), _escape(v["car_brand"]), _escape(v["car_model"]),
            _escape(v["service"]), v["appointment_date"].strftime("%d.%m.%Y %H:%M"),
            r["received_at"].strftime("%d.%m.%Y %H:%M"),
            None if note in ("", "0") else re.sub(r"(\r\n|\n|\r)", r"<br />\1", _escape(note)))
    got = {r.request_id: tuple(r)[1:] for r in jobs.email_fields(spark, root, profile).collect()}
    assert got == want


@pytest.mark.parametrize("profile", ["feedback", "legacy"])
def test_form_responses(spark, root, profile):
    got = {r.request_id: r for r in getattr(jobs, f"{profile}_booking_intake")(spark, root).collect()}
    rows = [r for r in table(root, "booking_requests") if r["endpoint"] == profile]
    assert len(got) == len(rows)
    for r in rows:
        v = plain_intake.validate(r, profile)
        g = got[r["request_id"]]
        assert (g.success, g.status, g.reason) == (v["reason"] is None, 200 if v["reason"] is None else 400,
                                                   v["reason"])
        if profile == "feedback" and v["reason"] is not None:
            assert g.content_type == (r["content_type"] if r["content_type"] is not None else "Not set")


def test_api_responses_and_ids(spark, root):
    limits = {"name": 100, "phone": 20, "car_brand": 50, "car_model": 50, "service": 100}
    accepted = []
    failures = {}
    for r in table(root, "booking_requests"):
        if r["endpoint"] != "api":
            continue
        v = plain_intake.validate(r, "api")
        code = v["reason"]
        if code is None:
            for col, cap in limits.items():
                if len(v[col]) > cap:
                    code = "too_long:" + {"name": "client_name", "phone": "client_phone"}.get(col, col)
                    break
            else:
                if len(v["additional_info"].encode("utf-8")) > 65535:
                    code = "too_long:additional_info"
        failures[r["request_id"]] = code
        if code is None:
            accepted.append((r["received_at"], r["request_id"]))
    base = max(r["id"] for r in table(root, "appointments"))
    ids = {rid: base + i + 1 for i, (_, rid) in enumerate(sorted(accepted))}
    got = {r.request_id: r for r in jobs.booking_responses(spark, root, "api").collect()}
    assert len(got) == len(failures)
    for rid, code in failures.items():
        g = got[rid]
        assert g.success == (code is None) and g.appointment_id == ids.get(rid)
        assert g.message == (code if code else g.message)


def test_check_slots(spark, root):
    appts = table(root, "appointments")
    booked = Counter(a["appointment_date"].date() for a in appts
                     if a["status"] not in (None, "cancelled") and a["appointment_date"] >= dt.datetime(2025, 3, 25))
    full = {d for d, n in booked.items() if n >= 8}
    blocked = {b["date"] for b in table(root, "busy_dates")}
    want = {}
    for r in table(root, "booking_requests"):
        if r["endpoint"] != "api":
            continue
        t = plain_intake.validate(r, "api")["appointment_date"]
        if t is None:
            continue
        secs = t.hour * 3600 + t.minute * 60 + t.second
        reason = ("past_day" if t.date() < AS_OF.date() else "closed_weekday" if t.weekday() == 6
                  else "outside_hours" if secs < 9 * 3600 or secs > 21 * 3600
                  else "fully_booked" if t.date() in full else "blocked" if t.date() in blocked else None)
        want[r["request_id"]] = (t, reason)
    got = {r.request_id: (r.appointment_date, r.slot_reason) for r in jobs.check_slots(spark, root).collect()}
    assert got == want


def test_approx_within_five_percent(spark, root):
    exact = jobs.unique_visitors(spark, root).first()[0]
    est = jobs.approx_unique_visitors(spark, root).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    exact_days = {r.date: r.unique_visitors for r in jobs.daily_visits_report(spark, root).collect()}
    for r in jobs.approx_daily_visits(spark, root).collect():
        e = exact_days[r.date]
        assert (r.unique_visitors_estimate == 0) == (e == 0)
        assert abs(r.unique_visitors_estimate - e) <= 0.05 * e
