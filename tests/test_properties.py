"""Properties: ids are consecutive in order under skew; partitioning changes no result."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.operators import intake
from slotwise.operators.ordering import number_after, number_rows
from slotwise.plans import jobs
from slotwise.sources.tables import load_table


def test_numbering_with_one_hot_timestamp(spark):
    # A third of the rows share one timestamp; the range split still uses the unique key.
    hot = dt.datetime(2025, 1, 1, 12, 0)
    rows = [(i, hot if i % 3 == 0 else hot + dt.timedelta(seconds=i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz").repartition(13)
    existing = spark.createDataFrame([(41,), (7,)], "id long")
    got = number_after(df, existing, ["received_at", "request_id"]).collect()
    ordered = sorted(got, key=lambda r: (r.received_at, r.request_id))
    assert [r.id for r in ordered] == list(range(42, 42 + 3000))


def test_numbering_keeps_current_order(spark):
    df = spark.range(0, 500).orderBy(F.desc("id"))
    got = number_rows(df, None, 0, "n").collect()
    assert sorted((r.n, r.id) for r in got) == [(i + 1, 499 - i) for i in range(500)]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=16))
def test_validation_ignores_partitioning(spark_session_for_hypothesis, parts):
    spark, root = spark_session_for_hypothesis
    requests = load_table(spark, "booking_requests", root)
    base = {tuple(r) for r in intake.validate_bookings(requests, "api").collect()}
    again = {tuple(r) for r in intake.validate_bookings(requests.repartition(parts), "api").collect()}
    assert base == again


def test_reports_ignore_session_zone(spark, sf0001):
    names = ["overview_report", "daily_visits_report", "full_days_report", "build_push_payloads",
             "slot_availability_grid", "latest_appointments_feed", "export_json", "visitor_sessions"]
    utc = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


_date_texts = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi: f"{y:04d}-{mo}-{d}{sep}{h}:{mi:02d}",
              st.integers(1, 9999), st.integers(0, 99), st.integers(0, 99), st.sampled_from([" ", "T", "  "]),
              st.integers(0, 99), st.integers(0, 99)),
    st.text(alphabet="0123456789-: T", max_size=18))


@settings(max_examples=3, deadline=None)
@given(st.lists(_date_texts, min_size=20, max_size=60))
def test_lenient_dates_match_plain_rule(spark_session_for_hypothesis, texts):
    from tests import plain_intake
    spark, _ = spark_session_for_hypothesis
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id long, date_text string")
    for profile in ("api", "feedback"):
        parsed = intake.parse_booking_times(df, profile)
        got = {r.request_id: r.t for r in parsed.select(
            "request_id", F.date_format("appointment_date", "yyyy-MM-dd HH:mm:ss").alias("t")).collect()}
        for i, t in enumerate(texts):
            try:
                want = plain_intake.parse_time(t, profile)
            except (ValueError, OverflowError):
                continue  # rolls before year 1, which Python's datetime cannot hold
            want = want.strftime("%Y-%m-%d %H:%M:%S") if want else None
            if want:
                want = want.zfill(19)
            assert got[i] == want, (t, profile, got[i], want)


_KEYS = ["name", "phone", "carBrand", "carModel", "service", "date", "additionalInfo", "other"]
_values = st.one_of(
    st.none(), st.booleans(), st.integers(-3, 10**12), st.sampled_from([0.0, 1.5, 2.0, 1e5, 2.5e-7]),
    st.sampled_from(["", "0", " 0 ", "  ", "Ann", "+7 (000) 000-11-22", "2030-02-30 10:00",
                     "2030-2-3 9:05", "2030-02-01T10:00", "a&b=c", "50%", "Żółw"]),
    st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 2),
                                                             max_size=1))


def _form_text(v):
    return "" if v is None else str(v)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(_KEYS), _values, max_size=8), st.booleans()),
                min_size=10, max_size=40))
def test_generated_bodies_match_plain_rules(spark_session_for_hypothesis, items):
    import json
    from urllib.parse import quote_plus
    from tests import plain_intake
    spark, _ = spark_session_for_hypothesis
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    rows = []
    for i, (doc, as_form) in enumerate(items):
        if as_form:  # made-up form body, values as text
            body = "&".join(f"{quote_plus(k)}={quote_plus(_form_text(v))}" for k, v in doc.items())
            ctype = "application/x-www-form-urlencoded"
        else:
            body, ctype = json.dumps(doc), "application/json"
        rows.append({"request_id": i, "received_at": t0, "endpoint": "api", "method": "POST",
                     "content_type": ctype, "body": body})
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, endpoint string, "
                                     "method string, content_type string, body string")
    got = {r.request_id: r for r in intake.validate_bookings(df, "api").collect()}
    for row in rows:
        want = plain_intake.validate(row, "api")
        g = got[row["request_id"]]
        assert (g.reason, g.name, g.phone, g.service) == (want["reason"], want["name"], want["phone"],
                                                          want["service"]), (row["body"], g, want)


def test_intake_writes_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "intake")
    stored = jobs.api_booking_intake(spark, sf001, out=out)
    back = spark.read.parquet(os.path.join(out, "appointments.parquet")).select(*stored.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    responses = spark.read.parquet(os.path.join(out, "responses"))
    alerts = spark.read.parquet(os.path.join(out, "chat_alerts"))
    api = load_table(spark, "booking_requests", sf001).where("endpoint = 'api'")
    n_api, n_stored = api.count(), stored.count()
    assert n_stored + rejects.count() == n_api == responses.count()
    assert responses.where("success").count() == n_stored
    assert alerts.count() == n_stored * load_table(spark, "chat_recipients", sf001).count()


def test_visit_logging_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "visits")
    stored = jobs.visit_logging(spark, sf001, out=out)
    back = spark.read.parquet(os.path.join(out, "site_visits.parquet")).select(*stored.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))
    rejects = spark.read.parquet(os.path.join(out, "visit_rejects"))
    hits = load_table(spark, "visit_hits", sf001).select("hit_id").distinct().count()
    assert stored.count() + rejects.count() == hits


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 600)), min_size=1, max_size=80),
       st.sampled_from([1, 7, 60]))
def test_recent_repeat_matches_brute_force(spark_session_for_hypothesis, events, seconds):
    from slotwise.operators.ordering import flag_recent_repeat
    spark, _ = spark_session_for_hypothesis
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i, k, t0 + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "id long, k string, t timestamp_ntz")
    got = {r.id: r.repeat for r in flag_recent_repeat(df, ["k"], "t", "id", seconds).collect()}
    for i, k, t in rows:
        want = any(k2 == k and ((t2, j) < (t, i)) and (t - t2).total_seconds() <= seconds
                   for j, k2, t2 in rows)
        assert got[i] == want, (i, k, t, seconds)
