"""Jobs that add to the stored tables, and what reports and later runs then see.

All names, phones, addresses and bodies written here are made up for the tests.
"""

import datetime as dt
import hashlib
import hmac
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotwise import schemas
from slotwise.functions.text import keyed_digest
from slotwise.operators import intake, storage
from slotwise.plans import jobs, storing
from slotwise.sources.sinks import publish_run, write_snapshot
from slotwise.sources.tables import load_table
from tests import plain_intake
from tests.compare import rows_of_spark, same_rows

T0 = dt.datetime(2025, 1, 5, 12, 0)


def rows_of(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def ids_of(spark, folders, name):
    return sorted(r.id for r in load_table(spark, name, folders).select("id").collect())


def test_nightly_update_handles_each_row_once(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "site")
    before = jobs.overview_report(spark, sf0001).first()
    first = jobs.nightly_site_update(spark, sf0001, out=out).collect()
    hits = len({r["hit_id"] for r in rows_of(sf0001, "visit_hits")})
    refused = spark.read.parquet(os.path.join(out, "visit_rejects")).count()
    assert first[0].total_visits == before.total_visits + hits - refused
    stored = {name: ids_of(spark, [sf0001, out], name) for name in ("appointments", "site_visits")}
    for name, ids in stored.items():
        had = max(r["id"] for r in rows_of(sf0001, name))
        assert len(ids) == len(set(ids))
        assert [i for i in ids if i > had] == list(range(had + 1, max(ids) + 1)) and max(ids) > had
    # The single jobs and another night find nothing new.
    assert jobs.visit_logging(spark, sf0001, out=out).count() == 0
    assert jobs.api_booking_intake(spark, sf0001, out=out).count() == 0
    assert jobs.nightly_site_update(spark, sf0001, out=out).collect() == first
    assert stored == {name: ids_of(spark, [sf0001, out], name) for name in stored}
    series = spark.read.parquet(os.path.join(out, "reports", "daily_visits", "version=00000002"))
    assert same_rows(rows_of_spark(series), rows_of_spark(jobs.daily_visits_report(spark, [sf0001, out])))


def test_later_hits_continue_the_ids(spark, scratch_dir):
    out = os.path.join(scratch_dir, "log")
    none = spark.createDataFrame([], schemas.SITE_VISITS)

    def hits(*numbers):
        return spark.createDataFrame([(n, T0 + dt.timedelta(days=n), "10.0.0.1", "x" * 70000 if n == 3 else None, None)
                                      for n in numbers], schemas.VISIT_HITS)
    stored, refused = storing.log_visits(hits(2, 2, 3, 4), none, out)
    assert sorted(r.id for r in stored.collect()) == [1, 2]
    assert [(r.hit_id, r.violation) for r in refused.collect()] == [(3, "too_long:user_agent")]
    stored, refused = storing.log_visits(hits(1, 2, 3, 5), load_table(spark, "site_visits", [out]), out)
    assert sorted((r.id, r.visit_time.day) for r in stored.collect()) == [(3, 6), (4, 10)]
    assert refused.count() == 0


def test_runs_never_mix_with_other_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "plain.parquet")
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "id long, day date")
    rows.write.parquet(folder)
    with pytest.raises(ValueError, match="does not consist of runs"):
        publish_run(rows, folder, "day")


def test_snapshot_after_a_failed_write(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    os.makedirs(os.path.join(table, "version=00000001"))
    assert write_snapshot(spark.range(1), table).endswith("version=00000002")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_form_backfill_equals_plain_rules(spark, scratch_dir, folder):
    root, out = os.path.join(os.environ["TEST_DATA_DIR"], folder), os.path.join(scratch_dir, "backfill")
    def number(phone):
        return "".join(c for c in phone if c in "0123456789")
    stored = rows_of(root, "appointments")
    taken = {(r["appointment_date"], number(r["client_phone"])) for r in stored}
    want, last = [], max(r["id"] for r in stored)
    requests = sorted(rows_of(root, "booking_requests"), key=lambda r: (r["received_at"], r["request_id"]))
    for r in requests:
        if r["endpoint"] not in ("feedback", "legacy"):
            continue
        v = plain_intake.validate(r, r["endpoint"])
        phone = "".join(c for c in v["phone"] if c in "0123456789+")
        if (v["reason"] or len(v["name"]) > 100 or len(phone) > 20 or len(v["car_brand"]) > 50
                or len(v["car_model"]) > 50 or len(v["service"]) > 100
                or len(v["additional_info"].encode()) > 65535 or (v["appointment_date"], number(phone)) in taken):
            continue
        taken.add((v["appointment_date"], number(phone)))
        at = r["received_at"].replace(microsecond=0)
        want.append((last + len(want) + 1, v["name"], phone, v["car_brand"], v["car_model"], v["service"],
                     v["appointment_date"], v["additional_info"], "pending", at, at))
    assert sorted(map(tuple, jobs.form_bookings_backfill(spark, root, out=out).collect())) == want
    assert jobs.form_bookings_backfill(spark, root, out=out).count() == 0


def test_blocked_days_rerun_writes_nothing(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "blocked")
    first = rows_of_spark(jobs.blocked_dates_upsert(spark, sf0001, out=out))
    assert same_rows(rows_of_spark(jobs.blocked_dates_upsert(spark, sf0001, out=out)), first)
    assert [f for f in os.listdir(os.path.join(out, "busy_dates")) if f.startswith("version=")] == ["version=00000001"]


def test_health_check_reports_a_wrong_type(spark, scratch_dir):
    row = {f.name: None for f in schemas.APPOINTMENTS.fields} | {"id": 1, "status": 7, "appointment_date": 5}
    pq.write_table(pa.Table.from_pylist([row]), os.path.join(scratch_dir, "appointments.parquet"))
    found = {r.column_name: r for r in jobs.table_health_check(spark, scratch_dir).collect()
             if r.table_name == "appointments"}
    assert (found["status"].type_ok, found["status"].nulls, found["status"].violations) == (False, 0, 1)
    assert (found["id"].type_ok, found["id"].violations) == (True, 0)


def test_only_whole_json_values_are_json(spark):
    fields = {"name": "Ann", "phone": 10 ** 20}
    body = json.dumps(fields)
    bodies = [body, body + " junk", body + "{}", body + ',"v":' + body, body + "}", " " + body + "\n", '{"phone": 1e20}']
    df = spark.createDataFrame([(i, T0, "api", "POST", None, b) for i, b in enumerate(bodies)], schemas.BOOKING_REQUESTS)
    got = [r.phone for r in intake.decode_requests(df, "api").orderBy("request_id").collect()]
    digits = "1" + "0" * 20
    assert got == [digits, None, None, None, None, digits, digits]


def test_retries_equal_plain_rules(spark, sf001):
    tried, active = {}, {s["endpoint"] for s in rows_of(sf001, "push_subscriptions") if s["active"] == 1}
    new = {a["id"] for a in rows_of(sf001, "appointments") if a["created_at"] >= dt.datetime(2025, 3, 20)}
    for r in rows_of(sf001, "delivery_results"):
        tried.setdefault((r["appointment_id"], r["endpoint"]), []).append(r["http_code"])
    want = {k: len(codes) for k, codes in tried.items()
            if k[0] in new and k[1] in active and not any(200 <= c < 300 for c in codes)}
    got = jobs.push_retry_outbox(spark, sf001).collect()
    assert len(got) == len(want) > 0 and {(r.id, r.endpoint): r.attempts for r in got} == want
    routed = {(r.id, r.endpoint): (r.url, r.request_body, r.ttl) for r in jobs.route_pushes(spark, sf001).collect()}
    assert all(routed[r.id, r.endpoint] == (r.url, r.request_body, r.ttl) for r in got)


@pytest.mark.parametrize("secret", ["made-up secret", "long " * 30])
def test_keyed_digest_is_hmac(spark, secret):
    got = spark.createDataFrame([("79001",), ("",), (None,)], "t string").select(keyed_digest("t", secret)).collect()
    letters = str.maketrans("0123456789", "ghijklmnop")
    want = [hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest()[:40].translate(letters) for t in ("79001", "")]
    assert [r[0] for r in got] == [*want, None]


def test_reports_count_alike_over_the_pseudonymised_copy(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "copy")
    copy = jobs.pseudonymised_copy(spark, sf001, secret="made-up secret", out=out)
    phones = {r["id"]: "".join(c for c in r["client_phone"] if c in "0123456789") for r in rows_of(sf001, "appointments")}
    pairs = {(phones[r.id], r.customer) for r in copy.collect()}
    assert len(pairs) == len(set(phones.values())) == len({c for _, c in pairs})
    for report in (jobs.unique_visitors, jobs.daily_visits_report, jobs.visitor_sessions, jobs.referrer_report):
        assert rows_of_spark(report(spark, out)) == rows_of_spark(report(spark, sf001))


def test_addresses_of_one_visitor_share_a_pseudonym(spark):
    addresses = ["2001:DB8::1", "2001:db8::1 ", "10.0.0.1", None, "unknown", "Unknown "]
    visits = spark.createDataFrame([(i, a, None, None, T0, T0) for i, a in enumerate(addresses)], schemas.SITE_VISITS)
    got = [r.ip_address for r in storage.pseudonymised_visits(visits, "made-up secret").orderBy("id").collect()]
    assert got[0] == got[1] != got[2] and got[3:] == addresses[3:]


def test_streams_group_like_the_batch_jobs(spark, scratch_dir):
    names = ["мой", "мои", "café", "café", "CAFE ", "straße", "strasse"]
    spark.createDataFrame([(i, "n", "1", "b", "m", s, T0, None, "pending", T0, T0) for i, s in enumerate(names)],
                          schemas.APPOINTMENTS).write.parquet(os.path.join(scratch_dir, "appointments.parquet"))
    spark.createDataFrame([(i, s, None, None, T0 + dt.timedelta(days=9 * (i == 7)), T0) for i, s in enumerate(names + ["x"])],
                          schemas.SITE_VISITS).coalesce(1).write.parquet(os.path.join(scratch_dir, "site_visits.parquet"))
    ranking = rows_of_spark(jobs.service_ranking_report(spark, scratch_dir))
    assert rows_of_spark(jobs.service_ranking_stream(spark, scratch_dir)) == ranking
    days = {r.date: r.unique_visitors for r in jobs.daily_visits_report(spark, scratch_dir, as_of="2025-01-10").collect()}
    assert [(r.day, r.unique_visitors) for r in jobs.daily_visits_stream(spark, scratch_dir).collect()] == [
        (T0.date(), days[T0.date()])]
    assert (rows_of_spark(jobs.overview_stream(spark, scratch_dir, as_of="2025-01-10"))
            == rows_of_spark(jobs.overview_report(spark, scratch_dir, as_of="2025-01-10")))
