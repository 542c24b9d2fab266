"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``<root>/<table>.parquet`` under the fixed schemas (reports also
take several folders, such as the site's and one that intake stores into), runs one
operator chain and returns the result DataFrame (lazily, except where a
job must write side tables).  Jobs never read the wall clock: the
reporting moment is a parameter, defaulting to ``DEFAULT_AS_OF``.

Jobs that write (intake, logging, upserts, outboxes) put their tables in
``out`` or, when none is given, in a fresh folder under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import audience, availability, capacity, customers, intake, outbox, reports, storage, trends
from slotwise.operators.ordering import number_after
from slotwise.plans import storing
from slotwise.session import checkpoint_root
from slotwise.sources.sinks import append_run, read_snapshot, write_snapshot
from slotwise.sources.tables import load_table, table_path
from slotwise.streaming import jobs as streams
from slotwise.streaming.sources import stream_table

# Reporting moment used when a run names none (reports are reproducible).
DEFAULT_AS_OF = "2025-03-25 12:00:00"
# Bookings created at or after this moment count as new for notifications.
DEFAULT_SINCE = "2025-03-20 00:00:00"
# Range of days a history backfill covers when none is named.
DEFAULT_HISTORY = ("2025-01-01", "2025-03-31")
# How long a job takes, by service, and any other one.
DEFAULT_MINUTES = {"Engine diagnostics": 240, "Oil and filter change": 60}
OTHER_MINUTES = 120


def output_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Folder a writing job uses: ``out`` or a new one under the checkpoint root."""
    if out:
        return out
    return os.path.join(checkpoint_root(spark), "slotwise-out", f"{job}-{uuid.uuid4().hex[:12]}")


def _t(spark, root, name) -> DataFrame:
    return load_table(spark, name, root)


# ---------------------------------------------------------------- reports

def overview_report(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overview_report(_t(spark, root, "site_visits"), _t(spark, root, "appointments"), as_of)


def visit_counts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.visit_counts(_t(spark, root, "site_visits"), as_of)


def unique_visitors(spark, root, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    return reports.unique_visitors(_t(spark, root, "site_visits"), as_of, days)


def approx_unique_visitors(spark, root, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    return reports.approx_unique_visitors(_t(spark, root, "site_visits"), as_of, days)


def appointment_counts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.appointment_counts(_t(spark, root, "appointments"), as_of)


def daily_visits_report(spark, root, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return reports.daily_visits(_t(spark, root, "site_visits"), as_of, days)


def approx_daily_visits(spark, root, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return reports.approx_daily_visits(_t(spark, root, "site_visits"), as_of, days)


def daily_appointments_report(spark, root, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return reports.daily_appointments(_t(spark, root, "appointments"), as_of, days)


def service_ranking_report(spark, root) -> DataFrame:
    return reports.service_ranking(_t(spark, root, "appointments"))


def recent_inserts(spark, root, limit=5) -> DataFrame:
    return reports.recent_inserts(_t(spark, root, "appointments"), limit)


def overview_history(spark, root, start=DEFAULT_HISTORY[0], end=DEFAULT_HISTORY[1]) -> DataFrame:
    return reports.overview_history(_t(spark, root, "site_visits"), _t(spark, root, "appointments"),
                                    start, end)


def referrer_report(spark, root, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return reports.referrer_report(_t(spark, root, "site_visits"), as_of, days)


def conversion_report(spark, root, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return reports.conversion_report(_t(spark, root, "site_visits"), _t(spark, root, "appointments"), as_of, days)


def visitor_sessions(spark, root, as_of=DEFAULT_AS_OF, days=30, gap_minutes=30) -> DataFrame:
    return reports.visitor_sessions(_t(spark, root, "site_visits"), as_of, days, gap_minutes)


def repeat_customers(spark, root) -> DataFrame:
    return reports.repeat_customers(_t(spark, root, "appointments"))


def customer_directory(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_directory(_t(spark, root, "appointments"), as_of)


def linked_customers(spark, root) -> DataFrame:
    return customers.linked_customers(_t(spark, root, "appointments"))


def overflow_rebooking_plan(spark, root, as_of=DEFAULT_AS_OF, capacity_per_day=availability.DEFAULT_CAPACITY) -> DataFrame:
    return capacity.overflow_rebooking_plan(_t(spark, root, "appointments"), _t(spark, root, "busy_dates"), as_of,
                                            capacity_per_day)


def workshop_occupancy(spark, root, minutes=None, other_minutes=OTHER_MINUTES) -> DataFrame:
    return capacity.workshop_occupancy(_t(spark, root, "appointments"), minutes or DEFAULT_MINUTES, other_minutes)


def page_visitor_summaries(spark, root, out=None) -> DataFrame:
    """Add the daily visitor summaries of a visit log to those in ``out``; returns all of them."""
    path = table_path(output_folder(spark, "page_visitor_summaries", out), "page_visitors")
    append_run(audience.daily_page_visitors(_t(spark, root, "site_visits")), path)
    return spark.read.parquet(path).drop("run")


def visitor_overlap(spark, root, start="2025-03-01", end="2025-03-25", target="https://autoservice.example/booking",
                    summaries=None) -> DataFrame:
    """Pages' visitors and how many of them saw ``target``.

    ``summaries`` names the folder that ``page_visitor_summaries`` wrote to;
    without one the visit log is summed up first.
    """
    stored = (spark.read.parquet(table_path(summaries, "page_visitors")) if summaries
              else page_visitor_summaries(spark, root))
    return audience.visitor_overlap(stored, start, end, target)


def booking_forecast(spark, root, as_of=DEFAULT_AS_OF, horizon=7) -> DataFrame:
    return trends.booking_forecast(_t(spark, root, "appointments"), as_of, horizon)


def status_survival(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return trends.status_survival(_t(spark, root, "appointments"), _t(spark, root, "appointment_changes"), as_of)


def customer_retention(spark, root) -> DataFrame:
    return trends.customer_retention(_t(spark, root, "appointments"))


def traffic_shifts(spark, root, start=DEFAULT_HISTORY[0], end=DEFAULT_HISTORY[1], min_days=7, penalty=0.05) -> DataFrame:
    return trends.traffic_shifts(_t(spark, root, "site_visits"), start, end, min_days, penalty)


def page_flow(spark, root, gap_minutes=30) -> DataFrame:
    return reports.page_flow(_t(spark, root, "site_visits"), gap_minutes)


def booking_lead_time(spark, root) -> DataFrame:
    return reports.booking_lead_time(_t(spark, root, "appointments"))


def top_visitors(spark, root, as_of=DEFAULT_AS_OF, days=7, limit=10) -> DataFrame:
    return reports.top_visitors(_t(spark, root, "site_visits"), as_of, days, limit)


def service_daily_load(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return availability.service_daily_load(_t(spark, root, "appointments"), as_of)


# ---------------------------------------------------------------- intake

def _requests(spark, root) -> DataFrame:
    return _t(spark, root, "booking_requests")


def decode_requests(spark, root, profile="api") -> DataFrame:
    return intake.decode_requests(_requests(spark, root), profile)


def normalize_fields(spark, root, profile="api") -> DataFrame:
    return intake.normalize_fields(intake.decode_requests(_requests(spark, root), profile))


def check_required(spark, root, profile="api") -> DataFrame:
    return intake.check_required(_requests(spark, root), profile)


def clean_phones(spark, root, profile="api", min_length=intake.MIN_PHONE_LENGTH) -> DataFrame:
    return intake.clean_phones(normalize_fields(spark, root, profile), min_length)


def parse_booking_times(spark, root, profile="api") -> DataFrame:
    return intake.parse_booking_times(normalize_fields(spark, root, profile), profile)


def reject_past(spark, root, profile="api") -> DataFrame:
    fields = normalize_fields(spark, root, profile)
    parsed = fields.select("request_id", "received_at",
                           intake.booking_time(F.col("date_text"), profile).alias("appointment_date"))
    return intake.reject_past(parsed)


def validate_bookings(spark, root, profile="api") -> DataFrame:
    return intake.validate_bookings(_requests(spark, root), profile)


def duplicate_submissions(spark, root, within_seconds=60) -> DataFrame:
    return intake.duplicate_submissions(_requests(spark, root), within_seconds)


def intake_rejection_summary(spark, root) -> DataFrame:
    return intake.intake_rejection_summary(_requests(spark, root))


# ---------------------------------------------------------------- availability

def full_days_report(spark, root, as_of=DEFAULT_AS_OF, capacity=availability.DEFAULT_CAPACITY) -> DataFrame:
    return availability.full_days_report(_t(spark, root, "appointments"), as_of, capacity)


def daily_booking_load(spark, root, as_of=DEFAULT_AS_OF, capacity=availability.DEFAULT_CAPACITY) -> DataFrame:
    return availability.daily_booking_load(_t(spark, root, "appointments"), as_of, capacity)


def blocked_dates_lookup(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return availability.upcoming_blocked_dates(_t(spark, root, "busy_dates"), as_of)


def booking_calendar(spark, root, as_of=DEFAULT_AS_OF, horizon=60,
                     capacity=availability.DEFAULT_CAPACITY, use_blocked=True,
                     closed_weekdays=availability.CLOSED_WEEKDAYS) -> DataFrame:
    blocked = _t(spark, root, "busy_dates") if use_blocked else None
    return availability.bookable_days(_t(spark, root, "appointments"), as_of, horizon, capacity, blocked,
                                      tuple(closed_weekdays))


def check_slots(spark, root, as_of=DEFAULT_AS_OF, capacity=availability.DEFAULT_CAPACITY,
                profile="api", closed_weekdays=availability.CLOSED_WEEKDAYS) -> DataFrame:
    parsed = parse_booking_times(spark, root, profile)
    return availability.check_slots(parsed, _t(spark, root, "appointments"), as_of, capacity,
                                    _t(spark, root, "busy_dates"), tuple(closed_weekdays))


def slot_availability_grid(spark, root, as_of=DEFAULT_AS_OF, horizon=14,
                           capacity=availability.DEFAULT_CAPACITY) -> DataFrame:
    return availability.slot_grid(_t(spark, root, "appointments"), as_of, horizon, capacity,
                                  _t(spark, root, "busy_dates"))


def blocked_day_bookings(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return availability.blocked_day_bookings(_t(spark, root, "appointments"), _t(spark, root, "busy_dates"), as_of)


def stored_booking_slot_audit(spark, root, capacity=availability.DEFAULT_CAPACITY) -> DataFrame:
    return availability.stored_booking_slot_audit(_t(spark, root, "appointments"), capacity)


# ---------------------------------------------------------------- storage

def load_table_typed(spark, root, table="appointments") -> DataFrame:
    return load_table(spark, table, root)


def appointment_constraint_check(spark, root) -> DataFrame:
    return storage.appointment_constraint_check(_t(spark, root, "appointments"))


def visit_constraint_check(spark, root) -> DataFrame:
    return storage.visit_constraint_check(_t(spark, root, "site_visits"))


def fill_visit_defaults(spark, root) -> DataFrame:
    return storage.fill_visit_defaults(_t(spark, root, "visit_hits"))


def assign_ids(spark, root) -> DataFrame:
    new = _requests(spark, root).select("request_id", "received_at")
    return number_after(new, _t(spark, root, "appointments"), ["received_at", "request_id"]).select(
        "request_id", "id")


def visit_logging(spark, root, out=None) -> DataFrame:
    folder = output_folder(spark, "visit_logging", out)
    stored, _ = storing.log_visits(_t(spark, root, "visit_hits"), _t(spark, [root, folder], "site_visits"), folder)
    return stored


def api_booking_intake(spark, root, out=None) -> DataFrame:
    folder = output_folder(spark, "api_booking_intake", out)
    return storing.api_booking_intake(_requests(spark, root), _t(spark, [root, folder], "appointments"),
                                      _t(spark, root, "chat_recipients"), folder)


def form_bookings_backfill(spark, root, out=None) -> DataFrame:
    """Store accepted requests of the e-mail forms that were never stored."""
    folder = output_folder(spark, "form_bookings_backfill", out)
    return storing.backfill_form_bookings(_requests(spark, root), _t(spark, [root, folder], "appointments"), folder)


def nightly_site_update(spark, root, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    """Store new hits and api bookings, publish the reports over the updated tables
    under ``out/reports`` and return the overview.

    Run it every night with the same ``out``: each hit and request is handled once.
    """
    folder = output_folder(spark, "nightly_site_update", out)
    visit_logging(spark, root, folder)
    storing.api_booking_intake(_requests(spark, root), _t(spark, [root, folder], "appointments"), None, folder)
    site = [root, folder]
    published = {"daily_visits": daily_visits_report(spark, site, as_of),
                 "daily_appointments": daily_appointments_report(spark, site, as_of),
                 "service_ranking": service_ranking_report(spark, site),
                 "full_days": full_days_report(spark, site, as_of)}
    for name, report in published.items():
        write_snapshot(report, os.path.join(folder, "reports", name))
    return overview_report(spark, site, as_of)


def pseudonymised_copy(spark, root, secret=None, out=None) -> DataFrame:
    """Bookings and visit log for analysts, written under ``out``; returns the bookings.

    Without a ``secret`` a random one is drawn and forgotten: the copy is then
    safe, but its customers cannot be matched with those of another copy.
    """
    folder = output_folder(spark, "pseudonymised_copy", out)
    secret = secret or secrets.token_hex(32)
    bookings, visits = table_path(folder, "appointments"), table_path(folder, "site_visits")
    storage.pseudonymised_visits(_t(spark, root, "site_visits"), secret).write.parquet(visits)
    storage.pseudonymised_bookings(_t(spark, root, "appointments"), secret).write.parquet(bookings)
    return spark.read.parquet(bookings)


def booking_responses(spark, root, profile="api") -> DataFrame:
    if profile == "api":
        return storing.classify_api_requests(_requests(spark, root), _t(spark, root, "appointments")).responses
    v = intake.validate_bookings(_requests(spark, root), profile)
    return storing.booking_responses_from(v.select("request_id", F.col("reason").alias("failure")))


def feedback_booking_intake(spark, root, out=None) -> DataFrame:
    return storing.form_booking_intake(_requests(spark, root), "feedback",
                                       output_folder(spark, "feedback_booking_intake", out)).responses


def legacy_booking_intake(spark, root, out=None) -> DataFrame:
    return storing.form_booking_intake(_requests(spark, root), "legacy",
                                       output_folder(spark, "legacy_booking_intake", out)).responses


def email_fields(spark, root, profile="feedback") -> DataFrame:
    v = intake.validate_bookings(_requests(spark, root), profile, keep_extra=True)
    return outbox.email_fields(intake.accepted(v), profile)


def render_emails(spark, root, profile="feedback") -> DataFrame:
    return outbox.render_emails(email_fields(spark, root, profile))


def merge_blocked_dates(spark, root, out=None) -> DataFrame:
    """Merged blocked days; refused additions are written to ``out/refused`` with the reason."""
    merged, refused = storage.merge_blocked_dates(_t(spark, root, "busy_dates"),
                                                  _t(spark, root, "busy_date_additions"))
    append_run(refused, os.path.join(output_folder(spark, "merge_blocked_dates", out), "refused"))
    return merged


def blocked_dates_upsert(spark, root, out=None) -> DataFrame:
    table_dir = os.path.join(output_folder(spark, "blocked_dates_upsert", out), "busy_dates")
    current = read_snapshot(spark, table_dir, load_table(spark, "busy_dates", root).schema)
    if current is None:
        current = _t(spark, root, "busy_dates")
    return storing.upsert_blocked_dates(spark, current, _t(spark, root, "busy_date_additions"), table_dir)


def apply_status_changes(spark, root) -> DataFrame:
    table, _ = storage.apply_status_changes(_t(spark, root, "appointments"),
                                            _t(spark, root, "appointment_changes"))
    return table


def status_timeline(spark, root) -> DataFrame:
    return storage.status_timeline(_t(spark, root, "appointments"), _t(spark, root, "appointment_changes"))


def status_change_upsert(spark, root, out=None) -> DataFrame:
    table_dir = os.path.join(output_folder(spark, "status_change_upsert", out), "appointments")
    current = read_snapshot(spark, table_dir, schemas.APPOINTMENTS)
    if current is None:
        current = _t(spark, root, "appointments")
    return storing.upsert_status_changes(spark, current, _t(spark, root, "appointment_changes"), table_dir)


def table_health_check(spark, root) -> DataFrame:
    tables = {}
    for name in storage.HEALTH_TABLES:
        try:
            tables[name] = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        except Exception as exc:  # an absent table is reported, not raised
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            tables[name] = None
    return storage.table_health_check(spark, tables)


def latest_appointments_feed(spark, root, limit=10, out=None) -> DataFrame:
    rows = reports.latest_appointments(_t(spark, root, "appointments"), limit)
    storing.export_json(rows, os.path.join(output_folder(spark, "latest_appointments_feed", out), "feed"))
    return rows


def export_json(spark, root, limit=10, out=None) -> DataFrame:
    rows = reports.latest_appointments(_t(spark, root, "appointments"), limit)
    path = os.path.join(output_folder(spark, "export_json", out), "lines") if out else None
    return storing.export_json(rows, path)


# ---------------------------------------------------------------- outbox

def active_subscriptions(spark, root) -> DataFrame:
    return outbox.active_subscriptions(_t(spark, root, "push_subscriptions"))


def build_push_payloads(spark, root, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    return outbox.build_push_payloads(_t(spark, root, "appointments"), since, as_of)


def push_fanout(spark, root, since=DEFAULT_SINCE) -> DataFrame:
    bookings = outbox.new_bookings(_t(spark, root, "appointments"), since).select("id")
    return outbox.push_fanout(bookings, _t(spark, root, "push_subscriptions"))


def route_pushes(spark, root, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    payloads = outbox.build_push_payloads(_t(spark, root, "appointments"), since, as_of)
    pairs = outbox.push_fanout(payloads, _t(spark, root, "push_subscriptions"))
    return outbox.route_pushes(pairs.select("id", "endpoint", "payload"))


def new_booking_push(spark, root, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    msgs = outbox.new_booking_push(_t(spark, root, "appointments"), _t(spark, root, "push_subscriptions"),
                                   since, as_of)
    path = append_run(msgs, os.path.join(output_folder(spark, "new_booking_push", out), "push_outbox"))
    return spark.read.parquet(path)


def admin_push_fanout(spark, root) -> DataFrame:
    return outbox.admin_push_fanout(_t(spark, root, "test_push_requests"), _t(spark, root, "push_subscriptions"))


def admin_test_push(spark, root, out=None) -> DataFrame:
    msgs, results = outbox.admin_test_push(_t(spark, root, "test_push_requests"),
                                           _t(spark, root, "push_subscriptions"))
    folder = output_folder(spark, "admin_test_push", out)
    path = append_run(msgs, os.path.join(folder, "push_outbox"))
    append_run(results, os.path.join(folder, "results"))
    return spark.read.parquet(path)


def chat_fanout(spark, root, since=DEFAULT_SINCE, text=outbox.DEFAULT_CHAT_TEXT) -> DataFrame:
    bookings = outbox.new_bookings(_t(spark, root, "appointments"), since)
    return outbox.chat_fanout(bookings, _t(spark, root, "chat_recipients"), text)


def delivery_summary(spark, root) -> DataFrame:
    return outbox.delivery_summary(_t(spark, root, "delivery_results"))


def push_endpoint_failures(spark, root) -> DataFrame:
    return outbox.push_endpoint_failures(_t(spark, root, "delivery_results"), _t(spark, root, "push_subscriptions"))


def push_retry_outbox(spark, root, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, out=None) -> DataFrame:
    msgs = outbox.push_retry_outbox(_t(spark, root, "appointments"), _t(spark, root, "push_subscriptions"),
                                    _t(spark, root, "delivery_results"), since, as_of)
    path = append_run(msgs, os.path.join(output_folder(spark, "push_retry_outbox", out), "retry_outbox"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streams
# Each stream job watches the table's files, processes everything
# available, and returns the result it keeps current.  Running it again
# with the same ``out`` resumes from its checkpoint.

def _stream_folders(spark, job, out):
    folder = output_folder(spark, job, out)
    return folder, os.path.join(folder, "_checkpoint")


def daily_appointments_stream(spark, root, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "daily_appointments_stream", out)
    src = stream_table(spark, root, "appointments", max_files_per_trigger)
    streams.daily_appointments_stream(src, os.path.join(folder, "result"), ckpt)
    return streams.read_snapshot_result(spark, os.path.join(folder, "result"), ["day"])


def full_days_stream(spark, root, as_of=DEFAULT_AS_OF, capacity=availability.DEFAULT_CAPACITY,
                     out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "full_days_stream", out)
    src = stream_table(spark, root, "appointments", max_files_per_trigger)
    streams.full_days_stream(src, as_of, os.path.join(folder, "result"), ckpt, capacity)
    return streams.read_snapshot_result(spark, os.path.join(folder, "result"), ["busy_date"])


def service_ranking_stream(spark, root, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "service_ranking_stream", out)
    src = stream_table(spark, root, "appointments", max_files_per_trigger)
    streams.service_ranking_stream(src, os.path.join(folder, "result"), ckpt)
    return streams.read_snapshot_result(spark, os.path.join(folder, "result")).orderBy(
        F.desc("count"), F.asc("service"))


def daily_visits_stream(spark, root, lateness="1 day", out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "daily_visits_stream", out)
    src = stream_table(spark, root, "site_visits", max_files_per_trigger)
    streams.daily_visits_stream(src, os.path.join(folder, "result"), ckpt, lateness)
    return streams.daily_visits_stream_result(spark, os.path.join(folder, "result"))


def overview_stream(spark, root, as_of=DEFAULT_AS_OF, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "overview_stream", out)
    streams.overview_stream(stream_table(spark, root, "site_visits", max_files_per_trigger),
                            stream_table(spark, root, "appointments", max_files_per_trigger),
                            as_of, os.path.join(folder, "result"), ckpt)
    return streams.overview_stream_result(spark, os.path.join(folder, "result"))


def visit_logging_stream(spark, root, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "visit_logging_stream", out)
    streams.visit_logging_stream(stream_table(spark, root, "visit_hits", max_files_per_trigger),
                                 _t(spark, root, "site_visits"), folder, ckpt)
    return streams.stored_rows(spark, table_path(folder, "site_visits"), schemas.SITE_VISITS)


def booking_intake_stream(spark, root, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "booking_intake_stream", out)
    streams.booking_intake_stream(stream_table(spark, root, "booking_requests", max_files_per_trigger),
                                  _t(spark, root, "appointments"), _t(spark, root, "chat_recipients"),
                                  folder, ckpt)
    return streams.stored_rows(spark, table_path(folder, "appointments"), schemas.APPOINTMENTS)


def status_change_stream(spark, root, out=None, max_files_per_trigger=None) -> DataFrame:
    folder, ckpt = _stream_folders(spark, "status_change_stream", out)
    streams.status_change_stream(stream_table(spark, root, "appointment_changes", max_files_per_trigger),
                                 folder, ckpt)
    return streams.changed_table(spark, _t(spark, root, "appointments"), folder)
