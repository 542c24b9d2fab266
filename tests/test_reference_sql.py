"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

import os

import pytest

from slotwise.plans import jobs, reference_sql
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

ORDERED = {"daily_visits_report", "daily_appointments_report", "overview_history",
           "recent_inserts", "full_days_report", "daily_booking_load", "booking_calendar",
           "latest_appointments_feed", "slot_availability_grid",
           "referrer_report", "conversion_report", "top_visitors", "service_daily_load",
           "visitor_sessions", "booking_lead_time", "blocked_day_bookings",
           "repeat_customers", "push_endpoint_failures"}
JSON_RESULTS = {"admin_push_fanout", "build_push_payloads", "route_pushes", "new_booking_push",
                "admin_test_push", "export_json"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, name)
    got = rows_of_spark(job(spark, root), name in JSON_RESULTS)
    want = rows_of_duck(duck(root), reference_sql.sql_for(name), name in JSON_RESULTS)
    assert len(got) == len(want)
    assert same_rows(got, want, ordered=name in ORDERED)
