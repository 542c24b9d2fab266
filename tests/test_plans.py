"""Physical plans: no Python UDFs, filters reach the scan, one scan per table."""

import re

import pytest

from slotwise.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PURE_JOBS = ["overview_report", "daily_visits_report", "daily_appointments_report",
             "service_ranking_report", "full_days_report", "booking_calendar", "check_slots",
             "slot_availability_grid", "stored_booking_slot_audit", "validate_bookings",
             "intake_rejection_summary", "apply_status_changes", "overview_history",
             "table_health_check", "delivery_summary", "route_pushes", "admin_push_fanout",
             "referrer_report", "conversion_report", "top_visitors", "visitor_sessions",
             "booking_lead_time", "repeat_customers", "service_daily_load", "blocked_day_bookings",
             "duplicate_submissions", "customer_directory", "status_timeline", "push_endpoint_failures"]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_udf(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_time_filter_pushed(spark, sf0001):
    text = plan_text(jobs.daily_visits_report(spark, sf0001))
    assert "PushedFilters: [IsNotNull(visit_time), GreaterThanOrEqual(visit_time" in text


@pytest.mark.parametrize("name", ["overview_report", "visit_counts", "appointment_counts", "overview_history"])
def test_counters_read_columns_of_recent_rows_only(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    reading = [line for line in scans if "ReadSchema: struct<>" not in line]
    assert reading and len(scans) > len(reading)
    assert all(re.search(r"PushedFilters: \[.*GreaterThanOrEqual\((visit_time|created_at)", line) for line in reading)


@pytest.mark.parametrize("name", ["stored_booking_slot_audit", "check_slots"])
def test_rows_are_not_shuffled_on_the_booked_day(spark, sf0001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = plan_text(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_capacity_rank_is_limited_before_shuffle(spark, sf0001):
    text = plan_text(jobs.stored_booking_slot_audit(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_validation_has_no_shuffle(spark, sf0001):
    text = plan_text(jobs.validate_bookings(spark, sf0001))
    assert "Exchange" not in text


def test_emails_decode_each_request_once(spark, sf001):
    for emails in (jobs.render_emails(spark, sf001), jobs.email_fields(spark, sf001, "legacy")):
        filters = [line for line in emails._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
        assert filters and not any("body#" in line for line in filters)


def test_page_flow_shuffles_each_visit_twice(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.page_flow(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # By day and by visitor; the two others move counts by page.
    assert text.count("Exchange hashpartitioning") == 4 and text.count("FileScan") == 1 and "Join" not in text


def test_status_timeline_goes_through_the_changes_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.status_timeline(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Bookings are read as first statuses and to check the changes' ids.
    assert text.count("FileScan") == 3 and text.count("SortMergeJoin") == 1
    assert text.count("Exchange hashpartitioning") == 8
