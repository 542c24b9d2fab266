"""Streams over several micro-batches, stopped and restarted, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from slotwise.plans import jobs
from tests.compare import rows_of_spark, same_rows


def split_table(src_root, name, dest_root, parts):
    """Copy a table as `parts` files (a folder), so a stream sees several batches."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture()
def split_root(sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    for name in ("appointments", "site_visits", "visit_hits", "booking_requests",
                 "appointment_changes", "chat_recipients", "busy_dates"):
        split_table(sf0001, name, root, 3)
    return root


def run_twice(job, spark, root, out):
    """First run takes one file per micro-batch and stops; the rerun resumes."""
    job(spark, root, out=out, max_files_per_trigger=1)
    return job(spark, root, out=out, max_files_per_trigger=1)


@pytest.mark.parametrize("stream,batch,cols", [
    ("service_ranking_stream", "service_ranking_report", None),
    ("full_days_stream", "full_days_report", None),
    ("overview_stream", "overview_report", None),
])
def test_stream_equals_batch(spark, split_root, sf0001, scratch_dir, stream, batch, cols):
    got = run_twice(getattr(jobs, stream), spark, split_root, os.path.join(scratch_dir, stream))
    want = getattr(jobs, batch)(spark, sf0001)
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_daily_appointments_stream(spark, split_root, sf0001, scratch_dir):
    got = run_twice(jobs.daily_appointments_stream, spark, split_root, os.path.join(scratch_dir, "da"))
    want = spark.sql(f"""SELECT to_date(created_at) AS day, count(*) AS appointments
                         FROM parquet.`{sf0001}/appointments.parquet` GROUP BY 1""")
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_daily_visits_stream_closed_days(spark, split_root, sf0001, scratch_dir):
    got = rows_of_spark(run_twice(jobs.daily_visits_stream, spark, split_root, os.path.join(scratch_dir, "dv")))
    want = {r[0]: r for r in rows_of_spark(spark.sql(f"""
        SELECT to_date(visit_time) AS day, count(*) AS visits,
               count(DISTINCT collate(ip_address, 'UNICODE_CI_AI_RTRIM')) AS unique_visitors
        FROM parquet.`{sf0001}/site_visits.parquet` WHERE visit_time IS NOT NULL GROUP BY 1"""))}
    assert got, "closed days are emitted"
    for row in got:
        assert want[row[0]] == row
    # Only days still open at the end may be missing.
    assert len(want) - len(got) <= 2


def test_visit_logging_stream(spark, split_root, sf0001, scratch_dir):
    got = run_twice(jobs.visit_logging_stream, spark, split_root, os.path.join(scratch_dir, "vl"))
    want = jobs.visit_logging(spark, sf0001, out=os.path.join(scratch_dir, "vl_batch"))
    cols = ["ip_address", "user_agent", "page_visited", "visit_time", "created_at"]
    assert same_rows(rows_of_spark(got.select(cols)), rows_of_spark(want.select(cols)))
    ids = sorted(r[0] for r in got.select("id").collect())
    prior = spark.read.parquet(f"{sf0001}/site_visits.parquet").agg({"id": "max"}).first()[0]
    assert ids == list(range(prior + 1, prior + 1 + len(ids)))


def test_booking_intake_stream(spark, split_root, sf0001, scratch_dir):
    got = run_twice(jobs.booking_intake_stream, spark, split_root, os.path.join(scratch_dir, "bi"))
    want = jobs.api_booking_intake(spark, sf0001, out=os.path.join(scratch_dir, "bi_batch"))
    cols = [c for c in want.columns if c != "id"]
    assert same_rows(rows_of_spark(got.select(cols)), rows_of_spark(want.select(cols)))
    ids = sorted(r[0] for r in got.select("id").collect())
    assert len(set(ids)) == len(ids) and ids == list(range(ids[0], ids[0] + len(ids)))


def test_status_change_stream(spark, split_root, sf0001, scratch_dir):
    got = run_twice(jobs.status_change_stream, spark, split_root, os.path.join(scratch_dir, "sc"))
    want = jobs.apply_status_changes(spark, sf0001)
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_daily_visits_stream_ignores_session_zone(spark, split_root, sf0001, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of_spark(jobs.daily_visits_stream(spark, split_root, out=os.path.join(scratch_dir, "tz")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {r[0]: r for r in rows_of_spark(spark.sql(f"""
        SELECT to_date(visit_time) AS day, count(*) AS visits,
               count(DISTINCT collate(ip_address, 'UNICODE_CI_AI_RTRIM')) AS unique_visitors
        FROM parquet.`{sf0001}/site_visits.parquet` WHERE visit_time IS NOT NULL GROUP BY 1"""))}
    assert got and all(want[row[0]] == row for row in got)


def test_change_log_compacts(spark, split_root, sf0001, scratch_dir):
    from slotwise.sources.tables import load_table
    from slotwise.streaming import jobs as streams
    out = os.path.join(scratch_dir, "compact")
    jobs.status_change_stream(spark, split_root, out=out, max_files_per_trigger=1)
    base = load_table(spark, "appointments", split_root)
    before = rows_of_spark(streams.changed_table(spark, base, out))
    assert streams.compact_change_log(spark, out) is not None
    assert streams.compact_change_log(spark, out) is None
    after = rows_of_spark(streams.changed_table(spark, base, out))
    assert same_rows(before, after)
    assert same_rows(after, rows_of_spark(jobs.apply_status_changes(spark, sf0001)))


def test_status_stream_continues_after_compaction(spark, sf0001, scratch_dir):
    import shutil
    from slotwise.streaming import jobs as streams
    staged = os.path.join(scratch_dir, "all")
    split_table(sf0001, "appointment_changes", staged, 3)
    root = os.path.join(scratch_dir, "arriving")
    split_table(sf0001, "appointments", root, 1)
    folder = os.path.join(root, "appointment_changes.parquet")
    os.makedirs(folder)
    for i in range(2):
        shutil.copy(os.path.join(staged, "appointment_changes.parquet", f"part-{i:03d}.parquet"), folder)
    out = os.path.join(scratch_dir, "continue")
    jobs.status_change_stream(spark, root, out=out, max_files_per_trigger=1)
    assert streams.compact_change_log(spark, out) is not None
    shutil.copy(os.path.join(staged, "appointment_changes.parquet", "part-002.parquet"), folder)
    got = jobs.status_change_stream(spark, root, out=out, max_files_per_trigger=1)
    assert same_rows(rows_of_spark(got), rows_of_spark(jobs.apply_status_changes(spark, sf0001)))


def test_late_hits_are_stored_once(spark, sf0001, scratch_dir):
    hits = pq.read_table(os.path.join(sf0001, "visit_hits.parquet")).sort_by("received_at")
    root, third = os.path.join(scratch_dir, "late"), hits.num_rows // 3
    split_table(sf0001, "site_visits", root, 1)
    os.makedirs(os.path.join(root, "visit_hits.parquet"))
    # Newest first, and the newest once more at the end.
    for i, start in enumerate((2 * third, third, 0, 2 * third)):
        part = hits.slice(start, None if start == 2 * third else third)
        pq.write_table(part, os.path.join(root, "visit_hits.parquet", f"part-{i}.parquet"))
        got = jobs.visit_logging_stream(spark, root, out=os.path.join(scratch_dir, "late_out"))
    want = jobs.visit_logging(spark, sf0001, out=os.path.join(scratch_dir, "late_batch"))
    cols = ["ip_address", "user_agent", "page_visited", "visit_time", "created_at"]
    assert same_rows(rows_of_spark(got.select(cols)), rows_of_spark(want.select(cols)))


@pytest.mark.parametrize("job", ["visit_logging_stream", "booking_intake_stream"])
def test_streams_over_empty_tables(spark, sf0001, scratch_dir, job):
    for name in ("visit_hits", "site_visits", "booking_requests", "appointments", "chat_recipients"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert getattr(jobs, job)(spark, scratch_dir, out=os.path.join(scratch_dir, "out")).count() == 0
