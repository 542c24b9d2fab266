"""The command-line runner lists jobs and writes a job's result."""

import os

from slotwise import __main__ as cli


def test_job_names_cover_reports():
    names = cli.job_names()
    assert {"overview_report", "validate_bookings", "visit_logging_stream"} <= set(names)


def test_cli_writes_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "cli-out")
    cli.main(["full_days_report", sf0001, "--param", "capacity=2", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["busy_date", "count"]
    assert written.count() > 0
