"""Jobs that validate and store rows, and write their side tables.

Layout of an output folder ``out``::

    out/appointments.parquet/   bookings stored, with the request each came from
    out/rejects/                requests refused, with the reason
    out/responses/              the response each request gets
    out/chat_alerts/            one alert per stored booking and chat recipient
    out/email_outbox/           rendered e-mails (form endpoints)
    out/site_visits.parquet/    visits stored, with the hit each came from
    out/visit_rejects/          hits breaking a visit-log constraint

The two stored tables lie where ``load_table`` looks for them: given the
site's folder and ``out`` together, reports and later runs see earlier and
newly stored rows as one table, and ids go on from its largest one.

A request or hit is handled once per ``out``: what an earlier run stored or
refused is left out.  Stored rows and rejects appear in one step, rejects
first, so a run repeated after a failure stores nothing twice.  The other side
tables get one ``run=<id>`` partition per run, written before the rows are
stored; a repeated run may write them again, with the same ids.

Only keys and times are numbered and checkpointed.  The wide rows, with notes
and user agents, are joined to their ids and written once.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.text import digits, phone_digits
from slotwise.functions.time import whole_seconds
from slotwise.operators import intake, outbox, storage
from slotwise.operators.ordering import max_id, number_rows
from slotwise.session import checkpoint_root
from slotwise.sources.sinks import (append_run, has_partitions, json_line, publish_run, read_snapshot,
                                    write_snapshot)
from slotwise.sources.tables import table_path

APPOINTMENT_COLUMNS = [f.name for f in schemas.APPOINTMENTS.fields]
VISIT_COLUMNS = [f.name for f in schemas.SITE_VISITS.fields]


@dataclass
class IntakeResult:
    stored: DataFrame
    rejects: DataFrame
    responses: DataFrame
    ids: DataFrame | None = None
    alerts: DataFrame | None = None
    emails: DataFrame | None = None


def booking_rows(validated: DataFrame) -> DataFrame:
    """``validate_bookings`` output as booking rows without id, with ``failure``: the
    reason for refusing the request or the storage limit its row breaks."""
    received = whole_seconds(F.col("received_at"))
    row = validated.select(
        "request_id", "received_at", "reason",
        F.col("name").alias("client_name"), F.col("phone").alias("client_phone"),
        "car_brand", "car_model", "service", "appointment_date", "additional_info",
        F.lit("pending").alias("status"), received.alias("created_at"), received.alias("updated_at"),
        # Ids are given later; the limits only ask that there is one.
        F.lit(0).cast("bigint").alias("id"))
    return row.select("*", F.coalesce("reason", storage.appointment_violation()).alias("failure")).drop("id", "reason")


def _api_rows(requests: DataFrame) -> DataFrame:
    return booking_rows(intake.validate_bookings(requests, "api", keep_extra=True))


def _largest_id(existing: DataFrame) -> int:
    return max_id(existing).first()[0]


def _not_handled(rows: DataFrame, key: str, tables: list[str]) -> DataFrame:
    """The ``rows`` whose ``key`` is in none of ``tables``.

    A repeated row carries its first receive time, so only the days between
    the first and the last receive time are looked up.
    """
    spark = rows.sparkSession
    tables = [t for t in tables if has_partitions(spark, t)]
    if not tables:
        return rows
    first, last = rows.agg(F.to_date(F.min("received_at")), F.to_date(F.max("received_at"))).first()
    for path in tables:
        done = spark.read.schema(f"{key} bigint, day date").parquet(path)
        if first is not None:
            done = done.where(F.col("day").isNull() | F.col("day").between(first, last))
        rows = rows.join(done.select(key), key, "left_anti")
    return rows


def _publish(rows: DataFrame, table: str) -> DataFrame:
    """Add ``rows`` to ``table`` by receive day; what was written, read back."""
    path = publish_run(rows.withColumn("day", F.to_date("received_at")), table, "day")
    if path is None:
        return rows.sparkSession.createDataFrame([], rows.schema)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("day")


def classify_bookings(rows: DataFrame, decided: DataFrame, base: int,
                      ok_message: str = outbox.DEFAULT_OK_MESSAGE) -> IntakeResult:
    """Number the storable ones of ``booking_rows`` above ``base`` and derive the responses.

    ``decided`` holds ``request_id``, ``received_at`` and ``failure`` of the
    rows to handle.  Nothing is written; the decisions are checkpointed.
    """
    checkpoint_root(rows.sparkSession)
    decided = decided.select("request_id", "received_at", "failure").checkpoint(eager=True)
    failed = decided.where(F.col("failure").isNotNull())
    ids = number_rows(decided.where(F.col("failure").isNull()).drop("failure"),
                      ["received_at", "request_id"], base).select("request_id", "id")
    # Stored rows carry their id; failures have none: a union, not a join.
    responses = booking_responses_from(
        ids.select("request_id", F.lit(None).cast("string").alias("failure"), "id")
        .unionByName(failed.select("request_id", "failure", F.lit(None).cast("bigint").alias("id"))),
        ok_message)
    return IntakeResult(
        stored=rows.join(ids, "request_id").select(*APPOINTMENT_COLUMNS, "request_id", "received_at"),
        rejects=failed.withColumnRenamed("failure", "reason"), responses=responses, ids=ids)


def classify_api_requests(requests: DataFrame, existing: DataFrame) -> IntakeResult:
    """What storing all api requests after ``existing`` would give."""
    rows = _api_rows(requests)
    return classify_bookings(rows, rows, _largest_id(existing))


def booking_responses_from(failures: DataFrame, ok_message: str = outbox.DEFAULT_OK_MESSAGE) -> DataFrame:
    """(request_id, success, status, message, appointment_id) from
    ``request_id``, ``failure`` and, where rows are stored, ``id``."""
    if "id" not in failures.columns:
        failures = failures.withColumn("id", F.lit(None).cast("bigint"))
    ok = F.col("failure").isNull()
    return failures.select(
        "request_id", ok.alias("success"),
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"),
        F.when(ok, F.lit(ok_message)).otherwise(F.col("failure")).alias("message"),
        F.col("id").cast("bigint").alias("appointment_id"))


def api_booking_intake(requests: DataFrame, existing: DataFrame, recipients: DataFrame | None, out: str,
                       chat_text: str = outbox.DEFAULT_CHAT_TEXT) -> DataFrame:
    """Validate api requests, store accepted ones and write all side tables.

    ``existing`` is the whole booking table, with what ``out`` holds of it.
    Without ``recipients`` nobody is alerted.  Returns the rows stored now.
    """
    table, refused = table_path(out, "appointments"), os.path.join(out, "rejects")
    # Validated once for the decisions and the rows; blocks of a lost executor are computed again.
    rows = _api_rows(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        res = classify_bookings(rows, _not_handled(rows.select("request_id", "received_at", "failure"),
                                                   "request_id", [table, refused]), _largest_id(existing))
        append_run(res.responses, os.path.join(out, "responses"))
        if recipients is not None:
            append_run(outbox.chat_fanout(res.ids, recipients, chat_text), os.path.join(out, "chat_alerts"))
        _publish(res.rejects, refused)
        return _publish(res.stored, table).select(*APPOINTMENT_COLUMNS)
    finally:
        rows.unpersist()


def backfill_form_bookings(requests: DataFrame, existing: DataFrame, out: str) -> DataFrame:
    """Store accepted requests of the two e-mail forms, which only ever sent e-mails.

    A request counts as stored if a booking, or an earlier accepted request,
    has the same booked time and phone digits.  Such requests and the refused
    ones go to ``out/backfill_skipped`` with the reason.  A second run finds all
    its bookings stored.  Returns the rows stored now.
    """
    # The feedback form keeps phones as typed; the booking table holds cleaned ones.
    forms = [booking_rows(intake.validate_bookings(requests, profile, keep_extra=True)
                          .withColumn("phone", phone_digits(F.col("phone")))) for profile in ("feedback", "legacy")]
    rows = functools.reduce(DataFrame.unionByName, forms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        same = ["appointment_date", "_digits"]
        phone = digits(F.col("client_phone")).alias("_digits")
        asked = rows.select("request_id", "received_at", "failure", "appointment_date", phone)
        first = (asked.where(F.col("failure").isNull()).groupBy(*same)
                 .agg(F.min(F.struct("received_at", "request_id")).getField("request_id").alias("_first")))
        booked = existing.select("appointment_date", phone).distinct().withColumn("_booked", F.lit(True))
        # Both sides hold one row per time and phone, so the join adds no rows.
        decided = asked.join(first.join(booked, same, "left"), same, "left").select(
            "request_id", "received_at",
            F.coalesce("failure", F.when(F.col("_booked"), F.lit("already_booked"))
                       .when(F.col("request_id") != F.col("_first"), F.lit("repeated_request"))).alias("failure"))
        res = classify_bookings(rows, decided, _largest_id(existing))
        append_run(res.rejects, os.path.join(out, "backfill_skipped"))
        return _publish(res.stored, table_path(out, "appointments")).select(*APPOINTMENT_COLUMNS)
    finally:
        rows.unpersist()


def form_booking_intake(requests: DataFrame, profile: str, out: str | None = None,
                        subject_prefix: str = outbox.DEFAULT_SUBJECT_PREFIX,
                        fixed_subject: str = outbox.DEFAULT_FIXED_SUBJECT) -> IntakeResult:
    """Feedback or legacy endpoint: responses, rejects and e-mail outbox.

    Nothing is stored in the booking table.
    """
    v = intake.validate_bookings(requests, profile, keep_extra=True)
    if out:
        # Validate once: responses, rejects and e-mails all read this copy, which needs no raw bodies.
        checkpoint_root(requests.sparkSession)
        v = v.drop("body").checkpoint(eager=True)
    ok = F.col("reason").isNull()
    responses = v.select(
        "request_id", ok.alias("success"),
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"), "reason",
        F.when(~ok, F.col("received_keys")).alias("received_keys"),
        F.when(~ok, F.coalesce(F.col("content_type"), F.lit("Not set"))).alias("content_type"))
    if profile == "legacy":
        responses = responses.drop("received_keys", "content_type")
    rejects = v.where(~ok).select("request_id", "received_at", "reason")
    fields = outbox.email_fields(intake.accepted(v), profile, subject_prefix, fixed_subject)
    emails = outbox.render_emails(fields)
    if out:
        spark = requests.sparkSession
        responses = spark.read.parquet(append_run(responses, os.path.join(out, "responses")))
        rejects = spark.read.parquet(append_run(rejects, os.path.join(out, "rejects")))
        emails = spark.read.parquet(append_run(emails, os.path.join(out, "email_outbox")))
    return IntakeResult(stored=None, rejects=rejects, responses=responses, emails=emails)


def log_visits(hits: DataFrame, existing: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """(stored, rejects) of this run: hits stored once per hit_id with defaults and new ids.

    ``existing`` is the whole visit log, with what ``out`` holds of it.  Rows
    breaking a visit constraint go to the rejects table, the rest get
    consecutive ids in (received_at, hit_id) order.
    """
    checkpoint_root(hits.sparkSession)
    table, refused = table_path(out, "site_visits"), os.path.join(out, "visit_rejects")
    rows = (storage.fill_visit_defaults(hits, keep=("received_at",))
            .withColumn("id", F.lit(0).cast("bigint")).withColumn("violation", storage.visit_violation()).drop("id")
            .withColumn("_content", F.xxhash64("received_at", "ip_address", "user_agent", "page_visited")))
    # Of a hit delivered several times, the earliest delivery counts. Only keys, times and verdicts move here.
    first = rows.groupBy("hit_id").agg(F.min(F.struct("received_at", "_content", "violation")).alias("first"))
    decided = _not_handled(first.select("hit_id", "first.*"), "hit_id", [table, refused]).checkpoint(eager=True)
    fits, delivery = F.col("violation").isNull(), ["hit_id", "_content"]
    ids = number_rows(decided.where(fits).select(*delivery, "received_at"), ["received_at", "hit_id"],
                      _largest_id(existing)).select(*delivery, "id")
    # The wide rows meet their decisions on the way to the table; equal deliveries meet in the same task.
    rejects = _publish(rows.where(~fits).join(decided.select(*delivery), delivery, "left_semi").dropDuplicates(delivery)
                       .drop("visit_time", "created_at", "_content"), refused)
    stored = _publish(rows.where(fits).drop("violation").join(ids, delivery).dropDuplicates(delivery).drop("_content"), table)
    return stored.select(*VISIT_COLUMNS), rejects


def upsert_blocked_dates(spark, current: DataFrame, additions: DataFrame, table_dir: str) -> DataFrame:
    """Merge additions into the blocked days and write a new snapshot.

    A rerun with the same additions changes no row, and then nothing is
    written: the current snapshot stays.  Returns the table's content.
    """
    merged, refused = storage.merge_blocked_dates(current, additions)
    append_run(refused, os.path.join(table_dir, "_refused"))
    stored = read_snapshot(spark, table_dir, schemas.BUSY_DATES)
    if stored is not None and merged.exceptAll(stored).isEmpty():
        return stored
    path = write_snapshot(merged, table_dir)
    return spark.read.schema(schemas.BUSY_DATES).parquet(path)


def upsert_status_changes(spark, current: DataFrame, changes: DataFrame, table_dir: str) -> DataFrame:
    """Fold a change batch into the bookings and write the next snapshot.

    The input snapshot is never overwritten.  Ignored changes (unknown id,
    bad status) are written beside the snapshots with the reason.
    """
    table, ignored = storage.apply_status_changes(current, changes)
    append_run(ignored, os.path.join(table_dir, "_ignored"))
    path = write_snapshot(table, table_dir)
    return spark.read.schema(schemas.APPOINTMENTS).parquet(path)


def export_json(df: DataFrame, path: str | None = None) -> DataFrame:
    """(line_no, json): one JSON object per row in the frame's order,
    NULL fields kept; written as text lines to ``path`` when given."""
    lines = number_rows(df.select(json_line(df).alias("json")), None, 0, "line_no")
    lines = lines.select(F.col("line_no").cast("int"), "json")
    if path:
        lines.orderBy("line_no").select("json").write.mode("errorifexists").text(path)
    return lines
