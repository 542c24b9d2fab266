"""Streaming jobs.

Aggregates whose state is small (one row per day or per spelling of a
service) use Spark's state store.  State cannot be grouped under a
collation, so it is kept by exact spelling, and each micro-batch's output is
grouped under the collation, as the batch jobs do.  Additive counters are
summed from per-batch partial rows, which needs no state at all.  Intake and
visit logging run the batch logic inside ``foreachBatch``: ids continue
above the maximum of all earlier batches, read from a small per-batch
ledger, so a replayed batch reproduces the same ids.  Their tables lie where
``load_table`` looks for them; give each stream an ``out`` of its own.

All jobs take a ``checkpoint`` folder; restarting a job with the same
folder resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.text import ci_key
from slotwise.functions.time import (day_start, event_time, on_day, to_date, ts_lit, utc_day)
from slotwise.operators import availability, intake, outbox, storage
from slotwise.operators.ordering import number_rows
from slotwise.plans.storing import APPOINTMENT_COLUMNS, VISIT_COLUMNS, booking_rows, classify_bookings
from slotwise.session import checkpoint_root
from slotwise.sources.sinks import latest_version, path_exists, snapshot_path
from slotwise.sources.tables import table_path
from slotwise.streaming.sources import (read_batches, read_state_snapshot, run_until_caught_up,
                                        write_batch, write_state_snapshot)

# ---------------------------------------------------------------- small-state aggregates


def _complete_to_snapshot(agg: DataFrame, table_dir: str, checkpoint: str, finish=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        write_state_snapshot(out, table_dir, batch_id)
    return run_until_caught_up(agg.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)


def daily_appointments_stream(appointments: DataFrame, out: str, checkpoint: str):
    """Bookings created per calendar day; state is one row per day."""
    agg = appointments.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("appointments"))
    return _complete_to_snapshot(agg, out, checkpoint)


def full_days_stream(appointments: DataFrame, as_of, out: str, checkpoint: str,
                     capacity: int = availability.DEFAULT_CAPACITY):
    """Live bookings per day from today on; each batch publishes the full days."""
    agg = availability.booked_per_day(appointments, as_of)
    cap = int(capacity)

    def finish(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("booked") >= cap)
                .select(F.date_format("date", "yyyy-MM-dd").alias("busy_date"),
                        F.col("booked").cast("bigint").alias("count")))
    return _complete_to_snapshot(agg, out, checkpoint, finish)


def service_ranking_stream(appointments: DataFrame, out: str, checkpoint: str):
    """Bookings per service; state is one row per spelling."""
    agg = appointments.groupBy("service").agg(F.count(F.lit(1)).alias("n"))

    def finish(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(ci_key(F.col("service")).alias("_k"))
                .agg(F.min("service").alias("service"), F.sum("n").alias("count"))
                .select("service", "count"))
    return _complete_to_snapshot(agg, out, checkpoint, finish)


def read_snapshot_result(spark, out: str, order_by=None) -> DataFrame:
    df = read_state_snapshot(spark, out)
    if df is None:
        raise FileNotFoundError(f"no result written under {out} yet")
    return df.orderBy(*order_by) if order_by else df


# ---------------------------------------------------------------- windowed distinct


def daily_visits_stream(visits: DataFrame, out: str, checkpoint: str, lateness: str = "1 day"):
    """Visits and exact unique visitors per calendar day (UTC days).

    A day is emitted once the watermark passes its end, all its addresses in
    one micro-batch, which counts the visitors among them; state is one row
    per open day and address.
    """
    per_address = (visits.where(F.col("visit_time").isNotNull())
                   .withColumn("_et", event_time(F.col("visit_time")))
                   .withWatermark("_et", lateness)
                   .groupBy(F.window("_et", "1 day").alias("w"), "ip_address").agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(utc_day(F.col("w.start")).alias("day"))
                    .agg(F.sum("n").alias("visits"),
                         F.count_distinct(ci_key(F.col("ip_address"))).alias("unique_visitors")), out, batch_id)
    return run_until_caught_up(per_address.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def daily_visits_stream_result(spark, out: str) -> DataFrame:
    df = read_batches(spark, out)
    if df is None:
        return spark.createDataFrame([], "day date, visits bigint, unique_visitors bigint")
    return df.select("day", "visits", "unique_visitors").orderBy("day")


# ---------------------------------------------------------------- overview


def overview_stream(visits: DataFrame, appointments: DataFrame, as_of, out: str, checkpoint: str):
    """Keep the six overview counters current.

    Counters are additive: each micro-batch writes one partial row, and
    the result sums them.  Each batch also writes its distinct addresses since
    the week start, among which the result counts the visitors.  Nothing is
    kept in state.
    """
    today = to_date(as_of)
    week_start = ts_lit(day_start(today - dt.timedelta(days=7)))
    vt = F.col("visit_time")

    def visit_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count_if(on_day(vt, today)).alias("visits_today"),
                              F.count_if(vt >= week_start).alias("visits_week"),
                              F.count(F.lit(1)).alias("total_visits")),
                    os.path.join(out, "visit_partials"), batch_id)
        write_batch(batch.where((vt >= week_start) & F.col("ip_address").isNotNull()).select("ip_address").distinct(),
                    os.path.join(out, "addresses"), batch_id)

    def appt_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count_if(on_day(F.col("created_at"), today)).alias("appointments_today"),
                              F.count(F.lit(1)).alias("total_appointments")),
                    os.path.join(out, "appointment_partials"), batch_id)

    run_until_caught_up(visits.writeStream.foreachBatch(visit_sink), os.path.join(checkpoint, "visits"))
    return run_until_caught_up(appointments.writeStream.foreachBatch(appt_sink),
                               os.path.join(checkpoint, "appointments"))


def overview_stream_result(spark, out: str) -> DataFrame:
    def total(sub, cols):
        df = read_batches(spark, os.path.join(out, sub))
        if df is None:
            return spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in cols])
        return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    v = total("visit_partials", ["visits_today", "visits_week", "total_visits"])
    a = total("appointment_partials", ["appointments_today", "total_appointments"])
    addresses = read_batches(spark, os.path.join(out, "addresses"))
    if addresses is None:
        addresses = spark.createDataFrame([], "ip_address string")
    u = addresses.agg(F.count_distinct(ci_key(F.col("ip_address"))).alias("unique_visitors"))
    return v.crossJoin(a).crossJoin(u).select(
        "visits_today", "visits_week", "total_visits", "appointments_today", "total_appointments",
        "unique_visitors")


# ---------------------------------------------------------------- logging and intake


def _ledger_base(spark, ledger: str, batch_id: int, prior_max: int) -> int:
    """Largest id stored by batches before ``batch_id`` (or the prior maximum)."""
    done = read_batches(spark, ledger)
    if done is None:
        return prior_max
    row = done.where(F.col("batch_id") < batch_id).agg(F.max("max_id")).first()
    return max(prior_max, row[0] or 0)


_SEEN = "hit_id bigint, day date, batch_id bigint"


def _first_deliveries(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The hits of a micro-batch that neither it nor an earlier one held before.

    A repeated delivery carries the same received_at, so only the days that
    the batch names are looked up among the hits ``seen`` so far.
    """
    spark = batch.sparkSession
    once = batch.dropDuplicates(["hit_id"]).withColumn(
        "_day", F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date")))
    days = [r[0] for r in once.select("_day").distinct().collect()]
    if path_exists(spark, seen):
        before = spark.read.schema(_SEEN).parquet(seen).where(
            F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("hit_id")
        once = once.join(before, "hit_id", "left_anti")
    return once


def visit_logging_stream(hits: DataFrame, existing: DataFrame, out: str, checkpoint: str):
    """Log hits continuously into ``out/site_visits.parquet`` with rejects aside.

    However late a hit arrives, it is stored, and however late it is
    delivered again, it is stored once: every batch leaves its hit_ids, by
    day, for later batches to compare with.
    """
    spark = hits.sparkSession
    prior_max = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    stored_path, rejects_path = table_path(out, "site_visits"), os.path.join(out, "visit_rejects")
    ledger, seen = os.path.join(out, "_ledger"), os.path.join(out, "_seen")

    def sink(batch: DataFrame, batch_id: int) -> None:
        once = _first_deliveries(batch, batch_id, seen).checkpoint(eager=True)
        filled = storage.fill_visit_defaults(once.drop("_day"), keep=("received_at",))
        checked = filled.withColumn("id", F.lit(0).cast("bigint")).withColumn("violation", storage.visit_violation())
        base = _ledger_base(spark, ledger, batch_id, prior_max)
        ok = checked.where(F.col("violation").isNull()).drop("id", "violation")
        numbered = number_rows(ok, ["received_at", "hit_id"], base)
        write_batch(numbered.select(*VISIT_COLUMNS, "hit_id"), stored_path, batch_id)
        write_batch(checked.where(F.col("violation").isNotNull())
                    .select("hit_id", "received_at", "ip_address", "user_agent", "page_visited", "violation"),
                    rejects_path, batch_id)
        write_batch(numbered.agg(F.coalesce(F.max("id"), F.lit(base)).alias("max_id")), ledger, batch_id)
        (once.select("hit_id", F.col("_day").alias("day"), F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(seen))
    checkpoint_root(spark)
    return run_until_caught_up(hits.writeStream.foreachBatch(sink), checkpoint)


def stored_rows(spark, path: str, schema) -> DataFrame:
    df = read_batches(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df


def booking_intake_stream(requests: DataFrame, existing: DataFrame, recipients: DataFrame, out: str,
                          checkpoint: str, chat_text: str = outbox.DEFAULT_CHAT_TEXT,
                          ok_message: str = outbox.DEFAULT_OK_MESSAGE):
    """Validate api requests continuously and store accepted bookings.

    Validation is stateless; each micro-batch numbers its storable rows
    above the ledger's maximum and writes stored rows, rejects, responses
    and chat alerts under its batch id.  A bad request only becomes a
    reject; it never stops the stream.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    prior_max = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    api = requests.where(F.col("endpoint") == "api")
    ledger = os.path.join(out, "_ledger")
    recip = recipients.select("chat_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Validated once for the decisions and the rows; lost blocks are computed again.
        rows = booking_rows(intake.validate_bookings(batch, "api", keep_extra=True)).persist()
        base = _ledger_base(spark, ledger, batch_id, prior_max)
        found = classify_bookings(rows, rows, base, ok_message)
        write_batch(found.stored.select(*APPOINTMENT_COLUMNS), table_path(out, "appointments"), batch_id)
        write_batch(found.rejects, os.path.join(out, "rejects"), batch_id)
        write_batch(found.responses, os.path.join(out, "responses"), batch_id)
        write_batch(outbox.chat_fanout(found.ids, recip, chat_text), os.path.join(out, "chat_alerts"), batch_id)
        write_batch(found.ids.agg(F.coalesce(F.max("id"), F.lit(base)).alias("max_id")), ledger, batch_id)
        rows.unpersist()
    return run_until_caught_up(api.writeStream.foreachBatch(sink), checkpoint)


# ---------------------------------------------------------------- status changes

def status_change_stream(changes: DataFrame, out: str, checkpoint: str):
    """Keep a change log that ``changed_table`` applies to the booking table.

    A change may arrive late and alter what earlier ones meant, so nothing is
    applied on arrival: a micro-batch writes its own changes and reads neither
    the bookings nor the log.  A replayed batch rewrites the same partition.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out, "change_log"), batch_id)
    return run_until_caught_up(changes.writeStream.foreachBatch(sink), checkpoint)


def _change_log(spark, out: str) -> tuple[DataFrame, int]:
    """All changes so far and the version of the compacted log among them (0: none)."""
    compacted = os.path.join(out, "compacted_log")
    version = latest_version(spark, compacted) or 0
    log = (spark.read.schema(schemas.APPOINTMENT_CHANGES).parquet(snapshot_path(compacted, version)) if version
           else spark.createDataFrame([], schemas.APPOINTMENT_CHANGES))
    later = read_batches(spark, os.path.join(out, "change_log"))
    if later is not None:
        # A compacted version is named after the last batch it holds, plus one.
        log = log.unionByName(later.where(F.col("batch_id") >= version).select(*log.columns))
    return log, version


def changed_table(spark, appointments: DataFrame, out: str) -> DataFrame:
    """The starting table with all changes logged so far applied."""
    return storage.apply_status_changes(appointments, _change_log(spark, out)[0])[0]


def compact_change_log(spark, out: str) -> str | None:
    """Write the many small batches of the change log as one table, repeated changes once.

    Readers then take it and only later batches.  Returns the new path, or
    None when no batch came since.
    """
    batches = read_batches(spark, os.path.join(out, "change_log"))
    if batches is None:
        return None
    last = batches.agg(F.max("batch_id")).first()[0]
    log, version = _change_log(spark, out)
    if last < version:
        return None
    path = snapshot_path(os.path.join(out, "compacted_log"), int(last) + 1)
    log.dropDuplicates(["change_id"]).write.mode("errorifexists").parquet(path)
    return path
