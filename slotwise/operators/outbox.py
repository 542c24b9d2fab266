"""Notification outboxes: push payloads and routing, chat alerts, e-mails,
intake responses and delivery summaries.

Nothing here sends anything: every job produces a table that a sender
process drains.  Texts, icons and links are parameters.  Subscriptions
and chat recipients are small reference tables, broadcast only after
their size is checked; fan-out is then a map-side join with no shuffle of
the booking rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.joins import checked_broadcast
from slotwise.functions.text import html_escape, line_breaks_to_br
from slotwise.functions.time import to_datetime, ts_lit

# Push service relay: endpoints under this origin are sent through the
# relay URL with a JSON envelope instead of directly.
DEFAULT_RELAY_ORIGIN = "https://relay.push.example"
DEFAULT_RELAY_URL = "https://relay.push.example/send"
PUSH_TTL = 60
VIBRATE = (200, 100, 200)

DEFAULT_PUSH = {
    "title": "New booking",
    "icon": "/icons/icon-192x192.png",
    "badge": "/icons/badge-72x72.png",
    "image": "/icons/icon-512x512.png",
    "url": "/admin.php",
    "open_title": "Open",
    "open_icon": "/icons/check.png",
    "close_title": "Close",
    "close_icon": "/icons/close.png",
}
DEFAULT_TEST_PUSH = {"title": "Test notification", "body": "This is a test push notification.",
                     "icon": "/icons/icon-192x192.png", "url": "/admin.php"}
DEFAULT_CHAT_TEXT = "New booking"


def active_subscriptions(subs: DataFrame) -> DataFrame:
    """Subscriptions switched on (active exactly 1); rows are not deduplicated."""
    return subs.where(F.col("active") == 1).select("endpoint", "p256dh", "auth")


def new_bookings(appointments: DataFrame, since) -> DataFrame:
    """Bookings created at or after ``since``."""
    return appointments.where(F.col("created_at") >= ts_lit(since))


def _epoch_seconds(as_of) -> int:
    # Wall-clock time read as UTC, as everywhere in the stored tables.
    return int((to_datetime(as_of) - dt.datetime(1970, 1, 1)).total_seconds())


def push_payload(id_col: Column, name: Column, service: Column, as_of, texts: dict | None = None) -> Column:
    t = {**DEFAULT_PUSH, **(texts or {})}
    body = F.concat(F.coalesce(name, F.lit("")), F.lit(" - "), F.coalesce(service, F.lit("")))
    doc = F.struct(
        F.lit(t["title"]).alias("title"), body.alias("body"), F.lit(t["icon"]).alias("icon"),
        F.lit(t["badge"]).alias("badge"), F.lit(t["image"]).alias("image"),
        F.array(*[F.lit(v) for v in VIBRATE]).alias("vibrate"),
        F.struct(F.lit(t["url"]).alias("url"), id_col.alias("appointment_id"),
                 F.lit(_epoch_seconds(as_of)).cast("bigint").alias("timestamp")).alias("data"),
        F.array(F.struct(F.lit("open").alias("action"), F.lit(t["open_title"]).alias("title"),
                         F.lit(t["open_icon"]).alias("icon")),
                F.struct(F.lit("close").alias("action"), F.lit(t["close_title"]).alias("title"),
                         F.lit(t["close_icon"]).alias("icon"))).alias("actions"))
    return F.to_json(doc)


def build_push_payloads(appointments: DataFrame, since, as_of, texts: dict | None = None) -> DataFrame:
    """(id, payload) JSON per new booking; built once, before any fan-out."""
    return new_bookings(appointments, since).select(
        "id", push_payload(F.col("id"), F.col("client_name"), F.col("service"), as_of, texts).alias("payload"))


def push_fanout(bookings: DataFrame, subs: DataFrame) -> DataFrame:
    """Each booking with every active subscription (bookings x active rows)."""
    active = checked_broadcast(active_subscriptions(subs))
    return bookings.crossJoin(active)


def route(endpoint: Column, payload: Column, relay_origin: str = DEFAULT_RELAY_ORIGIN,
          relay_url: str = DEFAULT_RELAY_URL) -> tuple[Column, Column]:
    """(url, request_body) for one message by its push service."""
    relayed = endpoint.contains(relay_origin)
    envelope = F.to_json(F.struct(
        endpoint.alias("to"),
        F.struct(F.get_json_object(payload, "$.title").alias("title"),
                 F.get_json_object(payload, "$.body").alias("body"),
                 F.get_json_object(payload, "$.icon").alias("icon"),
                 F.get_json_object(payload, "$.data.url").alias("click_action")).alias("notification"),
        F.struct(F.get_json_object(payload, "$.data.url").alias("url"),
                 payload.alias("payload")).alias("data")), {"ignoreNullFields": "false"})
    url = F.when(relayed, F.lit(relay_url)).otherwise(endpoint)
    body = F.when(relayed, envelope).otherwise(payload)
    return url, body


def route_pushes(messages: DataFrame, relay_origin: str = DEFAULT_RELAY_ORIGIN,
                 relay_url: str = DEFAULT_RELAY_URL, keep_payload: bool = False) -> DataFrame:
    """Delivery URL, request body and TTL for each (id, endpoint, payload) row."""
    url, body = route(F.col("endpoint"), F.col("payload"), relay_origin, relay_url)
    key = [c for c in ("id", "request_id") if c in messages.columns][:1]
    cols = key + ["endpoint"] + (["payload"] if keep_payload else [])
    return messages.select(*cols, url.alias("url"), body.alias("request_body"),
                           F.lit(PUSH_TTL).cast("int").alias("ttl"))


def new_booking_push(appointments: DataFrame, subs: DataFrame, since, as_of,
                     relay_origin: str = DEFAULT_RELAY_ORIGIN, relay_url: str = DEFAULT_RELAY_URL,
                     texts: dict | None = None) -> DataFrame:
    """The push outbox: one routed message per new booking and active subscription."""
    payloads = build_push_payloads(appointments, since, as_of, texts)
    pairs = push_fanout(payloads, subs).select("id", "endpoint", "payload")
    return route_pushes(pairs, relay_origin, relay_url, keep_payload=True)


def admin_push_fanout(requests: DataFrame, subs: DataFrame, texts: dict | None = None) -> DataFrame:
    """Each admin test request with all of that admin's subscriptions, active or not."""
    t = {**DEFAULT_TEST_PUSH, **(texts or {})}
    payload = F.to_json(F.struct(
        F.coalesce(F.col("title"), F.lit(t["title"])).alias("title"),
        F.coalesce(F.col("body"), F.lit(t["body"])).alias("body"),
        F.lit(t["icon"]).alias("icon"),
        F.struct(F.lit(t["url"]).alias("url")).alias("data")))
    s = checked_broadcast(subs.where(F.col("admin_id").isNotNull())
                          .select(F.col("admin_id").alias("_admin"), "endpoint"))
    return (requests.where(F.col("admin_id").isNotNull())
            .join(s, F.col("admin_id") == F.col("_admin"))
            .select("request_id", "endpoint", payload.alias("payload")))


def admin_test_push(requests: DataFrame, subs: DataFrame, relay_origin: str = DEFAULT_RELAY_ORIGIN,
                    relay_url: str = DEFAULT_RELAY_URL, texts: dict | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """(messages, results): routed test messages, and one result per request
    (success true and the number of messages)."""
    msgs = route_pushes(admin_push_fanout(requests, subs, texts), relay_origin, relay_url, keep_payload=True)
    counts = msgs.groupBy(F.col("request_id").alias("_rid")).agg(F.count(F.lit(1)).alias("messages"))
    results = (requests.join(counts, F.col("request_id") == F.col("_rid"), "left")
               .select("request_id", F.lit(True).alias("success"),
                       F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))
    return msgs, results


def chat_fanout(bookings: DataFrame, recipients: DataFrame, text: str = DEFAULT_CHAT_TEXT) -> DataFrame:
    """One chat alert per booking and chat id: fixed text, Markdown, no link preview."""
    r = checked_broadcast(recipients.select("chat_id"))
    return bookings.select("id").crossJoin(r).select(
        "id", "chat_id", F.lit(text).alias("text"), F.lit("Markdown").alias("parse_mode"),
        F.lit(True).alias("disable_web_page_preview"))


def delivered() -> Column:
    """The push service took the message."""
    return F.col("http_code").between(200, 299)


def delivery_summary(results: DataFrame) -> DataFrame:
    """Per booking: sent (HTTP 200-299), errors (everything else), total."""
    return (results.groupBy("appointment_id")
            .agg(F.count_if(delivered()).alias("sent"), F.count(F.lit(1)).alias("total"))
            .select("appointment_id", F.col("sent").cast("bigint"),
                    (F.col("total") - F.col("sent")).cast("bigint").alias("errors"),
                    F.col("total").cast("bigint")))


def push_endpoint_failures(results: DataFrame, subs: DataFrame) -> DataFrame:
    """Per push endpoint: deliveries, how many failed, and whether a subscription still uses it.

    Ordered by share of failures, largest first: the top rows are the
    subscriptions to switch off.
    """
    active = active_subscriptions(subs).select("endpoint").distinct().withColumn("active", F.lit(True))
    return (results.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(~delivered()).alias("failures"))
            .join(active, "endpoint", "left")
            .select("endpoint", "deliveries", "failures",
                    (F.col("failures") / F.col("deliveries")).alias("failure_share"),
                    F.coalesce("active", F.lit(False)).alias("active"))
            .orderBy(F.desc("failure_share"), "endpoint"))


def push_retry_outbox(appointments: DataFrame, subs: DataFrame, results: DataFrame, since, as_of) -> DataFrame:
    """Messages to send again: new bookings tried at a still active endpoint, never with success.

    Each booking and endpoint is one row, however often it was tried; once a
    success is recorded the next run leaves it out.
    """
    failed = (results.groupBy(F.col("appointment_id").alias("id"), "endpoint")
              .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(delivered()).alias("_sent"))
              .where(F.col("_sent") == 0).drop("_sent")
              .join(active_subscriptions(subs), "endpoint", "left_semi"))
    url, body = route(F.col("endpoint"), F.col("payload"))
    return (failed.join(build_push_payloads(appointments, since, as_of), "id")
            .select("id", "endpoint", "attempts", "payload", url.alias("url"), body.alias("request_body"),
                    F.lit(PUSH_TTL).cast("int").alias("ttl")))


# ---------------------------------------------------------------- responses and e-mails

DEFAULT_OK_MESSAGE = "Booking received. We will contact you to confirm."
DEFAULT_SUBJECT_PREFIX = "New booking request - "
DEFAULT_FIXED_SUBJECT = "New booking request"


def email_fields(accepted: DataFrame, profile: str, subject_prefix: str = DEFAULT_SUBJECT_PREFIX,
                 fixed_subject: str = DEFAULT_FIXED_SUBJECT) -> DataFrame:
    """Escaped values, subject and times an e-mail shows per accepted request.

    ``accepted`` is validate_bookings output (with received_at) with NULL reason.
    """
    subject = (F.concat(F.lit(subject_prefix), F.col("name")) if profile == "feedback"
               else F.lit(fixed_subject))
    note = F.col("additional_info")
    return accepted.select(
        "request_id", subject.alias("subject"),
        *[html_escape(F.col(c)).alias(c) for c in ("name", "phone", "car_brand", "car_model", "service")],
        F.date_format("appointment_date", "dd.MM.yyyy HH:mm").alias("booked_at"),
        F.date_format("received_at", "dd.MM.yyyy HH:mm").alias("sent_at"),
        F.when(note.isNull() | note.isin("", "0"), F.lit(None).cast("string"))
        .otherwise(line_breaks_to_br(html_escape(note))).alias("note_html"))


def render_emails(fields: DataFrame) -> DataFrame:
    """Subject and a plain HTML body from ``email_fields`` output."""
    rows = [("Service", "service"), ("Client", "name"), ("Phone", "phone"), ("Car brand", "car_brand"),
            ("Car model", "car_model"), ("Date and time", "booked_at")]
    parts = [F.lit("<html><body><h2>New booking</h2><table>")]
    for label, col in rows:
        parts += [F.lit(f"<tr><th>{label}</th><td>"), F.coalesce(F.col(col), F.lit("")), F.lit("</td></tr>")]
    parts += [F.lit("</table>"),
              F.when(F.col("note_html").isNotNull(),
                     F.concat(F.lit("<div><b>Additional information</b><br />"), F.col("note_html"),
                              F.lit("</div>"))).otherwise(F.lit("")),
              F.lit("<p>Sent "), F.col("sent_at"), F.lit("</p></body></html>")]
    return fields.select("request_id", "subject", F.concat(*parts).alias("html"))
