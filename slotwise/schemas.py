"""Fixed schemas of the stored tables and of the raw inputs.

The stored tables mirror the site's relational layout: a booking fact
table, an append-only visit log, blocked days and push subscriptions.
Times are wall-clock times without zone (``TIMESTAMP_NTZ``).
"""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _struct(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


APPOINTMENTS = _struct(
    ("id", _L), ("client_name", _S), ("client_phone", _S), ("car_brand", _S),
    ("car_model", _S), ("service", _S), ("appointment_date", _TS),
    ("additional_info", _S), ("status", _S), ("created_at", _TS), ("updated_at", _TS),
)

SITE_VISITS = _struct(
    ("id", _L), ("ip_address", _S), ("user_agent", _S), ("page_visited", _S),
    ("visit_time", _TS), ("created_at", _TS),
)

BUSY_DATES = _struct(("id", _L), ("date", _D), ("reason", _S), ("created_at", _TS))

PUSH_SUBSCRIPTIONS = _struct(
    ("admin_id", _L), ("endpoint", _S), ("p256dh", _S), ("auth", _S), ("active", _I),
)

VISIT_HITS = _struct(
    ("hit_id", _L), ("received_at", _TS), ("remote_addr", _S), ("user_agent", _S), ("referer", _S),
)

BOOKING_REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("endpoint", _S), ("method", _S),
    ("content_type", _S), ("body", _S),
)

APPOINTMENT_CHANGES = _struct(("change_id", _L), ("id", _L), ("status", _S), ("changed_at", _TS))

DELIVERY_RESULTS = _struct(
    ("appointment_id", _L), ("endpoint", _S), ("http_code", _I), ("error", _S),
)

TEST_PUSH_REQUESTS = _struct(("request_id", _L), ("admin_id", _L), ("title", _S), ("body", _S))

CHAT_RECIPIENTS = _struct(("chat_id", _S))

BUSY_DATE_ADDITIONS = BUSY_DATES

TABLES = {
    "appointments": APPOINTMENTS,
    "site_visits": SITE_VISITS,
    "busy_dates": BUSY_DATES,
    "push_subscriptions": PUSH_SUBSCRIPTIONS,
    "visit_hits": VISIT_HITS,
    "booking_requests": BOOKING_REQUESTS,
    "appointment_changes": APPOINTMENT_CHANGES,
    "delivery_results": DELIVERY_RESULTS,
    "test_push_requests": TEST_PUSH_REQUESTS,
    "chat_recipients": CHAT_RECIPIENTS,
    "busy_date_additions": BUSY_DATE_ADDITIONS,
}

# Booking statuses the appointments table accepts (NULL is allowed too).
STATUSES = ("pending", "confirmed", "completed", "cancelled")

# Storage limits of the appointments table: characters per column, and
# bytes for the free-text note.
APPOINTMENT_CHAR_LIMITS = (
    ("client_name", 100), ("client_phone", 20), ("car_brand", 50),
    ("car_model", 50), ("service", 100),
)
APPOINTMENT_NOTE_BYTES = 65535
APPOINTMENT_NOT_NULL = (
    "id", "client_name", "client_phone", "car_brand", "car_model", "service", "appointment_date",
)

# Storage limits of the visit log.
VISIT_IP_CHARS = 45
VISIT_AGENT_BYTES = 65535
VISIT_PAGE_CHARS = 500

BUSY_REASON_CHARS = 200
