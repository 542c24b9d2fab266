"""Booking intake: decode, clean and validate raw booking requests.

Three endpoints (profiles) accept bookings with different field names and
slightly different rules:

* ``api``: JSON body, else a URL-encoded form; emptiness is tested on the
  raw value, before trimming; the stored phone is the cleaned one.
* ``feedback``: the content type decides; a JSON body that does not parse
  is ``bad_json``; emptiness is tested after trimming; the phone is passed
  on trimmed, not cleaned; the booked time may use a 'T' separator.
* ``legacy``: the ``api`` rules under the form's field names.

Validation is a few narrow projections: no shuffle, no Python.  The body
is parsed once (JSON to a ``map<string, variant>``, forms to key/value
pairs), each field is looked up once, and the rules then read plain
columns, which keeps the generated code small.  The profile is a column,
so one pass can validate a mix of endpoints, each under its own rules.
The first failing rule wins, in this order: bad_method, bad_json,
missing_<field>, bad_type, bad_phone, bad_date, past_date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.requests import (DIALECT_KEYS, FIELDS, FORM_TYPE, JSON_TYPE, PROFILES,
                                         REQUIRED, check_profile, form_keys, form_lookup_sql,
                                         form_values, json_document, variant_field_sql)
from slotwise.functions.text import phone_digits, trim_field
from slotwise.operators.ordering import flag_recent_repeat

# Rule order of validation; the first failure is the request's reason.
REASONS = ("bad_method", "bad_json") + tuple(
    "missing_" + ("date" if f == "date_text" else f) for f in REQUIRED) + (
    "bad_type", "bad_phone", "bad_date", "past_date")

MIN_PHONE_LENGTH = 10


def _allow_repeated_json_keys(df: DataFrame) -> None:
    # A JSON body that repeats a key keeps the last value, as web back ends do.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _profile_col(profile: str | None) -> Column:
    return F.lit(check_profile(profile)) if profile else F.col("endpoint")


def _key_sql(field_index: int, profile: str | None) -> str:
    """SQL for the body key of a field: a literal, or chosen by the row's profile."""
    def quoted(p):
        key = DIALECT_KEYS[p][field_index]
        assert "'" not in key and "\\" not in key
        return f"'{key}'"
    if profile:
        return quoted(profile)
    branches = " ".join(f"WHEN '{p}' THEN {quoted(p)}" for p in PROFILES)
    return f"CASE _prof {branches} END"


def _decode_stage(requests: DataFrame, profile: str | None) -> DataFrame:
    """Raw fields and flags: one parse of the body, one lookup per field.

    Adds ``_prof``; the seven fields as text; per field ``<field>__empty``
    (empty before trimming); ``bad_json``, ``is_composite`` and
    ``received_keys`` (keys of the decoded body in body order).
    """
    _allow_repeated_json_keys(requests)
    prof = _profile_col(profile)
    ctype = F.coalesce(F.col("content_type"), F.lit(""))
    s1 = requests.select("*", prof.alias("_prof"), json_document(F.col("body")).alias("_doc"))
    is_feedback = F.col("_prof") == "feedback"
    use_json = F.when(is_feedback, ctype.contains(JSON_TYPE)).otherwise(F.col("_doc").isNotNull())
    use_form = F.when(is_feedback, ~ctype.contains(JSON_TYPE)).otherwise(
        F.col("_doc").isNull() & F.lower(ctype).startswith(FORM_TYPE))
    s2 = s1.select(
        "*",
        (use_json & F.col("_doc").isNull()).alias("bad_json"),
        F.when(use_json, F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")).alias("_obj"),
        use_form.alias("_use_form"),
        F.when(use_form, form_keys(F.col("body"))).alias("_fkeys"),
        F.when(use_form, form_values(F.col("body"))).alias("_fvals"))
    lookups = []
    for i, field in enumerate(FIELDS):
        key = _key_sql(i, profile)
        lookups.append(f"try_element_at(_obj, {key}) AS _m_{field}")
        lookups.append(f"{form_lookup_sql('_fkeys', '_fvals', key)} AS _f_{field}")
    s3 = s2.select("*", *[F.expr(e) for e in lookups])
    s3 = s3.select("*", *[F.schema_of_variant(F.col(f"_m_{f}")).alias(f"_k_{f}") for f in FIELDS])
    exprs = []
    composites = []
    for field in FIELDS:
        text, empty, composite = variant_field_sql(f"_m_{field}", f"_k_{field}")
        form = f"_f_{field}"
        exprs.append(f"CASE WHEN _obj IS NOT NULL THEN {text} WHEN _use_form THEN {form} "
                     f"ELSE CAST(NULL AS STRING) END AS {field}")
        exprs.append(f"CASE WHEN _obj IS NOT NULL THEN {empty} "
                     f"WHEN _use_form THEN {form} IS NULL OR {form} IN ('', '0') ELSE true END "
                     f"AS {field}__empty")
        composites.append(f"(_obj IS NOT NULL AND {composite})")
    cols = [F.expr(e) for e in exprs]
    composite_any = F.expr(" OR ".join(composites))
    from_json = F.col("_obj").isNotNull()
    all_keys = F.coalesce(F.when(from_json, F.array_distinct(F.json_object_keys(F.col("body")))),
                          F.when(F.col("_use_form"),
                                 F.array_remove(F.array_distinct(F.col("_fkeys")), "")))
    keep = [c for c in s3.columns if not c.startswith(("_m_", "_f_", "_k_"))
            and c not in ("_doc", "_obj", "_fkeys", "_fvals", "_use_form")]
    return s3.select(*keep, *cols, composite_any.alias("is_composite"),
                     F.when(F.size(all_keys) > 0, F.array_join(all_keys, ",")).alias("received_keys"))


def decode_fields(requests: DataFrame, profile: str) -> DataFrame:
    """Decoded fields plus the flags the validation rules need, under ``profile``."""
    return _decode_stage(requests, profile).drop("_prof")


def _rows_of(requests: DataFrame, profile: str) -> DataFrame:
    check_profile(profile)
    return requests.where(F.col("endpoint") == profile) if "endpoint" in requests.columns else requests


def decode_requests(requests: DataFrame, profile: str) -> DataFrame:
    """The seven booking fields of each request of endpoint ``profile``."""
    return decode_fields(_rows_of(requests, profile), profile).select(
        "request_id", "received_at", *FIELDS, "bad_json", "is_composite")


def normalize_fields(fields: DataFrame) -> DataFrame:
    """Trim each field of space, tab, LF, CR, NUL and VT; absent becomes ''."""
    return fields.select("request_id", "received_at",
                         *[F.coalesce(trim_field(F.col(f)), F.lit("")).alias(f) for f in FIELDS])


def _missing(prof: Column) -> Column:
    """First empty required field under the row's emptiness rule."""
    out = F.lit(None).cast("string")
    for field in reversed(REQUIRED):
        empty = F.col(f"{field}__empty") | ((prof == "feedback") & F.col(f"_t_{field}").isin("", "0"))
        out = F.when(empty, F.lit(field)).otherwise(out)
    return out


def _with_trimmed(decoded: DataFrame) -> DataFrame:
    return decoded.select("*", *[F.coalesce(trim_field(F.col(f)), F.lit("")).alias(f"_t_{f}") for f in FIELDS])


def check_required(requests: DataFrame, profile: str) -> DataFrame:
    """Name of the first empty required field (NULL when all are present)."""
    staged = _with_trimmed(_decode_stage(_rows_of(requests, profile), profile))
    return staged.select("request_id", _missing(F.col("_prof")).alias("missing_field"))


def clean_phones(fields: DataFrame, min_length: int = MIN_PHONE_LENGTH) -> DataFrame:
    """Phone reduced to ASCII digits and '+', and whether it is long enough."""
    clean = phone_digits(F.coalesce(F.col("phone"), F.lit("")))
    return fields.select("request_id", clean.alias("phone_clean"),
                         (F.char_length(clean) >= int(min_length)).alias("phone_ok"))


# Date, one separator, time; the separator is checked per profile.
_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})([ T])(\d{1,2}):(\d{2})\z"


def booking_time(text: Column, profile: str | Column) -> Column:
    """Lenient parse of 'Y-M-D H:MM': out-of-range parts roll over.

    The text must match in full; the result is year-01-01 00:00 plus
    (month-1) months, (day-1) days, hours and minutes.  No match is NULL.
    The feedback profile also accepts 'T' between date and time.
    """
    prof = F.lit(profile) if isinstance(profile, str) else profile

    def part(i):
        return F.regexp_extract(text, _PATTERN, i)

    sep = part(4)
    ok = (F.coalesce(text.rlike(_PATTERN), F.lit(False))
          & ((sep == " ") | ((sep == "T") & (prof == "feedback"))))
    base = F.try_make_timestamp_ntz(part(1).cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    stamp = (base + F.make_ym_interval(F.lit(0), part(2).cast("int") - 1)
             + F.make_dt_interval(part(3).cast("int") - 1, part(5).cast("int"), part(6).cast("int"), F.lit(0)))
    return F.when(ok, stamp).cast("timestamp_ntz")


def parse_booking_times(fields: DataFrame, profile: str) -> DataFrame:
    """``appointment_date`` parsed from the trimmed ``date_text`` (NULL if unparseable)."""
    check_profile(profile)
    return fields.select("request_id", booking_time(F.col("date_text"), profile).alias("appointment_date"))


def reject_past(parsed: DataFrame) -> DataFrame:
    """Keep requests whose booked time is not before their own receive time."""
    return parsed.where(F.col("appointment_date") >= F.col("received_at")).select(
        "request_id", "received_at", "appointment_date")


VALIDATED = ("request_id", "reason", "name", "phone", "car_brand", "car_model", "service",
             "appointment_date", "additional_info")


def _validated(requests: DataFrame, profile: str | None, min_phone_length: int) -> DataFrame:
    """Staged validation under ``profile`` (or each row's endpoint when None)."""
    staged = _with_trimmed(_decode_stage(requests, profile))
    prof = F.col("_prof")
    s = staged.select(
        "*", _missing(prof).alias("_missing"),
        phone_digits(F.col("_t_phone")).alias("_phone_clean"),
        booking_time(F.col("_t_date_text"), profile if profile else prof).alias("_appt"))
    reason = (F.when(F.coalesce(F.col("method"), F.lit("")) != "POST", F.lit("bad_method"))
              .when(F.col("bad_json"), F.lit("bad_json"))
              .when(F.col("_missing").isNotNull(),
                    F.concat(F.lit("missing_"), F.when(F.col("_missing") == "date_text", F.lit("date"))
                             .otherwise(F.col("_missing"))))
              .when(F.col("is_composite"), F.lit("bad_type"))
              .when(F.char_length("_phone_clean") < int(min_phone_length), F.lit("bad_phone"))
              .when(F.col("_appt").isNull(), F.lit("bad_date"))
              .when(F.col("_appt") < F.col("received_at"), F.lit("past_date")))
    phone = F.when(prof == "feedback", F.col("_t_phone")).otherwise(F.col("_phone_clean"))
    return s.select(
        "*", reason.alias("reason"),
        F.col("_t_name").alias("v_name"), phone.alias("v_phone"),
        F.col("_t_car_brand").alias("v_car_brand"), F.col("_t_car_model").alias("v_car_model"),
        F.col("_t_service").alias("v_service"), F.col("_appt").alias("v_appointment_date"),
        F.col("_t_additional_info").alias("v_additional_info"))


def validate_bookings(requests: DataFrame, profile: str,
                      min_phone_length: int = MIN_PHONE_LENGTH,
                      keep_extra: bool = False) -> DataFrame:
    """Every request of endpoint ``profile`` with its first failure (``reason``).

    Accepted requests have a NULL reason.  Field columns are filled for
    every row: trimmed texts, the phone (cleaned for api and legacy,
    trimmed for feedback) and the parsed ``appointment_date``.  With
    ``keep_extra`` the raw request columns and ``received_keys`` stay too.
    """
    rows = _rows_of(requests, profile)
    v = _validated(rows, profile, min_phone_length)
    cols = [F.col("request_id"), F.col("reason")] + [F.col(f"v_{c}").alias(c) for c in VALIDATED[2:]]
    if keep_extra:
        cols += [F.col("received_keys")] + [F.col(c) for c in rows.columns if c not in VALIDATED]
    return v.select(*cols)


def accepted(validated: DataFrame) -> DataFrame:
    """The rows of ``validate_bookings`` without a ``reason``.

    A filter would be applied before the fields are decoded, and decode the
    body again for every rule. Rows from a generator are decoded once.
    """
    kept = F.when(F.col("reason").isNull(), F.array(F.struct("*")))
    return validated.select(F.explode(kept).alias("kept")).select("kept.*")


def intake_rejection_summary(requests: DataFrame) -> DataFrame:
    """Requests per endpoint, receive day and outcome (reason or 'accepted').

    One scan: each row is validated under the profile its endpoint names,
    then one grouped count that combines map-side before the shuffle.
    Rows naming no known endpoint are kept as outcome 'unknown_endpoint',
    so the counts add up to the table's row count.
    """
    known = F.col("endpoint").isin(*PROFILES)
    v = _validated(requests, None, MIN_PHONE_LENGTH)
    outcome = F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_endpoint")).otherwise(
        F.coalesce(F.col("reason"), F.lit("accepted")))
    return (v.select("endpoint", F.to_date("received_at").alias("day"), outcome.alias("outcome"))
            .groupBy("endpoint", "day", "outcome").agg(F.count(F.lit(1)).alias("requests")))


def duplicate_submissions(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Requests that repeat the endpoint and body of an earlier request
    received at most ``within_seconds`` before (earlier: smaller
    (received_at, request_id)).

    Built on ``flag_recent_repeat``, which needs no per-body window and
    pairs no rows, so a body sent very often never lands in one task.
    Bodies are compared by their SHA-256 digest.
    """
    keyed = requests.select("request_id", "endpoint", "received_at",
                            F.sha2(F.col("body"), 256).alias("_digest"))
    flagged = flag_recent_repeat(keyed, ["endpoint", "_digest"], "received_at", "request_id",
                                 within_seconds, "_repeat")
    return flagged.where(F.col("_repeat")).select("request_id", "endpoint", "received_at")
