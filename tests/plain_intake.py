"""A plain-Python statement of request decoding and validation, row by row.

Used only by the tests, as an independent check of the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_plus

KEYS = {
    "api": ("name", "phone", "carBrand", "carModel", "service", "date", "additionalInfo"),
    "feedback": ("client-name", "client-phone", "car-brand", "car-model", "service",
                 "booking-date", "additional-info"),
    "legacy": ("client-name", "client-phone", "car-brand", "car-model", "service-select",
               "booking-date", "additional-info"),
}
FIELDS = ("name", "phone", "car_brand", "car_model", "service", "date_text", "additional_info")
TRIM = " \t\n\r\x00\x0b"
ABSENT = object()


def _json(body):
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), True
    except (ValueError, RecursionError):
        return None, False


def _form(body):
    out = {}
    for part in body.split("&"):
        key, sep, value = part.partition("=")
        key = unquote_plus(key)
        if key == "":
            continue
        out[key] = unquote_plus(value) if sep else ""
    return out


def decode(row, profile):
    body, ctype = row["body"], row["content_type"] or ""
    bad_json = False
    doc = None
    if profile == "feedback":
        if "application/json" in ctype:
            doc, ok = _json(body)
            bad_json = not ok
            if not ok:
                doc = None
        else:
            doc = _form(body)
    else:
        doc, ok = _json(body)
        if not ok:
            doc = _form(body) if ctype.lower().startswith("application/x-www-form-urlencoded") else None
    values = {}
    for field, key in zip(FIELDS, KEYS[profile]):
        values[field] = doc.get(key, ABSENT) if isinstance(doc, dict) else ABSENT
    return values, bad_json


def text(v):
    if v is ABSENT or v is None:
        return None
    if v is True:
        return "1"
    if v is False:
        return ""
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, float):
        if v.is_integer():
            return str(int(v))  # whole floats print without a fraction
        # Shortest round-trip digits, exponent without padding: 2.5E-7.
        text = repr(v).upper()
        return re.sub(r"E([+-]?)0*(\d)", lambda m: "E" + ("-" if m.group(1) == "-" else "") + m.group(2), text)
    return str(v)


def empty(v):
    if v is ABSENT or v is None or v is False:
        return True
    if v is True:
        return False
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v == 0
    if isinstance(v, str):
        return v in ("", "0")
    return len(v) == 0


def composite(v):
    return isinstance(v, (list, dict)) and len(v) > 0


_DATE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})([ T])(\d{1,2}):(\d{2})", re.ASCII)


def parse_time(s, profile):
    m = _DATE.fullmatch(s)
    if not m or (m.group(4) == "T" and profile != "feedback"):
        return None
    y, mo, d, _, h, mi = m.groups()
    y, mo, d, h, mi = int(y), int(mo), int(d), int(h), int(mi)
    total_months = y * 12 + (mo - 1)
    base = dt.datetime(total_months // 12, total_months % 12 + 1, 1)
    return base + dt.timedelta(days=d - 1, hours=h, minutes=mi)


def validate(row, profile):
    values, bad_json = decode(row, profile)
    trimmed = {f: (text(v) or "").strip(TRIM) for f, v in values.items()}
    reason = None
    if row["method"] != "POST":
        reason = "bad_method"
    elif bad_json:
        reason = "bad_json"
    else:
        for f in FIELDS[:6]:
            raw_empty = empty(values[f])
            if raw_empty or (profile == "feedback" and trimmed[f] in ("", "0")):
                reason = "missing_" + ("date" if f == "date_text" else f)
                break
    phone_clean = re.sub(r"[^0-9+]", "", trimmed["phone"])
    when = parse_time(trimmed["date_text"], profile)
    if reason is None:
        if any(composite(v) for v in values.values()):
            reason = "bad_type"
        elif len(phone_clean) < 10:
            reason = "bad_phone"
        elif when is None:
            reason = "bad_date"
        elif when < row["received_at"]:
            reason = "past_date"
    return {"request_id": row["request_id"], "reason": reason, "name": trimmed["name"],
            "phone": trimmed["phone"] if profile == "feedback" else phone_clean,
            "car_brand": trimmed["car_brand"], "car_model": trimmed["car_model"],
            "service": trimmed["service"], "appointment_date": when,
            "additional_info": trimmed["additional_info"]}
