"""Decoding of raw booking-request bodies into typed field values.

A body is a JSON object or a URL-encoded form.  JSON goes through
Spark's variant type, which keeps the JSON type of every member, so the
rules that depend on it (``false`` and ``0`` count as empty, arrays are a
type error) are plain expressions.  Forms are split into aligned arrays of
decoded keys and values; a repeated key keeps its last value, found by
its first position in the reversed key array.  Everything
stays inside the JVM, one projection per row, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven booking fields under their neutral names.
FIELDS = ("name", "phone", "car_brand", "car_model", "service", "date_text", "additional_info")
REQUIRED = FIELDS[:6]

# Body key of each neutral field, per endpoint dialect (order as FIELDS).
DIALECT_KEYS = {
    "api": ("name", "phone", "carBrand", "carModel", "service", "date", "additionalInfo"),
    "feedback": ("client-name", "client-phone", "car-brand", "car-model", "service",
                 "booking-date", "additional-info"),
    "legacy": ("client-name", "client-phone", "car-brand", "car-model", "service-select",
               "booking-date", "additional-info"),
}

PROFILES = tuple(DIALECT_KEYS)

FORM_TYPE = "application/x-www-form-urlencoded"
JSON_TYPE = "application/json"


def check_profile(profile: str) -> str:
    if profile not in DIALECT_KEYS:
        raise ValueError(f"unknown profile {profile!r}; expected one of {', '.join(PROFILES)}")
    return profile


def _url_decode(col: Column) -> Column:
    # A '%' not followed by two hex digits is kept literally; an escape that
    # is not valid UTF-8 leaves the text as sent (with '+' as space).
    return F.coalesce(F.try_url_decode(F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25")),
                      F.replace(col, F.lit("+"), F.lit(" ")))


def json_document(body: Column) -> Column:
    """The body as a variant if it is one whole JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows.  So
    the body is also read as a member of an object: only if it is a single
    value does that object have exactly the two members written here.  A body
    that closes this object itself cannot also be the one element of an array.
    """
    wrapped = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit(',"z":0}')))
    elements = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.when((wrapped == F.array(F.lit("v"), F.lit("z"))) & (elements == 1), F.try_parse_json(body))


def form_keys(body: Column) -> Column:
    """Decoded keys of a URL-encoded form, in body order ('' for empty keys)."""
    return F.transform(F.split(body, "&"), lambda p: _url_decode(F.substring_index(p, "=", 1)))


def form_values(body: Column) -> Column:
    """Decoded values, aligned with ``form_keys`` ('' when a pair has no '=')."""
    return F.transform(F.split(body, "&"), lambda p: F.when(
        F.instr(p, "=") > 0, _url_decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")))


def form_lookup_sql(keys: str, values: str, key: str) -> str:
    """SQL for the value of the last pair named ``key`` (NULL when absent),
    without a lambda: the last occurrence is the first one in the reversed
    key array.  ``keys`` and ``values`` name aligned array columns; ``key``
    is a SQL expression."""
    from_end = f"array_position(reverse({keys}), {key})"
    return (f"CASE WHEN {from_end} > 0 THEN element_at({values}, CAST(size({keys}) - {from_end} + 1 AS INT)) "
            f"END")


def variant_field_sql(member: str, kind: str) -> tuple[str, str, str]:
    """SQL for (text, raw_empty, composite) of one JSON member column.

    ``member`` names a variant column and ``kind`` its ``schema_of_variant``.
    text: strings unquoted, numbers as decimal text (whole numbers without
    a fraction), true as '1', false as '', arrays and objects as JSON
    text, null and absent as NULL.
    raw_empty: absent, null, false, numeric zero, '', '0', [] or {}.
    composite: a non-empty array or object.
    Written as SQL text so the whole expression reaches the JVM at once.
    """
    m, k = member, kind
    nested = f"({k} LIKE 'ARRAY%' OR {k} LIKE 'OBJECT%')"
    number = f"({k} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {k} LIKE 'DECIMAL%')"
    as_bool = f"try_variant_get({m}, '$', 'boolean')"
    as_double = f"try_variant_get({m}, '$', 'double')"
    as_text = f"try_variant_get({m}, '$', 'string')"
    text = (f"CASE WHEN {m} IS NULL OR {k} = 'VOID' THEN CAST(NULL AS STRING) "
            f"WHEN {k} = 'BOOLEAN' THEN CASE WHEN {as_bool} THEN '1' ELSE '' END "
            f"WHEN {nested} THEN to_json({m}) "
            # Whole floating-point numbers print without a fraction ("1e5" -> "100000").
            f"WHEN {k} = 'DOUBLE' AND {as_double} = rint({as_double}) "
            f"THEN format_string('%.0f', {as_double}) "
            f"ELSE {as_text} END")
    empty = (f"coalesce({m} IS NULL OR {k} = 'VOID' "
             f"OR ({k} = 'BOOLEAN' AND NOT {as_bool}) "
             f"OR ({number} AND {as_double} = 0) "
             f"OR ({k} = 'STRING' AND {as_text} IN ('', '0')) "
             f"OR ({nested} AND to_json({m}) IN ('[]', '{{}}')), true)")
    composite = f"coalesce({nested} AND to_json({m}) NOT IN ('[]', '{{}}'), false)"
    return text, empty, composite
