"""Text expressions: trimming, phone cleaning, HTML escaping, collation."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a request field: space, tab, line
# feed, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# Collation under which stored names compare equal: ignores case, accents
# and trailing spaces.
CI_COLLATION = "UNICODE_CI_AI_RTRIM"


def trim_field(col: Column) -> Column:
    return F.btrim(col, F.lit(TRIM_CHARS))


def ci_key(col: Column) -> Column:
    """Grouping / distinct key comparing case-, accent- and trailing-space-blind."""
    return F.collate(col, CI_COLLATION)


def binary(col: Column) -> Column:
    """Back to code-point comparison (for labels such as the smallest spelling)."""
    return F.collate(col, "UTF8_BINARY")


def phone_digits(col: Column) -> Column:
    """Keep ASCII digits and '+', in order."""
    return F.regexp_replace(col, r"[^0-9+]", "")


def digits(col: Column) -> Column:
    """Keep ASCII digits only: what tells one customer's phone from another's."""
    return F.regexp_replace(col, "[^0-9]", "")


def keyed_digest(col: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, as 40 letters; NULL stays NULL.

    Only who knows the secret can tell which text a value stands for, even
    if all texts can be listed.  The result holds no digit, so no phone can
    show in it by chance.  The padded secret is part of the query plan:
    treat plans and event logs as secret too.
    """
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(col, "UTF-8")), 256))), 256)
    return F.translate(F.substr(digest, F.lit(1), F.lit(40)), "0123456789", "ghijklmnop")


def html_escape(col: Column) -> Column:
    """Escape &, <, >, double and single quotes (ampersand first)."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def line_breaks_to_br(col: Column) -> Column:
    """Insert '<br />' before each CRLF, LF or CR, keeping the break."""
    return F.regexp_replace(col, r"(\r\n|\n|\r)", "<br />$1")


def char_length(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


def byte_length(col: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(col)
