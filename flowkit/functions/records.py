"""Decoding message records: UTF-8 payloads, JSON objects and CSV lines.

All functions return Column expressions evaluated on the executors; a
malformed payload gives nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of an activity message and their types.
ACTIVITY_SCHEMA = "user string, action string, amount double, tags array<string>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_or_null(col) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    raw = _c(col).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def utf8_lenient(col) -> Column:
    """Bytes decoded as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def is_json_object(text) -> Column:
    """True when ``text`` parses as a JSON object (not an array, scalar, ``null`` or broken text)."""
    return F.json_object_keys(_c(text)).isNotNull()


def parse_activity(text) -> Column:
    """Struct (ok, user, action, amount, tags); fields are null unless ``ok``."""
    t = _c(text)
    ok = F.coalesce(is_json_object(t), F.lit(False))
    parsed = F.from_json(t, ACTIVITY_SCHEMA)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, parsed["user"]).alias("user"),
        F.when(ok, parsed["action"]).alias("action"),
        F.when(ok, parsed["amount"]).alias("amount"),
        F.when(ok, parsed["tags"]).alias("tags"))


# One CSV field: a double-quoted field (quotes not part of the value) or an unquoted run without commas.
_FIELD = r'(?:"([^"]*)"|([^,]*))'
_SKIP = r'(?:"[^"]*"|[^,]*)'


def csv_field_count(text) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(_c(text), r'"[^"]*"', "q")
    return F.size(F.split(unquoted, ",", -1))


def csv_field(text, index: int, exact_fields: int | None = None) -> Column:
    """The ``index``-th (0-based) CSV field of ``text``, quotes removed; null if absent.

    With ``exact_fields`` the line must hold exactly that many fields.
    """
    head = ",".join([_SKIP] * index)
    head = head + "," if index else ""
    if exact_fields is None:
        pattern = "^" + head + _FIELD + "(?:,.*)?$"
    else:
        tail = "".join("," + _SKIP for _ in range(exact_fields - index - 1))
        pattern = "^" + head + _FIELD + tail + "$"
    t = _c(text)
    matched = t.rlike(pattern)
    quoted = F.regexp_extract(t, pattern, 1)
    plain = F.regexp_extract(t, pattern, 2)
    starts_quoted = F.regexp_extract(t, "^" + head + '(")', 1) == '"'
    return F.when(matched, F.when(starts_quoted, quoted).otherwise(plain))


def strict_int(text) -> Column:
    """An optionally signed decimal integer within int range, without spaces; else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
