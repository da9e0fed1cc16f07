"""Column expressions for stored cell text: decoding, list cells and keys.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.schemas import LIST_PREFIX, LIST_SEPARATOR, LIST_SUFFIX

# An integer cell after trimming spaces: optional sign, then digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# An item key after trimming spaces: digits only, leading zeros allowed.
UNSIGNED_DIGITS = r"^[0-9]+\z"
# A decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# One list element: an optionally signed integer with optional spaces around.
LIST_ELEMENT_TOKEN = r" *[+-]?[0-9]+ *"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing spaces (only U+0020)."""
    return F.trim(_col(c))


def decode_int(c) -> Column:
    """Decoded 32-bit integer of an integer cell, NULL when it does not decode.

    A cell decodes when, trimmed of spaces, it is an optional sign and
    decimal digits whose value fits a signed 32-bit integer.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("decimal(38,0)").try_cast("int")).cast("int")


def decode_bigint_key(c) -> Column:
    """Decoded 64-bit item key: trimmed digits (leading zeros allowed)."""
    t = trim_spaces(c)
    return F.when(t.rlike(UNSIGNED_DIGITS), t.try_cast("decimal(38,0)").try_cast("bigint")).cast("bigint")


def decode_float(c) -> Column:
    """Decoded float of a decimal cell; NULL unless trimmed text is a finite number."""
    t = trim_spaces(c)
    v = t.try_cast("double")
    ok = t.rlike(DECIMAL_NUMBER) & v.isNotNull() & (F.abs(v) <= F.lit(3.4028234663852886e38))
    return F.when(ok, v.cast("float")).cast("float")


def _list_body(cell: Column) -> Column:
    """Text between ``WrappedArray(`` and the final ``)``; NULL unless both are there."""
    n = F.length(cell)
    framed = cell.startswith(LIST_PREFIX) & cell.endswith(LIST_SUFFIX) & (n >= len(LIST_PREFIX) + len(LIST_SUFFIX))
    return F.when(framed, cell.substr(F.lit(len(LIST_PREFIX) + 1), n - F.lit(len(LIST_PREFIX) + len(LIST_SUFFIX))))


def is_list_cell(c) -> Column:
    """True when a list cell is well-formed and every element fits 64 bits.

    Well-formed: exactly the prefix, zero or more optionally signed integers
    separated by commas (spaces allowed around each), then ``)``. Each
    element is replaced by a marker (which the cell itself may not hold) and the markers must then be separated
    by single commas; this avoids a regex that repeats a group per element
    (which recurses once per element and overflows on long lists) and keeps
    the check inside generated code. Only a cell holding a run of 19 or more
    digits needs the per-element range check. NULL for an absent cell.
    """
    cell = _col(c)
    body = _list_body(cell)
    marked = F.regexp_replace(body, LIST_ELEMENT_TOKEN, "#")
    shape_ok = (body == F.lit("")) | (F.regexp_replace(marked, "#,", "") == F.lit("#"))
    long_digits = body.rlike("[0-9]{19}")
    fits = F.when(
        long_digits,
        F.forall(F.split(body, ","), lambda x: F.trim(x).try_cast("bigint").isNotNull()),
    ).otherwise(F.lit(True))
    return F.when(cell.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(body.isNotNull() & ~body.contains("#") & shape_ok & fits, F.lit(False))
    )


def parse_list(c) -> Column:
    """Elements of a well-formed list cell as ``array<bigint>``, in stored order.

    Only meaningful where :func:`is_list_cell` is true; ``WrappedArray()``
    gives an empty array and an absent cell NULL.
    """
    cell = _col(c)
    body = _list_body(cell)
    items = F.split(F.regexp_replace(body, " ", ""), ",").try_cast("array<bigint>")
    return F.when(cell.isNull(), F.lit(None).cast("array<bigint>")).otherwise(
        F.when(body == F.lit(""), F.array().cast("array<bigint>")).otherwise(items)
    )


def format_list(c) -> Column:
    """Stored text of an id list: ``WrappedArray(12, 34)``; empty gives ``WrappedArray()``."""
    arr = _col(c)
    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(LIST_PREFIX), F.array_join(arr.cast("array<string>"), LIST_SEPARATOR), F.lit(LIST_SUFFIX))
    )


def int_key_bytes(c) -> Column:
    """Low 32 bits of an integer as 4 big-endian bytes (3 → 00000003, -1 → FFFFFFFF)."""
    v = _col(c).cast("bigint")
    return F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(4294967295))), 8, "0"))


def salted_key(run_millis: int, *parts) -> Column:
    """Lower-case hex MD5 of ``"<run_millis>:<part1>:<part2>..."`` as UTF-8."""
    return F.md5(F.concat_ws(":", F.lit(str(int(run_millis))), *[_col(p).cast("string") for p in parts]))


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def click_label(duration, threshold: int) -> Column:
    """1 when the play lasted longer than ``threshold`` seconds, 0 otherwise, NULL if unknown."""
    d = _col(duration)
    return F.when(d.isNull(), F.lit(None).cast("int")).otherwise((d > F.lit(threshold)).cast("int"))
