"""Normalising rows so Spark and DuckDB results compare as multisets."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(rows, digits: int = 6) -> list:
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def spark_rows(df, digits: int = 6) -> list:
    return rows_of(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 6) -> list:
    return rows_of(con.execute(sql).fetchall(), digits)
