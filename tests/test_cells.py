"""Cell decoding, list text and key expressions on hand-built rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrank.functions import cells as C


def one_col(spark, values, name="c", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_int_cells(spark):
    values = ["5", "+5", "-1", " 12 ", "12.5", "99999999999", "n/a", "", None, "2147483647", "-2147483648", "2147483648"]
    got = [r[0] for r in one_col(spark, values).select(C.decode_int("c")).collect()]
    assert got == [5, 5, -1, 12, None, None, None, None, None, 2147483647, -2147483648, None]


def test_item_keys(spark):
    values = ["0012345", "12345", " 10003", "x", "", "NULL", "-5", None, "99999999999999999999"]
    got = [r[0] for r in one_col(spark, values).select(C.decode_bigint_key("c")).collect()]
    assert got == [12345, 12345, 10003, None, None, None, None, None, None]


def test_float_cells(spark):
    values = ["3.5", " 7 ", "NaN?", "", None, "1e5", ".5", "abc"]
    got = [r[0] for r in one_col(spark, values).select(C.decode_float("c")).collect()]
    assert got == [3.5, 7.0, None, None, None, None, 0.5, None]


def test_list_cells(spark):
    values = [
        "WrappedArray(12, 34, -1)",
        "WrappedArray()",
        None,
        "junk",
        "List(1, 2)",
        "WrappedArray(1,,2)",
        "WrappedArray(1, a)",
        "WrappedArray(12",
        "WrappedArray( )",
        "WrappedArray(99999999999999999999)",
        "WrappedArray(12, 12)",
    ]
    rows = one_col(spark, values).select(C.is_list_cell("c").alias("ok"), C.parse_list("c").alias("l")).collect()
    oks = [r.ok for r in rows]
    assert oks == [True, True, None, False, False, False, False, False, False, False, True]
    assert rows[0].l == [12, 34, -1]
    assert rows[1].l == []
    assert rows[2].l is None
    assert rows[10].l == [12, 12]


def test_long_list_cell_does_not_overflow(spark):
    cell = "WrappedArray(" + ", ".join(str(i) for i in range(5000)) + ")"
    row = one_col(spark, [cell]).select(C.is_list_cell("c").alias("ok"), F.size(C.parse_list("c")).alias("n")).first()
    assert row.ok and row.n == 5000


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), max_size=30))
def test_list_round_trip(spark, items):
    df = spark.createDataFrame([(items,)], "l array<bigint>")
    back = df.select(C.format_list("l").alias("t")).select(C.is_list_cell("t").alias("ok"), C.parse_list("t").alias("l"))
    row = back.first()
    assert row.ok is True
    assert row.l == items


def test_int_key_bytes(spark):
    df = one_col(spark, [3, -1, 224255], "k", "bigint")
    got = [r[0] for r in df.select(F.hex(C.int_key_bytes("k"))).collect()]
    assert got == ["00000003", "FFFFFFFF", "00036BFF"]


def test_salted_key(spark):
    df = one_col(spark, ["224255"])
    assert df.select(C.salted_key(1_600_000_000_000, "c")).first()[0] == "290f3ba1481e319f20f7aaf46906bb31"


def test_click_label(spark):
    df = one_col(spark, [239, 240, 241, None, -1], "d", "int")
    got = [r[0] for r in df.select(C.click_label("d", 240)).collect()]
    assert got == [0, 0, 1, None, 0]


def test_utc_day_ignores_session_zone(spark):
    import datetime

    ts = datetime.datetime(2026, 11, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = df.select(C.utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == datetime.date(2026, 11, 1)
