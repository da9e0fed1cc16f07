"""Keyed-table merges, binary keys and salted keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.operators import sinks


def target(spark):
    return spark.createDataFrame(
        [("1", "a", "x"), ("2", None, "y"), ("3", "c", None)], "row_key string, als string, hot string"
    )


def test_merge_changes_only_named_cells(spark):
    update = spark.createDataFrame([("2", "B"), ("9", "N")], "row_key string, als string")
    got = {r.row_key: (r.als, r.hot) for r in sinks.merge_cells(target(spark), update).collect()}
    assert got == {"1": ("a", "x"), "2": ("B", "y"), "3": ("c", None), "9": ("N", None)}


def test_merge_adds_new_cell_column(spark):
    update = spark.createDataFrame([("1", "H")], "row_key string, history string")
    got = {r.row_key: tuple(r) for r in sinks.merge_cells(target(spark), update).collect()}
    assert got["1"] == ("1", "a", "x", "H") and got["2"] == ("2", None, "y", None)


def test_merge_is_idempotent(spark):
    update = spark.createDataFrame([("2", "B"), ("9", "N")], "row_key string, als string")
    once = sinks.merge_cells(target(spark), update)
    twice = sinks.merge_cells(once, update)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_merge_rejects_repeated_key(spark):
    update = spark.createDataFrame([("2", "B"), ("2", "C")], "row_key string, als string")
    with pytest.raises(PySparkException, match="twice: 2"):
        sinks.merge_cells(target(spark), update).collect()


def test_int_keys_and_collisions(spark):
    update = spark.createDataFrame([("3", "a"), ("-1", "b"), ("224255", "c")], "row_key string, als string")
    got = sorted((r[0], r[1]) for r in sinks.int_keyed(update).select(F.hex("row_key"), "als").collect())
    assert got == [("00000003", "a"), ("00036BFF", "c"), ("FFFFFFFF", "b")]
    clash = spark.createDataFrame([("1", "a"), ("4294967297", "b")], "row_key string, als string")
    with pytest.raises(PySparkException, match="collide"):
        sinks.int_keyed(clash).collect()
    junk = spark.createDataFrame([("x1", "a")], "row_key string, als string")
    with pytest.raises(PySparkException, match="not an integer: x1"):
        sinks.int_keyed(junk).collect()


def test_salted_keys_repeat_for_one_run(spark):
    t = spark.createDataFrame([("224255", "a")], "row_key string, als string")
    a = sinks.salt_keys(t, 1_600_000_000_000, ["row_key"], "source_key").first()
    b = sinks.salt_keys(t, 1_600_000_000_000, ["row_key"], "source_key").first()
    assert a == b and a.row_key == "290f3ba1481e319f20f7aaf46906bb31" and a.source_key == "224255"


def test_write_keyed_refuses_existing_path(spark, scratch_dir):
    path = scratch_dir + "/t"
    sinks.write_keyed(target(spark), path)
    with pytest.raises(Exception):
        sinks.write_keyed(target(spark), path)
