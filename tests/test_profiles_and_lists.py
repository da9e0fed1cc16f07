"""Profile decoding with quarantine and strict mode; list parsing; keyed reads."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickrank.schemas import ITEM_PROFILE, USER_PROFILE
from clickrank.sources import keyed
from clickrank.sources.candidates import explode_candidates, parse_list_cells
from clickrank.sources.profiles import audit_profile_cells, decode_item_profiles, decode_user_profiles


def users(spark):
    rows = [
        ("1", "92", "0", "26", "1", "-1"),
        ("2", " 10 ", "1", "3", "0", "30"),
        ("3", None, "1", "3", "0", "30"),
        ("4", "", "12.5", "3", "0", "n/a"),
        (" 5", "1", "1", "1", "1", "1"),
    ]
    return spark.createDataFrame(rows, USER_PROFILE)


def items(spark):
    base = ["3.5", "11", "1", "5481", "75", "109", "6", "4046", "3135", "0", "4051", "4051", "1"]
    rows = [
        tuple(["7617"] + base),
        tuple(["0012345"] + base),
        tuple(["x"] + base),
        tuple(["8000", "NaN?"] + base[1:]),
        tuple(["9000"] + base[:3] + ["99999999999"] + base[4:]),
    ]
    return spark.createDataFrame(rows, ITEM_PROFILE)


def test_user_decoding_and_quarantine(spark):
    d = decode_user_profiles(users(spark))
    usable = {r.uid: r for r in d.usable.collect()}
    assert set(usable) == {"1", "2", " 5"}
    assert usable["2"].ageRegistered == 10
    assert tuple(usable["1"])[1:] == (92, 0, 26, 1, -1)
    bad = {r.row_key: sorted(r.failed_columns) for r in d.quarantine.collect()}
    assert bad == {"3": ["ageRegistered"], "4": ["age", "ageRegistered", "sex"]}


def test_user_decoding_strict_names_key(spark):
    d = decode_user_profiles(users(spark), strict=True)
    with pytest.raises(PySparkException, match="row_key=3|row_key=4"):
        d.usable.collect()


def test_item_decoding(spark):
    d = decode_item_profiles(items(spark))
    got = sorted(r.itemid for r in d.usable.collect())
    assert got == [7617, 12345]
    bad = {r.row_key: r.failed_columns for r in d.quarantine.collect()}
    assert bad == {"x": ["row_key"], "8000": ["star"], "9000": ["duration"]}


def test_assembled_sample_profile(spark):
    from clickrank.operators.features import attach_features

    u = decode_user_profiles(users(spark)).usable
    i = decode_item_profiles(items(spark)).usable
    pairs = spark.createDataFrame([("1", 7617)], "uid string, itemid bigint")
    from clickrank.schemas import FEATURE_SLOTS, SLOT_SOURCES

    row = attach_features(pairs, u, i).select(*[F.col(SLOT_SOURCES[s]) for s in FEATURE_SLOTS]).first()
    assert [float(x) for x in row] == [92, 0, 26, 1, -1, 3.5, 11, 1, 5481, 75, 109, 6, 4046, 3135, 0, 4051, 4051, 1]


def test_audit_lists_each_bad_cell(spark):
    rows = audit_profile_cells(users(spark), items(spark)).collect()
    got = sorted((r.source, r.row_key, r.column_name, r.raw) for r in rows)
    assert ("user_profile", "3", "ageRegistered", None) in got
    assert ("user_profile", "4", "sex", "12.5") in got
    assert ("item_profile", "x", "row_key", "x") in got
    assert ("item_profile", "8000", "star", "NaN?") in got
    assert len([g for g in got if g[1] == "4"]) == 3


def test_parse_lists_quarantine(spark):
    table = spark.createDataFrame(
        [("1", "WrappedArray(12, 34, 12)"), ("2", "WrappedArray()"), ("3", None), ("4", "junk")],
        "row_key string, als string",
    )
    parsed = parse_list_cells(table)
    lists = {r.uid: r.itemlist for r in parsed.lists.collect()}
    assert lists == {"1": [12, 34, 12], "2": [], "3": None}
    assert [(r.row_key, r.raw) for r in parsed.quarantine.collect()] == [("4", "junk")]
    pairs = sorted((r.uid, r.itemid) for r in explode_candidates(parsed.lists).collect())
    assert pairs == [("1", 12), ("1", 12), ("1", 34)]


def keyed_table(spark):
    return spark.createDataFrame(
        [(k, f"v{k}" if k != "3" else None) for k in ["1", "10", "100", "2", "20", "3"]], "row_key string, c string"
    )


def test_key_range_is_half_open_bytes(spark):
    got = sorted(r.row_key for r in keyed.scan_key_range(keyed_table(spark), "c", "10", "20").collect())
    assert got == ["10", "100", "2"]
    assert [r.row_key for r in keyed.scan_key_range(keyed_table(spark), "c", "10", "10").collect()] == ["10"]
    assert len(keyed.scan_key_range(keyed_table(spark), "c", "", "").collect()) == 6
    got = {r.row_key: r.value for r in keyed.scan_key_range(keyed_table(spark), "c", "3", "").collect()}
    assert got == {"3": None}


def test_lookup_unknown_key_gives_empty_map(spark):
    keys = spark.createDataFrame([("1",), ("3",), ("nope",), ("1",)], "row_key string")
    got = {r.row_key: r.cells for r in keyed.lookup_keys(keys, keyed_table(spark), ["c"]).collect()}
    assert got == {"1": {"c": "v1"}, "3": {}, "nope": {}}


def test_scan_column_bytes(spark):
    got = [r.value for r in keyed.scan_column(keyed_table(spark), "c").collect()]
    assert len(got) == 6 and None in got and bytearray(b"v10") in got
