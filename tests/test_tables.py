"""Declared-schema reads: widening allowed, missing or lossy columns fail by name."""

from __future__ import annotations

import datetime

import pytest

from clickrank.schemas import ACTION_LOG
from clickrank.sources.tables import SchemaMismatch, conform

T = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)


def test_widening_and_extra_columns(spark):
    df = spark.createDataFrame(
        [(1, "A", 5, T, T, "x")],
        "member_id int, parent_asset_id string, play_duration int, action_time timestamp, ingest_time timestamp, extra string",
    )
    out = conform(df, ACTION_LOG)
    assert out.columns == [f.name for f in ACTION_LOG.fields]
    assert dict(out.dtypes)["member_id"] == "bigint"


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "A", 5, T)], "member_id bigint, parent_asset_id string, play_duration int, action_time timestamp")
    with pytest.raises(SchemaMismatch, match="ingest_time"):
        conform(df, ACTION_LOG)


def test_lossy_type_is_named(spark):
    df = spark.createDataFrame(
        [(1, "A", "5", T, T)],
        "member_id bigint, parent_asset_id string, play_duration string, action_time timestamp, ingest_time timestamp",
    )
    with pytest.raises(SchemaMismatch, match="play_duration"):
        conform(df, ACTION_LOG)
    df2 = spark.createDataFrame(
        [(1.0, "A", 5, T, T)],
        "member_id double, parent_asset_id string, play_duration int, action_time timestamp, ingest_time timestamp",
    )
    with pytest.raises(SchemaMismatch, match="member_id"):
        conform(df2, ACTION_LOG)
