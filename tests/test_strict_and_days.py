"""Strict candidate enrichment and day-partitioned training output."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clickrank.functions.cells import utc_day
from clickrank.operators import features as feat
from clickrank.operators import sinks
from clickrank.plans import log_reports, rerank
from clickrank.schemas import ITEM_PROFILE, USER_PROFILE
from clickrank.sources.profiles import decode_item_profiles, decode_user_profiles

from .helpers import spark_rows

ITEM_CELLS = ["3.5", "11", "1", "5481", "75", "109", "6", "4046", "3135", "0", "4051", "4051", "1"]


def profiles(spark):
    users = decode_user_profiles(
        spark.createDataFrame([("1", "92", "0", "26", "1", "-1"), ("2", "5", "1", "3", "0", "30")], USER_PROFILE)
    ).usable
    items = decode_item_profiles(
        spark.createDataFrame([tuple(["10"] + ITEM_CELLS), tuple(["20"] + ITEM_CELLS)], ITEM_PROFILE)
    ).usable
    return users, items


def test_strict_enrichment_equals_plain_when_all_profiles_exist(spark):
    users, items = profiles(spark)
    lists = spark.createDataFrame([("1", [10, 20, 10]), ("2", [20]), ("3", None)], "uid string, itemlist array<bigint>")
    strict = feat.enrich_candidates_strict(lists, users, items)
    plain = feat.build_candidate_features(lists, users, items)
    assert spark_rows(strict) == spark_rows(plain)
    assert strict.count() == 4


@pytest.mark.parametrize(
    "lists,needle",
    [
        ([("1", [10, 99])], "uid=1 itemid=99 (item profile)"),
        ([("7", [10])], "uid=7 itemid=10 (member profile)"),
        ([("-1", [20])], "uid=-1 itemid=20"),
    ],
)
def test_strict_enrichment_names_missing_profile(spark, lists, needle):
    users, items = profiles(spark)
    df = spark.createDataFrame(lists, "uid string, itemlist array<bigint>")
    with pytest.raises(PySparkException, match=needle.replace("(", r"\(").replace(")", r"\)")):
        feat.enrich_candidates_strict(df, users, items).collect()


def test_rerunning_one_day_replaces_only_that_day(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "by_day")
    first = log_reports.training_set_by_day(spark, small_dir, output=out)
    first_rows = spark_rows(first)
    days = sorted(r.day for r in first.select("day").distinct().collect())
    assert len(days) > 2
    before = log_reports.day_folders(spark, out)
    assert set(before) == {f"day={d}" for d in days}
    rerun = log_reports.training_set_by_day(spark, small_dir, output=out, days=[days[1]])
    after = log_reports.day_folders(spark, out)
    assert {d for d in before if after[d] != before[d]} == {f"day={days[1]}"}
    assert spark_rows(rerun) == first_rows
    union = rerun.drop("day")
    assert spark_rows(union) == spark_rows(rerank.build_training_set(spark, small_dir))


def test_rerunning_days_that_lost_their_rows_empties_them(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "by_day")
    first = spark_rows(log_reports.training_set_by_day(spark, small_dir, output=out))
    days = sorted({row[0] for row in first})
    cut = f"{scratch_dir}/inputs"
    os.mkdir(cut)
    for name in ("video_content", "user_profile", "item_profile"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{cut}/{name}.parquet")
    log = spark.read.parquet(f"{small_dir}/user_action.parquet")
    log.where(~utc_day("action_time").isin(days[1:3])).write.parquet(f"{cut}/user_action.parquet")
    found = spark_rows(log_reports.training_set_by_day(spark, cut, output=out, days=days[1:3]))
    assert found == [row for row in first if row[0] not in days[1:3]]


def test_a_day_rerun_reads_its_days_only(spark, small_dir, scratch_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(log_reports, "read_training_days", lambda spark, out, schema: None)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: (plans.append(self._df), write(self, path, *a, **k))[1])
    log_reports.training_set_by_day(spark, small_dir, output=scratch_dir, days=[datetime.date(2026, 11, 3)])
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plans[-1]._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "user_action.parquet" in line)
    assert "GreaterThanOrEqual(action_time" in scan and "LessThanOrEqual(action_time" in scan


def test_a_stopped_publish_is_repeated_with_the_same_output(spark, small_dir, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "published")
    write = sinks.write_keyed

    def stopped(df, path):
        write(df.limit(3), path)
        os.remove(f"{path}/_SUCCESS")  # as a run that is stopped during its last write leaves it
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "write_keyed", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        rerank.offline_rerank(spark, small_dir, output=out)
    with pytest.raises(FileNotFoundError, match="no finished copy"):
        rerank.read_published(spark, out)
    monkeypatch.setattr(sinks, "write_keyed", write)
    again = spark_rows(rerank.offline_rerank(spark, small_dir, output=out))
    assert again == spark_rows(rerank.read_published(spark, out)) == spark_rows(rerank.offline_rerank(spark, small_dir))
    shorter = spark_rows(rerank.publish_top_k_lists(spark, small_dir, k=1, output=out))
    assert shorter != again and spark_rows(rerank.read_published(spark, out)) == shorter


def test_training_rows_drop_anonymous_and_unlabelled(spark, small_dir):
    rows = rerank.build_training_set(spark, small_dir)
    assert rows.where(F.col("uid") == "-1").count() == 0
    assert rows.where(F.col("label").isNull()).count() == 0


def test_member_filter_keeps_only_identified_members(spark):
    t = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame(
        [(-1, "A", 300, t, t), (None, "A", 300, t, t), (0, "A", 300, t, t)],
        "member_id bigint, parent_asset_id string, play_duration int, action_time timestamp, ingest_time timestamp",
    )
    assert [r.member_id for r in feat.known_members(log).collect()] == [0]
    catalogue = spark.createDataFrame([(7, "A", "t"), (8, "A", "t2"), (9, "a", "t3")], "id bigint, asset_id string, title string")
    labelled = sorted((r.uid, r.itemid, r.click) for r in feat.label_plays(log, catalogue).collect())
    assert labelled == [("0", 7, 1), ("0", 8, 1)]


def test_outputs_go_under_the_checkpoint_folder(spark, small_dir):
    from clickrank.workspace import checkpoint_root, new_location

    root = checkpoint_root(spark)
    a, b = new_location(spark, "t"), new_location(spark, "t")
    assert a.startswith(root.rstrip("/")) and a != b
    published = rerank.offline_rerank(spark, small_dir)
    assert root.rstrip("/").replace("file:", "") in published.inputFiles()[0].replace("file:", "")


def test_rerun_yields_the_same_published_table(spark, small_dir):
    first = sorted(map(tuple, rerank.offline_rerank(spark, small_dir).collect()))
    second = sorted(map(tuple, rerank.offline_rerank(spark, small_dir).collect()))
    assert first == second
    stored = {r.row_key: r.after_lr for r in spark.read.parquet(f"{small_dir}/recall_result.parquet").collect()}
    merged = dict(first)
    assert set(stored) <= set(merged)
