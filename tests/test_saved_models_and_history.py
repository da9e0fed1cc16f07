"""Saved models, later plays, salted merges and the history of published lists."""

from __future__ import annotations

import datetime
import os

import pytest

from clickrank.plans import keyed_jobs, list_history, rerank, saved_models
from clickrank.plans.impression_reports import label_shown_videos
from clickrank.streaming import jobs as streaming_jobs

DAY = datetime.date(2026, 12, 2)


def test_shown_videos_are_clicked_within_the_window_only(spark):
    at = datetime.datetime(2026, 12, 1, 10, 20)
    minute = datetime.timedelta(minutes=1)
    shown = spark.createDataFrame(
        [(1, 7, "tv", at, [5, None, 6, 5]), (2, -1, "tv", at, [5]), (3, None, "tv", at, [5]), (4, 7, None, at, None), (5, 7, "tv", at, [8, 9])],
        "screen_id bigint, member_id bigint, device string, shown_at timestamp, items array<bigint>",
    )
    clicks = spark.createDataFrame(
        [("7", 5, at + 30 * minute), ("7", 5, at + 5 * minute), ("7", 6, at - minute), ("7", 8, at), ("7", 9, at + 31 * minute)],
        "uid string, itemid bigint, action_time timestamp",
    )
    rows = label_shown_videos(shown, clicks).select("screen_id", "position", "itemid", "label").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 5, 1), (1, 3, 6, 0), (1, 4, 5, 1), (5, 1, 8, 1), (5, 2, 9, 0)]


def test_auc_within_members(spark):
    rows = [("a", 1.0, 0), ("a", 2.0, 1), ("a", 2.0, 0), ("b", 1.0, 1), ("c", 3.0, 1), ("c", 4.0, 0)]
    found = saved_models.auc_within_members(spark.createDataFrame(rows, "uid string, margin double, label int")).collect()
    assert {r.uid: (r["rows"], r.auc) for r in found} == {"a": (3, 0.75), "c": (2, 0.0)}


def test_reports_on_models(spark, small_dir):
    drift = {r.feature: r for r in saved_models.model_drift_report(spark, small_dir).collect()}
    assert len(drift) == 19 and 0 < drift["auc"].previous < 1
    later = saved_models.evaluate_on_later_plays(spark, small_dir).first()
    assert later.train_rows + later.test_rows == rerank.build_training_set(spark, small_dir).count()
    assert 0 < later.auc < 1 and 0 < later.member_auc < 1


def test_a_missing_model_publishes_nothing(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    with pytest.raises(Exception, match="nowhere"):
        saved_models.rerank_with_saved_model(spark, small_dir, os.path.join(scratch_dir, "nowhere"), output=out)
    assert not os.path.exists(out)


def test_salted_merge_holds_each_pair_once(spark, small_dir):
    rows = rerank.merge_salted_scores(spark, small_dir).select("row_key", "uid", "itemid", "strategy").collect()
    assert len({r.row_key for r in rows}) == len({(r.uid, r.itemid) for r in rows}) == len(rows)
    main = {(r.uid, r.itemid) for r in rerank.build_candidate_features(spark, small_dir).select("uid", "itemid").collect()}
    assert {(r.uid, r.itemid) for r in rows if r.strategy == "als"} == main and {r.strategy for r in rows} == {"als", "hot"}


def test_member_ids_that_share_a_key_fail(spark, scratch_dir):
    rows = [(3, 1, "similar"), (3 + (1 << 32), 1, "fresh")]
    spark.createDataFrame(rows, "member_id bigint, itemid bigint, strategy string").write.parquet(f"{scratch_dir}/candidate_pairs.parquet")
    with pytest.raises(ValueError, match="3 and 4294967299"):
        keyed_jobs.publish_int_key_candidates(spark, scratch_dir)


def test_ranks_are_the_same_with_the_hot_member_split(spark, small_dir):
    ranks = [sorted(map(tuple, rerank.rank_candidate_pairs(spark, small_dir, hot_min_rows=n).select("uid", "itemid", "rank").collect())) for n in (10, 10**9)]
    assert ranks[0] == ranks[1] and ranks[0]


def test_history_replaces_restores_and_compares(spark, scratch_dir):
    def table(**cells):
        return spark.createDataFrame(list(cells.items()), "row_key string, after_lr string")

    history, before = f"{scratch_dir}/history", DAY - datetime.timedelta(days=1)
    list_history.add_version(table(a="1", b=None, c="3"), history, before)
    list_history.add_version(table(z="9"), history, DAY)
    list_history.add_version(table(a="2", b=None, d="4"), history, DAY)
    assert list_history.read_history(spark, history).count() == 6
    assert tuple(list_history.compare_versions(spark, history, before, DAY).first()) == (1, 1, 1, 1)
    list_history.add_version(table(a="1").limit(0), history, DAY)
    assert {r.run_date for r in list_history.read_history(spark, history).collect()} == {before}
    restored = list_history.restore_version(spark, history, before).collect()
    assert {r.row_key: r.after_lr for r in restored} == {"a": "1", "b": None, "c": "3"}
    with pytest.raises(ValueError, match="no version"):
        list_history.restore_version(spark, history, datetime.date(2000, 1, 1))


def test_the_last_of_two_lists_in_a_batch_wins(spark, small_dir, scratch_dir):
    scored = rerank.build_candidate_features(spark, small_dir).select("uid", "itemid")
    member = scored.first().uid
    one, two = [r.itemid for r in scored.where(f"uid = '{member}'").select("itemid").distinct().orderBy("itemid").limit(2).collect()]
    lists = [("bad", "List(1)", None), (member, f"WrappedArray({one})", None), (member, f"WrappedArray({two})", None), (member, "WrappedArray()", None)]
    spark.createDataFrame(lists, "row_key string, als string, hot string").coalesce(1).write.parquet(f"{scratch_dir}/lists")
    out = f"{scratch_dir}/published"
    stored = spark.read.parquet(f"{small_dir}/recall_result.parquet")
    stored.limit(5).write.parquet(f"{out}/batch_id=-1")
    os.remove(f"{out}/batch_id=-1/_SUCCESS")  # as a first write that was cut off leaves it
    published = streaming_jobs.stream_rerank_new_candidates(spark, small_dir, out, source=f"{scratch_dir}/lists").collect()
    assert {r.row_key: r.after_lr for r in published}[member] == f"WrappedArray({two})"
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{out}-quarantine").collect()] == [("bad", "List(1)")]
    assert {r.row_key for r in published} == {r.row_key for r in stored.collect()} | {member} and len(published) == len({r.row_key for r in published})
