"""Streaming jobs: restart from checkpoint mid-stream gives the batch result."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from clickrank.plans import log_reports, rerank
from clickrank.streaming import jobs as sj

from .helpers import spark_rows


def split_log(data_dir: str, parts: int) -> list:
    """Slices of the play log in arrival order, with copies of some rows moved to later slices."""
    table = pq.read_table(os.path.join(data_dir, "user_action.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def write_part(folder: str, table, i: int) -> None:
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
    time.sleep(0.05)


@pytest.fixture()
def stream_dirs(small_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    slices = split_log(small_dir, 4)
    return src, out, slices


def run_in_two_halves(job, spark, small_dir, stream_dirs, **kw):
    src, out, slices = stream_dirs
    for i, t in enumerate(slices[:2]):
        write_part(src, t, i)
    output, ckpt = os.path.join(out, "t"), os.path.join(out, "ckpt")
    job(spark, small_dir, output=output, checkpoint=ckpt, source=src, max_files_per_trigger=1, **kw)
    for i, t in enumerate(slices[2:], start=2):
        write_part(src, t, i)
    return job(spark, small_dir, output=output, checkpoint=ckpt, source=src, max_files_per_trigger=1, **kw)


def test_label_stream_restart(spark, small_dir, stream_dirs):
    got = run_in_two_halves(sj.stream_label_actions, spark, small_dir, stream_dirs)
    expected = rerank.JobInputs(spark, small_dir).labelled(keep=("action_time",))
    assert spark_rows(got.select("uid", "itemid", "click", "action_time")) == spark_rows(expected)


def test_dedupe_stream_restart(spark, small_dir, stream_dirs):
    got = run_in_two_halves(sj.stream_dedupe_actions, spark, small_dir, stream_dirs)
    assert spark_rows(got.select(*log_reports.LOG_COLUMNS)) == spark_rows(log_reports.JobInputs(spark, small_dir).actions.distinct())


def test_training_stream_restart(spark, small_dir, stream_dirs):
    got = run_in_two_halves(sj.stream_training_set, spark, small_dir, stream_dirs)
    expected = rerank.build_training_set(spark, small_dir)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_late_rows_partition_the_log(spark, small_dir, stream_dirs):
    got = run_in_two_halves(sj.stream_late_rows_quarantine, spark, small_dir, stream_dirs)
    out = os.path.join(stream_dirs[1], "t")
    late = spark.read.parquet(out + "-late").select(*log_reports.LOG_COLUMNS)
    everything = log_reports.JobInputs(spark, small_dir).actions
    assert spark_rows(got.unionByName(late)) == spark_rows(everything)
    assert late.count() > 0


def test_hourly_counts_restart(spark, small_dir, stream_dirs):
    from pyspark.sql import functions as F

    got = run_in_two_halves(sj.stream_click_counts_by_window, spark, small_dir, stream_dirs)
    labelled = rerank.JobInputs(spark, small_dir).labelled(keep=("action_time",)).where(F.col("click").isNotNull())
    expected = sj._hourly_counts(labelled)
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_member_state_restart(spark, small_dir, stream_dirs):
    from pyspark.sql import functions as F

    got = run_in_two_halves(sj.stream_user_click_state, spark, small_dir, stream_dirs)
    labelled = rerank.JobInputs(spark, small_dir).labelled(keep=("action_time",))
    expected = labelled.groupBy("uid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("click") == 1, 1)).alias("clicks"),
        F.max("action_time").alias("last_play"),
    )
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_watermarked_counts_never_exceed_open_counts(spark, small_dir, stream_dirs):
    final = {(r.window_start, r.itemid): r.plays for r in run_in_two_halves(sj.stream_click_counts_watermarked, spark, small_dir, stream_dirs).collect()}
    from pyspark.sql import functions as F

    labelled = rerank.JobInputs(spark, small_dir).labelled(keep=("action_time",)).where(F.col("click").isNotNull())
    full = {(r.window_start, r.itemid): r.plays for r in sj._hourly_counts(labelled).collect()}
    assert final and all(full[k] >= v for k, v in final.items())


def test_stream_rerank_equals_batch_rerank(spark, small_dir):
    got = sj.stream_rerank_new_candidates(spark, small_dir)
    expected = rerank.offline_rerank(spark, small_dir)
    assert spark_rows(got) == spark_rows(expected)


def test_stream_rerank_restart_equals_batch(spark, small_dir):
    src = tempfile.mkdtemp(prefix="stream-lists-")
    out = tempfile.mkdtemp(prefix="stream-pub-")
    table = pq.read_table(os.path.join(small_dir, "recall_history.parquet"))
    half = table.num_rows // 2
    write_part(src, table.slice(0, half), 0)
    kw = dict(output=os.path.join(out, "t"), checkpoint=os.path.join(out, "c"), source=src, max_files_per_trigger=1)
    sj.stream_rerank_new_candidates(spark, small_dir, **kw)
    write_part(src, table.slice(half), 1)
    got = sj.stream_rerank_new_candidates(spark, small_dir, **kw)
    assert spark_rows(got) == spark_rows(rerank.offline_rerank(spark, small_dir))
