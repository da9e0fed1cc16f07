"""Bad rows are set aside rather than lost, exact cell checks, and scoring with a saved model."""

from __future__ import annotations

import pytest

from clickrank.functions.cells import decode_bigint_key, decode_float, decode_int, is_list_cell
from clickrank.operators import model as mdl
from clickrank.plans import rerank
from clickrank.plans.inputs import JobInputs


@pytest.mark.parametrize(
    "job, table",
    [(rerank.decode_user_profiles, "user_profile"), (rerank.decode_item_profiles, "item_profile"), (rerank.parse_candidate_lists, "recall_history"), (rerank.read_published_lists, "recall_result")],
)
def test_returned_and_quarantined_rows_make_up_the_input(spark, mid_dir, scratch_dir, job, table):
    rows = job(spark, mid_dir, quarantine=f"{scratch_dir}/bad").count()
    bad = spark.read.parquet(f"{scratch_dir}/bad").select("row_key").distinct().count()
    assert rows + bad == spark.read.parquet(f"{mid_dir}/{table}.parquet").count()


def test_cells_that_only_look_right(spark):
    lists = {"WrappedArray(12,#)": False, "WrappedArray(#)": False, "WrappedArray(12, 3)": True, "WrappedArray(12)\n": False, "WrappedArray()": True}
    cells = spark.createDataFrame([(c,) for c in lists], "cell string")
    assert {r.cell: r.ok for r in cells.select("cell", is_list_cell("cell").alias("ok")).collect()} == lists
    number = spark.createDataFrame([("12\n",)], "cell string")
    assert number.select(decode_int("cell"), decode_bigint_key("cell"), decode_float("cell")).first() == (None, None, None)


def test_confidently_wrong_row_raises_the_loss(spark):
    rows = [(0.5, 1), (-0.5, 0)]
    loss = lambda extra: mdl.mean_log_loss(spark.createDataFrame(rows + extra, "margin double, label int"))
    assert loss([(800.0, 0)]) > 200 and loss([(-800.0, 1)]) > 200 and loss([(800.0, 1)]) < loss([])


def test_saved_model_scores_without_training(spark, small_dir, scratch_dir, monkeypatch):
    mdl.save_model(mdl.train_click_model(JobInputs(spark, small_dir).training()), f"{scratch_dir}/model")
    trained = sorted(map(tuple, rerank.score_candidates(spark, small_dir).collect()))
    monkeypatch.setattr(mdl, "train_click_model", None)
    assert sorted(map(tuple, rerank.score_candidates(spark, small_dir, model_path=f"{scratch_dir}/model").collect())) == trained
    assert rerank.offline_rerank(spark, small_dir, model_path=f"{scratch_dir}/model").count() > 0
