"""Click model: degenerate inputs, the one-step closed form, scores and persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from clickrank.operators import model as mdl
from clickrank.plans import rerank
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import FEATURE_SLOTS

from .helpers import duck_rows, spark_rows


def rows_frame(spark, rows):
    schema = "label int, " + ", ".join(f"{s} double" for s in FEATURE_SLOTS)
    return spark.createDataFrame(rows, schema)


def test_degenerate_training_rows_fail_clearly(spark):
    empty = rows_frame(spark, [])
    with pytest.raises(mdl.TrainingDataError, match="empty"):
        mdl.train_click_model(empty)
    one_class = rows_frame(spark, [tuple([1] + [float(i)] * 18) for i in range(5)])
    with pytest.raises(mdl.TrainingDataError, match="single class"):
        mdl.train_click_model(one_class)
    with_null = rows_frame(spark, [tuple([1] + [1.0] * 18), tuple([0] + [None] + [2.0] * 17)])
    with pytest.raises(mdl.TrainingDataError, match="NULL feature"):
        mdl.train_click_model(with_null)


@pytest.fixture(scope="module")
def fitted(spark, mid_dir):
    inp = JobInputs(spark, mid_dir)
    training = inp.training().cache()
    model = mdl.train_click_model(training)
    yield inp, training, model
    training.unpersist()


def test_scores_equal_mllib_probabilities(spark, fitted):
    inp, training, model = fitted
    sample = training.limit(2000)
    ours = mdl.score_pairs(sample, model).select("yesclick", "noclick", "prediction")
    theirs = model.transform(mdl.assemble_features(sample)).select(
        vector_to_array("probability")[1].alias("p1"), F.col("prediction").alias("pred")
    )
    for a, b in zip(ours.collect(), theirs.collect()):
        assert abs(a.yesclick - b.p1) < 1e-12
        assert abs(a.yesclick + a.noclick - 1.0) < 1e-15 and 0.0 < a.noclick < 1.0
        assert a.prediction == b.pred


def test_save_and_load_keep_coefficients(spark, fitted, scratch_dir):
    inp, training, model = fitted
    path = scratch_dir + "/model"
    mdl.save_model(model, path)
    with pytest.raises(Exception):
        mdl.save_model(model, path)
    mdl.save_model(model, path, overwrite=True)
    loaded = mdl.load_model(path)
    assert mdl.coefficients(loaded) == mdl.coefficients(model) and loaded.intercept == model.intercept
    a = mdl.score_pairs(training.limit(500), model).select("noclick").collect()
    b = mdl.score_pairs(training.limit(500), loaded).select("noclick").collect()
    assert a == b


def test_ranks_follow_closed_form_score(spark, mid_dir, duck_mid):
    got = spark_rows(rerank.rank_candidates(spark, mid_dir).select("uid", "itemid", "rank"))
    expected = duck_rows(duck_mid, f"SELECT uid, itemid, rank FROM ({rerank.RANK_ORDER_SQL})")
    assert got == expected


def test_top_k_follows_closed_form_score(spark, mid_dir, duck_mid):
    got = spark_rows(rerank.top_k_per_user(spark, mid_dir).select("uid", "itemid", "position"))
    assert got == duck_rows(duck_mid, rerank.TOP_K_ORDER_SQL)


def test_noclick_orders_like_score(spark, mid_dir, duck_mid):
    scored = {(r.uid, r.itemid): r.noclick for r in rerank.score_candidates(spark, mid_dir).collect()}
    ranks = duck_mid.execute(f"SELECT uid, itemid, s FROM ({rerank.RANK_ORDER_SQL})").fetchall()
    by_user: dict = {}
    for uid, itemid, s in ranks:
        by_user.setdefault(uid, []).append((s, scored[(uid, itemid)]))
    for pairs in by_user.values():
        pairs.sort(key=lambda p: -p[0])
        noclicks = [p[1] for p in pairs]
        assert noclicks == sorted(noclicks)
