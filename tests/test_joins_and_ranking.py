"""Hot-key join split, range-split ranking, top-k and list order, checked
against straightforward versions on hand-built rows with one hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickrank.operators import joins, ranking


def skewed_pairs(spark, hot_rows=600, cold_users=40):
    rows = [("hot", i % 50, float(i % 37)) for i in range(hot_rows)]
    rows += [(f"u{u}", u * 3 + j, float((u + j) % 5)) for u in range(cold_users) for j in range(4)]
    rows += [(None, 1, 1.0)]
    return spark.createDataFrame(rows, "uid string, itemid bigint, margin double")


def test_lookup_join_by_sub_keys_matches_plain_join(spark):
    fact = skewed_pairs(spark)
    lookup = spark.createDataFrame([("hot", 1)] + [(f"u{u}", u) for u in range(0, 40, 2)], "uid string, v int")
    plain = sorted(fact.join(lookup, "uid").collect())
    split = joins.lookup_join(fact, lookup, "uid", broadcast_max_rows=1)
    assert sorted(split.collect()) == plain
    left_plain = sorted(map(tuple, fact.join(lookup, "uid", "left").collect()), key=repr)
    left_split = joins.lookup_join(fact, lookup, "uid", how="left", broadcast_max_rows=1)
    assert sorted(map(tuple, left_split.collect()), key=repr) == left_plain


def test_hot_keys_found(spark):
    assert joins.hot_keys(skewed_pairs(spark), "uid", min_rows=100) == ["hot"]
    assert joins.hot_keys(skewed_pairs(spark), "uid", min_rows=10_000) == []


def test_has_at_most(spark):
    df = spark.range(10)
    assert joins.has_at_most(df, 10) and not joins.has_at_most(df, 9)


def test_rank_ties_leave_gaps(spark):
    df = spark.createDataFrame([("a", 1, 0.9), ("a", 2, 0.9), ("a", 3, 0.7)], "uid string, itemid bigint, margin double")
    got = sorted((r.itemid, r.rank) for r in ranking.rank_per_user(df).collect())
    assert got == [(1, 1), (2, 1), (3, 3)]


def test_range_split_rank_equals_window_rank(spark):
    df = skewed_pairs(spark)
    expected = sorted(
        map(tuple, df.withColumn("rank", F.rank().over(Window.partitionBy("uid").orderBy(F.desc("margin")))).collect()),
        key=repr,
    )
    got = ranking.rank_per_user(df, hot_min_rows=100, splits=8)
    assert sorted(map(tuple, got.select("uid", "itemid", "margin", "rank").collect()), key=repr) == expected


def test_top_k_ties_and_short_lists(spark):
    df = spark.createDataFrame(
        [("a", 5, 1.0), ("a", 3, 1.0), ("a", 4, 0.5), ("a", 9, 2.0), ("b", 1, 0.1)],
        "uid string, itemid bigint, margin double",
    )
    got = sorted((r.uid, r.position, r.itemid) for r in ranking.top_k_per_user(df, 3).collect())
    assert got == [("a", 1, 9), ("a", 2, 3), ("a", 3, 5), ("b", 1, 1)]


def test_ordered_lists_do_not_depend_on_partitioning(spark):
    df = skewed_pairs(spark).where(F.col("uid").isNotNull())
    a = {r.uid: r.itemlist for r in ranking.ordered_item_lists(df).collect()}
    b = {r.uid: r.itemlist for r in ranking.ordered_item_lists(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    hot = a["hot"]
    rows = sorted(((-m, i) for u, i, m in df.collect() if u == "hot"))
    assert hot == [i for _, i in rows]


def test_hot_member_list_split_matches_single_sort(spark):
    df = skewed_pairs(spark).where(F.col("uid").isNotNull())
    plain = {r.uid: r.itemlist for r in ranking.ordered_item_lists(df).collect()}
    split = {r.uid: r.itemlist for r in ranking.ordered_item_lists(df, hot_min_rows=100, splits=8).collect()}
    assert split == plain and len(split["hot"]) == 600


def test_repeated_candidates_stay_adjacent(spark):
    df = spark.createDataFrame([("a", 7, 0.5), ("a", 7, 0.5), ("a", 2, 0.9)], "uid string, itemid bigint, margin double")
    assert ranking.ordered_item_lists(df).first().itemlist == [2, 7, 7]


def test_sort_by_user_is_text_order(spark):
    df = spark.createDataFrame([("2",), ("10",), ("100",), ("20",)], "uid string")
    assert [r.uid for r in ranking.sort_by_user(df).collect()] == ["10", "100", "2", "20"]


def test_large_lookups_are_joined_by_a_shuffle(spark):
    fact, lookup = spark.range(5).toDF("uid"), spark.range(3).withColumnRenamed("id", "uid")
    for joined in (joins.lookup_join(fact, lookup, "uid", lookup_small=False), fact.join(joins.bounded_broadcast(lookup, small=False), "uid")):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 3


@pytest.fixture()
def plain_shuffles(spark):
    """No automatic broadcasts and no merged partitions, as with tables too large for either."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_lookup_join_spreads_a_hot_key(spark, plain_shuffles):
    fact = spark.range(6000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("uid"), F.col("id").alias("itemid"))
    lookup = fact.select("uid").distinct().withColumn("v", F.lit(1))
    joined = joins.lookup_join(fact, lookup, "uid", lookup_small=False)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000 and max(sizes) < 2 * 6000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_training_reads_the_log_once_with_large_profiles(spark, small_dir, plain_shuffles, monkeypatch):
    from clickrank.plans import inputs

    expected = sorted(map(tuple, inputs.JobInputs(spark, small_dir).training().collect()), key=repr)
    monkeypatch.setattr(inputs, "BROADCAST_MAX_ROWS", 10)
    counted = []
    monkeypatch.setattr(joins, "hot_keys", lambda *a, **k: counted.append(a) or [])
    training = inputs.JobInputs(spark, small_dir).training()
    plan = training._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and not counted
    assert sum("FileScan" in line and "user_action" in line for line in plan.splitlines()) == 1
    assert sorted(map(tuple, training.collect()), key=repr) == expected


def test_sort_by_user_cuts_through_a_hot_member(spark, plain_shuffles):
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("uid"), F.col("id").alias("itemid"))
    ordered = ranking.sort_by_user(rows)
    assert ordered.where("uid = 'hot'").select(F.spark_partition_id()).distinct().count() > 2
    found = [r.uid for r in ordered.collect()]
    assert found == sorted(found) and len(found) == 8000


def test_training_rows_same_without_broadcast(spark, small_dir):
    from clickrank.operators import features as feat
    from clickrank.plans.inputs import JobInputs

    inp = JobInputs(spark, small_dir)
    broadcast = inp.training()
    shuffled = feat.build_training_set(
        inp.labelled(), inp.users, inp.items, users_small=False, items_small=False
    )
    expected = sorted(map(tuple, broadcast.collect()), key=repr)
    assert sorted(map(tuple, shuffled.collect()), key=repr) == expected
