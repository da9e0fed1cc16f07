"""The offline re-rank job and its stages, each runnable on its own.

Every function here takes ``(spark, data_dir)`` where ``data_dir`` holds
the input tables as ``<name>.parquet``, plus optional parameters, and returns
a DataFrame. Stages that the job persists (the ranked table, the published
lists) are written to a new location and returned as read back.

The flow of the full job (:func:`offline_rerank`)::

    play log ─ filter members ─ resolve assets ─ label ─┐
    user / item profiles ─ decode (quarantine) ─────────┼─ training rows ─ fit
    candidate lists ─ parse (quarantine) ─ explode ─────┴─ candidate rows ─ score
        ─ order per member ─ list text ─ merge into published table ─ write
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.cells import salted_key
from clickrank.operators import model as mdl
from clickrank.operators import ranking, sinks
from clickrank.operators.features import attach_features, feature_slots
from clickrank.operators.features import enrich_candidates_strict as _enrich_strict
from clickrank.operators.joins import HOT_KEY_MIN_ROWS, spread
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import CLICK_THRESHOLD_SECONDS
from clickrank.sources.copies import new_copy, read_last_copy
from clickrank.workspace import new_location


def label_plays(spark: SparkSession, data_dir: str, threshold: int = CLICK_THRESHOLD_SECONDS) -> DataFrame:
    """Labelled member-item plays: ``uid, itemid, click``."""
    return JobInputs(spark, data_dir, threshold).labelled()


LABEL_PLAYS_SQL = q.BASE + " SELECT uid, itemid, click FROM labelled"


def _set_aside(rows: DataFrame, name: str, output: str | None) -> None:
    """Write the rows that a read job can't use to ``output`` or a new location."""
    rows.write.mode("errorifexists").parquet(output or new_location(rows.sparkSession, f"{name}-quarantine"))


def decode_user_profiles(spark: SparkSession, data_dir: str, strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Usable user profiles: ``uid`` and five int features. Other rows go to ``quarantine``."""
    from clickrank.sources.profiles import decode_user_profiles as decode

    decoded = decode(JobInputs(spark, data_dir).table("user_profile"), strict=strict)
    _set_aside(decoded.quarantine, "user_profile", quarantine)
    return decoded.usable


DECODE_USER_PROFILES_SQL = "WITH " + q.USABLE_USERS + " SELECT * FROM usable_users"


def decode_item_profiles(spark: SparkSession, data_dir: str, strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Usable item profiles: numeric ``itemid``, float ``star`` and 12 ints. Other rows go to ``quarantine``."""
    from clickrank.sources.profiles import decode_item_profiles as decode

    decoded = decode(JobInputs(spark, data_dir).table("item_profile"), strict=strict)
    _set_aside(decoded.quarantine, "item_profile", quarantine)
    return decoded.usable


DECODE_ITEM_PROFILES_SQL = "WITH " + q.USABLE_ITEMS + " SELECT * FROM usable_items"


def audit_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile cell or item key that fails to decode, with its raw text."""
    from clickrank.sources.profiles import audit_profile_cells as audit

    inp = JobInputs(spark, data_dir)
    return audit(inp.table("user_profile"), inp.table("item_profile"))


def _audit_sql() -> str:
    from clickrank.schemas import ITEM_PROFILE_CELLS, USER_PROFILE_CELLS

    parts = [
        f"SELECT 'user_profile' AS source, row_key, '{c}' AS column_name, {c} AS raw FROM user_profile "
        f"WHERE {q.sql_int(c)} IS NULL"
        for c in USER_PROFILE_CELLS
    ]
    parts.append(
        "SELECT 'item_profile' AS source, row_key, 'row_key' AS column_name, row_key AS raw FROM item_profile "
        f"WHERE {q.sql_key('row_key')} IS NULL"
    )
    parts += [
        f"SELECT 'item_profile' AS source, row_key, '{c}' AS column_name, {c} AS raw FROM item_profile "
        f"WHERE {(q.sql_float(c) if c == 'star' else q.sql_int(c))} IS NULL"
        for c in ITEM_PROFILE_CELLS
    ]
    return " UNION ALL ".join(parts)


AUDIT_PROFILE_CELLS_SQL = _audit_sql()


def parse_candidate_lists(spark: SparkSession, data_dir: str, strategy: str = "als", quarantine: str | None = None) -> DataFrame:
    """Stored candidate lists of one strategy as ``(uid, itemlist array<bigint>)``. Malformed ones go to ``quarantine``."""
    parsed = JobInputs(spark, data_dir).candidate_parsing(strategy)
    _set_aside(parsed.quarantine, "candidate_lists", quarantine)
    return parsed.lists


PARSE_CANDIDATE_LISTS_SQL = "WITH " + q.CANDIDATE_LISTS + " SELECT uid, itemlist FROM candidate_lists"


def read_published_lists(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Published result lists as ``(uid, itemlist)``, best item first. Malformed ones go to ``quarantine``."""
    from clickrank.sources.candidates import parse_list_cells

    parsed = parse_list_cells(JobInputs(spark, data_dir).table("recall_result"), "after_lr")
    _set_aside(parsed.quarantine, "published_lists", quarantine)
    return parsed.lists


READ_PUBLISHED_LISTS_SQL = (
    f"SELECT row_key AS uid, {q.sql_list('after_lr')} AS itemlist FROM recall_result "
    f"WHERE {q.sql_list_ok('after_lr')} IS NOT FALSE"
)


def build_training_set(spark: SparkSession, data_dir: str, threshold: int = CLICK_THRESHOLD_SECONDS) -> DataFrame:
    """One row per labelled play with usable profiles: label and 18 features."""
    return JobInputs(spark, data_dir, threshold).training()


_TRAINING_COLS = "itemid, uid, label, " + ", ".join(q.FEATURES)
BUILD_TRAINING_SET_SQL = (
    "WITH " + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.LABELLED, q.TRAINING]) + f" SELECT {_TRAINING_COLS} FROM training"
)


def build_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored candidate with usable profiles: 18 features."""
    return JobInputs(spark, data_dir).candidates()


_CANDIDATE_COLS = "itemid, uid, " + ", ".join(q.FEATURES)
BUILD_CANDIDATE_FEATURES_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.CANDIDATE_LISTS, q.CANDIDATES])
    + f" SELECT {_CANDIDATE_COLS} FROM candidates"
)


def inspect_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate feature rows sorted by member id compared as text."""
    return ranking.sort_by_user(JobInputs(spark, data_dir).candidates())


def enrich_candidates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows; fails naming a candidate whose member or item lacks a usable profile."""
    inp = JobInputs(spark, data_dir)
    return _enrich_strict(
        inp.candidate_lists, inp.users, inp.items, inp.small("user_profile"), inp.small("item_profile")
    ).select("itemid", "uid")


def _fit(inp: JobInputs, max_iter: int = 1, model_path: str | None = None):
    """The model saved at ``model_path`` or, without one, a model trained now."""
    return mdl.load_model(model_path) if model_path else mdl.train_click_model(inp.training(), max_iter=max_iter)


def train_click_model(spark: SparkSession, data_dir: str, max_iter: int = 1) -> DataFrame:
    """Fit the one-step click model; one row per coefficient plus the intercept."""
    model = _fit(JobInputs(spark, data_dir), max_iter)
    return spark.createDataFrame(
        mdl.coefficient_table(model), "feature string, coefficient double, direction double"
    )


def _scored_candidates(inp: JobInputs, model) -> DataFrame:
    return mdl.score_pairs(inp.candidates(), model, keep_margin=True)


def score_candidates(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Candidate rows scored by a saved model or the one-step model trained on the training rows."""
    inp = JobInputs(spark, data_dir)
    scored = _scored_candidates(inp, _fit(inp, model_path=model_path))
    return scored.select("uid", "itemid", "noclick", "yesclick", "prediction")


def rank_candidates(spark: SparkSession, data_dir: str, output: str | None = None, model_path: str | None = None) -> DataFrame:
    """Scored candidates ranked per member (ties share a rank), written as a table."""
    with JobInputs(spark, data_dir, cache_lookups=True) as inp:
        ranked = ranking.rank_per_user(_scored_candidates(inp, _fit(inp, model_path=model_path)), hot=inp.hot_candidate_members)
        out = output or new_location(spark, "ranked_candidates")
        return sinks.write_table(ranked.select("uid", "itemid", "noclick", "prediction", "rank"), out)


def rank_candidate_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None, hot_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """As :func:`rank_candidates`, for candidates that aren't grouped into lists yet, repeats kept.

    One member may hold a large share of them. Members with ``hot_min_rows`` or more are
    ranked in score ranges, which gives the same ranks.
    """
    with JobInputs(spark, data_dir, cache_lookups=True) as inp:
        pairs = spread(inp.table("candidate_pairs")).select(F.col("member_id").cast("string").alias("uid"), "itemid")
        joined = attach_features(pairs, inp.users, inp.items, inp.small("user_profile"), inp.small("item_profile"))
        scored = mdl.score_pairs(joined.select("uid", "itemid", *feature_slots()), _fit(inp), keep_margin=True)
        ranked = ranking.rank_per_user(scored, hot_min_rows=hot_min_rows)
        out = output or new_location(spark, "ranked_candidate_pairs")
        return sinks.write_table(ranked.select("uid", "itemid", "noclick", "prediction", "rank"), out)


def hot_member_ranking_times(spark: SparkSession, data_dir: str, hot_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Seconds that :func:`rank_candidate_pairs` takes with large members ``split`` and unsplit."""
    seconds = []
    for split in (True, False):
        start = time.monotonic()
        rank_candidate_pairs(spark, data_dir, hot_min_rows=hot_min_rows if split else sys.maxsize)
        seconds.append((split, time.monotonic() - start))
    return spark.createDataFrame(seconds, "split boolean, seconds double")


def candidate_places_by_item(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per video, how often it is among the ``k`` best and ``k`` worst candidates of a member.

    A repeated candidate takes a place each time. Both orders use one shuffle by member.
    """
    inp = JobInputs(spark, data_dir)
    member = Window.partitionBy("uid")
    placed = _scored_candidates(inp, _fit(inp)).select(
        "uid",
        "itemid",
        F.row_number().over(member.orderBy(F.desc("margin"), "itemid")).alias("from_best"),
        F.row_number().over(member.orderBy("margin", "itemid")).alias("from_worst"),
    )
    return placed.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.countDistinct("uid").alias("members"),
        F.count(F.when(F.col("from_best") <= k, 1)).alias("best"),
        F.count(F.when(F.col("from_worst") <= k, 1)).alias("worst"),
    )


CANDIDATE_PLACES_BY_ITEM_SQL = q.RANKING_BASE + (
    ", placed AS (SELECT uid, itemid, row_number() OVER (PARTITION BY uid ORDER BY s DESC, itemid) AS b, "
    "row_number() OVER (PARTITION BY uid ORDER BY s, itemid) AS w FROM scored) "
    "SELECT itemid, count(*), count(DISTINCT uid), count(*) FILTER (WHERE b <= 3), count(*) FILTER (WHERE w <= 3) "
    "FROM placed GROUP BY itemid"
)


def top_k_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each member's ``k`` best candidates as flat rows with ``position``."""
    inp = JobInputs(spark, data_dir)
    top = ranking.top_k_per_user(_scored_candidates(inp, _fit(inp)), k)
    return top.select("uid", "itemid", "noclick", "position")


def _quarantine(inp: JobInputs, copy: str) -> None:
    """Write the rows the job set aside, next to its output."""
    output, name = copy.rsplit("/", 1)
    inp.candidate_parsing("als").quarantine.write.mode("errorifexists").parquet(f"{output}-quarantine/{name}/candidate_lists")
    inp.user_decoding.quarantine.write.mode("errorifexists").parquet(f"{output}-quarantine/{name}/user_profile")
    inp.item_decoding.quarantine.write.mode("errorifexists").parquet(f"{output}-quarantine/{name}/item_profile")


def publish_ranked_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int | None = None,
    max_iter: int = 1,
    quarantine: bool = True,
    model_path: str | None = None,
    tables: dict[str, str] | None = None,
) -> DataFrame:
    """Train (or load the model at ``model_path``), score, order and publish: the published table after the merge.

    Members with at least one scored candidate get their new list (all of
    it, or the best ``k``); other rows of the published table stay as they
    were. The merged table is added to ``output`` (a new location by default) as a
    new copy, never over the input or an earlier copy; rows set aside (malformed list
    cells, undecodable profile rows) go to a folder of the same name in
    ``<output>-quarantine``. The result depends only on the inputs, so a run stopped
    part-way is simply repeated with the same ``output``; :func:`read_published`
    gives the latest finished table. ``tables`` names inputs to read from the
    catalogue instead of the folder.
    """
    with JobInputs(spark, data_dir, cache_lookups=True, tables=tables) as inp:
        model = _fit(inp, max_iter, model_path)
        scored = _scored_candidates(inp, model)
        if k is None:
            lists = ranking.ordered_item_lists(scored, hot=inp.hot_candidate_members)
        else:
            lists = ranking.positioned_item_lists(ranking.top_k_per_user(scored, k))
        # The lists are grouped by member, so the update holds each key once.
        update = sinks.list_cells(lists, "after_lr")
        merged = sinks.merge_cells(inp.table("recall_result"), update, update_unique=True)
        copy = new_copy(output or new_location(spark, "recall_result"))
        if quarantine:
            _quarantine(inp, copy)
        return sinks.write_keyed(merged, copy)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The published table that the latest finished run left at ``output``."""
    return read_last_copy(spark, output)


def offline_rerank(spark: SparkSession, data_dir: str, output: str | None = None, model_path: str | None = None) -> DataFrame:
    """The full job: every member's candidates, best first, upserted into the published table."""
    return publish_ranked_lists(spark, data_dir, output, model_path=model_path)


def publish_top_k_lists(spark: SparkSession, data_dir: str, k: int = 3, output: str | None = None) -> DataFrame:
    """As :func:`offline_rerank`, publishing only each member's ``k`` best candidates."""
    return publish_ranked_lists(spark, data_dir, output, k=k)


def _publish_sql(limit: str) -> str:
    return (
        q.RANKING_BASE
        + ", ordered AS (SELECT uid, itemid, row_number() OVER (PARTITION BY uid ORDER BY s DESC, itemid) AS pos "
        "FROM scored), "
        "lists AS (SELECT uid, 'WrappedArray(' || string_agg(CAST(itemid AS VARCHAR), ', ' ORDER BY pos) || ')' AS txt "
        f"FROM ordered {limit} GROUP BY uid) "
        "SELECT COALESCE(r.row_key, l.uid) AS row_key, COALESCE(l.txt, r.after_lr) AS after_lr "
        "FROM recall_result r FULL OUTER JOIN lists l ON r.row_key = l.uid"
    )


OFFLINE_RERANK_SQL = _publish_sql("")
PUBLISH_TOP_K_LISTS_SQL = _publish_sql("WHERE pos <= 3")

# Rank of each candidate within its member, by the one-step model's score.
RANK_ORDER_SQL = q.RANKING_BASE + (
    " SELECT uid, itemid, s, CAST(rank() OVER (PARTITION BY uid ORDER BY s DESC) AS INTEGER) AS rank FROM scored"
)

TOP_K_ORDER_SQL = q.RANKING_BASE + (
    " SELECT * FROM (SELECT uid, itemid, CAST(row_number() OVER (PARTITION BY uid ORDER BY s DESC, itemid) AS INTEGER) "
    "AS position FROM scored) WHERE position <= 3"
)


def persist_and_reload_model(
    spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train, save the model, load the saved copy and score candidates with it."""
    inp = JobInputs(spark, data_dir)
    model = _fit(inp)
    location = path or new_location(spark, "click_model")
    mdl.save_model(model, location, overwrite=overwrite)
    loaded = mdl.load_model(location)
    return mdl.score_pairs(inp.candidates(), loaded).select("uid", "itemid", "noclick", "yesclick", "prediction")


def store_scored_pairs_salted(
    spark: SparkSession, data_dir: str, run_millis: int = 1_600_000_000_000, output: str | None = None
) -> DataFrame:
    """Every distinct scored pair under its own salted key, written as a keyed table."""
    with JobInputs(spark, data_dir, cache_lookups=True) as inp:
        scored = _scored_candidates(inp, _fit(inp)).dropDuplicates(["uid", "itemid"])
        rows = scored.select(
            salted_key(run_millis, "uid", "itemid").alias("row_key"), "uid", "itemid", "noclick", "prediction"
        )
        return sinks.write_keyed(rows, output or new_location(spark, "scored_pairs_salted"))


def merge_salted_scores(
    spark: SparkSession, data_dir: str, run_millis: int = 1_600_000_000_000, output: str | None = None
) -> DataFrame:
    """Merge the main strategy's scored pairs into a salted table that holds the second strategy's.

    One model scores both. A pair of both strategies takes the main one's row; other
    rows of the existing table stay. Both tables are written to new locations.
    """
    with JobInputs(spark, data_dir, cache_lookups=True) as inp:
        model = _fit(inp)

        def scored_pairs(strategy: str) -> DataFrame:
            scored = mdl.score_pairs(inp.candidates(strategy), model).dropDuplicates(["uid", "itemid"])
            key = salted_key(run_millis, "uid", "itemid").alias("row_key")
            return scored.select(key, "uid", "itemid", F.lit(strategy).alias("strategy"), "noclick", "prediction")

        existing = sinks.write_keyed(scored_pairs("hot"), new_location(spark, "scored_pairs_salted"))
        merged = sinks.merge_cells(existing, scored_pairs("als"), update_unique=True)
        return sinks.write_keyed(merged, output or new_location(spark, "scored_pairs_salted"))


def ranking_hit_rate_at_3(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Share of members whose ``k`` best candidates include a video they clicked.

    The result is one row, computed within the job so that the decoded
    profiles, read by both the training and the candidate side, are decoded
    once and released afterwards.
    """
    with JobInputs(spark, data_dir, cache_lookups=True) as inp:
        training = inp.training()
        top = ranking.top_k_per_user(_scored_candidates(inp, _fit(inp)), k).select("uid", "itemid")
        clicked = training.where(F.col("label") == 1).select("uid", "itemid").distinct().withColumn("_hit", F.lit(1))
        per_member = top.join(clicked, ["uid", "itemid"], "left").groupBy("uid").agg(F.max("_hit").alias("_hit"))
        row = per_member.agg(F.count(F.lit(1)).alias("members"), F.count("_hit").alias("hits")).first()
    members, hits = row["members"], row["hits"]
    rate = hits / members if members else None
    return spark.createDataFrame([(members, hits, rate)], "members bigint, hits bigint, hit_rate double")


RANKING_HIT_RATE_AT_3_SQL = q.RANKING_BASE + (
    ", top AS (SELECT * FROM (SELECT uid, itemid, row_number() OVER (PARTITION BY uid ORDER BY s DESC, itemid) AS pos "
    "FROM scored) WHERE pos <= 3), "
    "clicked AS (SELECT DISTINCT uid, itemid FROM training WHERE label = 1), "
    "per_member AS (SELECT t.uid, max(CASE WHEN c.uid IS NOT NULL THEN 1 END) AS hit FROM top t "
    "LEFT JOIN clicked c ON t.uid = c.uid AND t.itemid = c.itemid GROUP BY t.uid) "
    "SELECT count(*) AS members, count(hit) AS hits, "
    "CASE WHEN count(*) > 0 THEN count(hit) / count(*) END AS hit_rate FROM per_member"
)

