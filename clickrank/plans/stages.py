"""Single stages of the ranking job as jobs of their own.

Each returns the intermediate table one step of the job produces, over the
whole input tables, so a stage can be inspected, reused or scheduled
separately.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.cells import format_list
from clickrank.operators import features as feat
from clickrank.operators import model as mdl
from clickrank.operators import ranking
from clickrank.operators.joins import bounded_broadcast, lookup_join
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import FEATURE_SLOTS
from clickrank.sources.candidates import explode_candidates as _explode


def scan_table(spark: SparkSession, data_dir: str, name: str = "user_action") -> DataFrame:
    """One input table read against its declared schema."""
    return JobInputs(spark, data_dir).table(name)


SCAN_TABLE_SQL = "SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action"


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of identified members: NULL and the anonymous member -1 removed."""
    return feat.known_members(JobInputs(spark, data_dir).actions)


FILTER_MEMBERS_SQL = (
    "SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action "
    "WHERE member_id IS NOT NULL AND member_id <> -1"
)


def join_action_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified plays with their asset code resolved to a video id (exact match)."""
    inp = JobInputs(spark, data_dir)
    plays = feat.known_members(inp.actions).select("member_id", "parent_asset_id", "play_duration")
    videos = inp.catalogue.select(F.col("id").alias("itemid"), F.col("asset_id").alias("parent_asset_id"))
    return plays.join(bounded_broadcast(videos, small=inp.small("video_content")), "parent_asset_id").select(
        "member_id", "parent_asset_id", "play_duration", "itemid"
    )


JOIN_ACTION_CONTENT_SQL = (
    "SELECT a.member_id, a.parent_asset_id, a.play_duration, v.id AS itemid "
    "FROM user_action a JOIN video_content v ON a.parent_asset_id = v.asset_id "
    "WHERE a.member_id IS NOT NULL AND a.member_id <> -1"
)


def explode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(uid, itemid)`` row per element of each readable stored list, repeats kept."""
    return _explode(JobInputs(spark, data_dir).candidate_lists)


EXPLODE_CANDIDATES_SQL = "WITH " + q.CANDIDATE_LISTS + " SELECT uid, unnest(itemlist) AS itemid FROM candidate_lists"


def join_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candidates with the member's five decoded features; members without one drop."""
    inp = JobInputs(spark, data_dir)
    pairs = _explode(inp.candidate_lists)
    return lookup_join(pairs, inp.users, "uid", lookup_small=inp.small("user_profile"))


JOIN_USER_FEATURES_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.CANDIDATE_LISTS])
    + ", pairs AS (SELECT uid, unnest(itemlist) AS itemid FROM candidate_lists) "
    "SELECT p.uid, p.itemid, u.ageRegistered, u.sex, u.area_id, u.user_type, u.age "
    "FROM pairs p JOIN usable_users u ON p.uid = u.uid"
)


def export_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable stored lists written back in their stored text form (``row_key``, ``als``)."""
    lists = JobInputs(spark, data_dir).candidate_lists
    return lists.select(F.col("uid").alias("row_key"), format_list("itemlist").alias("als"))


EXPORT_ITEM_LISTS_SQL = (
    "WITH "
    + q.CANDIDATE_LISTS
    + " SELECT uid AS row_key, CASE WHEN itemlist IS NULL THEN NULL ELSE 'WrappedArray(' || "
    "array_to_string(list_transform(itemlist, lambda x: CAST(x AS VARCHAR)), ', ') || ')' END AS als "
    "FROM candidate_lists"
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the 18 slots packed, in model order, into one feature array."""
    training = JobInputs(spark, data_dir).training()
    packed = mdl.assemble_features(training)
    return packed.select("itemid", "uid", "label", vector_to_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.LABELLED, q.TRAINING])
    + " SELECT itemid, uid, label, ["
    + ", ".join(f"CAST({s} AS DOUBLE)" for s in FEATURE_SLOTS)
    + "] AS features FROM training"
)


def collect_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's scored candidates as one array, best first (ties by item id)."""
    inp = JobInputs(spark, data_dir)
    model = mdl.train_click_model(inp.training())
    scored = mdl.score_pairs(inp.candidates(), model, keep_margin=True)
    return ranking.ordered_item_lists(scored, hot=inp.hot_candidate_members)


COLLECT_ITEM_LISTS_SQL = q.RANKING_BASE + (
    " SELECT uid, list(itemid ORDER BY s DESC, itemid) AS itemlist FROM scored GROUP BY uid"
)
