"""Jobs over the log of videos shown on screen.

A shown video counts as clicked when its member started a long play of it soon
after. These labels have true negatives (shown, not played), which the play log
alone can't give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import features as feat
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import FEATURE_SLOTS

#: How long after a video was shown a play of it still counts.
CLICK_WINDOW_MINUTES = 30


def label_shown_videos(impressions: DataFrame, clicks: DataFrame, minutes: int = CLICK_WINDOW_MINUTES) -> DataFrame:
    """One row per video shown to a known member, with ``label`` 1 if a click followed.

    ``clicks`` has ``uid``, ``itemid`` and ``action_time``. Returns ``screen_id``,
    ``position`` (from 1, NULL elements counted), ``itemid``, ``uid``, ``device`` and
    ``label``. Screens without videos give no row.

    Time is cut into slots as long as the window, so a window touches its own slot
    and the next one. A click counts there if it is the last of the one or the first of
    the other; keeping only those two per slot makes this an equality join that
    never pairs a member's screens with all of their plays.
    """
    width = minutes * 60_000_000
    shown = feat.known_members(impressions).select(
        "screen_id",
        F.col("member_id").cast("string").alias("uid"),
        "device",
        F.unix_micros("shown_at").alias("_at"),
        F.posexplode("items").alias("_place", "itemid"),
    )
    shown = shown.where(F.col("itemid").isNotNull()).withColumn("_slot", F.floor(F.col("_at") / F.lit(width)))
    at = F.unix_micros("action_time")
    slot = F.floor(at / F.lit(width))
    in_slot, in_next = F.struct(slot.alias("_slot"), at.alias("_last"), F.lit(None).cast("bigint").alias("_first")), F.struct(
        (slot - 1).alias("_slot"), F.lit(None).cast("bigint").alias("_last"), at.alias("_first")
    )
    ends = clicks.select("uid", "itemid", F.inline(F.array(in_slot, in_next)))
    ends = ends.groupBy("uid", "itemid", "_slot").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    clicked = (F.col("_last") >= F.col("_at")) | (F.col("_first") <= F.col("_at") + F.lit(width))
    return shown.join(ends, ["uid", "itemid", "_slot"], "left").select(
        "screen_id",
        (F.col("_place") + 1).alias("position"),
        "itemid",
        "uid",
        "device",
        F.coalesce(clicked, F.lit(False)).cast("int").alias("label"),
    )


def _shown(inp: JobInputs, minutes: int) -> DataFrame:
    clicks = inp.labelled(keep=("action_time",)).where(F.col("click") == 1)
    return label_shown_videos(inp.table("impression_log"), clicks, minutes)


def build_impression_training_set(spark: SparkSession, data_dir: str, minutes: int = CLICK_WINDOW_MINUTES) -> DataFrame:
    """Training rows from shown videos, so that those shown but not played are negatives.

    Videos or members without usable profiles drop, as in the training set from plays.
    """
    inp = JobInputs(spark, data_dir)
    rows = feat.attach_features(
        _shown(inp, minutes).drop("device"), inp.users, inp.items, inp.small("user_profile"), inp.small("item_profile")
    )
    return rows.select("screen_id", "position", "itemid", "uid", "label", *feat.feature_slots())


def click_rate_by_position(spark: SparkSession, data_dir: str, minutes: int = CLICK_WINDOW_MINUTES) -> DataFrame:
    """Shown videos, clicks and click rate per device and place on the screen."""
    device = F.lower(F.trim("device"))
    rows = _shown(JobInputs(spark, data_dir), minutes).withColumn(
        "device", F.when(device != "", device).otherwise(F.lit("unknown"))
    )
    counts = rows.groupBy("device", "position").agg(F.count(F.lit(1)).alias("shown"), F.sum("label").alias("clicked"))
    return counts.withColumn("click_rate", F.col("clicked") / F.col("shown"))


_SHOWN = (
    q.BASE
    + """, shown AS (SELECT * FROM (SELECT screen_id, CAST(member_id AS VARCHAR) AS uid, device, shown_at,
    unnest(items) AS itemid, CAST(generate_subscripts(items, 1) AS INTEGER) AS position
  FROM impression_log WHERE member_id IS NOT NULL AND member_id <> -1) WHERE itemid IS NOT NULL),
marked AS (SELECT *, CAST(EXISTS (SELECT 1 FROM labelled l WHERE l.uid = shown.uid AND l.itemid = shown.itemid AND l.click = 1
    AND l.action_time BETWEEN shown.shown_at AND shown.shown_at + INTERVAL 30 MINUTE) AS INTEGER) AS label FROM shown)"""
)
CLICK_RATE_BY_POSITION_SQL = _SHOWN + """
SELECT CASE WHEN trim(coalesce(device, ''), ' ') = '' THEN 'unknown' ELSE lower(trim(device, ' ')) END AS device,
    position, count(*) AS shown, sum(label) AS clicked, sum(label) / count(*) AS click_rate
FROM marked GROUP BY 1, 2"""
BUILD_IMPRESSION_TRAINING_SET_SQL = (
    _SHOWN
    + ", featured AS (SELECT m.screen_id, m.position, m.itemid, m.uid, m.label, "
    + q.SLOT_SELECT
    + " FROM marked m JOIN usable_users u ON m.uid = u.uid JOIN usable_items i ON m.itemid = i.itemid) "
    + f"SELECT screen_id, position, itemid, uid, label, {', '.join(FEATURE_SLOTS)} FROM featured"
)
