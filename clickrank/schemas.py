"""Declared schemas and the fixed feature order of the click model.

Every table is read against a declared schema; nothing is inferred from data.
The keyed profile and list tables store every cell as text, so their
declared types are strings and decoding happens in ``clickrank.sources``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw play log: one row per play, in arrival order.
ACTION_LOG = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("parent_asset_id", T.StringType()),
        T.StructField("play_duration", T.IntegerType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

# Video catalogue: maps an asset code to the numeric video id.
CATALOGUE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Cell qualifiers of the user profile family, in stored order.
USER_PROFILE_CELLS = ["ageRegistered", "sex", "area_id", "type", "age"]

# Cell qualifiers of the item profile family, in stored order. ``star`` is a
# decimal number; the other twelve hold integers.
ITEM_PROFILE_CELLS = [
    "star",
    "area_tag_id",
    "type",
    "duration",
    "category_id",
    "online_year_tag_id",
    "grade",
    "actor_id",
    "tags_id",
    "hit_count",
    "writer_id",
    "director_id",
    "episode_total",
]

USER_PROFILE = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in USER_PROFILE_CELLS]
)
ITEM_PROFILE = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ITEM_PROFILE_CELLS]
)
CANDIDATE_TABLE = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("als", T.StringType()),
        T.StructField("hot", T.StringType()),
    ]
)
PUBLISHED_TABLE = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("after_lr", T.StringType()),
    ]
)

CANDIDATE_PAIRS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("strategy", T.StringType()),
    ]
)
IMPRESSION_LOG = T.StructType(
    [
        T.StructField("screen_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("shown_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)

TABLE_SCHEMAS = {
    "user_action": ACTION_LOG,
    "video_content": CATALOGUE,
    "user_profile": USER_PROFILE,
    "item_profile": ITEM_PROFILE,
    "recall_history": CANDIDATE_TABLE,
    "recall_result": PUBLISHED_TABLE,
    "candidate_pairs": CANDIDATE_PAIRS,
    "impression_log": IMPRESSION_LOG,
}

# Decoded profile columns. Both families store a qualifier named ``type``;
# decoding renames them so that they can sit side by side.
USER_FEATURE_COLUMNS = ["ageRegistered", "sex", "area_id", "user_type", "age"]
ITEM_FEATURE_COLUMNS = [
    "star",
    "area_tag_id",
    "item_type",
    "duration",
    "category_id",
    "online_year_tag_id",
    "grade",
    "actor_id",
    "tags_id",
    "hit_count",
    "writer_id",
    "director_id",
    "episode_total",
]

# Model slots: user_feature1..5 then item_feature1..13. The order is part of
# a trained model's meaning and must never change.
USER_SLOTS = [f"user_feature{i}" for i in range(1, 6)]
ITEM_SLOTS = [f"item_feature{i}" for i in range(1, 14)]
FEATURE_SLOTS = USER_SLOTS + ITEM_SLOTS
SLOT_SOURCES = dict(zip(FEATURE_SLOTS, USER_FEATURE_COLUMNS + ITEM_FEATURE_COLUMNS))

# Label threshold in seconds: a play longer than this counts as a click.
CLICK_THRESHOLD_SECONDS = 240

# Text form of a stored list cell: Scala's ``WrappedArray`` rendering.
LIST_PREFIX = "WrappedArray("
LIST_SUFFIX = ")"
LIST_SEPARATOR = ", "
