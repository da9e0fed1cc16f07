"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

The jobs themselves are DataFrame plans; these fragments restate what they
compute in plain SQL over the six input tables registered as views, so
tests can compare a job's output with an independent formulation. The
decoding rules here are the same as in :mod:`clickrank.functions.cells`.
"""

from __future__ import annotations

from clickrank.schemas import ITEM_PROFILE_CELLS, USER_PROFILE_CELLS


def sql_int(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST(TRY_CAST({t} AS HUGEINT) AS INTEGER) END)"


def sql_key(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST(TRY_CAST({t} AS HUGEINT) AS BIGINT) END)"


def sql_float(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(TRY_CAST({t} AS DOUBLE) AS FLOAT) END)"
    )


def sql_list_ok(c: str) -> str:
    """TRUE/FALSE for a present cell, NULL for an absent one."""
    body = f"regexp_extract({c}, '^WrappedArray\\((.*)\\)$', 1)"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN NOT regexp_full_match({c}, 'WrappedArray\\(( *[+-]?[0-9]+ *(, *[+-]?[0-9]+ *)*)?\\)') THEN FALSE "
        f"WHEN trim({body}, ' ') = '' THEN TRUE "
        f"ELSE list_count(list_transform(string_split({body}, ','), lambda x: TRY_CAST(trim(x, ' ') AS BIGINT))) "
        f"= len(string_split({body}, ',')) END)"
    )


def sql_list(c: str) -> str:
    body = f"regexp_extract({c}, '^WrappedArray\\((.*)\\)$', 1)"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN trim({body}, ' ') = '' THEN CAST([] AS BIGINT[]) "
        f"ELSE list_transform(string_split({body}, ','), lambda x: TRY_CAST(trim(x, ' ') AS BIGINT)) END)"
    )


_USER_OUT = {"type": "user_type"}
_ITEM_OUT = {"type": "item_type"}

USABLE_USERS = (
    "usable_users AS (SELECT * FROM (SELECT row_key AS uid, "
    + ", ".join(f"{sql_int(c)} AS {_USER_OUT.get(c, c)}" for c in USER_PROFILE_CELLS)
    + " FROM user_profile) WHERE "
    + " AND ".join(f"{_USER_OUT.get(c, c)} IS NOT NULL" for c in USER_PROFILE_CELLS)
    + ")"
)

USABLE_ITEMS = (
    "usable_items AS (SELECT * FROM (SELECT "
    + sql_key("row_key")
    + " AS itemid, "
    + ", ".join(f"{sql_float(c) if c == 'star' else sql_int(c)} AS {_ITEM_OUT.get(c, c)}" for c in ITEM_PROFILE_CELLS)
    + " FROM item_profile) WHERE itemid IS NOT NULL AND "
    + " AND ".join(f"{_ITEM_OUT.get(c, c)} IS NOT NULL" for c in ITEM_PROFILE_CELLS)
    + ")"
)

LABELLED = (
    "labelled AS (SELECT CAST(a.member_id AS VARCHAR) AS uid, v.id AS itemid, "
    "CASE WHEN a.play_duration IS NULL THEN NULL WHEN a.play_duration > 240 THEN 1 ELSE 0 END AS click, "
    "a.action_time, a.ingest_time, a.play_duration "
    "FROM user_action a JOIN video_content v ON a.parent_asset_id = v.asset_id "
    "WHERE a.member_id IS NOT NULL AND a.member_id <> -1)"
)

SLOT_SELECT = (
    "u.ageRegistered AS user_feature1, u.sex AS user_feature2, u.area_id AS user_feature3, "
    "u.user_type AS user_feature4, u.age AS user_feature5, i.star AS item_feature1, "
    "i.area_tag_id AS item_feature2, i.item_type AS item_feature3, i.duration AS item_feature4, "
    "i.category_id AS item_feature5, i.online_year_tag_id AS item_feature6, i.grade AS item_feature7, "
    "i.actor_id AS item_feature8, i.tags_id AS item_feature9, i.hit_count AS item_feature10, "
    "i.writer_id AS item_feature11, i.director_id AS item_feature12, i.episode_total AS item_feature13"
)

TRAINING = (
    "training AS (SELECT l.itemid, l.uid, l.click AS label, l.action_time, "
    + SLOT_SELECT
    + " FROM labelled l JOIN usable_users u ON l.uid = u.uid JOIN usable_items i ON l.itemid = i.itemid "
    "WHERE l.click IS NOT NULL)"
)

CANDIDATE_LISTS = (
    "candidate_lists AS (SELECT row_key AS uid, "
    + sql_list("als")
    + " AS itemlist FROM recall_history WHERE "
    + sql_list_ok("als")
    + " IS NOT FALSE)"
)

CANDIDATES = (
    "candidate_pairs AS (SELECT uid, unnest(itemlist) AS itemid FROM candidate_lists), "
    "candidates AS (SELECT c.itemid, c.uid, "
    + SLOT_SELECT
    + " FROM candidate_pairs c JOIN usable_users u ON c.uid = u.uid JOIN usable_items i ON c.itemid = i.itemid)"
)

FEATURES = [f"user_feature{i}" for i in range(1, 6)] + [f"item_feature{i}" for i in range(1, 14)]

# Per-feature direction of the one-step model: covar_pop(x, label) / var_samp(x).
WEIGHTS = (
    "weights AS (SELECT "
    + ", ".join(
        f"COALESCE(covar_pop(CAST({f} AS DOUBLE), label) / NULLIF(var_samp(CAST({f} AS DOUBLE)), 0), 0) AS w_{f}"
        for f in FEATURES
    )
    + " FROM training)"
)

SCORE_EXPR = " + ".join(f"w.w_{f} * CAST(c.{f} AS DOUBLE)" for f in FEATURES)

SCORED = "scored AS (SELECT c.uid, c.itemid, " + SCORE_EXPR + " AS s FROM candidates c, weights w)"

BASE = "WITH " + ", ".join([USABLE_USERS, USABLE_ITEMS, LABELLED])
RANKING_BASE = "WITH " + ", ".join([USABLE_USERS, USABLE_ITEMS, LABELLED, TRAINING, CANDIDATE_LISTS, CANDIDATES, WEIGHTS, SCORED])
