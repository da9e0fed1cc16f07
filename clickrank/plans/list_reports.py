"""Health and coverage reports over stored candidate and published lists.

Lists are exploded before any per-element join, and joins use the
(member, item) pair or the item alone as key, so one member with a very
long list spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.cells import is_list_cell, parse_list
from clickrank.operators.joins import bounded_broadcast, lookup_join
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.sources.candidates import parse_list_cells


def _non_empty(lists: DataFrame) -> DataFrame:
    return lists.where(F.col("itemlist").isNotNull() & (F.size("itemlist") > 0))


def candidate_list_stats(spark: SparkSession, data_dir: str, strategies: tuple[str, ...] = ("als", "hot")) -> DataFrame:
    """Per strategy column: absent, empty and malformed cells, list sizes, repeats, unknown ids."""
    inp = JobInputs(spark, data_dir)
    table = inp.table("recall_history")
    cells = None
    for s in strategies:
        part = table.select(F.lit(s).alias("strategy"), F.col(s).alias("cell"))
        cells = part if cells is None else cells.unionByName(part)
    flagged = cells.select("strategy", "cell", is_list_cell("cell").alias("ok"))
    parsed = flagged.select(
        "strategy",
        "cell",
        "ok",
        F.when(F.col("ok"), parse_list("cell")).alias("itemlist"),
    )
    n = F.size("itemlist")
    per_cell = parsed.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cell").isNull(), 1)).alias("absent"),
        F.count(F.when(F.col("ok") & (n == 0), 1)).alias("empty"),
        F.count(F.when(~F.col("ok"), 1)).alias("malformed"),
        F.count(F.when(F.col("ok") & (n > 0), 1)).alias("lists"),
        F.coalesce(F.sum(F.when(F.col("ok") & (n > 0), n)), F.lit(0)).cast("bigint").alias("ids"),
        F.coalesce(F.max(F.when(F.col("ok"), n)), F.lit(0)).cast("int").alias("max_len"),
        F.count(F.when(F.col("ok") & (F.size(F.array_distinct("itemlist")) < n), 1)).alias("with_repeat"),
    )
    known = bounded_broadcast(inp.catalogue.select(F.col("id").alias("itemid")).distinct())
    unknown = (
        parsed.where(F.col("ok"))
        .select("strategy", F.explode("itemlist").alias("itemid"))
        .join(known, "itemid", "left_anti")
        .groupBy("strategy")
        .agg(F.count(F.lit(1)).alias("unknown_ids"))
    )
    return per_cell.join(unknown, "strategy", "left").select(
        *per_cell.columns, F.coalesce("unknown_ids", F.lit(0)).cast("bigint").alias("unknown_ids")
    )


def _list_stats_sql() -> str:
    parts = []
    for s in ("als", "hot"):
        ok = q.sql_list_ok(s)
        lst = q.sql_list(s)
        parts.append(
            f"SELECT '{s}' AS strategy, {s} AS cell, {ok} AS ok, CASE WHEN {ok} THEN {lst} END AS itemlist FROM recall_history"
        )
    cells = " UNION ALL ".join(parts)
    return (
        f"WITH c AS ({cells}) SELECT strategy, count(*) AS rows, count(*) FILTER (WHERE cell IS NULL) AS absent, "
        "count(*) FILTER (WHERE ok AND len(itemlist) = 0) AS empty, count(*) FILTER (WHERE NOT ok) AS malformed, "
        "count(*) FILTER (WHERE ok AND len(itemlist) > 0) AS lists, "
        "COALESCE(sum(len(itemlist)) FILTER (WHERE ok), 0) AS ids, "
        "CAST(COALESCE(max(len(itemlist)) FILTER (WHERE ok), 0) AS INTEGER) AS max_len, "
        "count(*) FILTER (WHERE ok AND len(list_distinct(itemlist)) < len(itemlist)) AS with_repeat, "
        "(SELECT count(*) FROM (SELECT unnest(c2.itemlist) AS id FROM c c2 WHERE c2.strategy = c.strategy AND c2.ok) e "
        "WHERE e.id NOT IN (SELECT id FROM video_content)) AS unknown_ids "
        "FROM c GROUP BY strategy"
    )


CANDIDATE_LIST_STATS_SQL = _list_stats_sql()


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member with a readable list: candidates, usable ones and candidates scored."""
    inp = JobInputs(spark, data_dir)
    lists = inp.candidate_lists.where(F.col("itemlist").isNotNull())
    users = inp.users.select("uid", F.lit(True).alias("_user"))
    with_user = lookup_join(lists, users, "uid", how="left", fact_unique=True, lookup_small=inp.small("user_profile"))
    elements = with_user.select("uid", "_user", F.explode("itemlist").alias("itemid"))
    profiles_per_item = inp.items.groupBy("itemid").agg(F.count(F.lit(1)).alias("_profiles"))
    matched = lookup_join(elements, profiles_per_item, "itemid", how="left", lookup_small=inp.small("item_profile"))
    per_member = matched.groupBy("uid").agg(
        F.count("_profiles").cast("int").alias("items_usable"),
        F.coalesce(F.sum(F.when(F.col("_user"), F.col("_profiles"))), F.lit(0)).cast("bigint").alias("scored"),
    )
    base = with_user.select(
        "uid", F.size("itemlist").cast("int").alias("candidates"), F.coalesce("_user", F.lit(False)).alias("user_usable")
    )
    return base.join(per_member, "uid", "left").select(
        "uid",
        "candidates",
        "user_usable",
        F.coalesce("items_usable", F.lit(0)).cast("int").alias("items_usable"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
    )


CANDIDATE_COVERAGE_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.CANDIDATE_LISTS])
    + """, per_item AS (SELECT itemid, count(*) AS n FROM usable_items GROUP BY itemid),
e AS (SELECT uid, unnest(itemlist) AS itemid FROM candidate_lists WHERE itemlist IS NOT NULL),
m AS (SELECT e.uid, count(p.n) AS items_usable, COALESCE(sum(p.n), 0) AS profile_matches
      FROM e LEFT JOIN per_item p ON e.itemid = p.itemid GROUP BY e.uid)
SELECT c.uid, CAST(len(c.itemlist) AS INTEGER) AS candidates,
  EXISTS (SELECT 1 FROM usable_users u WHERE u.uid = c.uid) AS user_usable,
  CAST(COALESCE(m.items_usable, 0) AS INTEGER) AS items_usable,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM usable_users u WHERE u.uid = c.uid) THEN COALESCE(m.profile_matches, 0) ELSE 0 END
    AS BIGINT) AS scored
FROM candidate_lists c LEFT JOIN m ON c.uid = m.uid WHERE c.itemlist IS NOT NULL"""
)


def recall_overlap_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member with a non-empty list: how many candidates they already played."""
    inp = JobInputs(spark, data_dir)
    lists = _non_empty(inp.candidate_lists)
    played = inp.labelled().select("uid", "itemid").distinct().withColumn("_played", F.lit(1))
    elements = lists.select("uid", F.explode("itemlist").alias("itemid"))
    per_member = (
        elements.join(played, ["uid", "itemid"], "left")
        .groupBy("uid")
        .agg(F.count(F.lit(1)).cast("int").alias("candidates"), F.count("_played").cast("int").alias("already_played"))
    )
    return per_member.withColumn("share", F.col("already_played") / F.col("candidates"))


RECALL_OVERLAP_WITH_HISTORY_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.LABELLED, q.CANDIDATE_LISTS])
    + """, played AS (SELECT DISTINCT uid, itemid FROM labelled),
e AS (SELECT uid, unnest(itemlist) AS itemid FROM candidate_lists WHERE len(itemlist) > 0)
SELECT e.uid, CAST(count(*) AS INTEGER) AS candidates, CAST(count(p.uid) AS INTEGER) AS already_played,
  count(p.uid) / count(*) AS share
FROM e LEFT JOIN played p ON e.uid = p.uid AND e.itemid = p.itemid GROUP BY e.uid"""
)


def stale_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published lists the next re-rank cannot refresh, with the reason."""
    inp = JobInputs(spark, data_dir)
    published = inp.table("recall_result")
    history = inp.table("recall_history").select("row_key", "als", F.lit(True).alias("_has_row"))
    joined = published.join(history, "row_key", "left")
    ok = is_list_cell("als")
    reason = (
        F.when(F.col("_has_row").isNull(), "no_row")
        .when(F.col("als").isNull(), "als_null")
        .when(~ok, "als_malformed")
        .when(F.size(parse_list("als")) == 0, "als_empty")
    )
    return joined.select("row_key", "after_lr", reason.alias("reason")).where(F.col("reason").isNotNull())


STALE_PUBLISHED_LISTS_SQL = f"""
SELECT r.row_key, r.after_lr,
  CASE WHEN h.row_key IS NULL THEN 'no_row' WHEN h.als IS NULL THEN 'als_null'
       WHEN NOT {q.sql_list_ok('h.als')} THEN 'als_malformed'
       WHEN len({q.sql_list('h.als')}) = 0 THEN 'als_empty' END AS reason
FROM recall_result r LEFT JOIN recall_history h ON r.row_key = h.row_key
WHERE h.row_key IS NULL OR h.als IS NULL OR NOT {q.sql_list_ok('h.als')} OR len({q.sql_list('h.als')}) = 0
"""


def published_vs_recall_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member in both tables: list sizes, ids in common and Jaccard overlap."""
    inp = JobInputs(spark, data_dir)
    cand = inp.candidate_lists.select(F.col("uid").alias("row_key"), F.col("itemlist").alias("c"))
    pub = parse_list_cells(inp.table("recall_result"), "after_lr").lists.select(
        F.col("uid").alias("row_key"), F.col("itemlist").alias("p")
    )
    both = pub.join(cand, "row_key").where(F.col("p").isNotNull() & F.col("c").isNotNull())
    union_size = F.size(F.array_union("p", "c"))
    common = F.size(F.array_intersect("p", "c"))
    return both.select(
        "row_key",
        F.size("p").cast("int").alias("n_published"),
        F.size("c").cast("int").alias("n_candidates"),
        common.cast("int").alias("n_common"),
        F.when(union_size > 0, common / union_size).alias("jaccard"),
    )


PUBLISHED_VS_RECALL_DIFF_SQL = (
    "WITH "
    + q.CANDIDATE_LISTS
    + f""", pub AS (SELECT row_key, {q.sql_list('after_lr')} AS p FROM recall_result WHERE {q.sql_list_ok('after_lr')})
SELECT pub.row_key, CAST(len(p) AS INTEGER) AS n_published, CAST(len(c.itemlist) AS INTEGER) AS n_candidates,
  CAST(len(list_intersect(list_distinct(p), list_distinct(c.itemlist))) AS INTEGER) AS n_common,
  CASE WHEN len(list_distinct(list_concat(p, c.itemlist))) > 0
       THEN len(list_intersect(list_distinct(p), list_distinct(c.itemlist))) / len(list_distinct(list_concat(p, c.itemlist)))
  END AS jaccard
FROM pub JOIN candidate_lists c ON pub.row_key = c.uid WHERE c.itemlist IS NOT NULL"""
)


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with a non-empty candidate list who never appear in the play log."""
    inp = JobInputs(spark, data_dir)
    lists = _non_empty(inp.candidate_lists)
    seen = inp.actions.where(F.col("member_id").isNotNull()).select(F.col("member_id").cast("string").alias("uid")).distinct()
    profiled = inp.table("user_profile").select(F.col("row_key").alias("uid"), F.lit(True).alias("_profile"))
    return (
        lists.join(seen, "uid", "left_anti")
        .join(profiled, "uid", "left")
        .select("uid", F.size("itemlist").cast("int").alias("candidates"), F.coalesce("_profile", F.lit(False)).alias("has_profile"))
    )


COLD_START_USERS_SQL = (
    "WITH "
    + q.CANDIDATE_LISTS
    + """ SELECT c.uid, CAST(len(c.itemlist) AS INTEGER) AS candidates,
  EXISTS (SELECT 1 FROM user_profile p WHERE p.row_key = c.uid) AS has_profile
FROM candidate_lists c WHERE len(c.itemlist) > 0
  AND c.uid NOT IN (SELECT CAST(member_id AS VARCHAR) FROM user_action WHERE member_id IS NOT NULL)"""
)
