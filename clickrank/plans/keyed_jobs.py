"""Jobs over keyed tables: column and range scans, batch lookups, re-keying
and merges (upserts).

Merged tables are written to a new location and returned as read back;
the inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.cells import format_list, int_key_bytes
from clickrank.operators import sinks
from clickrank.operators.features import label_plays
from clickrank.operators.ranking import ascending_item_lists
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import USER_PROFILE_CELLS
from clickrank.sources import keyed
from clickrank.workspace import new_location

#: The strategies of candidates that come as pairs.
PAIR_STRATEGIES = ("similar", "fresh")


def scan_column(spark: SparkSession, data_dir: str, table: str = "recall_history", column: str = "als") -> DataFrame:
    """Every row's ``column`` cell as raw UTF-8 bytes, without the key."""
    return keyed.scan_column(JobInputs(spark, data_dir).table(table), column)


SCAN_COLUMN_SQL = "SELECT encode(als) AS value FROM recall_history"


def scan_key_range(
    spark: SparkSession,
    data_dir: str,
    table: str = "user_profile",
    column: str = "age",
    start: str = "1000000100",
    end: str = "1000000200",
) -> DataFrame:
    """Cells of ``column`` for row keys in ``[start, end)``, compared as bytes.

    Both bounds reach the Parquet scan as pushed filters, so a table written
    sorted by key reads only the row groups that overlap the range.
    """
    return keyed.scan_key_range(JobInputs(spark, data_dir).table(table), column, start, end)


SCAN_KEY_RANGE_SQL = (
    "SELECT row_key, age AS value FROM user_profile WHERE row_key >= '1000000100' AND row_key < '1000000200'"
)


def lookup_profiles_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user profile cells of every member seen in the play log, as a map."""
    inp = JobInputs(spark, data_dir)
    keys = inp.actions.where(F.col("member_id").isNotNull()).select(F.col("member_id").cast("string").alias("row_key"))
    return keyed.lookup_keys(keys, inp.table("user_profile"), USER_PROFILE_CELLS)


def salt_row_keys(spark: SparkSession, data_dir: str, run_millis: int = 1_600_000_000_000) -> DataFrame:
    """The candidate table re-keyed by ``md5("<run_millis>:<row_key>")``; old key kept."""
    return sinks.salt_keys(JobInputs(spark, data_dir).table("recall_history"), run_millis, ["row_key"], "source_key")


SALT_ROW_KEYS_SQL = "SELECT md5('1600000000000:' || row_key) AS row_key, row_key AS source_key, als, hot FROM recall_history"


def upsert_string_key(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the candidate lists' ``als`` text into the published table's ``after_lr``."""
    inp = JobInputs(spark, data_dir)
    update = (
        inp.table("recall_history").where(F.col("als").isNotNull()).select("row_key", F.col("als").alias("after_lr"))
    )
    merged = sinks.merge_cells(inp.table("recall_result"), update)
    return sinks.write_keyed(merged, output or new_location(spark, "recall_result"))


UPSERT_STRING_KEY_SQL = """
SELECT COALESCE(r.row_key, h.row_key) AS row_key, COALESCE(h.als, r.after_lr) AS after_lr
FROM recall_result r FULL OUTER JOIN (SELECT row_key, als FROM recall_history WHERE als IS NOT NULL) h
ON r.row_key = h.row_key
"""


def upsert_int_key(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store candidate list cells under 4-byte big-endian integer row keys."""
    inp = JobInputs(spark, data_dir)
    update = inp.table("recall_history").where(F.col("als").isNotNull()).select("row_key", "als")
    target = spark.createDataFrame([], "row_key binary, als string")
    merged = sinks.merge_cells(target, sinks.int_keyed(update))
    return sinks.write_keyed(merged, output or new_location(spark, "recall_int_keyed"))


UPSERT_INT_KEY_SQL = """
SELECT unhex(lpad(hex(TRY_CAST(trim(row_key, ' ') AS BIGINT) & 4294967295), 8, '0')) AS row_key, als
FROM recall_history WHERE als IS NOT NULL
"""


def publish_int_key_candidates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Group candidate pairs into a list per member and strategy, under 4-byte integer keys.

    The table starts empty, and each strategy sets its own cells only. Member ids that
    share their low 32 bits fail the job, also if they stand under different strategies.
    """
    pairs = JobInputs(spark, data_dir).table("candidate_pairs").where(F.col("strategy").isin(*PAIR_STRATEGIES))
    pairs = pairs.select(int_key_bytes("member_id").alias("row_key"), "member_id", "itemid", "strategy")
    members = pairs.groupBy("row_key").agg(F.min("member_id").alias("one"), F.max("member_id").alias("other"))
    if clash := members.where("one != other").first():
        raise ValueError(f"member ids {clash.one} and {clash.other} share a 4-byte key")
    table = spark.createDataFrame([], "row_key binary, " + ", ".join(f"{s} string" for s in PAIR_STRATEGIES))
    for strategy in PAIR_STRATEGIES:
        chosen = pairs.where(F.col("strategy") == strategy).select("row_key", "itemid").distinct()
        lists = ascending_item_lists(chosen, "row_key")
        table = sinks.merge_cells(table, lists.select("row_key", format_list("itemlist").alias(strategy)), update_unique=True)
    return sinks.write_keyed(table, output or new_location(spark, "candidates_int_keyed"))


PUBLISH_INT_KEY_CANDIDATES_SQL = """
WITH pairs AS (SELECT DISTINCT member_id, strategy, itemid FROM candidate_pairs WHERE strategy IN ('similar', 'fresh')),
lists AS (SELECT member_id, strategy, 'WrappedArray(' || string_agg(CAST(itemid AS VARCHAR), ', ' ORDER BY itemid) || ')' AS txt
          FROM pairs GROUP BY ALL)
SELECT unhex(lpad(hex(member_id & 4294967295), 8, '0')) AS row_key,
    max(txt) FILTER (WHERE strategy = 'similar') AS similar, max(txt) FILTER (WHERE strategy = 'fresh') AS fresh
FROM lists GROUP BY member_id
"""


def publish_candidates(
    spark: SparkSession, data_dir: str, strategy: str = "history", output: str | None = None
) -> DataFrame:
    """Publish each member's distinct played videos as a candidate strategy cell.

    The pairs come from the play log (a stand-in for an upstream candidate
    generator): one ascending list per member, upserted as ``strategy`` into
    the candidate table; other cells and rows stay as they were.
    """
    inp = JobInputs(spark, data_dir)
    plays = label_plays(inp.actions, inp.catalogue).select("uid", "itemid").distinct()
    lists = ascending_item_lists(plays)
    merged = sinks.merge_cells(inp.table("recall_history"), sinks.list_cells(lists, strategy))
    return sinks.write_keyed(merged, output or new_location(spark, "recall_history"))


PUBLISH_CANDIDATES_SQL = (
    q.BASE
    + """, pairs AS (SELECT DISTINCT uid, itemid FROM labelled),
lists AS (SELECT uid, 'WrappedArray(' || string_agg(CAST(itemid AS VARCHAR), ', ' ORDER BY itemid) || ')' AS txt
          FROM pairs GROUP BY uid)
SELECT COALESCE(h.row_key, l.uid) AS row_key, h.als, h.hot, l.txt AS history
FROM recall_history h FULL OUTER JOIN lists l ON h.row_key = l.uid"""
)
