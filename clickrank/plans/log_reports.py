"""Play-log loading, cleaning and health reports.

These jobs look at the raw play log before the ranking job filters it:
defects it drops or tolerates, hot members, late arrivals and repeated
log batches. Every aggregate here is algebraic (counts, sums, min/max) or
a distinct count, so Spark combines map-side before the shuffle and a
member holding a large share of the log does not concentrate work in one
task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.functions.cells import utc_day
from clickrank.operators import sinks
from clickrank.operators.features import known_members
from clickrank.operators.joins import bounded_broadcast
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import ACTION_LOG, CLICK_THRESHOLD_SECONDS
from clickrank.sources.copies import finished_writes, folders, new_copy, read_parts
from clickrank.sources.tables import read_declared, table_path
from clickrank.workspace import new_location

LOG_COLUMNS = [f.name for f in ACTION_LOG.fields]
MICROS_PER_SECOND = 1_000_000


def load_action_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the play log against its declared schema and write it as a table.

    A missing column, or one whose type does not read as declared without
    loss, fails the job naming the column. Values are not changed.
    """
    log = read_declared(spark, table_path(data_dir, "user_action"), ACTION_LOG)
    return sinks.write_table(log, output or new_location(spark, "action_log"))


LOAD_ACTION_LOG_SQL = "SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action"


def dedupe_action_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the play log without exact repeated rows (NULL equals NULL)."""
    log = JobInputs(spark, data_dir).actions
    return sinks.write_table(log.dropDuplicates(LOG_COLUMNS), output or new_location(spark, "action_log_deduped"))


DEDUPE_ACTION_LOG_SQL = "SELECT DISTINCT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action"


def duplicate_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-log rows that occur more than once, with their number of copies."""
    log = JobInputs(spark, data_dir).actions
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_ACTION_REPORT_SQL = (
    "SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time, count(*) AS copies "
    "FROM user_action GROUP BY ALL HAVING count(*) > 1"
)


def validate_action_log(spark: SparkSession, data_dir: str, threshold: int = CLICK_THRESHOLD_SECONDS) -> DataFrame:
    """One row per defect check with the number of log rows meeting it."""
    inp = JobInputs(spark, data_dir)
    log = inp.actions
    d = F.col("play_duration")
    delay = F.unix_micros("ingest_time") - F.unix_micros("action_time")
    # Distinct catalogue codes are unique keys, so the left join keeps each row once.
    assets = inp.catalogue.select(F.col("asset_id").alias("parent_asset_id")).distinct().withColumn("_known", F.lit(True))
    flagged = log.join(bounded_broadcast(assets, small=inp.small("video_content")), "parent_asset_id", "left")
    checks = {
        "total": F.lit(True),
        "member_null": F.col("member_id").isNull(),
        "member_anonymous": F.col("member_id") == -1,
        "duration_null": d.isNull(),
        "duration_negative": d < 0,
        "duration_over_day": d > 86_400,
        "duration_at_threshold": d == threshold,
        "asset_unknown": F.col("_known").isNull(),
        "late": delay > 3_600 * MICROS_PER_SECOND,
    }
    counts = flagged.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("rows")) for n in checks])).alias("c")
    ).select("c.check_name", "c.rows")
    repeated = (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit("repeated").alias("check_name"), "rows")
    )
    return stacked.unionByName(repeated)


VALIDATE_ACTION_LOG_SQL = """
SELECT 'total' AS check_name, count(*) AS rows FROM user_action
UNION ALL SELECT 'member_null', count(*) FILTER (WHERE member_id IS NULL) FROM user_action
UNION ALL SELECT 'member_anonymous', count(*) FILTER (WHERE member_id = -1) FROM user_action
UNION ALL SELECT 'duration_null', count(*) FILTER (WHERE play_duration IS NULL) FROM user_action
UNION ALL SELECT 'duration_negative', count(*) FILTER (WHERE play_duration < 0) FROM user_action
UNION ALL SELECT 'duration_over_day', count(*) FILTER (WHERE play_duration > 86400) FROM user_action
UNION ALL SELECT 'duration_at_threshold', count(*) FILTER (WHERE play_duration = 240) FROM user_action
UNION ALL SELECT 'late', count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(action_time) > 3600000000) FROM user_action
UNION ALL SELECT 'asset_unknown', count(*) FROM user_action a
  WHERE NOT EXISTS (SELECT 1 FROM video_content v WHERE v.asset_id = a.parent_asset_id)
UNION ALL SELECT 'repeated', (SELECT count(*) FROM user_action) - (SELECT count(*) FROM (SELECT DISTINCT * FROM
  (SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action)))
"""


def daily_play_counts(spark: SparkSession, data_dir: str, threshold: int = CLICK_THRESHOLD_SECONDS) -> DataFrame:
    """Per UTC day of play: plays, distinct identified members and long plays."""
    log = JobInputs(spark, data_dir).actions
    member = F.when(F.col("member_id").isNotNull() & (F.col("member_id") != -1), F.col("member_id"))
    return log.groupBy(utc_day("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(member).alias("members"),
        F.count(F.when(F.col("play_duration") > threshold, 1)).alias("long_plays"),
    )


DAILY_PLAY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', action_time) AS DATE) AS day, count(*) AS plays,
  count(DISTINCT CASE WHEN member_id <> -1 THEN member_id END) AS members,
  count(*) FILTER (WHERE play_duration > 240) AS long_plays
FROM user_action GROUP BY 1
"""


def late_action_report(spark: SparkSession, data_dir: str, allowed_delay_seconds: int = 3_600) -> DataFrame:
    """Per UTC day of play: rows, late rows and the largest arrival delay in seconds."""
    log = JobInputs(spark, data_dir).actions
    delay = F.unix_micros("ingest_time") - F.unix_micros("action_time")
    return log.groupBy(utc_day("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > allowed_delay_seconds * MICROS_PER_SECOND, 1)).alias("late_rows"),
        F.floor(F.max(delay) / MICROS_PER_SECOND).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ACTION_REPORT_SQL = """
SELECT CAST(timezone('UTC', action_time) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(action_time) > 3600000000) AS late_rows,
  CAST(floor(max(epoch_us(ingest_time) - epoch_us(action_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM user_action GROUP BY 1
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: approximate median, 90th and 99th percentile of play length.

    Percentiles come from mergeable sketches (relative rank error about
    ``1 / accuracy``), so a busy day is summarised without sorting it.
    """
    log = JobInputs(spark, data_dir).actions
    d = F.col("play_duration")
    valid = log.where(d.isNotNull() & (d >= 0))
    qs = F.percentile_approx("play_duration", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy(utc_day("action_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), qs.alias("q"))
        .select(
            "day",
            "rows",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identified member: plays, distinct assets, seconds watched, first and last play."""
    log = known_members(JobInputs(spark, data_dir).actions)
    d = F.col("play_duration")
    return log.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("parent_asset_id").alias("assets"),
        F.coalesce(F.sum(F.when(d >= 0, d)), F.lit(0)).cast("bigint").alias("seconds"),
        F.min("action_time").alias("first_play"),
        F.max("action_time").alias("last_play"),
    )


USER_ENGAGEMENT_SUMMARY_SQL = """
SELECT member_id, count(*) AS plays, count(DISTINCT parent_asset_id) AS assets,
  COALESCE(sum(play_duration) FILTER (WHERE play_duration >= 0), 0) AS seconds,
  min(action_time) AS first_play, max(action_time) AS last_play
FROM user_action WHERE member_id IS NOT NULL AND member_id <> -1 GROUP BY member_id
"""


def _top(counts: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The ``n`` largest ``value`` rows (ties by ascending ``key``) with ``position``.

    ``orderBy().limit()`` runs as a distributed top-n: each task keeps its
    best ``n`` and only those reach the final merge.
    """
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_members_by_plays(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` members with most log rows and their share of all rows (hot keys)."""
    log = JobInputs(spark, data_dir).actions
    total = log.count()
    counts = log.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("plays"))
    return _top(counts, "plays", "member_id", n).select(
        "position", "member_id", "plays", (F.col("plays") / F.lit(float(max(total, 1)))).alias("share")
    )


TOP_MEMBERS_BY_PLAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, member_id) AS INTEGER) AS position, member_id, plays,
  plays / (SELECT count(*) FROM user_action) AS share
FROM (SELECT member_id, count(*) AS plays FROM user_action WHERE member_id IS NOT NULL GROUP BY member_id)
ORDER BY plays DESC, member_id LIMIT 20
"""


def label_balance(spark: SparkSession, data_dir: str, threshold: int = CLICK_THRESHOLD_SECONDS) -> DataFrame:
    """Labelled plays per click value (0, 1 and NULL) with their share."""
    counts = JobInputs(spark, data_dir, threshold).labelled().groupBy("click").agg(F.count(F.lit(1)).alias("rows"))
    # At most three rows reach this window.
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


LABEL_BALANCE_SQL = q.BASE + (
    " SELECT click, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY click"
)

SWEEP_THRESHOLDS = (60, 120, 240, 600, 1800)


def label_threshold_sweep(spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Click share each candidate play-length threshold would give, in one pass."""
    rows = JobInputs(spark, data_dir).labelled(keep=("play_duration",)).where(F.col("play_duration").isNotNull())
    d = F.col("play_duration")
    agg = rows.agg(F.count(F.lit(1)).alias("labelled"), *[F.count(F.when(d > t, 1)).alias(f"p{t}") for t in thresholds])
    entries = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"p{t}").alias("positives")) for t in thresholds])
    return agg.select("labelled", F.explode(entries).alias("e")).select(
        F.col("e.threshold").cast("int").alias("threshold"),
        "labelled",
        F.col("e.positives").alias("positives"),
        F.when(F.col("labelled") > 0, F.col("e.positives") / F.col("labelled")).alias("rate"),
    )


LABEL_THRESHOLD_SWEEP_SQL = q.BASE + (
    ", t(threshold) AS (VALUES (60), (120), (240), (600), (1800)) "
    "SELECT CAST(t.threshold AS INTEGER) AS threshold, count(l.uid) AS labelled, "
    "count(*) FILTER (WHERE l.play_duration > t.threshold) AS positives, "
    "count(*) FILTER (WHERE l.play_duration > t.threshold) / count(l.uid) AS rate "
    "FROM t, labelled l WHERE l.play_duration IS NOT NULL GROUP BY t.threshold"
)


def click_rate_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, clicks and click rate per video over labelled plays."""
    rows = JobInputs(spark, data_dir).labelled().where(F.col("click").isNotNull())
    return rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("click") == 1, 1)).alias("clicks")
    ).withColumn("click_rate", F.col("clicks") / F.col("plays"))


CLICK_RATE_BY_ITEM_SQL = q.BASE + (
    " SELECT itemid, count(*) AS plays, count(*) FILTER (WHERE click = 1) AS clicks, "
    "count(*) FILTER (WHERE click = 1) / count(*) AS click_rate FROM labelled WHERE click IS NOT NULL GROUP BY itemid"
)


def click_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, clicks, distinct videos and click rate per content category."""
    from clickrank.operators.joins import lookup_join

    inp = JobInputs(spark, data_dir)
    rows = inp.labelled().where(F.col("click").isNotNull())
    matched = lookup_join(
        rows, inp.items.select("itemid", "category_id"), "itemid", lookup_small=inp.small("item_profile")
    )
    return matched.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("click") == 1, 1)).alias("clicks"),
        F.count_distinct("itemid").alias("videos"),
    ).withColumn("click_rate", F.col("clicks") / F.col("plays"))


CLICK_RATE_BY_CATEGORY_SQL = q.BASE + (
    " SELECT i.category_id, count(*) AS plays, count(*) FILTER (WHERE l.click = 1) AS clicks, "
    "count(DISTINCT l.itemid) AS videos, count(*) FILTER (WHERE l.click = 1) / count(*) AS click_rate "
    "FROM labelled l JOIN usable_items i ON l.itemid = i.itemid WHERE l.click IS NOT NULL GROUP BY i.category_id"
)


def top_items_by_plays(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most played videos over labelled plays, with their clicks."""
    counts = (
        JobInputs(spark, data_dir)
        .labelled()
        .groupBy("itemid")
        .agg(F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("click") == 1, 1)).alias("clicks"))
    )
    return _top(counts, "plays", "itemid", n).select("position", "itemid", "plays", "clicks")


TOP_ITEMS_BY_PLAYS_SQL = q.BASE + (
    " SELECT CAST(row_number() OVER (ORDER BY plays DESC, itemid) AS INTEGER) AS position, itemid, plays, clicks "
    "FROM (SELECT itemid, count(*) AS plays, count(*) FILTER (WHERE click = 1) AS clicks FROM labelled GROUP BY itemid) "
    "ORDER BY plays DESC, itemid LIMIT 20"
)


def approx_distinct_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: plays and the number of distinct members who played it.

    The member count is computed exactly (well inside any approximation
    tolerance): Spark plans the distinct count as a two-level aggregation
    that removes repeated (video, member) pairs map-side, which scales with
    the number of distinct pairs and needs no per-video sketch buffer.
    """
    rows = JobInputs(spark, data_dir).labelled()
    return rows.groupBy("itemid").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("uid").alias("members"))


APPROX_DISTINCT_USERS_PER_ITEM_SQL = q.BASE + (
    " SELECT itemid, count(*) AS plays, count(DISTINCT uid) AS members FROM labelled GROUP BY itemid"
)


def unknown_asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset codes in the log that match no catalogue entry, and whether a fix would match."""
    inp = JobInputs(spark, data_dir)
    log = inp.actions

    def norm(c):
        return F.upper(F.trim(c))

    assets = bounded_broadcast(inp.catalogue.select(F.col("asset_id").alias("parent_asset_id")).distinct())
    fixed = bounded_broadcast(
        inp.catalogue.select(norm(F.col("asset_id")).alias("_fixed")).distinct().withColumn("fixable", F.lit(True))
    )
    member = F.when(F.col("member_id").isNotNull() & (F.col("member_id") != -1), F.col("member_id"))
    unknown = log.join(assets, "parent_asset_id", "left_anti")
    per_code = unknown.groupBy("parent_asset_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(member).alias("members")
    )
    return (
        per_code.withColumn("_fixed", norm(F.col("parent_asset_id")))
        .join(fixed, "_fixed", "left")
        .select("parent_asset_id", "plays", "members", F.coalesce("fixable", F.lit(False)).alias("fixable"))
    )


UNKNOWN_ASSET_REPORT_SQL = """
SELECT a.parent_asset_id, count(*) AS plays,
  count(DISTINCT CASE WHEN a.member_id <> -1 THEN a.member_id END) AS members,
  EXISTS (SELECT 1 FROM video_content v WHERE upper(trim(v.asset_id, ' ')) = upper(trim(a.parent_asset_id, ' '))) AS fixable
FROM user_action a
WHERE NOT EXISTS (SELECT 1 FROM video_content v WHERE v.asset_id = a.parent_asset_id)
GROUP BY a.parent_asset_id
"""


def duplicate_asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset codes held by two or more videos, their ids and how often they are played."""
    inp = JobInputs(spark, data_dir)
    shared = (
        inp.catalogue.groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.array_sort(F.collect_set("id")).alias("ids"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )
    plays = (
        inp.actions.select(F.col("parent_asset_id").alias("asset_id"))
        .join(bounded_broadcast(shared.select("asset_id")), "asset_id", "left_semi")
        .groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return shared.join(plays, "asset_id", "left").select(
        "asset_id", "ids", F.coalesce("plays", F.lit(0)).alias("plays")
    )


DUPLICATE_ASSET_REPORT_SQL = """
SELECT v.asset_id, list_sort(list(DISTINCT v.id)) AS ids,
  (SELECT count(*) FROM user_action a WHERE a.parent_asset_id = v.asset_id) AS plays
FROM video_content v GROUP BY v.asset_id HAVING count(*) > 1
"""


def user_profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many active members (and their plays) lack a profile row or a usable profile."""
    inp = JobInputs(spark, data_dir)
    members = (
        known_members(inp.actions)
        .groupBy(F.col("member_id").cast("string").alias("uid"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    rows = inp.table("user_profile").select(F.col("row_key").alias("uid"), F.lit(True).alias("_row"))
    usable = inp.users.select("uid", F.lit(True).alias("_usable"))
    joined = members.join(rows, "uid", "left").join(usable, "uid", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("members"),
        F.count("_row").alias("with_row"),
        F.count("_usable").alias("usable"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("_usable").isNull(), F.col("plays"))), F.lit(0)).cast("bigint").alias(
            "plays_unusable"
        ),
    )


USER_PROFILE_COVERAGE_SQL = (
    "WITH "
    + q.USABLE_USERS
    + """, m AS (SELECT CAST(member_id AS VARCHAR) AS uid, count(*) AS plays FROM user_action
  WHERE member_id IS NOT NULL AND member_id <> -1 GROUP BY 1)
SELECT count(*) AS members,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM user_profile p WHERE p.row_key = m.uid)) AS with_row,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM usable_users u WHERE u.uid = m.uid)) AS usable,
  COALESCE(sum(plays), 0) AS plays,
  COALESCE(sum(plays) FILTER (WHERE NOT EXISTS (SELECT 1 FROM usable_users u WHERE u.uid = m.uid)), 0) AS plays_unusable
FROM m"""
)


def item_profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue coverage by usable item profiles, bad keys and orphan profiles."""
    from clickrank.functions.cells import decode_bigint_key

    inp = JobInputs(spark, data_dir)
    videos = inp.catalogue.select(F.col("id").alias("itemid")).distinct()
    usable_ids = inp.items.select("itemid").distinct().withColumn("_usable", F.lit(True))
    video_stats = videos.join(usable_ids, "itemid", "left").agg(
        F.count(F.lit(1)).alias("videos"), F.count("_usable").alias("usable")
    )
    keyed = inp.table("item_profile").select(decode_bigint_key("row_key").alias("itemid"))
    key_stats = keyed.agg(F.count(F.lit(1)).alias("profiles"), F.count(F.when(F.col("itemid").isNull(), 1)).alias("bad_keys"))
    orphans = (
        keyed.where(F.col("itemid").isNotNull())
        .distinct()
        .join(videos, "itemid", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphans"))
    )
    # Each part is a single aggregated row; stack them and pivot back into one row.
    long = (
        video_stats.select(F.explode(F.array(
            F.struct(F.lit("videos").alias("m"), F.col("videos").alias("v")),
            F.struct(F.lit("usable").alias("m"), F.col("usable").alias("v")),
        )).alias("e"))
        .unionByName(key_stats.select(F.explode(F.array(
            F.struct(F.lit("profiles").alias("m"), F.col("profiles").alias("v")),
            F.struct(F.lit("bad_keys").alias("m"), F.col("bad_keys").alias("v")),
        )).alias("e")))
        .unionByName(orphans.select(F.struct(F.lit("orphans").alias("m"), F.col("orphans").alias("v")).alias("e")))
        .select("e.m", "e.v")
    )
    names = ["videos", "usable", "profiles", "bad_keys", "orphans"]
    return long.groupBy().pivot("m", names).agg(F.first("v")).select(*[F.col(n).cast("bigint") for n in names])


ITEM_PROFILE_COVERAGE_SQL = (
    "WITH "
    + q.USABLE_ITEMS
    + ", keyed AS (SELECT "
    + q.sql_key("row_key")
    + """ AS itemid FROM item_profile)
SELECT (SELECT count(DISTINCT id) FROM video_content) AS videos,
  (SELECT count(DISTINCT id) FROM video_content WHERE id IN (SELECT itemid FROM usable_items)) AS usable,
  (SELECT count(*) FROM item_profile) AS profiles,
  (SELECT count(*) FROM keyed WHERE itemid IS NULL) AS bad_keys,
  (SELECT count(DISTINCT itemid) FROM keyed WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT id FROM video_content))
    AS orphans"""
)


def training_set_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None, days: list[datetime.date] | None = None
) -> DataFrame:
    """Write training rows into one folder per UTC day of play; return those of all days.

    With ``days`` set, only those days are rewritten: their new rows, if any are left, take
    the place of the old ones, and all other days stay. Only plays of these days are read.
    A run that was stopped changes nothing and can be repeated.
    """
    training = JobInputs(spark, data_dir).training(keep=("action_time",))
    out = (output or new_location(spark, "training_by_day")).rstrip("/")
    copy = new_copy(f"{out}/rows")
    if days is not None:
        # A range of times reaches the scan, which days worked out from them do not.
        begin, end = ((day - datetime.date(1970, 1, 1)).days * 86_400 for day in (min(days), max(days)))
        in_range = F.col("action_time").between(F.timestamp_seconds(F.lit(begin)), F.timestamp_seconds(F.lit(end + 86_400)))
        training = training.where(in_range & utc_day("action_time").isin(days))
        # Which days the copy replaces, as a day may have no rows any more.
        replaced = spark.createDataFrame([(day, 1) for day in days], "day date, replaced int")
        replaced.write.partitionBy("day").parquet(f"{out}/replaced/{copy.rsplit('/', 1)[1]}")
    rows = training.withColumn("day", utc_day("action_time")).drop("action_time")
    # No shuffle by day: a busy day would land in one task. Each task writes
    # its own file per day it holds.
    rows.write.partitionBy("day").parquet(copy)
    return read_training_days(spark, out, rows.schema)


def day_folders(spark: SparkSession, output: str) -> dict[str, str]:
    """Where the rows of each day are that :func:`training_set_by_day` wrote to ``output``."""
    current: dict[str, str] = {}
    for copy in finished_writes(spark, f"{output}/rows/written=*"):
        name = copy.rsplit("/", 1)[1]
        replaced = folders(spark, f"{output}/replaced/{name}/day=*")
        gone = {folder.rsplit("/", 1)[1] for folder in replaced} if replaced else set(current)
        new = {folder.rsplit("/", 1)[1]: folder for folder in folders(spark, f"{copy}/day=*")}
        current = {day: folder for day, folder in current.items() if day not in gone} | new
    return current


def read_training_days(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The training rows of all days at ``output``; ``schema`` is theirs, ``day`` included."""
    rows = read_parts(spark, f"{output}/rows", list(day_folders(spark, output).values()), schema)
    return rows.select("day", *(c for c in schema.names if c != "day"))


TRAINING_SET_BY_DAY_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.LABELLED, q.TRAINING])
    + " SELECT CAST(timezone('UTC', action_time) AS DATE) AS day, itemid, uid, label, "
    + ", ".join(q.FEATURES)
    + " FROM training"
)
