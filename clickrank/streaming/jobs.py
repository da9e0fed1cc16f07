"""Structured Streaming versions of the ranking job's stages.

The play log is read as a stream of Parquet files in arrival order. Each
job keeps a checkpoint, so a stopped query restarts where it left off with
no lost or doubled rows:

* append-only outputs use Spark's file sink, whose commit log makes every
  micro-batch land exactly once;
* keyed outputs that change over time (running counts, per-member state,
  republished lists) use an upsert log: each micro-batch writes only the
  keys it touched into its own ``batch_id=N`` folder (overwritten if the
  batch is replayed), and readers take each key's latest version.

Every job function returns after the available input has been processed
(``availableNow``), with the result read back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.operators import features as feat
from clickrank.operators import model as mdl
from clickrank.operators import ranking, sinks
from clickrank.operators.joins import hot_keys_from_counts
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.schemas import ACTION_LOG, CANDIDATE_TABLE, CLICK_THRESHOLD_SECONDS
from clickrank.sources.candidates import parse_list_cells
from clickrank.sources.copies import finished_writes
from clickrank.sources.tables import table_path
from clickrank.workspace import new_location

LOG_COLUMNS = [f.name for f in ACTION_LOG.fields]


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of files, read in arrival order.

    A path naming a single local file streams that file alone: the stream
    watches its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    out = output or new_location(spark, name)
    return out, checkpoint or f"{out}-checkpoint"


def _run(writer, available_now: bool = True):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_files(stream: DataFrame, out: str, checkpoint: str) -> None:
    _run(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def write_upsert_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's touched keys; a replayed batch overwrites its own folder."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state of an upsert log: each key's row from its latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _plays(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    return read_stream(spark, source or table_path(data_dir, "user_action"), ACTION_LOG, max_files)


def stream_label_actions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Label plays as they arrive and append them, with their play time, to a table."""
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "labelled_actions", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    labelled = feat.label_plays(plays, inp.catalogue, CLICK_THRESHOLD_SECONDS, keep=("action_time",))
    _append_files(labelled, out, ckpt)
    return spark.read.parquet(out)


STREAM_LABEL_ACTIONS_SQL = q.BASE + " SELECT uid, itemid, click, action_time FROM labelled"


def stream_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Grow the training set as plays arrive, with the current profiles attached."""
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "training_stream", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    labelled = feat.label_plays(plays, inp.catalogue)
    training = feat.build_training_set(labelled, inp.users, inp.items)
    _append_files(training, out, ckpt)
    return spark.read.parquet(out)


def stream_dedupe_actions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass each distinct play-log row on once, however far apart its copies arrive.

    The set of rows seen lives in the state store, sharded by row hash
    across the cluster and kept in the checkpoint.
    """
    out, ckpt = _locations(spark, "deduped_actions", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    _append_files(plays.dropDuplicates(LOG_COLUMNS), out, ckpt)
    return spark.read.parquet(out)


def stream_late_rows_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    allowed_delay_seconds: int = 3_600,
) -> DataFrame:
    """Route plays that arrive too late to a side table; on-time plays pass through.

    Returns the on-time rows; the late rows are in ``<output>-late``.
    """
    out, ckpt = _locations(spark, "on_time_actions", output, checkpoint)
    late_out = f"{out}-late"
    delay = F.unix_micros("ingest_time") - F.unix_micros("action_time")
    is_late = delay > F.lit(allowed_delay_seconds * 1_000_000)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_upsert_batch(batch.where(~is_late), out, batch_id)
        write_upsert_batch(batch.where(is_late), late_out, batch_id)
        batch.unpersist()

    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    _run(plays.writeStream.foreachBatch(route).option("checkpointLocation", ckpt))
    return spark.read.parquet(out).select(*LOG_COLUMNS)


STREAM_LATE_ROWS_QUARANTINE_SQL = (
    "SELECT member_id, parent_asset_id, play_duration, action_time, ingest_time FROM user_action "
    "WHERE epoch_us(ingest_time) - epoch_us(action_time) <= 3600000000"
)


def _hourly_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(F.window("action_time", "1 hour").start.alias("window_start"), "itemid").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("click") == 1, 1)).alias("clicks")
    )


def stream_click_counts_by_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly plays and clicks per video, late plays counted into their own hour.

    No watermark: every hour stays open, so the state grows with the number
    of (hour, video) pairs. Each batch upserts only the counts it changed.
    """
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "hourly_clicks", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    labelled = feat.label_plays(plays, inp.catalogue, keep=("action_time",)).where(F.col("click").isNotNull())
    counts = _hourly_counts(labelled)
    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_upsert_batch(batch, out, batch_id))
        .option("checkpointLocation", ckpt)
    )
    return read_latest(spark, out, ["window_start", "itemid"])


STREAM_CLICK_COUNTS_BY_WINDOW_SQL = q.BASE + (
    " SELECT make_timestamp(CAST(floor(epoch_us(action_time) / 3600000000) AS BIGINT) * 3600000000) AS window_start, "
    "itemid, count(*) AS plays, count(*) FILTER (WHERE click = 1) AS clicks FROM labelled "
    "WHERE click IS NOT NULL GROUP BY 1, 2"
)


def stream_click_counts_watermarked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "2 hours",
) -> DataFrame:
    """Hourly plays and clicks per video with bounded state.

    An hour is final once the watermark (latest play time seen minus
    ``lateness``) passes its end: it is then appended once and its state
    dropped; plays arriving for a closed hour are discarded.
    """
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "hourly_clicks_final", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger).withWatermark("action_time", lateness)
    labelled = feat.label_plays(plays, inp.catalogue, keep=("action_time",)).where(F.col("click").isNotNull())
    counts = labelled.groupBy(F.window("action_time", "1 hour"), "itemid").agg(
        F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("click") == 1, 1)).alias("clicks")
    )
    final = counts.select(F.col("window.start").alias("window_start"), "itemid", "plays", "clicks")
    _append_files(final, out, ckpt)
    return spark.read.parquet(out)


def stream_user_click_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-member running plays, clicks and latest play time, upserted per batch."""
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "member_click_state", output, checkpoint)
    plays = _plays(spark, data_dir, source, max_files_per_trigger)
    labelled = feat.label_plays(plays, inp.catalogue, keep=("action_time",))
    state = labelled.groupBy("uid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("click") == 1, 1)).alias("clicks"),
        F.max("action_time").alias("last_play"),
    )
    _run(
        state.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_upsert_batch(batch, out, batch_id))
        .option("checkpointLocation", ckpt)
    )
    return read_latest(spark, out, ["uid"])


STREAM_USER_CLICK_STATE_SQL = q.BASE + (
    " SELECT uid, count(*) AS plays, count(*) FILTER (WHERE click = 1) AS clicks, max(action_time) AS last_play "
    "FROM labelled GROUP BY uid"
)


def stream_rerank_new_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Re-rank and republish a member's list whenever a new candidate list arrives.

    The model is loaded from ``model_path`` or, if none is given, trained
    once on the current training rows. The published table starts as the
    stored one; each batch upserts the lists of the members it carried. Of
    several lists for one member the last to arrive wins, by file time, then
    file name and place in the file; one without a scored candidate changes nothing.
    Malformed lists go to ``<output>-quarantine`` with their text.
    Returns the published table as of the end of the available input.
    """
    inp = JobInputs(spark, data_dir)
    out, ckpt = _locations(spark, "published_stream", output, checkpoint)
    model = mdl.load_model(model_path) if model_path else mdl.train_click_model(inp.training())
    users, items = inp.users, inp.items
    users_small, items_small = inp.small("user_profile"), inp.small("item_profile")

    # The stored table is the starting version; a restarted job keeps it. If its write
    # was cut off it is added again: a row that is there twice reads as one.
    if not finished_writes(spark, f"{out}/batch_id=-1"):
        inp.table("recall_result").write.mode("append").parquet(f"{out}/batch_id=-1")

    def republish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_list_cells(batch.withColumn("list", F.struct("row_key", "arrival")), "als", "list")
        write_upsert_batch(parsed.quarantine.select("row_key.row_key", "raw"), f"{out}-quarantine", batch_id)
        lists = parsed.lists.select("uid.arrival", F.col("uid.row_key").alias("uid"), "itemlist").persist()
        sizes = lists.groupBy("uid").agg(F.max(F.size("itemlist")).alias("_n")).where("_n > 0")
        hot = hot_keys_from_counts(sizes, "uid", "_n")
        cands = feat.build_candidate_features(lists, users, items, users_small, items_small, keep=("arrival",))
        last = cands.withColumn("_last", F.max("arrival").over(Window.partitionBy("uid"))).where("arrival = _last")
        ordered = ranking.ordered_item_lists(mdl.score_pairs(last, model, keep_margin=True), hot=hot)
        write_upsert_batch(sinks.list_cells(ordered, "after_lr"), out, batch_id)
        lists.unpersist()
        batch.unpersist()

    lists_stream = read_stream(spark, source or table_path(data_dir, "recall_history"), CANDIDATE_TABLE, max_files_per_trigger)
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    lists_stream = lists_stream.select("*", arrival.alias("arrival"))
    _run(lists_stream.writeStream.foreachBatch(republish).option("checkpointLocation", ckpt))
    return read_latest(spark, out, ["row_key"])
