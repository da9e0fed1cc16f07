"""Jobs that use a model over several runs: train now, score and compare later."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.operators import model as mdl
from clickrank.plans import sql_fragments as q
from clickrank.plans.inputs import JobInputs
from clickrank.plans.rerank import publish_ranked_lists
from clickrank.schemas import TABLE_SCHEMAS
from clickrank.sources.tables import read_table
from clickrank.workspace import new_location

HOLDOUT_DAYS = 7


def _before_last_days(inp: JobInputs, time: str, days: int):
    """A condition: ``time`` lies more than ``days`` days before the log's latest one (NULL if the log is empty)."""
    latest = inp.table("user_action").agg(F.max(F.unix_micros(time))).first()[0]
    return F.unix_micros(time) < F.lit(latest).cast("bigint") - F.lit(days * 86_400_000_000)


def save_earlier_model(spark: SparkSession, data_dir: str, path: str | None = None, days: int = HOLDOUT_DAYS) -> str:
    """Train on plays that had arrived ``days`` days before the latest one; save the model and return where."""
    inp = JobInputs(spark, data_dir)
    rows = inp.training(keep=("ingest_time",)).where(_before_last_days(inp, "ingest_time", days))
    return mdl.save_model(mdl.train_click_model(rows), path or new_location(spark, "click_model"))


def rerank_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    tables: dict[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish fresh rankings by a saved model, without training.

    ``tables`` maps inputs to the catalogue's table names; by default the folder's
    files are registered as temporary views and read by name. Without ``model_path``,
    :func:`save_earlier_model` first plays the part of an earlier run. A missing model
    fails the job before anything is written.
    """
    model_path = model_path or save_earlier_model(spark, data_dir)
    if tables is None:
        tables = {name: f"ranking_{name}" for name in ("user_profile", "item_profile", "recall_history", "recall_result")}
        for name, view in tables.items():
            read_table(spark, data_dir, name).createOrReplaceTempView(view)
    if unknown := tables.keys() - TABLE_SCHEMAS.keys():
        raise ValueError(f"no such inputs: {sorted(unknown)}")
    return publish_ranked_lists(spark, data_dir, output, model_path=model_path, tables=tables)


def model_drift_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Today's model beside a saved one: each feature's direction, and both models' AUC on all rows."""
    previous = mdl.load_model(model_path or save_earlier_model(spark, data_dir))
    columns = []
    with mdl.training_matrix(JobInputs(spark, data_dir).training()) as (matrix, _):
        for model in (previous, mdl.fit_click_model(matrix)):
            auc = mdl.area_under_roc(mdl.score_matrix(matrix, model), "margin")
            columns.append([*((name, direction) for name, _, direction in mdl.coefficient_table(model)[:-1]), ("auc", auc)])
    rows = [(name, before, now) for (name, before), (_, now) in zip(*columns, strict=True)]
    return spark.createDataFrame(rows, "feature string, previous double, current double")


def auc_within_members(scored: DataFrame, score: str = "margin", label: str = "label", key: str = "uid") -> DataFrame:
    """Each member's ``rows`` and ``auc``, for members with both labels; equal scores count one half.

    Rows are first counted per member and score. A member's rows differ only by the
    video, so what is left per member is bounded by the catalogue, however active they are.
    """
    counts = scored.groupBy(key, score).agg(F.sum(label).alias("_ones"), F.sum(1 - F.col(label)).alias("_zeros"))
    below = F.sum("_zeros").over(Window.partitionBy(key).orderBy(score)) - F.col("_zeros") / 2
    won = counts.withColumn("_won", F.col("_ones") * below)
    ones, zeros = F.sum("_ones"), F.sum("_zeros")
    members = won.groupBy(key).agg((ones + zeros).alias("rows"), F.try_divide(F.sum("_won"), ones * zeros).alias("auc"))
    return members.where(F.col("auc").isNotNull())


def evaluate_on_later_plays(spark: SparkSession, data_dir: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Train on all but the last ``days`` days of plays; measure the order of the later ones.

    One row: ``train_rows``, ``test_rows``, ``auc`` over all later rows, and ``member_auc``,
    the mean within each of ``members``, weighted by their rows. Both are NULL without two
    rows to compare.
    """
    inp = JobInputs(spark, data_dir)
    earlier = _before_last_days(inp, "action_time", days)
    rows = inp.training(keep=("action_time",)).withColumn("_earlier", earlier).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where("_earlier")
        model = mdl.train_click_model(train)
        scored = rows.where("NOT _earlier").select("uid", "label", mdl.margin(model).alias("margin"))
        test_rows, ones = scored.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        auc = mdl.area_under_roc(scored, "margin") if 0 < ones < test_rows else None
        weighted = F.try_divide(F.sum(F.col("auc") * F.col("rows")), F.sum("rows"))
        members, member_auc = auc_within_members(scored).agg(F.count("*"), weighted).first()
        result = [(train.count(), test_rows, auc, members, member_auc)]
    finally:
        rows.unpersist()
    return spark.createDataFrame(result, "train_rows bigint, test_rows bigint, auc double, members bigint, member_auc double")


_EARLIER_TRAINING = q.TRAINING.replace(
    "WHERE l.click IS NOT NULL", "WHERE l.click IS NOT NULL AND l.ingest_time < (SELECT max(ingest_time) FROM user_action) - INTERVAL 7 DAY"
)
RERANK_WITH_SAVED_MODEL_SQL = (
    "WITH "
    + ", ".join([q.USABLE_USERS, q.USABLE_ITEMS, q.LABELLED, _EARLIER_TRAINING, q.CANDIDATE_LISTS, q.CANDIDATES, q.WEIGHTS, q.SCORED])
    + """, lists AS (SELECT uid, 'WrappedArray(' || string_agg(CAST(itemid AS VARCHAR), ', ' ORDER BY s DESC, itemid) || ')' AS txt
  FROM scored GROUP BY uid)
SELECT coalesce(r.row_key, l.uid) AS row_key, coalesce(l.txt, r.after_lr) AS after_lr
FROM recall_result r FULL OUTER JOIN lists l ON r.row_key = l.uid"""
)
