"""Published lists kept as dated versions, to compare runs and take a bad one back.

A version is never written over: writing a date again adds a later copy, and reads
take the last finished one, be it empty. So a run that stops part-way leaves the
history as it was.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import sinks
from clickrank.plans.inputs import JobInputs
from clickrank.plans.rerank import OFFLINE_RERANK_SQL, offline_rerank
from clickrank.sources.copies import finished_writes, new_copy, read_parts
from clickrank.workspace import new_location


def add_version(published: DataFrame, history: str, run_date: datetime.date) -> None:
    """Store a published table as the version of ``run_date``, in the place of an earlier one."""
    published.select("row_key", "after_lr").write.parquet(new_copy(f"{history}/run_date={run_date}"))


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions: ``run_date, row_key, after_lr``."""
    last = {copy.rsplit("/", 1)[0]: copy for copy in finished_writes(spark, f"{history}/run_date=*/written=*")}
    rows = read_parts(spark, history, list(last.values()), "row_key string, after_lr string, run_date date, written bigint")
    return rows.select("run_date", "row_key", "after_lr")


def restore_version(spark: SparkSession, history: str, run_date: datetime.date, output: str | None = None) -> DataFrame:
    """The version of ``run_date``, written to a new location as the published table."""
    version = read_history(spark, history).where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    if version.isEmpty():
        raise ValueError(f"the history has no version of {run_date}")
    return sinks.write_keyed(version, output or new_location(spark, "recall_result"))


def compare_versions(spark: SparkSession, history: str, before: datetime.date, after: datetime.date) -> DataFrame:
    """One row: how many keys were ``added``, ``removed``, ``changed`` and ``unchanged`` between two dates."""
    versions = read_history(spark, history)
    old, new = (
        versions.where(F.col("run_date") == F.lit(day)).select("row_key", F.struct("after_lr").alias(name))
        for day, name in ((before, "old"), (after, "new"))
    )
    added, removed, same = F.col("old").isNull(), F.col("new").isNull(), F.col("old.after_lr").eqNullSafe(F.col("new.after_lr"))
    both = ~added & ~removed
    return old.join(new, "row_key", "full").agg(
        F.count_if(added).alias("added"),
        F.count_if(removed).alias("removed"),
        F.count_if(both & ~same).alias("changed"),
        F.count_if(both & same).alias("unchanged"),
    )


def published_list_history(
    spark: SparkSession, data_dir: str, run_date: str | datetime.date = "2026-12-02", history: str | None = None
) -> DataFrame:
    """Re-rank and store the published table as the version of ``run_date``; return the history.

    Without a ``history`` a new one starts with the table as it was, dated the day before.
    """
    day = datetime.date.fromisoformat(str(run_date))
    if history is None:
        history = new_location(spark, "published_history")
        add_version(JobInputs(spark, data_dir).table("recall_result"), history, day - datetime.timedelta(days=1))
    add_version(offline_rerank(spark, data_dir), history, day)
    return read_history(spark, history)


PUBLISHED_LIST_HISTORY_SQL = (
    f"SELECT DATE '2026-12-02' AS run_date, row_key, after_lr FROM ({OFFLINE_RERANK_SQL}) "
    "UNION ALL SELECT DATE '2026-12-01', row_key, after_lr FROM recall_result"
)
